"""DuckDB reference SQL for the expected results of the model lifecycle queries."""

from ridgepole.queries.shared_sql import (
    CHAMPION,
    COMPLETE_FOR_LOG,
    COMPLETE_FOR_PRICE,
    FEATURES,
    HISTORY,
    IN_TRAINING_WINDOW,
    IN_VALIDATION_WEEK,
    MODEL_OUTPUT,
    PREDICTION,
    RUN_ERRORS,
    VALID_MODELS,
    VALUES,
    all_finite,
    linear_fit_ctes,
    champion_scores_cte,
)

REGRESSION_METRICS = """
SELECT run_id, model_name, target_col, count(*) AS n_valid, avg(abs(y_pred - y_true)) AS mae,
       sqrt(avg(pow(y_pred - y_true, 2))) AS rmse,
       CASE WHEN min(y_true) < max(y_true) THEN 1 - avg(pow(y_pred - y_true, 2)) / var_pop(y_true)
            WHEN bool_and(y_pred = y_true) THEN 1 ELSE 0 END AS r2,
       CASE WHEN min(y_true) < max(y_true) AND min(y_pred) < max(y_pred)
            THEN pow(corr(y_true, y_pred), 2) END AS squared_correlation
FROM validation_predictions WHERE isfinite(y_true) AND isfinite(y_pred) GROUP BY run_id, model_name, target_col
"""

ORIGINAL_SCALE_METRICS = f"""
WITH {RUN_ERRORS}
SELECT run_id, model_name, target_col, count(*) AS n_valid, avg(abs(error)) AS mae_medv,
       sqrt(avg(error * error)) AS rmse_medv
FROM price_errors GROUP BY run_id, model_name, target_col
"""

SORTED_PRICE_ERRORS = f"WITH {RUN_ERRORS} SELECT run_id, list_sort(list(abs(error))) FROM price_errors GROUP BY run_id"

CLASSIFICATION_REPORT = """
WITH used AS (SELECT * FROM flower_samples WHERE target IS NOT NULL AND prior_guess IS NOT NULL),
counts AS (
    SELECT class, (SELECT count(*) FROM used WHERE target = class) AS support,
           (SELECT count(*) FROM used WHERE prior_guess = class) AS guessed,
           (SELECT count(*) FROM used WHERE prior_guess = class AND target = class) AS correct
    FROM (SELECT target AS class FROM used UNION SELECT prior_guess FROM used)),
scores AS (
    SELECT *, if(correct = 0, 0, correct / guessed) AS p, if(correct = 0, 0, correct / support) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f, (SELECT count(*) FROM used) AS total
    FROM counts)
SELECT CAST(class AS VARCHAR) AS label, p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), total FROM scores GROUP BY total
UNION ALL SELECT 'weighted avg', sum(p * support) / total, sum(r * support) / total, sum(f * support) / total, total
          FROM scores GROUP BY total
UNION ALL SELECT 'accuracy', sum(correct) / total, sum(correct) / total, sum(correct) / total, total
          FROM scores GROUP BY total
"""

LOOKUP_RUN = """
SELECT validation_predictions.*, model_path, params_json
FROM validation_predictions JOIN (
    SELECT * FROM model_registry WHERE model_name = 'ridge_baseline' ORDER BY created_at DESC NULLS LAST, run_id LIMIT 1
) USING (run_id)
"""

LATEST_RUN_PER_MODEL = """
SELECT model_name, run_id, target_col, model_path, created_at, count(*) OVER (PARTITION BY model_name) AS family_runs
FROM model_registry QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC NULLS LAST, run_id) = 1
"""


def _json_number_sql(json_col: str, name: str) -> str:
    is_number = f"json_type({json_col}, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({json_col} ->> '$.{name}' AS DOUBLE) END AS {name}"


def _json_date_sql(name: str) -> str:
    return rf"TRY_CAST(regexp_extract(params ->> '$.{name}', '^\d{{4}}-\d\d-\d\d$') AS DATE) AS {name}"


JSON_COLUMNS = f"""
WITH parsed AS (
    SELECT run_id, TRY_CAST(params_json AS JSON) AS params, TRY_CAST(metrics_json AS JSON) AS metrics,
           TRY_CAST(feature_list_json AS JSON) AS listed,
           CASE WHEN json_type(listed) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(listed, '$[*]'))
                THEN json_extract_string(listed, '$[*]') END AS names
    FROM model_registry)
SELECT run_id, {_json_number_sql("params", "alpha")}, {_json_date_sql("train_start_dt")}, {_json_date_sql("train_end_dt")},
       {_json_date_sql("valid_start_dt")}, {_json_date_sql("valid_end_dt")},
       array_to_string(names, ',') AS feature_names, CAST(len(names) AS INTEGER) AS feature_count,
       {_json_number_sql("metrics", "mae")}, {_json_number_sql("metrics", "rmse")}, {_json_number_sql("metrics", "r2")}
FROM parsed
"""

RUN_LOG_AUDIT = f"""
WITH {VALID_MODELS},
known AS (
    SELECT run_id FROM model_registry UNION SELECT run_id FROM validation_predictions
    UNION SELECT run_id FROM model_champion),
logged AS (
    SELECT run_id, count(*) AS n, count(DISTINCT (run_date, house_id)) AS n_keys
    FROM validation_predictions GROUP BY run_id)
SELECT known.run_id, model_name IS NOT NULL AS registered, coalesce(n, 0) AS prediction_rows,
       coalesce(n - n_keys, 0) AS surplus_rows,
       (SELECT count(*) FROM model_champion WHERE model_champion.run_id = known.run_id) AS promotions,
       CASE WHEN model_name IS NULL THEN NULL WHEN model_path IS NULL THEN 'unsaved'
            WHEN model_path IN (SELECT model_path FROM sound_models) THEN 'sound'
            WHEN model_path IN (SELECT model_path FROM model_artifacts) THEN 'unsound'
            ELSE 'missing' END AS artifact_state
FROM known LEFT JOIN logged USING (run_id) LEFT JOIN model_registry USING (run_id)
"""

RANK_RUNS = f"""
WITH {RUN_ERRORS}
SELECT run_id, model_name, mae AS mae_medv, rmse AS rmse_medv,
       CAST(row_number() OVER (ORDER BY rmse, run_id) AS INTEGER) AS run_rank, run_rank = 1 AS is_best
FROM run_errors LEFT JOIN model_registry USING (run_id)
"""

ACTIVE_CHAMPION = f"WITH {CHAMPION} SELECT * FROM champion"

_DECISION = """new.run_id AS challenger_run_id, old.run_id AS champion_run_id, new.mae AS challenger_mae,
    new.rmse AS challenger_rmse, old.mae AS champion_mae, old.rmse AS champion_rmse, 0.95 * old.rmse AS cutoff_rmse,
    new.rmse < cutoff_rmse AS qualifies, if(qualifies, new.run_id, old.run_id) AS winner_run_id"""

COMPARE_RUNS = f"""
WITH {RUN_ERRORS},
steps AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY created_at, run_id) AS step
    FROM run_errors JOIN model_registry USING (run_id) WHERE created_at IS NOT NULL)
SELECT {_DECISION} FROM steps AS new JOIN steps AS old ON new.model_name = old.model_name AND new.step = old.step + 1
"""

COMPARE_TO_CHAMPION = f"""
WITH {RUN_ERRORS}, {CHAMPION}
SELECT {_DECISION} FROM run_errors AS new JOIN run_errors AS old ON new.run_id <> old.run_id
WHERE old.run_id = (SELECT run_id FROM champion)
"""

SAME_ROWS_COMPARISON = f"""
WITH {HISTORY}, {CHAMPION}, {VALID_MODELS},
errors AS (
    SELECT runs.run_id, {MODEL_OUTPUT} AS output, if(runs.target_col = 'medv', output, exp(output) - 1) - medv AS error
    FROM history, model_registry AS runs JOIN sound_models USING (model_path)
    WHERE {IN_VALIDATION_WEEK} AND {all_finite(VALUES)} AND tax > 0 AND runs.target_col IN ('medv', 'log1p_medv')),
measured AS (
    SELECT run_id, count(*) AS n_rows, avg(abs(error)) AS mae_medv, sqrt(avg(error * error)) AS rmse_medv,
           run_id = (SELECT run_id FROM champion) AS is_champion
    FROM errors GROUP BY run_id)
SELECT *, rmse_medv < 0.95 * (SELECT rmse_medv FROM measured WHERE is_champion) AS qualifies FROM measured
"""

PROMOTION_REPLAY = f"""
WITH RECURSIVE {RUN_ERRORS},
steps AS (
    SELECT run_id, rmse, CAST(row_number() OVER (ORDER BY created_at, run_id) AS INTEGER) AS step_no
    FROM run_errors JOIN model_registry USING (run_id) WHERE created_at IS NOT NULL),
replay AS (
    SELECT run_id, step_no, rmse AS rmse_medv, CAST(NULL AS DOUBLE) AS cutoff_rmse, true AS promoted,
           run_id AS champion_run_id, rmse AS held
    FROM steps WHERE step_no = 1
    UNION ALL
    SELECT steps.run_id, steps.step_no, rmse, 0.95 * held, rmse < 0.95 * held,
           if(rmse < 0.95 * held, steps.run_id, champion_run_id), if(rmse < 0.95 * held, rmse, held)
    FROM replay JOIN steps ON steps.step_no = replay.step_no + 1)
SELECT * EXCLUDE (held) FROM replay
"""

HISTORY_AFTER_PROMOTIONS = """
WITH accepted AS (SELECT * FROM promotion_requests JOIN model_registry USING (run_id))
SELECT run_id, model_name, target_col, promoted_at, active_from,
       if(is_active, coalesce((SELECT min(requested_at) FROM accepted), active_to), active_to) AS active_to,
       promotion_reason, is_active AND NOT EXISTS (FROM accepted) AS is_active
FROM model_champion
UNION ALL
SELECT run_id, model_name, target_col, requested_at, requested_at,
       lead(requested_at) OVER (ORDER BY requested_at, request_id) AS closed_at,
       coalesce(reason, 'manual promotion'), closed_at IS NULL
FROM accepted
"""

RETRAIN_AND_PROMOTE = f"""
WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_LOG}, {CHAMPION}, {RUN_ERRORS},
training AS (SELECT 0 AS model, x, log1p_medv AS y FROM complete WHERE {IN_TRAINING_WINDOW}), {linear_fit_ctes()},
challenger AS (
    SELECT n_train, count(*) AS n_valid, sqrt(avg(pow(exp({PREDICTION}) - 1 - medv, 2))) AS challenger_rmse
    FROM complete, models WHERE {IN_VALIDATION_WEEK} GROUP BY n_train)
SELECT if(challenger_rmse < 0.95 * rmse, 'promoted', 'kept_existing_champion') AS status, run_id AS champion_run_id,
       n_train, n_valid, challenger_rmse, rmse AS champion_rmse, 0.95 * rmse AS cutoff_rmse,
       if(status = 'promoted', 1, (SELECT count(*) FROM model_champion WHERE is_active)) AS active_rows
FROM challenger, champion JOIN run_errors USING (run_id)
"""

RELEASE_OUTCOME = f"""
WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_PRICE}, {RUN_ERRORS}, {champion_scores_cte("daily_housing_raw")},
labelled AS (
    SELECT *, if(model = 'medv', medv, log1p_medv) AS y FROM complete, unnest(['medv', 'log1p_medv']) AS t(model)
    WHERE isfinite(y)),
training AS (SELECT model, x, y FROM labelled WHERE {IN_TRAINING_WINDOW}), {linear_fit_ctes()},
trials AS (
    SELECT model, sqrt(avg(pow(if(model = 'medv', {PREDICTION}, exp({PREDICTION}) - 1) - medv, 2))) AS trial_rmse
    FROM labelled JOIN models USING (model) WHERE {IN_VALIDATION_WEEK} GROUP BY model),
decision AS (
    SELECT *, if(model = 'medv', 'ridge_baseline', 'ridge_retrain_log1p') AS name, trial_rmse < 0.95 * rmse AS wins
    FROM (FROM trials ORDER BY trial_rmse, model DESC LIMIT 1) JOIN models USING (model),
         champion JOIN run_errors USING (run_id)),
sent AS (
    SELECT run_date, house_id, CASE WHEN {all_finite(FEATURES)} THEN {PREDICTION} END AS fresh,
           CASE WHEN NOT wins THEN predicted_medv WHEN model = 'medv' THEN fresh ELSE exp(fresh) - 1 END AS price
    FROM scored, decision WHERE run_date BETWEEN DATE '2025-01-01' AND DATE '2026-03-30'),
served AS (
    SELECT price FROM sent
    UNION ALL SELECT predicted_medv FROM housing_predictions_daily ANTI JOIN sent USING (run_date, house_id))
SELECT name AS challenger_model_name, trial_rmse AS challenger_rmse,
       (SELECT max(trial_rmse) FROM trials) AS runner_up_rmse, rmse AS champion_rmse,
       if(wins, 'promoted', 'kept_existing_champion') AS status,
       if(wins, TIMESTAMP '2026-03-30 09:00:00', promoted_at) AS promoted_at,
       if(wins, name, model_name) AS winner_model_name, if(wins, model, target_col) AS winner_target_col,
       (SELECT count(*) FROM sent) AS scored_rows,
       (SELECT avg(price) FROM served WHERE isfinite(price)) AS mean_predicted_medv
FROM decision
"""
