"""DuckDB reference SQL for the scoring queries."""

from ridgepole.queries.shared_sql import (
    COMPLETE_FOR_PRICE,
    FEATURES,
    HISTORY,
    LOADED,
    MODEL_OUTPUT,
    PREDICTION,
    RUN_ERRORS,
    VALID_MODELS,
    VALUES,
    all_finite,
    features_subquery,
    active_promotion_cte,
    linear_fit_ctes,
    deduplicated_feed_subquery,
    champion_scores_cte,
)

_SCORED = champion_scores_cte("daily_housing_raw")
_GOLD_COLUMNS = "run_date, house_id, champion_run_id, model_name, target_col, y_pred_log1p, predicted_medv"


def gold_after_scoring(start: str, end: str, run_time: str) -> str:
    """Build a query for the expected gold table after the champion scores `start` through `end`, inclusive."""
    return f"""
    WITH {_SCORED},
    fresh AS (
        SELECT {_GOLD_COLUMNS}, TIMESTAMP '{run_time}' AS created_at
        FROM scored WHERE run_date BETWEEN DATE '{start}' AND DATE '{end}')
    SELECT * FROM housing_predictions_daily ANTI JOIN fresh USING (run_date, house_id) UNION ALL SELECT * FROM fresh"""


def _scoring_view_sql(model_name: str, output_col: str) -> str:
    return f"""
    WITH {HISTORY}, {VALID_MODELS}
    SELECT run_date, house_id, {MODEL_OUTPUT} AS {output_col} FROM history, sound_models
    WHERE model_path = (SELECT model_path FROM model_artifacts WHERE model_name = '{model_name}' AND target_col = 'medv'
                        ORDER BY saved_at DESC, model_path LIMIT 1)"""


def _retrained_view_sql(fit_ctes: str, output_col: str) -> str:
    return f"""
    WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_PRICE},
    training AS (SELECT 0 AS model, x, medv AS y FROM complete WHERE run_date < DATE '2026-01-01'), {fit_ctes},
    kept AS (SELECT list(j) AS places FROM fitted WHERE weight IS NOT NULL)
    SELECT run_date, house_id,
           CASE WHEN len(list_filter(places, lambda j: isfinite(x[j]))) = len(places)
                THEN base + list_sum(list_transform(places, lambda j: slopes[j] * x[j])) END AS {output_col}
    FROM history, models, kept"""


BATCH_PREDICT = f"WITH {_SCORED} SELECT run_date, house_id, champion_run_id, y_pred_log1p, predicted_medv FROM scored"

POINT_IN_TIME_SCORING = f"""
WITH {HISTORY}, {VALID_MODELS}, {active_promotion_cte("daily_housing_raw")}
SELECT run_date, house_id, due_run_id AS champion_run_id,
       CASE scale WHEN 'medv' THEN output WHEN 'log1p_medv' THEN exp(output) - 1 END AS predicted_medv
FROM (SELECT *, {MODEL_OUTPUT} AS output
      FROM history LEFT JOIN in_force USING (run_date) LEFT JOIN sound_models USING (model_path))
"""

DAILY_SCORING = gold_after_scoring("2026-03-29", "2026-03-29", "2026-03-30 00:15:00")

SCORE_AND_PUBLISH = f"""
WITH {_SCORED},
calls(call_no, first_day, last_day) AS (
    VALUES (1, DATE '2025-01-01', DATE '2026-01-31'), (2, DATE '2026-04-01', DATE '2026-04-30')),
sent AS (
    SELECT 0 AS sent_by, run_date, house_id, predicted_medv FROM housing_predictions_daily
    UNION ALL
    SELECT call_no, run_date, house_id, predicted_medv
    FROM scored JOIN calls ON run_date BETWEEN first_day AND last_day),
stored AS (
    SELECT * FROM calls JOIN sent ON sent_by <= call_no
    QUALIFY row_number() OVER (PARTITION BY call_no, run_date, house_id ORDER BY sent_by DESC) = 1)
SELECT call_no, (SELECT run_id FROM champion) AS champion_run_id, count(*) FILTER (sent_by = call_no) AS scored_rows,
       count(*) AS gold_rows, count(*) AS serving_rows,
       avg(predicted_medv) FILTER (isfinite(predicted_medv)) AS mean_predicted_medv
FROM stored GROUP BY call_no
"""

SCORING_CATCH_UP = f"""
WITH {_SCORED}
SELECT {_GOLD_COLUMNS} FROM scored ANTI JOIN housing_predictions_daily USING (run_date)
WHERE run_date BETWEEN DATE '2026-03-04' AND DATE '2026-03-29'
"""

PREDICTION_HISTORY = f"""
WITH {_SCORED},
versions AS (
    SELECT run_date, house_id, champion_run_id, predicted_medv, 0 AS added FROM housing_predictions_daily
    UNION ALL
    SELECT run_date, house_id, champion_run_id, predicted_medv, 1
    FROM scored ANTI JOIN housing_predictions_daily USING (run_date, house_id, champion_run_id))
SELECT run_date, house_id, champion_run_id, predicted_medv,
       CAST(row_number() OVER (PARTITION BY run_date, house_id ORDER BY added) AS INTEGER) AS version_no,
       added = max(added) OVER (PARTITION BY run_date, house_id) AS is_current
FROM versions
"""

REPAIR_AND_RESCORE = f"""
WITH latest AS (SELECT * FROM {deduplicated_feed_subquery("DESC")} SEMI JOIN daily_housing_raw USING (run_date)),
changed AS (
    SELECT run_date, house_id, {VALUES} FROM latest EXCEPT SELECT run_date, house_id, {VALUES} FROM daily_housing_raw),
{champion_scores_cte("changed")}
SELECT run_date, house_id, if(id IS NULL, 'late', 'corrected') AS reason,
       gold.predicted_medv AS old_predicted_medv, scored.predicted_medv AS new_predicted_medv
FROM scored LEFT JOIN daily_housing_raw USING (run_date, house_id)
LEFT JOIN housing_predictions_daily AS gold USING (run_date, house_id)
"""

INGEST_RETRAIN_SCORE = f"""
WITH RECURSIVE {LOADED}, {RUN_ERRORS},
complete AS (SELECT * FROM {features_subquery("loaded")} WHERE {all_finite(FEATURES)} AND isfinite(log1p_medv)),
training AS (
    SELECT 0 AS model, x, log1p_medv AS y FROM complete WHERE run_date BETWEEN DATE '2025-10-01' AND DATE '2026-03-29'),
{linear_fit_ctes()},
today AS (SELECT * FROM loaded WHERE run_date = DATE '2026-04-06'), {champion_scores_cte("today")},
decision AS (
    SELECT sqrt(avg(pow(exp({PREDICTION}) - 1 - medv, 2)))
           < 0.95 * (SELECT rmse FROM champion JOIN run_errors USING (run_id)) AS promoted
    FROM complete, models WHERE run_date BETWEEN DATE '2026-03-30' AND DATE '2026-04-05')
SELECT run_date, house_id, promoted, model_name, target_col, y_pred_log1p, predicted_medv
FROM scored, decision WHERE NOT promoted
UNION ALL
SELECT run_date, house_id, promoted, 'ridge_retrain_log1p', 'log1p_medv',
       CASE WHEN {all_finite(FEATURES)} THEN {PREDICTION} END AS fresh, exp(fresh) - 1
FROM scored, decision, models WHERE promoted
"""

LINEAR_SCORING_VIEW = _scoring_view_sql("lm_housing", "predicted_medv_lm_sql")

RIDGE_SCORING_VIEW = _scoring_view_sql("ridge_housing", "predicted_medv_r_sql")

TRAIN_AND_DEPLOY_VIEWS = f"""
SELECT * FROM ({_retrained_view_sql(linear_fit_ctes("0"), "predicted_medv_lm_sql")})
JOIN ({_retrained_view_sql(linear_fit_ctes("n / y_spread", "stddev_samp"), "predicted_medv_r_sql")}) USING (run_date, house_id)
"""

SCORING_FORMULA = f"""
WITH {VALID_MODELS},
parts AS (
    SELECT model_path, intercept, CAST(generate_subscripts(terms, 1) AS INTEGER) AS term_no,
           unnest(terms, recursive := true)
    FROM sound_models)
SELECT model_path, term_no, feature AS term, weight / spread AS coefficient FROM parts WHERE weight IS NOT NULL
UNION ALL
SELECT model_path, 0, '(intercept)', intercept - sum(weight * center / spread) FROM parts GROUP BY model_path, intercept
"""
