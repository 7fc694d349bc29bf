"""DuckDB reference SQL for the training queries. Run IDs are omitted because they change on every run."""

from ridgepole.queries.shared_sql import (
    COMPLETE_FOR_LOG,
    COMPLETE_FOR_PRICE,
    FEATURE_NAMES,
    HISTORY,
    IN_TRAINING_WINDOW,
    IN_VALIDATION_WEEK,
    MONDAYS,
    PREDICTION,
    all_finite,
    linear_fit_ctes,
)

_PRICE_ERRORS = "avg(abs(error)) AS mae_medv, sqrt(avg(error * error)) AS rmse_medv"
_ERRORS = (
    "avg(abs(predicted - medv)) AS mae, sqrt(avg(pow(predicted - medv, 2))) AS rmse"
)
_R2 = "1 - avg(pow(predicted - medv, 2)) / var_pop(medv) AS r2"
_COMPACT = "lstat, rm, ptratio, nox, tax"
_TERMS = f"""SELECT {FEATURE_NAMES}[j] AS term, center, spread, weight FROM fitted
UNION ALL SELECT '(intercept)', NULL, NULL, y_mean FROM models"""


def _holdout_sql(fit_ctes: str) -> str:
    return f"""WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_PRICE},
    training AS (SELECT 0 AS model, x, medv AS y FROM complete WHERE run_date < DATE '2026-01-01'), {fit_ctes},
    validated AS (SELECT *, {PREDICTION} AS predicted FROM complete, models WHERE run_date >= DATE '2026-01-01')"""


WINDOWED_PREDICTIONS = f"""
WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_LOG},
training AS (SELECT 0 AS model, x, log1p_medv AS y FROM complete WHERE {IN_TRAINING_WINDOW}), {linear_fit_ctes()}
SELECT 'ridge_retrain_log1p' AS model_name, 'log1p_medv' AS target_col, run_date, house_id,
       log1p_medv AS y_true, {PREDICTION} AS y_pred
FROM complete, models WHERE {IN_VALIDATION_WEEK}
"""

REGISTRY_ENTRY = f"""
SELECT 1e0 AS alpha, DATE '2025-09-24' AS train_start_dt, DATE '2026-03-22' AS train_end_dt,
       DATE '2026-03-23' AS valid_start_dt, DATE '2026-03-29' AS valid_end_dt,
       array_to_string({FEATURE_NAMES}, ',') AS feature_names, 18 AS feature_count,
       avg(abs(y_pred - y_true)) AS mae, sqrt(avg(pow(y_pred - y_true, 2))) AS rmse,
       1 - avg(pow(y_pred - y_true, 2)) / var_pop(y_true) AS r2
FROM ({WINDOWED_PREDICTIONS})
"""

HOLDOUT_METRICS = f"""{_holdout_sql(linear_fit_ctes())}
SELECT 'ridge_baseline' AS model_name, 'medv' AS target_col, n_train, count(*) AS n_valid, {_ERRORS}, {_R2}
FROM validated GROUP BY n_train
"""

TRAIN_LEAST_SQUARES = f"""{_holdout_sql(linear_fit_ctes("0"))}
SELECT n_train, count(*) AS n_valid, CAST(dropped AS INTEGER) AS dropped_features, {_ERRORS}, {_R2}
FROM validated GROUP BY n_train, dropped
"""

TRAIN_MEAN_LOSS_RIDGE = f"""{_holdout_sql(linear_fit_ctes("n / y_spread", "stddev_samp"))}
SELECT n_train, count(*) AS n_valid, {_ERRORS}, pow(corr(predicted, medv), 2) AS r2 FROM validated GROUP BY n_train
"""

RIDGE_CANDIDATE_SEARCH = f"""
WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_PRICE},
labelled AS (
    SELECT struct_pack(target_col, alpha) AS model, *, if(target_col = 'medv', medv, log1p_medv) AS y
    FROM complete, unnest(['medv', 'log1p_medv']) AS t(target_col), unnest([1e0, 1e2, 1e4, 1e6]) AS a(alpha)
    WHERE isfinite(y)),
training AS (SELECT model, x, y FROM labelled WHERE {IN_TRAINING_WINDOW}), {linear_fit_ctes("model.alpha")}
SELECT target_col, alpha, n_train, count(*) AS n_valid,
       sqrt(avg(pow(if(target_col = 'medv', {PREDICTION}, exp({PREDICTION}) - 1) - medv, 2))) AS rmse_medv,
       CAST(row_number() OVER (ORDER BY rmse_medv, alpha, target_col) AS INTEGER) AS candidate_rank
FROM labelled JOIN models USING (model) WHERE {IN_VALIDATION_WEEK} GROUP BY target_col, alpha, n_train
"""

RIDGE_FIT = f"""
WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_LOG},
training AS (SELECT 0 AS model, x, log1p_medv AS y FROM complete), {linear_fit_ctes()}
{_TERMS}
"""

RIDGE_FIT_MEAN_LOSS = f"""
WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_PRICE},
training AS (SELECT 0 AS model, x, medv AS y FROM complete), {linear_fit_ctes("n / y_spread", "stddev_samp")}
{_TERMS}
"""

OLS_FIT = f"""
WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_PRICE},
training AS (SELECT 0 AS model, x, medv AS y FROM complete), {linear_fit_ctes("0")}
SELECT {FEATURE_NAMES}[j] AS term, weight IS NULL AS dropped, weight / spread AS coefficient FROM fitted
UNION ALL SELECT '(intercept)', false, base FROM models
"""

MODEL_ROUNDTRIP = f"""
WITH RECURSIVE training AS (
    SELECT 0 AS model, [{_COMPACT}] AS x, medv AS y FROM daily_housing_raw
    WHERE {IN_TRAINING_WINDOW} AND {all_finite(_COMPACT)} AND isfinite(medv)), {linear_fit_ctes()}
SELECT house_id, predicted_medv FROM housing_snapshot LEFT JOIN (
    SELECT house_id, {PREDICTION} AS predicted_medv
    FROM (SELECT house_id, [{_COMPACT}] AS x FROM housing_snapshot WHERE {all_finite(_COMPACT)}), models
) USING (house_id)
"""

_WEEKLY_MODELS = f"""{HISTORY}, {COMPLETE_FOR_LOG}, {MONDAYS},
training AS (
    SELECT anchor_day AS model, x, log1p_medv AS y
    FROM complete JOIN mondays ON run_date BETWEEN anchor_day - 187 AND anchor_day - 8), {linear_fit_ctes()},
weekly AS (
    SELECT anchor_day, count(*) AS n_valid, {_PRICE_ERRORS}
    FROM (SELECT anchor_day, exp({PREDICTION}) - 1 - medv AS error
          FROM complete JOIN mondays ON run_date BETWEEN anchor_day - 7 AND anchor_day - 1
          LEFT JOIN models ON model = anchor_day)
    GROUP BY anchor_day)"""

ROLLING_BACKTEST = f"""
WITH RECURSIVE {_WEEKLY_MODELS}
SELECT anchor_day, coalesce(n_train, 0) AS n_train, coalesce(n_valid, 0) AS n_valid, mae_medv, rmse_medv
FROM mondays LEFT JOIN weekly USING (anchor_day) LEFT JOIN models ON model = anchor_day
"""

LIFECYCLE_REPLAY = f"""
WITH RECURSIVE {_WEEKLY_MODELS},
steps AS (SELECT *, row_number() OVER (ORDER BY anchor_day) AS step FROM weekly WHERE rmse_medv IS NOT NULL),
reigns AS (
    SELECT step, anchor_day, anchor_day AS champion_anchor, rmse_medv AS held FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.step, steps.anchor_day, if(rmse_medv < 0.95 * held, steps.anchor_day, champion_anchor),
           if(rmse_medv < 0.95 * held, rmse_medv, held)
    FROM reigns JOIN steps ON steps.step = reigns.step + 1)
SELECT run_date, champion_anchor, count(*) AS n_rows, sqrt(avg(pow(exp({PREDICTION}) - 1 - medv, 2))) AS rmse_medv
FROM complete ASOF JOIN reigns ON run_date >= anchor_day JOIN models ON model = champion_anchor
GROUP BY run_date, champion_anchor
"""

HOUSE_CROSS_VALIDATION = f"""
WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_LOG},
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5)),
assigned AS (SELECT *, (house_id % 5 + 5) % 5 AS own FROM complete),
training AS (SELECT fold AS model, x, log1p_medv AS y FROM assigned JOIN folds ON own <> fold), {linear_fit_ctes()}
SELECT fold, coalesce(max(n_train), 0) AS n_train, count(house_id) AS n_valid,
       count(DISTINCT house_id) AS valid_houses, {_PRICE_ERRORS}
FROM (SELECT *, exp({PREDICTION}) - 1 - medv AS error
      FROM folds LEFT JOIN assigned ON own = fold LEFT JOIN models ON model = fold)
GROUP BY fold
"""

# Model 0 is the baseline with all features; model k excludes the k-th feature.
FEATURE_ABLATION = f"""
WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_LOG},
reduced AS (
    SELECT model, run_date, list_filter(x, lambda v, place: place != model) AS x, log1p_medv AS y
    FROM complete, range(19) AS numbers(model)),
training AS (SELECT model, x, y FROM reduced WHERE {IN_TRAINING_WINDOW}), {linear_fit_ctes()},
errors AS (
    SELECT model, sqrt(avg(pow({PREDICTION} - y, 2))) AS rmse
    FROM reduced JOIN models USING (model) WHERE {IN_VALIDATION_WEEK} GROUP BY model)
SELECT {FEATURE_NAMES}[model] AS feature, rmse AS rmse_without,
       rmse - (SELECT rmse FROM errors WHERE model = 0) AS rmse_rise
FROM errors WHERE model > 0
"""

WINDOW_LENGTH_BACKTEST = f"""
WITH RECURSIVE {HISTORY}, {COMPLETE_FOR_LOG}, {MONDAYS},
training AS (
    SELECT struct_pack(anchor_day, weeks) AS model, x, log1p_medv AS y
    FROM complete, mondays, unnest([4, 13, 26, 52]) AS lengths(weeks)
    WHERE run_date BETWEEN anchor_day - 7 - 7 * weeks AND anchor_day - 8), {linear_fit_ctes()}
SELECT model.weeks AS train_weeks, count(DISTINCT model) AS valid_weeks, count(*) AS n_valid,
       sqrt(avg(pow({PREDICTION} - log1p_medv, 2))) AS rmse
FROM models JOIN complete ON run_date BETWEEN model.anchor_day - 7 AND model.anchor_day - 1
WHERE model.anchor_day IN (SELECT model.anchor_day FROM models WHERE model.weeks = 4) GROUP BY train_weeks
"""
