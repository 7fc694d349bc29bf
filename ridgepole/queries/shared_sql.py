"""Shared common table expressions (CTEs) used to build the DuckDB reference SQL.

The logic is implemented independently of the Spark code so that it can serve as a cross-check.
"""

MEASURES = "crim, zn, indus, chas, nox, rm, age, dis, rad, tax, ptratio, b, lstat"
VALUES = f"{MEASURES}, medv"
FEATURES = f"{MEASURES}, rm_sq, crime_tax_ratio, lstat_ptratio_interact, dis_rm_interact, tax_norm"
FEATURE_NAMES = str(FEATURES.split(", "))

IN_TRAINING_WINDOW = "run_date BETWEEN DATE '2025-09-24' AND DATE '2026-03-22'"
IN_VALIDATION_WEEK = "run_date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'"

MONDAYS = """mondays AS (
    SELECT CAST(day AS DATE) AS anchor_day
    FROM generate_series(DATE '2025-07-07', DATE '2026-03-30', INTERVAL 7 DAY) AS days(day))"""

CHAMPION = """champion AS (
    SELECT model_champion.*, model_path
    FROM model_champion JOIN model_registry USING (run_id)
    WHERE is_active ORDER BY promoted_at DESC, champion_id DESC LIMIT 1)"""

VALID_MODELS = f"""sound_models AS (
    SELECT *, list_filter(terms, lambda t: t.weight IS NOT NULL) AS weighted
    FROM model_artifacts
    WHERE isfinite(intercept) AND len(weighted) > 0 AND len(weighted) = len(list_filter(terms, lambda t:
        list_contains({FEATURE_NAMES}, t.feature)
        AND isfinite(t.weight) AND isfinite(t.center) AND isfinite(t.spread) AND t.spread > 0)))"""

RUN_ERRORS = """price_errors AS (
    SELECT *, if(target_col = 'medv', y_pred - y_true, (exp(y_pred) - 1) - (exp(y_true) - 1)) AS error
    FROM validation_predictions
    WHERE target_col IN ('medv', 'log1p_medv') AND isfinite(y_true) AND isfinite(y_pred)),
run_errors AS (
    SELECT run_id, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse FROM price_errors GROUP BY run_id)"""

# Raw prediction of a model in `sound_models` for the feature list `x`.
MODEL_OUTPUT = f"""list_reduce(list_transform(weighted, lambda t:
    CASE WHEN isfinite(x[list_position({FEATURE_NAMES}, t.feature)])
         THEN t.weight * (x[list_position({FEATURE_NAMES}, t.feature)] - t.center) / t.spread END),
    lambda total, part: total + part) + intercept"""


def features_subquery(source: str) -> str:
    """Build a subquery that adds the derived features, the log target and the feature list `x` to raw rows."""
    return f"""(SELECT *, CAST([{FEATURES}] AS DOUBLE[]) AS x FROM (
        SELECT *, rm * rm AS rm_sq, CASE WHEN tax > 0 THEN crim / tax END AS crime_tax_ratio,
               lstat * ptratio AS lstat_ptratio_interact, dis * rm AS dis_rm_interact, tax / 1000 AS tax_norm,
               ln(1 + CASE WHEN medv > -1 THEN medv END) AS log1p_medv
        FROM {source}))"""


def all_finite(columns: str) -> str:
    """Build a predicate that checks whether all the comma-separated columns are finite."""
    return " AND ".join(f"isfinite({name})" for name in columns.split(", "))


def deduplicated_feed_subquery(sort_order: str) -> str:
    """Build a subquery that keeps the first (`ASC`) or last (`DESC`) delivery per key, dropping keys with nulls."""
    return f"""(SELECT * FROM housing_feed WHERE run_date IS NOT NULL AND house_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_date, house_id ORDER BY delivery_id {sort_order}) = 1)"""


def active_promotion_cte(source: str) -> str:
    """Build the `in_force` CTE: for each day in `source`, the promotion active at its scoring time, if any."""
    return f"""days AS (SELECT DISTINCT run_date, run_date + INTERVAL '1 day 15 minutes' AS due FROM {source}),
    in_force AS (
        SELECT run_date, run_id AS due_run_id, model_champion.target_col AS scale, model_path
        FROM model_champion JOIN model_registry USING (run_id)
        JOIN days ON active_from <= due AND (active_to IS NULL OR active_to > due)
        QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY promoted_at DESC, champion_id DESC) = 1)"""


def champion_scores_cte(source: str) -> str:
    """Build the `scored` CTE: raw rows scored by the champion, with the gold table's prediction columns."""
    return f"""{CHAMPION}, {VALID_MODELS},
    scored AS (
        SELECT inputs.*, champion.run_id AS champion_run_id, champion.model_name, champion.target_col,
               {MODEL_OUTPUT} AS output,
               CASE WHEN champion.target_col = 'log1p_medv' THEN output END AS y_pred_log1p,
               if(champion.target_col = 'log1p_medv', exp(output) - 1, output) AS predicted_medv
        FROM {features_subquery(source)} AS inputs, champion JOIN sound_models USING (model_path))"""


def linear_fit_ctes(alpha: str = "1.0", stddev_func: str = "stddev_pop") -> str:
    """Build the `fitted` (one row per term) and `models` CTEs from a preceding `training(model, x, y)` CTE.

    The CTEs solve the normal equations on z-scores by Gauss-Jordan elimination, one pivot per recursive step.
    A feature with a near-zero pivot gets a null weight. `alpha` may reference `model`, `n` and `y_spread`.
    """
    return f"""
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM training),
    cells AS (SELECT model, row_no, unnest(range(len(x) + 1)) AS j, unnest(list_prepend(y, x)) AS v FROM numbered),
    scales AS (
        SELECT model, j, if(min(v) = max(v), min(v), avg(v)) AS center, if(min(v) = max(v), 1, {stddev_func}(v)) AS spread
        FROM cells GROUP BY model, j),
    targets AS (
        SELECT model, count(*) AS n, avg(y) AS y_mean, stddev_pop(y) AS y_spread, max(len(x)) AS width
        FROM training GROUP BY model),
    z AS (SELECT model, row_no, j, (v - center) / if(j = 0, 1, spread) AS z FROM cells JOIN scales USING (model, j)),
    products AS (
        SELECT model, a.j AS i, b.j AS j, fsum(a.z * b.z) AS v
        FROM z AS a JOIN z AS b USING (model, row_no) WHERE a.j > 0 GROUP BY ALL),
    elimination AS (
        SELECT model, n, width, 1 AS k, i, j, v + if(i = j, {alpha}, 0) AS v FROM products JOIN targets USING (model)
        UNION ALL
        SELECT model, n, width, k + 1, i, j,
               CASE WHEN corner < 1e-11 * n THEN if(i = k, NULL, v)
                    WHEN i = k THEN v / corner ELSE v - beside * above / corner END
        FROM (SELECT *, max(v) FILTER (i = k AND j = k) OVER (PARTITION BY model) AS corner,
                     max(v) FILTER (j = k) OVER (PARTITION BY model, i) AS beside,
                     max(v) FILTER (i = k) OVER (PARTITION BY model, j) AS above
              FROM elimination WHERE k <= width)),
    fitted AS (
        SELECT scales.*, v AS weight
        FROM elimination JOIN scales ON scales.model = elimination.model AND scales.j = i
        WHERE k = width + 1 AND elimination.j = 0),
    models AS (
        SELECT model, n AS n_train, y_mean, y_mean - coalesce(sum(weight * center / spread), 0) AS base,
               list(coalesce(weight / spread, 0) ORDER BY j) AS slopes, count(*) - count(weight) AS dropped
        FROM fitted JOIN targets USING (model) GROUP BY model, n, y_mean)"""


HISTORY = f"history AS {features_subquery('daily_housing_raw')}"
COMPLETE_FOR_PRICE = (
    f"complete AS (SELECT * FROM history WHERE {all_finite(f'{FEATURES}, medv')})"
)
COMPLETE_FOR_LOG = (
    f"complete AS (SELECT * FROM history WHERE {all_finite(f'{FEATURES}, log1p_medv')})"
)
FEATURE_COLUMNS = f"run_date, house_id, {FEATURES}, medv, log1p_medv"
PREDICTION = (
    "base + list_sum(list_transform(slopes, lambda slope, place: slope * x[place]))"
)

LOADED = f"""loaded AS (
    SELECT * FROM (
        SELECT run_date, house_id, {VALUES} FROM daily_housing_raw
        UNION ALL
        SELECT run_date, house_id, {VALUES} FROM {deduplicated_feed_subquery("ASC")}
        WHERE run_date NOT IN (SELECT run_date FROM daily_housing_raw))
    WHERE run_date BETWEEN DATE '2025-01-01' AND DATE '2026-04-06')"""
