"""DuckDB reference SQL for the monitoring queries. For approximate queries, it returns the exact underlying values."""

from ridgepole.queries.shared_sql import (
    CHAMPION,
    COMPLETE_FOR_PRICE,
    FEATURE_NAMES,
    HISTORY,
    LOADED,
    MONDAYS,
    VALUES,
    active_promotion_cte,
    deduplicated_feed_subquery,
    champion_scores_cte,
)

_DATED_ROWS = """dated AS (
    SELECT 'housing_feed' AS table_name, run_date FROM housing_feed
    UNION ALL SELECT 'daily_housing_raw', run_date FROM daily_housing_raw
    UNION ALL SELECT 'housing_predictions_daily', run_date FROM housing_predictions_daily
    UNION ALL SELECT 'validation_predictions', run_date FROM validation_predictions)"""

_IN_TRAINING = "run_date BETWEEN anchor_day - 187 AND anchor_day - 8"
_IN_VALIDATION = "run_date BETWEEN anchor_day - 7 AND anchor_day - 1"

MORNING_CHECK = f"""
WITH {LOADED},
stored AS (SELECT run_date, house_id FROM daily_housing_raw),
filled AS (FROM stored UNION SELECT run_date, house_id FROM loaded WHERE run_date <= DATE '2026-03-30'),
synced AS (FROM stored UNION FROM filled WHERE run_date >= (SELECT max(run_date) FROM stored)),
published AS (
    SELECT run_date, house_id FROM housing_predictions_daily UNION FROM synced WHERE run_date = DATE '2026-03-29'),
layers AS (
    SELECT unnest(['raw', 'features']) AS layer, run_date FROM filled
    UNION ALL SELECT unnest(['bronze', 'silver']), run_date FROM synced
    UNION ALL SELECT unnest(['gold', 'serving']), run_date FROM published)
SELECT layer, run_date, CAST(row_number() OVER (PARTITION BY layer ORDER BY run_date DESC) AS INTEGER) AS recency,
       count(*) AS rows_per_day
FROM layers GROUP BY layer, run_date QUALIFY recency <= 5
"""

DATE_COVERAGE = f"""
WITH {_DATED_ROWS}
SELECT table_name, run_date,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY run_date DESC) AS INTEGER) AS recency,
       count(*) AS rows_per_day
FROM dated WHERE run_date IS NOT NULL GROUP BY table_name, run_date QUALIFY recency <= 5
"""

HIGH_WATER_MARK = f"""
WITH {_DATED_ROWS}
SELECT table_name, coalesce(mark, DATE '2025-01-01') AS high_water_mark,
       count(*) FILTER (run_date = mark) AS rows_on_mark, count(*) FILTER (in_range) AS rows_in_range,
       count(DISTINCT run_date) FILTER (in_range) AS dates_in_range
FROM (SELECT *, max(run_date) OVER (PARTITION BY table_name) AS mark,
             run_date BETWEEN DATE '2025-01-01' AND DATE '2026-03-30' AS in_range
      FROM dated)
GROUP BY table_name, mark
"""

MISSING_DATES = """
SELECT CAST(day AS DATE) AS run_date, CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS missing_no
FROM generate_series(DATE '2025-01-01', DATE '2026-04-06', INTERVAL 1 DAY) AS days(day)
WHERE day NOT IN (SELECT run_date FROM daily_housing_raw)
"""

UNPROCESSED_DATES = """
SELECT stage, run_date, count(*) AS upstream_rows
FROM (SELECT 'load' AS stage, run_date FROM housing_feed ANTI JOIN daily_housing_raw USING (run_date)
      UNION ALL SELECT 'score', run_date FROM daily_housing_raw ANTI JOIN housing_predictions_daily USING (run_date))
WHERE run_date BETWEEN DATE '2025-01-01' AND DATE '2026-04-06' GROUP BY stage, run_date
"""

LOAD_LATENCY = """
SELECT run_date, count(*) AS n_rows,
       count(*) FILTER (created_at > run_date + INTERVAL '1 day 15 minutes') AS late_rows,
       count(*) - count(created_at) AS untimed_rows,
       CAST(max(CAST(created_at AS DATE) - run_date) AS INTEGER) AS days_to_last_row
FROM daily_housing_raw GROUP BY run_date
"""

PREVIEW_TOP_K = """
SELECT CAST(row_number() OVER (ORDER BY run_date DESC, house_id) AS INTEGER) AS preview_rank,
       run_date, house_id, model_name, predicted_medv
FROM housing_predictions_daily QUALIFY preview_rank <= 10
"""

FEED_RECONCILIATION = f"""
SELECT run_date, count(*) FILTER (sent IS NULL) AS stored_only, count(*) FILTER (stored IS NULL) AS feed_only,
       count(*) FILTER (sent IS NOT DISTINCT FROM stored) AS equal_keys,
       count(*) - stored_only - feed_only - equal_keys AS differing_keys
FROM (SELECT run_date, house_id, [{VALUES}] AS sent FROM {deduplicated_feed_subquery("DESC")})
FULL JOIN (SELECT run_date, house_id, [{VALUES}] AS stored FROM daily_housing_raw) USING (run_date, house_id)
GROUP BY run_date
"""

SCORING_COVERAGE = """
SELECT run_date, count(id) AS raw_rows, count(champion_run_id) AS gold_rows, count(*) - gold_rows AS unscored_rows,
       count(*) - raw_rows AS orphan_rows, gold_rows - count(*) FILTER (isfinite(predicted_medv)) AS empty_predictions,
       CASE WHEN gold_rows = 0 THEN 'unscored' WHEN unscored_rows = 0 THEN 'complete' ELSE 'incomplete' END AS status
FROM daily_housing_raw FULL JOIN housing_predictions_daily USING (run_date, house_id) GROUP BY run_date
"""

PRODUCTION_ERROR = """
WITH pairs AS (
    SELECT run_date, predicted_medv - medv AS error
    FROM housing_predictions_daily JOIN daily_housing_raw USING (run_date, house_id)
    WHERE isfinite(predicted_medv) AND isfinite(medv))
SELECT run_date, count(*) AS n_rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
       CAST(sum(count(*)) OVER week AS BIGINT) AS n_rows_7d,
       sqrt(sum(sum(error * error)) OVER week / n_rows_7d) AS rmse_7d
FROM pairs GROUP BY run_date WINDOW week AS (ORDER BY run_date RANGE INTERVAL 6 DAY PRECEDING)
"""

ERROR_BY_PRICE_BAND = """
SELECT champion_run_id, floor(predicted_medv / 5) * 5 AS band_start, count(*) AS n_rows,
       avg(abs(predicted_medv - medv)) AS mae, sqrt(avg(pow(predicted_medv - medv, 2))) AS rmse,
       avg(predicted_medv - medv) AS bias
FROM housing_predictions_daily JOIN daily_housing_raw USING (run_date, house_id)
WHERE isfinite(predicted_medv) AND isfinite(medv) GROUP BY champion_run_id, band_start
"""

PREDICTION_PROVENANCE = f"""
WITH {CHAMPION}, {active_promotion_cte("housing_predictions_daily")}
SELECT run_date, champion_run_id, count(*) AS n_rows, due_run_id,
       champion_run_id IS NOT DISTINCT FROM due_run_id AS by_due_champion,
       champion_run_id = (SELECT run_id FROM champion) AS by_active_champion
FROM housing_predictions_daily LEFT JOIN in_force USING (run_date) GROUP BY run_date, champion_run_id, due_run_id
"""

RESCORING_IMPACT = f"""
WITH {champion_scores_cte("daily_housing_raw")},
pairs AS (
    SELECT run_date, medv, gold.predicted_medv AS published, scored.predicted_medv AS rescored
    FROM housing_predictions_daily AS gold JOIN scored USING (run_date, house_id))
SELECT run_date, count(*) AS n_rows, avg(rescored - published) AS mean_change,
       max(abs(rescored - published)) AS largest_change,
       sqrt(avg(pow(published - medv, 2))) AS rmse_published, sqrt(avg(pow(rescored - medv, 2))) AS rmse_rescored
FROM pairs WHERE isfinite(medv) AND isfinite(published) AND isfinite(rescored) GROUP BY run_date
"""

INCOMPLETE_ROW_REPORT = f"""
WITH {HISTORY},
listed AS (SELECT run_date, list_append(x, log1p_medv) AS cells FROM history)
SELECT CAST(date_trunc('month', run_date) AS DATE) AS month_start, column_name, count(*) AS month_rows,
       count(*) - count(cell) AS null_rows, count(*) FILTER (NOT isfinite(cell)) AS non_finite_rows,
       count(*) FILTER (finite_cells < 19) AS dropped_rows
FROM (SELECT run_date, unnest(list_append({FEATURE_NAMES}, 'log1p_medv')) AS column_name, unnest(cells) AS cell,
             len(list_filter(cells, lambda value: isfinite(value))) AS finite_cells
      FROM listed)
GROUP BY month_start, column_name
"""

SORTED_MONTHLY_VALUES = f"""
SELECT CAST(date_trunc('month', run_date) AS DATE) AS month_start, column_name, list_sort(list(cell))
FROM (SELECT run_date, unnest({VALUES.split(", ")}) AS column_name, unnest([{VALUES}]) AS cell FROM daily_housing_raw)
WHERE isfinite(cell) GROUP BY month_start, column_name
"""

FEATURE_CORRELATION = f"""
WITH {HISTORY}, {COMPLETE_FOR_PRICE},
cells AS (
    SELECT id, unnest(list_append({FEATURE_NAMES}, 'medv')) AS name, unnest(list_append(x, medv)) AS v FROM complete)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM cells AS a JOIN cells AS b ON a.id = b.id AND a.name < b.name GROUP BY a.name, b.name
"""

FEATURE_DRIFT = f"""
WITH {HISTORY}, {MONDAYS},
cells AS (
    SELECT * FROM (SELECT run_date, unnest({FEATURE_NAMES}) AS feature, unnest(x) AS v FROM history) WHERE isfinite(v)),
training AS (
    SELECT anchor_day, feature, count(*) AS n_train, avg(v) AS train_mean,
           if(min(v) = max(v), 1, stddev_pop(v)) AS train_spread
    FROM cells JOIN mondays ON {_IN_TRAINING} GROUP BY anchor_day, feature),
validation AS (
    SELECT anchor_day, feature, count(*) AS n_valid, avg(v) AS valid_mean
    FROM cells JOIN mondays ON {_IN_VALIDATION} GROUP BY anchor_day, feature)
SELECT anchor_day, feature, coalesce(n_train, 0) AS n_train, coalesce(n_valid, 0) AS n_valid,
       train_mean, train_spread, valid_mean, (valid_mean - train_mean) / train_spread AS mean_shift
FROM (SELECT anchor_day, unnest({FEATURE_NAMES}) AS feature FROM mondays)
LEFT JOIN training USING (anchor_day, feature) LEFT JOIN validation USING (anchor_day, feature)
"""

VALIDATION_LEAKAGE = f"""
WITH {MONDAYS},
trained AS (SELECT DISTINCT anchor_day, house_id, true AS seen FROM daily_housing_raw JOIN mondays ON {_IN_TRAINING})
SELECT anchor_day, count(id) AS valid_rows, count(DISTINCT house_id) AS valid_houses, count(seen) AS seen_rows,
       count(DISTINCT house_id) FILTER (seen) AS seen_houses, seen_rows / nullif(valid_rows, 0) AS seen_share
FROM mondays LEFT JOIN daily_housing_raw ON {_IN_VALIDATION} LEFT JOIN trained USING (anchor_day, house_id)
GROUP BY anchor_day
"""

EXACT_WINDOW_HOUSES = f"""
WITH {MONDAYS}
SELECT anchor_day, count(id) AS window_rows, count(DISTINCT house_id) AS houses
FROM mondays LEFT JOIN daily_housing_raw ON {_IN_TRAINING} GROUP BY anchor_day
"""
