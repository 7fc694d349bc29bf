"""DuckDB reference SQL for the expected results of the loading queries."""

from ridgepole.queries.shared_sql import (
    FEATURE_COLUMNS,
    HISTORY,
    LOADED,
    VALUES,
    features_subquery,
    deduplicated_feed_subquery,
)

_IN_STORED_DAYS = "run_date BETWEEN DATE '2025-01-01' AND DATE '2026-03-30'"
_EXPECTED = str(VALUES.split(", "))

DAILY_INGEST = (
    f"WITH {LOADED} SELECT {FEATURE_COLUMNS} FROM {features_subquery('loaded')}"
)

BACKFILL_DAYS = """
WITH stored AS (
    SELECT run_date, count(*) AS n, count(DISTINCT house_id) AS houses FROM daily_housing_raw GROUP BY run_date)
SELECT CAST(day AS DATE) AS run_date, n IS NULL AS filled,
       coalesce(n, (SELECT least(100, count(*)) FROM housing_snapshot)) AS rows_present,
       coalesce(houses, (SELECT least(100, count(*)) FROM housing_snapshot)) AS houses_present
FROM generate_series(DATE '2025-01-01', DATE '2026-03-30', INTERVAL 1 DAY) AS days(day)
LEFT JOIN stored ON stored.run_date = day
"""

BACKFILL_FEATURES = f"""
WITH {HISTORY}, early AS (SELECT * FROM history WHERE created_at < TIMESTAMP '2026-03-01' AND {_IN_STORED_DAYS})
SELECT {FEATURE_COLUMNS}, 1 AS load_run FROM early
UNION ALL
SELECT {FEATURE_COLUMNS}, 2 FROM history WHERE {_IN_STORED_DAYS} AND run_date NOT IN (SELECT run_date FROM early)
"""

INCREMENTAL_SYNC = f"""
WITH visible AS (SELECT run_date, house_id, created_at FROM daily_housing_raw WHERE {_IN_STORED_DAYS}),
after_1 AS (SELECT * FROM visible WHERE created_at < TIMESTAMP '2026-03-01'),
mark_2 AS (SELECT coalesce(max(run_date), DATE '2025-01-01') FROM after_1),
pull_2 AS (SELECT * FROM visible WHERE run_date >= (FROM mark_2)),
after_2 AS (FROM after_1 UNION FROM pull_2),
mark_3 AS (SELECT coalesce(max(run_date), DATE '2025-01-01') FROM after_2),
pull_3 AS (SELECT * FROM visible WHERE run_date >= (FROM mark_3)),
syncs(sync_no, pull_from, pulled_rows, bronze_rows) AS (
    SELECT 1, DATE '2025-01-01', count(*), count(*) FROM after_1
    UNION ALL SELECT 2, (FROM mark_2), (SELECT count(*) FROM pull_2), count(*) FROM after_2
    UNION ALL SELECT 3, (FROM mark_3), (SELECT count(*) FROM pull_3), count(*) FROM after_2)
SELECT sync_no, pull_from, if(pulled_rows = 0, 'noop', 'ok') AS status, pulled_rows,
       bronze_rows - lag(bronze_rows, 1, 0) OVER (ORDER BY sync_no) AS inserted_rows,
       pulled_rows AS rows_in_range, bronze_rows
FROM syncs
"""

INSERT_IGNORE = f"""
SELECT run_date, house_id, {VALUES}, 'kept' AS outcome FROM daily_housing_raw
UNION ALL
SELECT run_date, house_id, {VALUES}, 'inserted'
FROM {deduplicated_feed_subquery("ASC")} ANTI JOIN daily_housing_raw USING (run_date, house_id)
"""

UPSERT_BY_KEY = f"""
WITH latest AS {deduplicated_feed_subquery("DESC")}
SELECT run_date, house_id, {VALUES}, 'kept' AS outcome
FROM daily_housing_raw ANTI JOIN latest USING (run_date, house_id)
UNION ALL
SELECT run_date, house_id, {VALUES}, 'updated' FROM latest SEMI JOIN daily_housing_raw USING (run_date, house_id)
UNION ALL
SELECT run_date, house_id, {VALUES}, 'inserted' FROM latest ANTI JOIN daily_housing_raw USING (run_date, house_id)
"""

NEW_IDS = f"""
SELECT run_date, house_id, delivery_id,
       row_number() OVER (ORDER BY delivery_id) + (SELECT coalesce(max(id), 0) FROM daily_housing_raw) AS id
FROM {deduplicated_feed_subquery("ASC")} ANTI JOIN daily_housing_raw USING (run_date, house_id)
"""

KEY_VIOLATIONS = """
SELECT run_date, house_id, if(run_date IS NULL OR house_id IS NULL, 'null_key', 'duplicate') AS violation,
       count(*) AS row_count, count(DISTINCT delivery_id) AS deliveries, min(delivery_id) AS first_delivery_id
FROM housing_feed GROUP BY run_date, house_id HAVING violation = 'null_key' OR row_count > 1
"""

# Splitting on quotes puts quoted text at even (1-based) indices, so commas are delimiters only at odd indices.
_PARSED_FILES = rf"""
lines AS (
    SELECT file_id, unnest(kept) AS line, generate_subscripts(kept, 1) AS line_no
    FROM (SELECT file_id, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS kept
          FROM snapshot_files)),
split AS (
    SELECT file_id, line_no, string_split(array_to_string(list_transform(string_split(line, '"'),
        lambda part, place: if(place & 1 = 1, replace(part, ',', chr(31)), part)), ''), chr(31)) AS fields
    FROM lines),
headers AS (
    SELECT file_id, coalesce(list_transform(fields, lambda name: lower(trim(name))), []) AS names,
           list_filter({_EXPECTED}, lambda name: NOT list_contains(names, name)) AS missing
    FROM snapshot_files LEFT JOIN (SELECT * FROM split WHERE line_no = 1) USING (file_id))"""

CONFORM_COLUMNS = f"""
WITH {_PARSED_FILES}
SELECT file_id, coalesce(array_to_string(names, ','), '') AS found_columns,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, len(missing) = 0 AS accepted,
       count(fields) AS data_lines, count(*) FILTER (len(fields) <> len(names)) AS ragged_lines
FROM headers LEFT JOIN (SELECT * FROM split WHERE line_no > 1) USING (file_id)
GROUP BY file_id, names, missing
"""


def _cast_cell_sql(name: str) -> str:
    cell = f"trim(fields[list_position(names, '{name}')])"
    is_integer = name in ("chas", "rad")
    pattern, sql_type = (
        (r"[+-]?\d+", "INTEGER")
        if is_integer
        else (r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE")
    )
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN TRY_CAST({cell} AS {sql_type}) END AS {name}"


SNAPSHOT_REFRESH = f"""
WITH {_PARSED_FILES}
SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS house_id, {", ".join(map(_cast_cell_sql, VALUES.split(", ")))}
FROM split JOIN headers USING (file_id)
WHERE line_no > 1 AND len(missing) = 0 AND len(fields) = len(names)
"""

SNAPSHOT_MANIFEST = f"""
WITH {_PARSED_FILES}
SELECT 'medv' AS target_col, count(*) FILTER (len(fields) = len(names)) AS n_rows,
       'house_id,{VALUES.replace(" ", "")}' AS column_names,
       (SELECT count(*) FROM headers WHERE len(missing) > 0) AS refused_files,
       count(*) FILTER (len(fields) != len(names)) AS rejected_lines
FROM split JOIN headers USING (file_id) WHERE line_no > 1 AND len(missing) = 0
"""

LAYERED_TABLES = """
SELECT 'bronze.housing_features' AS relation_name, false AS is_view, 22 AS column_count, count(*) AS row_count
FROM daily_housing_raw
UNION ALL SELECT 'silver.housing_score', true, 22, count(*) FROM daily_housing_raw
UNION ALL SELECT 'gold.housing_predictions_daily', false, 8, count(*) FROM housing_predictions_daily
UNION ALL SELECT 'ml.predictions', false, 8, count(*) FROM validation_predictions
UNION ALL SELECT 'ml.model_registry', false, 10, count(*) FROM model_registry
UNION ALL SELECT 'ml.model_champion', false, 9, count(*) FROM model_champion
UNION ALL SELECT 'ml.metrics', false, 9, 0
"""

EXPORT_CSV = "SELECT * FROM housing_predictions_daily"

EXPORT_PARQUET = "SELECT * FROM validation_predictions"
