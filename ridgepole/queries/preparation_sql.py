"""DuckDB reference SQL for the data preparation queries."""

from ridgepole.queries.shared_sql import (
    COMPLETE_FOR_LOG,
    FEATURE_COLUMNS,
    FEATURES,
    HISTORY,
    IN_TRAINING_WINDOW,
)

DERIVE_FEATURES = f"WITH {HISTORY} SELECT {FEATURE_COLUMNS} FROM history"

DESIGN_MATRIX = f"""
WITH {HISTORY}, {COMPLETE_FOR_LOG} SELECT run_date, house_id, x AS features, log1p_medv AS label FROM complete
"""

FEATURES_TODAY = f"WITH {HISTORY} SELECT run_date, house_id, {FEATURES} FROM history WHERE run_date = DATE '2026-03-30'"

TARGET_TODAY = "SELECT run_date, house_id, medv FROM daily_housing_raw WHERE run_date = DATE '2026-03-30'"

ORDERED_SCAN = """
SELECT run_date, house_id, id, medv, row_number() OVER (ORDER BY run_date, house_id, id) - 1 AS row_position
FROM daily_housing_raw
"""

ROLLING_SPLIT = """
SELECT run_date, house_id, CAST(DATE '2026-03-30' - run_date AS INTEGER) AS days_before,
       CASE WHEN days_before BETWEEN 8 AND 187 THEN 'train' WHEN days_before BETWEEN 1 AND 7 THEN 'valid'
            ELSE 'unused' END AS split_name
FROM daily_housing_raw
"""


def _z_score_sql(name: str) -> str:
    mean_sql = f"(SELECT avg({name}) FROM training)"
    scale_sql = (
        f"(SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM training)"
    )
    return f"CASE WHEN isfinite({name}) THEN ({name} - {mean_sql}) / {scale_sql} END AS z_{name}"


STANDARDIZE = f"""
WITH {HISTORY}, {COMPLETE_FOR_LOG}, training AS (SELECT * FROM complete WHERE {IN_TRAINING_WINDOW})
SELECT run_date, house_id, {", ".join(map(_z_score_sql, FEATURES.split(", ")))} FROM history
"""
