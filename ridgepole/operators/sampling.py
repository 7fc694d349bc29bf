"""Deterministic random samples and splits of exact size, independent of row order.

Each row's draw is a 64-bit hash of the seed and its id, and a group's sample is its rows with the lowest hashes.
No group is fully sorted: the hashes are uniform, so the cutoff lies within narrow bounds that are known in advance,
and only the rows within those bounds are ranked (Meng, "Scalable Simple Random Sampling and Stratified Sampling",
ICML 2013).
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from datetime import date
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pandas_udf,
    row_number,
    when,
    xxhash64,
)

from ridgepole.frames import METADATA_ROWS, collect_bounded, create_local_df
from ridgepole.functions.dates import day_seed
from ridgepole.operators.numbering import with_position
from ridgepole.schemas import DATE, DAY, HOUSE, LONG, make_schema
from ridgepole.sources.scratch import Scratch

SEED = 42
DAILY_SAMPLE_SIZE = 100
TEST_SHARE = Fraction(1, 5)

# Half-width of the search band, in standard deviations of the cutoff. The band is widened if it misses the cutoff.
BAND_DEVIATIONS = 6.0


def daily_sample(
    rows: DataFrame, id_column: str, size: int = DAILY_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample `size` rows per day, or all rows if a day has fewer, and add `day_seed` and `draw_no`.

    `id_column` must contain unique integers. A day's sample depends only on its seed and its own rows.
    """
    seeded = rows.withColumn("day_seed", day_seed(seed))
    hashed = seeded.withColumn("_draw", _draw(col("day_seed"), id_column))
    sizes = _group_sizes(rows, DAY)
    flagged = _flag_lowest_draws(
        hashed, DAY, sizes, {day: min(size, count) for day, count in sizes.items()}
    )
    draw_no = row_number().over(Window.partitionBy(DAY).orderBy("_draw"))
    return flagged.where("_chosen").select(*seeded.columns, draw_no.alias("draw_no"))


def stratified_split(
    rows: DataFrame,
    id_column: str,
    label: str,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split labelled rows into `train` and `test`, preserving the class proportions in both.

    `id_column` must contain unique integers. Adds `split_name`, `class_rows` and `class_test_rows`.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_fraction}"
        )
    sizes = _group_sizes(rows, label)
    quotas = allocate_quotas(math.ceil(sum(sizes.values()) * test_fraction), sizes)
    flagged = _flag_lowest_draws(
        rows.withColumn("_draw", _draw(lit(seed), id_column)), label, sizes, quotas
    )
    return flagged.select(
        *rows.columns,
        when(col("_chosen"), "test").otherwise("train").alias("split_name"),
        col("_size").alias("class_rows"),
        col("_quota").alias("class_test_rows"),
    )


def sample_houses_for_days(
    houses: DataFrame, days: Sequence[date], size: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Sample `size` distinct houses per day, or all if there are fewer, using a per-day seed.

    Samples indices into the list of house ids and joins them back, so the cost is O(houses + sampled rows)
    rather than O(houses * days).
    """
    indexed_ids = with_position(houses.select(HOUSE), [HOUSE], "place", scratch)
    house_count = houses.count()
    size = min(size, house_count)

    @pandas_udf("array<bigint>")
    def sample_indices(seeds: pd.Series) -> pd.Series:
        return seeds.map(
            lambda s: np.random.default_rng(s % 2**64).choice(
                house_count, size, replace=False
            )
        )

    days_df = create_local_df(
        houses.sparkSession, [(day,) for day in days], make_schema(run_date=DATE)
    )
    indices = days_df.select(
        DAY, explode(sample_indices(day_seed(seed))).alias("place")
    )
    join_hint = "broadcast" if len(days) * size <= METADATA_ROWS else "merge"
    sampled_keys = indexed_ids.join(indices.hint(join_hint), "place").drop("place")
    return houses.join(sampled_keys.hint(join_hint), HOUSE)


def allocate_quotas(total: int, sizes: Mapping[Hashable, int]) -> dict[Hashable, int]:
    """Allocate `total` in proportion to `sizes` by the largest remainder method. Ties go to the lowest group key."""
    population_size = sum(sizes.values())
    quotas = {group: total * size // population_size for group, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda group: (-(total * sizes[group] % population_size), group)
    )
    for group in by_remainder[: total - sum(quotas.values())]:
        quotas[group] += 1
    return quotas


def _draw(seed: Column, id_column: str) -> Column:
    """Hash the seed and id. For a fixed seed this permutes the 64-bit integers, so distinct ids never collide."""
    return xxhash64(seed.cast("long"), col(id_column).cast("long"))


def _group_sizes(rows: DataFrame, key: str) -> dict[Hashable, int]:
    counts = rows.where(col(key).isNotNull()).groupBy(key).count()
    return dict(collect_bounded(counts, f"values of {key}"))


def _flag_lowest_draws(
    df: DataFrame,
    key: str,
    sizes: Mapping[Hashable, int],
    quotas: Mapping[Hashable, int],
) -> DataFrame:
    """Add each group's `_size` and `_quota`, and flag its `_quota` lowest hashes as `_chosen`. `df` is not shuffled."""
    cutoffs = {
        group: _draw_quantile(1.0) for group in sizes if quotas[group] == sizes[group]
    }
    num_stddevs = BAND_DEVIATIONS
    while pending := [
        group for group in sizes if quotas[group] > 0 and group not in cutoffs
    ]:
        bounds = [
            (g, quotas[g], *_cutoff_bounds(quotas[g], sizes[g], num_stddevs))
            for g in pending
        ]
        cutoffs |= _find_cutoffs(df, key, bounds)
        num_stddevs *= 4
    group_stats = create_local_df(
        df.sparkSession,
        [(group, sizes[group], quotas[group], cutoffs.get(group)) for group in sizes],
        make_schema(
            **{key: df.schema[key].dataType}, _size=LONG, _quota=LONG, _cutoff=LONG
        ),
    )
    return df.join(broadcast(group_stats), key).withColumn(
        "_chosen", expr("(_draw <= _cutoff) IS TRUE")
    )


def _find_cutoffs(df: DataFrame, key: str, bounds: list[tuple]) -> dict[Hashable, int]:
    """Return each group's hash at rank `_quota`, omitting groups where it falls outside the bounds."""
    schema = make_schema(
        **{key: df.schema[key].dataType}, _quota=LONG, _low=LONG, _high=LONG
    )
    with_bounds = df.select(key, "_draw").join(
        broadcast(create_local_df(df.sparkSession, bounds, schema)), key
    )
    # Hashes below the lower bound aggregate into one null row, which sorts first so its count offsets the ranks.
    candidate_cutoff = expr("CASE WHEN _draw >= _low THEN _draw END AS _cutoff")
    counts = (
        with_bounds.where("_draw <= _high")
        .groupBy(key, "_quota", candidate_cutoff)
        .count()
    )
    ranked = counts.withColumn(
        "_rank", F.sum("count").over(Window.partitionBy(key).orderBy("_cutoff"))
    )
    cutoffs = ranked.where(
        "_cutoff IS NOT NULL AND _rank >= _quota AND _rank - count < _quota"
    )
    return dict(collect_bounded(cutoffs.select(key, "_cutoff"), f"values of {key}"))


def _cutoff_bounds(quota: int, size: int, num_stddevs: float) -> tuple[int, int]:
    margin = num_stddevs * (math.sqrt(quota) + 1)
    return _draw_quantile((quota - margin) / size), _draw_quantile(
        (quota + margin) / size
    )


def _draw_quantile(fraction: float) -> int:
    """Return the signed 64-bit value below which the given fraction of all hashes falls."""
    return min(max(int(fraction * 2**64), 0), 2**64 - 1) - 2**63
