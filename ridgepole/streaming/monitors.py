"""Streaming monitors for feed quality, date coverage and prediction error."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, expr, lit, weekday
from pyspark.sql.streaming import StreamingQuery

from ridgepole import schemas
from ridgepole.operators.columns import drop_incomplete
from ridgepole.operators.keys import has_null_key
from ridgepole.operators.profiling import feed_quality
from ridgepole.operators.reconciliation import error_sums
from ridgepole.schemas import DAY, DELIVERY, HOUSE, KEY, PRICE
from ridgepole.sources.layout import (
    DAILY_ERRORS,
    DATE_COVERAGE,
    FEED_QUALITY,
    OUTCOMES,
    SIGHTINGS,
    WEEKLY_ERRORS,
)
from ridgepole.sources.scratch import Scratch
from ridgepole.sources.table import Batch, Table, validate_batch, materialize_batch
from ridgepole.sources.warehouse import Warehouse
from ridgepole.streaming.runner import StreamOptions, read_inbox, start_stream


def stream_feed_quality(
    warehouse: Warehouse, inbox: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Track feed volume and data quality per arrival date, to detect a broken producer before a load does.

    The state is one row per day, so it fits in Spark's state store and no stored rows are rescanned.
    """
    metrics_df = feed_quality(read_inbox(warehouse.spark, inbox, schemas.FEED, pace))
    table = warehouse.table(FEED_QUALITY)
    return start_stream(
        warehouse,
        "feed_quality",
        metrics_df,
        lambda df, _: table.replace_all(df),
        pace,
        "complete",
    )


def stream_date_coverage(
    warehouse: Warehouse, inbox: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Track exact daily counts of deliveries, houses and late arrivals. Duplicate deliveries are counted once."""

    def aggregate_coverage(new_batch: Batch) -> DataFrame:
        return new_batch.rows.groupBy(DAY).agg(
            count_if(col("kind") == "delivery").alias("deliveries"),
            count_if(col("kind") == "house").alias("houses"),
            count_if(col("received_at").cast("date") > col(DAY)).alias(
                "late_deliveries"
            ),
            F.max("received_at").alias("last_received_at"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _accumulate_new_rows(
            batch_df,
            batch_id,
            warehouse.table(SIGHTINGS),
            warehouse.table(DATE_COVERAGE),
            aggregate_coverage,
        )

    unpivot_expr = f"stack(2, 'delivery', {DELIVERY}, received_at, 'house', {HOUSE}, NULL) AS (kind, id, received_at)"
    ids_df = read_inbox(warehouse.spark, inbox, schemas.FEED, pace).selectExpr(
        DAY, unpivot_expr
    )
    return start_stream(
        warehouse,
        "date_coverage",
        ids_df.filter(~has_null_key(SIGHTINGS.key)),
        process_batch,
        pace,
    )


def stream_prediction_error(
    warehouse: Warehouse,
    prediction_inbox: str,
    price_inbox: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Track weekly error per champion, matching predictions to actual prices however far apart they arrive."""
    predictions_df = read_inbox(warehouse.spark, prediction_inbox, schemas.GOLD, pace)
    prices_df = read_inbox(warehouse.spark, price_inbox, schemas.RAW, pace)
    predicted_df = predictions_df.selectExpr(
        *KEY, "'predicted' AS side", "champion_run_id", "predicted_medv AS value"
    )
    observed_df = prices_df.selectExpr(*KEY, "'observed' AS side", f"{PRICE} AS value")
    combined_df = predicted_df.unionByName(observed_df, allowMissingColumns=True)
    outcomes_table = warehouse.table(OUTCOMES)
    daily_errors_table = warehouse.table(DAILY_ERRORS)

    def aggregate_errors(new_batch: Batch) -> DataFrame:
        matched_df = outcomes_table.rivals(new_batch, on=KEY).join(
            new_batch.rows, list(KEY), "left_semi"
        )
        return _daily_errors(new_batch.rows.unionByName(matched_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _accumulate_new_rows(
            batch_df, batch_id, outcomes_table, daily_errors_table, aggregate_errors
        )
        warehouse.table(WEEKLY_ERRORS).replace_all(
            _weekly_errors(daily_errors_table.read())
        )

    valid_df = drop_incomplete(combined_df.filter(~has_null_key()), ["value"])
    return start_stream(warehouse, "prediction_error", valid_df, process_batch, pace)


def _accumulate_new_rows(
    batch_df: DataFrame,
    batch_id: int,
    state_table: Table,
    totals_table: Table,
    aggregate: Callable[[Batch], DataFrame],
) -> None:
    """Aggregate a micro-batch's new rows into `totals_table`, then record them in `state_table`.

    Existing rows are never aggregated again. The totals are overwritten in a single write tagged with the batch id,
    so a replay after that write only completes the state update. Timestamps are merged with max rather than sum.
    """
    totals_table.finish_rewrite()
    input_batch = validate_batch(batch_df, state_table.spec)
    with Scratch(state_table.spark) as scratch:
        new_batch = materialize_batch(
            state_table.unknown(input_batch), state_table.spec, scratch
        )
        if not new_batch.offered:
            return
        if totals_table.read().filter(col("batch_no") == batch_id).isEmpty():
            partials_df = (
                totals_table.read().drop("batch_no").unionByName(aggregate(new_batch))
            )
            metric_fields = (
                field
                for field in partials_df.schema
                if field.name not in totals_table.spec.key
            )
            agg_exprs = (
                (F.max if f.dataType == schemas.TIME else F.sum)(f.name).alias(f.name)
                for f in metric_fields
            )
            totals_table.replace_all(
                partials_df.groupBy(*totals_table.spec.key).agg(
                    *agg_exprs, lit(batch_id).alias("batch_no")
                )
            )
        state_table.append(new_batch.rows)


def _daily_errors(outcomes_df: DataFrame) -> DataFrame:
    pairs_df = outcomes_df.groupBy(*KEY).agg(
        F.max("champion_run_id").alias("champion_run_id"),
        expr("sum(if(side = 'predicted', value, -value)) AS error"),
        count("*").alias("sides"),
    )
    return error_sums(pairs_df.filter("sides = 2"), DAILY_ERRORS.key)


def _weekly_errors(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy(
        date_sub(DAY, weekday(DAY)).alias("week_start"), "champion_run_id"
    ).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(absolute_sum) / sum(n_rows) AS mae"),
        expr("sqrt(sum(squared_sum) / sum(n_rows)) AS rmse"),
    )
