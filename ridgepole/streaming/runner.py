"""Helpers for reading a landing directory as a stream and processing each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridgepole.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and rate limit options for a streaming query.

    Attributes:
        interval: The processing-time trigger interval, such as "1 minute". If unset, the stream processes all
            available files and stops.
        bytes_per_batch: The maximum input size per micro-batch, if set. Remaining files go to later batches.
    """

    interval: str | None = None
    bytes_per_batch: int | None = None


def read_inbox(
    spark: SparkSession, path: str, schema: StructType, options: StreamOptions
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using an explicit schema."""
    reader_options = (
        {"maxBytesPerTrigger": options.bytes_per_batch}
        if options.bytes_per_batch
        else {}
    )
    return spark.readStream.schema(schema).options(**reader_options).parquet(path)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its id. A restart resumes from the checkpoint for `name`."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    triggered_writer = (
        writer.trigger(processingTime=options.interval)
        if options.interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", warehouse.path(f"streams/{name}")
    ).start()
