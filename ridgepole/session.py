"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Each date partition has a fixed write cost regardless of row count, so small writes should use all cores too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing a few years of date partitions on the driver is faster than a Spark job with one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("ridgepole").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, wait for all of them and return their results in order.

    The steps inherit the caller's job group and tags. If any fail, the first exception in step order is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
