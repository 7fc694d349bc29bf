"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ridgepole.errors import RidgepoleError
from ridgepole.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RidgepoleError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridgepole-"))
    return spark.sparkContext.getCheckpointDir()


class Scratch:
    """A unique directory for one job's intermediate results.

    As a context manager, it deletes only its own generated directory on exit. Use it without
    `with` when a returned DataFrame still reads from that directory.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        parent_dir = _enclosing_folder.get() or get_shared_folder(spark).rstrip("/")
        self._folder = f"{parent_dir}/ridgepole-{uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, location = files.resolve_path(self.spark, self._folder)
        fs.delete(location, True)

    def path(self, name: str) -> str:
        """Return a path inside the scratch directory."""
        return f"{self._folder}/{name}"

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame to Parquet and read it back.

        The result is unaffected by executor loss or later changes to the source tables.
        """
        path = self.path(f"pinned-{uuid4().hex}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def pin_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `pin`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        materialized_df = self.pin(
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return materialized_df, observation.get


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Nest every `Scratch` this thread creates within the block under one temporary directory, deleted on exit.

    Use this when the caller writes out a returned DataFrame and no longer needs its intermediate tables.
    """
    with Scratch(spark) as scratch:
        token = _enclosing_folder.set(scratch.path("work"))
        try:
            yield
        finally:
            _enclosing_folder.reset(token)
