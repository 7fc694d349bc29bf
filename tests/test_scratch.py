"""Test scratch directory cleanup."""

import pytest

from ridgepole.sources import files
from ridgepole.sources.scratch import Scratch, temporary_work
from tests.builders import Stopped


def is_materialized(df):
    return all(files.exists(df.sparkSession, path) for path in df.inputFiles())


def test_temporary_work_removes_only_scratch_created_in_scope_even_on_failure(spark):
    df = spark.range(3)
    existing_scratch = Scratch(spark)
    with pytest.raises(Stopped), temporary_work(spark):
        retained_df = existing_scratch.pin(df)
        temporary_df = Scratch(spark).pin(df)
        with temporary_work(spark):
            nested_df = Scratch(spark).pin(df)
        assert is_materialized(temporary_df) and not is_materialized(nested_df)
        raise Stopped
    assert is_materialized(retained_df) and not is_materialized(temporary_df)
    assert Scratch(spark).path("later").count("/") == existing_scratch.path(
        "later"
    ).count("/")
