"""Text utilities: word normalization and applying Python functions to text columns through Arrow UDFs."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ridgepole.llm.relational import null_to_empty

# Spark's default 64 MB batches are held off-heap in several copies and give no speedup for text.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

# Japanese kana and Chinese characters are written without spaces, so each character counts as a word.
_UNSPACED = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")


def normalized_words(text: str) -> list[str]:
    """Split a text into alphanumeric words after NFKC normalization and case folding."""
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


def map_texts(
    text: Column | str,
    func_factory: Callable[[], Callable[[str], Any]],
    return_type: str,
) -> Column:
    """Apply a Python function to each text. `func_factory` builds it once per task; `return_type` is its SQL type.

    Texts are transferred in Arrow batches and decoded one at a time. Sets a small Arrow batch size on the session
    unless one is already configured. Null becomes an empty string, and invalid UTF-8 the replacement character.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, BATCH_BYTES))
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array(
                (func(raw.as_py().decode(errors="replace")) for raw in batch),
                arrow_type,
                size=len(batch),
            )

    return arrow_udf(apply, spark_type)(null_to_empty(text).cast("binary"))
