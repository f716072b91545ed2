"""Helpers that several training-data operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.session import run_scratch

#: White space between words: the space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def stage(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then read files that outlive a lost executor instead of computing
    the rows again.
    """
    path = run_scratch(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def row_key(text: Column, row_id: Column) -> list[Column]:
    """Two 64-bit columns that are equal only for rows with the same id and the same text."""
    return [F.xxhash64(text).alias("key_text"), F.xxhash64(F.lit(1), row_id, F.length(text)).alias("key_id")]


_MADE: dict[str, object] = {}


def once_per_process(key: str, make: Callable[[], object]) -> object:
    """``make()``, computed by a worker process for its first task and kept for later ones; two keys are kept at most."""
    if key not in _MADE:
        while len(_MADE) > 1:
            del _MADE[next(iter(_MADE))]
        _MADE[key] = make()
    return _MADE[key]
