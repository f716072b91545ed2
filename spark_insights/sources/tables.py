"""Readers: named tables with fixed schemas, delimited text, time series, JDBC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its fixed schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_with_position(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with ``_file`` and ``_row`` giving each row's stored position.

    Stored order is (file path, row index inside the file); both come from the
    Parquet scan's metadata column, so no shuffle or driver pass is needed.
    """
    df = read_table(spark, base_dir, name)
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def with_row_id(df: DataFrame, file_col: str = "_file", row_col: str = "_row",
                out: str = "row_id") -> DataFrame:
    """Dense 0-based row id in stored order from per-file row indexes.

    File offsets come from a per-file count (one row per file), so the id is
    stable across runs and partitionings.
    """
    from pyspark.sql import Window
    files = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(file_col, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (df.join(offsets, file_col)
              .withColumn(out, (F.col("_offset") + F.col(row_col)).cast("bigint"))
              .drop("_offset"))


def read_time_series(spark: SparkSession, path: str, ts: str = "datetime", sep: str = ",") -> DataFrame:
    """Delimited file whose ``ts`` column is the time axis, parsed to timestamp_ntz."""
    df = spark.read.option("header", True).option("sep", sep).csv(path)
    return df.withColumn(ts, F.to_timestamp_ntz(F.col(ts)))


def read_sql_source(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
                    lower_bound=None, upper_bound=None, num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Result of a database query through Spark's JDBC source.

    With ``partition_column`` the read is split into ``num_partitions``
    parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                        .option("numPartitions", str(num_partitions)))
    return reader.load()


def count_bad_rows(df: DataFrame, required=(), extra: dict[str, Column] | None = None) -> DataFrame:
    """One-row report: total rows, rows with a null required field, and custom checks."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for col in required:
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"null_{col}"))
    for name, cond in (extra or {}).items():
        aggs.append(F.count_if(cond).alias(name))
    return df.agg(*aggs)
