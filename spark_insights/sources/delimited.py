"""Import of delimited text files into typed tables, without losing lines or changing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists
from .sinks import write_table

BAD_LINE = "_bad_line"
#: What the reader puts for an empty field; without it, quoted empty texts would be null too.
NO_VALUE = "\0null"


def first_existing(spark: SparkSession, paths: list[str]) -> str:
    """The first of the paths that exists, for files that lie in one place or another."""
    for path in paths:
        if path_exists(spark, path):
            return path
    raise FileNotFoundError(f"none of these paths exist: {', '.join(paths)}")


def column_name(header: str) -> str:
    """``' LAST PRICE'`` to ``last_price``."""
    return "_".join(header.lower().split())


def typed(text: Column, dtype: T.DataType, decimal_mark: str) -> Column:
    """Text as a value of the type, null where it is none. Text columns stay as they are."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)) and decimal_mark != ".":
        text = F.when(~text.contains("."), F.translate(text, decimal_mark, "."))  # 1.234,5 isn't guessed at
    return text.try_cast(dtype)


def import_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType, output_dir: str, sep: str = ",", decimal_mark: str = ".",
                     rename: dict[str, str] | None = None) -> DataFrame:
    """Read headed text files with a fixed schema, write the typed table and return it.

    ``paths`` are tried in turn; the first that exists is read, a file or a folder of files of one form. Columns are
    found by their header, in any order: ``rename`` maps headers to column names, and other headers lose their case and get
    underscores for spaces. Fields may be quoted with ``"`` (doubled inside) and then hold separators and line breaks.
    An empty field is null, a quoted empty one is an empty text.

    Lines with another number of fields, or a value that isn't of its column's type, are set aside. Written under ``output_dir``, all in one
    pass over the text: ``lines`` with the typed rows (``fits=true``) and the text of the others (``fits=false``), then ``report``
    with their numbers. A rerun replaces both.
    """
    source = first_existing(spark, [paths] if isinstance(paths, str) else paths)
    reader = spark.read.options(header=True, sep=sep, quote='"', escape='"', multiLine=True, nullValue=NO_VALUE)
    headers = reader.csv(source).columns
    names = [(rename or {}).get(h, column_name(h)) for h in headers]
    missing = [f.name for f in schema if names.count(f.name) != 1]
    if missing:
        raise ValueError(f"{source} needs one column for each of: {', '.join(missing)}")

    text_schema = T.StructType([*(T.StructField(h, T.StringType()) for h in headers), T.StructField(BAD_LINE, T.StringType())])
    lines = reader.options(columnNameOfCorruptRecord=BAD_LINE, enforceSchema=False).schema(text_schema).csv(source).toDF(*names, BAD_LINE)
    values = {f.name: typed(F.col(f.name), f.dataType, decimal_mark) for f in schema}
    wrong = F.array_compact(F.array(*(F.when(F.col(c).isNotNull() & v.isNull(), F.lit(c)) for c, v in values.items())))
    fits = F.col(BAD_LINE).isNull() & (F.size(wrong) == 0)
    kept = lines.select(
        *(F.when(fits, v).alias(c) for c, v in values.items()),
        F.when(~fits, F.coalesce(BAD_LINE, F.to_csv(F.struct(*names), {"sep": sep, "escape": '"'}))).alias(BAD_LINE), wrong.alias("_wrong_columns"), fits.alias("fits"))
    write_table(kept, f"{output_dir}/lines", partition_by=["fits"])
    written = spark.read.schema(kept.schema).parquet(f"{output_dir}/lines")
    write_table(written.agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("fits")).alias("set_aside")), f"{output_dir}/report")
    return written.where("fits").select(*schema.names)
