"""Count tokens per document with a cache of counts by content digest and tokenizer version."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.common import read_documents, stage
from spark_insights.llm.tokens import read_tokenizer, token_counter
from spark_insights.session import job_dir, path_exists

CACHE_SCHEMA = "digest binary, version string, n_tokens long"


def tokenizer_version(tokenizer_json: str) -> str:
    """Digest of the vocabulary file and the library's version; counts of another version are never reused."""
    import tokenizers

    return hashlib.sha256(f"{tokenizers.__version__}\n{tokenizer_json}".encode()).hexdigest()


def _count(tokenizer_json: str, text: Column) -> Column:
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(token_counter(tokenizer_json)).astype("int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, cache: str,
                 text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Token counts of every text, encoding only distinct texts that the cache lacks.

    ``cache`` is a folder of Parquet files (content digest, tokenizer version, count) that every
    executor can reach; new counts are appended to it, so that the next call finds them. A run that
    is repeated after a failure may append a count twice; equal rows are merged on reading.

    Returns ``row`` (the input row as a struct), ``n_bytes`` and ``n_tokens``. A null text counts as
    empty. Ids only help to pick one of several equal texts: they may be null or repeated.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_json)
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(whole.cast("binary"), 256)).alias("digest")

    def stored() -> DataFrame:
        rows = (spark.read.schema(CACHE_SCHEMA).parquet(cache) if path_exists(spark, cache)
                else spark.createDataFrame([], CACHE_SCHEMA))
        return rows.filter(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    one_each = (docs.select(digest, F.col(row_id).alias("id")).groupBy("digest").agg(F.min("id").alias("first"))
                .join(stored(), "digest", "left_anti").withColumnRenamed("digest", "missing"))
    texts = docs.select(digest, F.col(row_id).alias("id"), whole.alias("whole"))
    misses = texts.join(one_each, (F.col("digest") == F.col("missing")) & F.col("id").eqNullSafe(F.col("first")))
    (misses.select("digest", _count(tokenizer_json, F.col("whole")).alias("n_tokens"))
     .groupBy("digest").agg(F.lit(version).alias("version"), F.max("n_tokens").alias("n_tokens"))  # rows may be repeated with their id
     .write.mode("append").parquet(cache))
    counts = stage(stored(), "merged-counts")  # a plain table on this side lets Spark split the join for a text with many copies
    return (docs.select(F.struct("*").alias("row"), digest, F.octet_length(whole).cast("long").alias("n_bytes"))
            .join(counts, "digest").select("row", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    The cache stays under the session's checkpoint folder, so later runs encode only texts that are new.
    """
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    counted = count_tokens(docs, read_tokenizer(tokenizer_dir, "byte_bpe_50k.json"), job_dir(spark, "token-count-cache"))
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
