"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm import decontamination, language_id, line_dedup, near_duplicates, packing, tokens
from spark_insights.llm.common import read_documents
from spark_insights.session import run_scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without letters, those in none of the labelled languages, and those whose most probable language is less likely than all others together."""
    model = language_id.fit_languages(docs, language_id.read_pieces(None))
    found = docs.select(F.struct("*").alias("row"), language_id.language_of(model, F.col("text")).alias("found"))
    return found.filter(F.col("found.fits") & (F.col("found.score") >= 0.5)).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one; every document stays."""
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return line_dedup.dedup_lines(docs).select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return near_duplicates.join_near_duplicates(docs).filter("first_of_class").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 2048 tokens."""
    return packing.place_pieces(packing.cut_pieces(docs, tokens.read_tokenizer(None, "word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_documents(spark, base_dir)
    folder = run_scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
