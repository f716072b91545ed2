"""Remove lines that many documents repeat, with an index of line hashes kept as sorted runs.

The index grows batch by batch. Each batch becomes one run: a table sorted and bucketed by the
line's hash, with the number of documents that hold the line and the largest of their ids. Before a
run is written, it is merge-anti-joined with the runs that are already there, so lines they have
settled are not stored again. When a level is full, its runs are merged into one run of the next level.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.common import BLANKS, let, read_documents, row_key, stage

HASH = ["line_a", "line_b"]


def line_key(line: Column) -> Column:
    """A line without outer white space, with A to Z in lower case and all other letters unchanged."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


class LineRuns:
    """Levelled sorted runs of (line hash, documents, newest id).

    Runs are bucketed tables of the session's catalogue, so both sides of a merge join
    are already partitioned by hash and the runs are never shuffled.
    """

    def __init__(self, spark: SparkSession, min_docs: int, runs_per_level: int = 3):
        self.spark, self.min_docs, self.runs_per_level = spark, min_docs, runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of rows (line hash, id). An id must not come back in a later batch."""
        new = (lines.groupBy(*HASH, "id").agg(F.lit(1).alias("one"))
               .groupBy(*HASH).agg(F.count("*").alias("docs"), F.max("id").alias("newest")))
        for run in self._runs():
            settled = self.spark.table(run).filter(F.col("docs") >= self.min_docs).select(
                *HASH, F.col("newest").alias("known"))
            new = new.join(settled, (new.line_a == settled.line_a) & (new.line_b == settled.line_b)
                           & (settled.known >= new.newest), "left_anti")
        self._write(new, 0)

    def repeated(self) -> DataFrame:
        """Hashes of lines in at least ``min_docs`` documents, with the largest id that holds each."""
        return self._merged(self._runs()).filter(F.col("docs") >= self.min_docs).select(*HASH, "newest")

    def drop(self) -> None:
        """Remove the tables of this index."""
        for run in self._runs():
            self.spark.sql(f"DROP TABLE {run}")
        self.levels = []

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[str]) -> DataFrame:
        merged = self.spark.table(runs[0])
        for run in runs[1:]:
            more = self.spark.table(run).toDF(*HASH, "more_docs", "more_newest")
            merged = merged.join(more, HASH, "full").select(
                *HASH, (F.coalesce("docs", F.lit(0)) + F.coalesce("more_docs", F.lit(0))).alias("docs"),
                F.greatest("newest", "more_newest").alias("newest"))
        return merged

    def _write(self, rows: DataFrame, level: int) -> None:
        run = f"line_run_{uuid.uuid4().hex}"
        rows.write.format("parquet").bucketBy(self.buckets, *HASH).sortBy(*HASH).saveAsTable(run)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            for old in full:
                self.spark.sql(f"DROP TABLE {old}")


def dedup_lines(docs: DataFrame, text: str = "text", row_id: str = "doc_id",
                min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, except in the largest id that holds them.

    Lines end at a line feed; they are compared by :func:`line_key`, and only keys of at
    least ``min_chars`` characters count. Every line with such a key goes, repeats in one
    document included; the document with the largest id keeps all of its own.

    Returns ``row`` (the input row as a struct), ``kept_text``, ``n_lines`` and ``n_dropped``.

    A null or empty text has one empty line and stays as an empty text. Rows without an id
    count together as one document that ranks below all others. Rows with the same id count
    as one document. An empty table gives an empty table.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = (docs.select(F.col(row_id).alias("id"), *row_key(whole, F.col(row_id)),
                         F.posexplode(F.transform(F.split(whole, "\n"), line_key)).alias("pos", "line"))
             .filter(F.length("line") >= min_chars)
             .select("id", "key_text", "key_id", "pos", F.xxhash64("line").alias("line_a"),
                     F.xxhash64(F.lit(1), "line").alias("line_b"),
                     F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int").alias("batch")))
    lines = stage(lines, "line-hashes", "batch")
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch).select("id", *HASH))
    repeated = stage(runs.repeated(), "repeated-lines")
    runs.drop()

    drops = (lines.join(repeated, HASH).filter(~F.col("id").eqNullSafe(F.col("newest")))
             .groupBy("key_text", "key_id").agg(F.sort_array(F.collect_set("pos")).alias("drops")))
    rows = docs.select(F.struct("*").alias("row"), whole.alias("whole"), *row_key(whole, F.col(row_id)))

    def without(all_lines: Column, gone: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(all_lines)))
        return let(ends, lambda e: F.array_join(F.flatten(F.transform(
            F.sequence(F.lit(1), F.size(e) - 1),
            lambda i: F.slice(all_lines, e[i - 1] + 2, e[i] - e[i - 1] - 1))), "\n"))

    return rows.join(drops, ["key_text", "key_id"], "left").select(
        "row",
        F.when(F.col("drops").isNull(), F.col("whole")).otherwise(
            let(F.split("whole", "\n"), lambda x: without(x, F.col("drops")))).alias("kept_text"),
        F.size(F.split("whole", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per document, how many of them other documents repeat, and a digest of the text that stays."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return dedup_lines(docs).select("row.doc_id", "n_lines", "n_dropped",
                                    F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
