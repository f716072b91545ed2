"""Shuffle documents uniformly into shards whose row counts differ by one at most.

How many rows of each input partition go to each shard is drawn first, from the distribution that a
perfect shuffle of all rows would give. Each partition then deals its rows by a random order of its
own, and each shard orders what it receives at random. No row order is ever drawn for the whole table.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.llm.common import read_documents, stage

#: monotonically_increasing_id has the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def draw_marked(total: int, marked: int, picked: int, rng: np.random.Generator) -> int:
    """How many of ``picked`` rows are marked, drawn without replacement from ``total`` with ``marked`` marked ones.

    The hypergeometric weights are summed around their peak, 12 deviations to either side, so
    tables of any size work.
    """
    low, high = max(0, picked + marked - total), min(picked, marked)
    share = marked / total if total else 0
    peak = min(max((picked + 1) * (marked + 1) // (total + 2), low), high)
    reach = int(12 * (picked * share * (1 - share)) ** 0.5) + 12
    low, high = max(low, peak - reach), min(high, peak + reach)
    k = np.arange(low, high, dtype=np.float64)
    ratio = np.log((marked - k) * (picked - k)) - np.log((k + 1) * (total - marked - picked + k + 1))
    log_weight = np.r_[0.0, np.cumsum(ratio)]
    upto = np.cumsum(np.exp(log_weight - log_weight.max()))
    return low + int(np.searchsorted(upto, rng.random() * upto[-1], side="right").clip(0, high - low))


def deal_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows from each partition (down) to each shard (across); shard totals differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(partition_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(partition_rows), shards), dtype=np.int64)
    for p, rows in enumerate(partition_rows):
        pool = sum(room)
        for s in range(shards):
            taken = draw_marked(pool, room[s], rows, rng) if rows else 0
            pool -= room[s]
            matrix[p, s], rows, room[s] = taken, rows - taken, room[s] - taken
    return matrix


@lru_cache(maxsize=4)
def _order(seed: int, partition: int, rows: int) -> np.ndarray:
    return np.random.default_rng((seed, partition)).permutation(rows)


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 7, rows_per_sort: int = 4096) -> DataFrame:
    """A uniform random shuffle of all rows into numbered shards.

    Returns ``row`` (the input row as a struct), ``shard`` and ``slot``, the row's place in its
    shard, without gaps from 0. A shard is sorted in blocks of about ``rows_per_sort`` rows, so no task grows
    with the shard. The driver holds one line of counts per input partition. The content of rows has no
    influence: nulls and repeated rows are dealt like all others. With fewer rows than shards, some
    shards stay empty.
    """
    rows = stage(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "rows-to-shuffle")
    sizes = {r["partition"]: r["count"] for r in rows.groupBy(
        F.shiftright("at", PLACE_BITS).alias("partition")).count().collect()}
    partitions = sorted(sizes)
    upto = dict(zip(partitions, np.cumsum(deal_matrix([sizes[p] for p in partitions], shards, seed), axis=1)))

    @F.pandas_udf("int")
    def deal(at: pd.Series) -> pd.Series:
        partition, place = at.to_numpy() >> PLACE_BITS, at.to_numpy() & ((1 << PLACE_BITS) - 1)
        shard = np.zeros(len(at), np.int32)
        for p in np.unique(partition):
            here = partition == p
            shard[here] = np.searchsorted(upto[p], _order(seed, int(p), sizes[p])[place[here]], side="right")
        return pd.Series(shard)

    blocks = max(1, sum(sizes.values()) // shards // rows_per_sort)
    dealt = rows.withColumn("shard", deal("at")).withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "at"), F.lit(blocks)))
    starts = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(starts), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "block").orderBy(F.xxhash64(F.lit(seed + 1), "at"), "at")
    return (dealt.withColumn("turn", F.row_number().over(inside) - 1).join(before, ["shard", "block"])
            .select("row", "shard", (F.col("before") + F.col("turn")).alias("slot")))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of equal row counts, with its size and checksum."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    data = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    return shuffle_into_shards(docs).select(
        "row.doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
