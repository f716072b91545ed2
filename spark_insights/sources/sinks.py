"""Sinks: overwrite-on-rerun tables, reset-then-append results, keyed upserts."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> str:
    """Write Parquet; ``overwrite`` makes reruns replace earlier output."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Materialise ``df`` as a table and return the table, cutting the lineage."""
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path)


def reset_table(df_schema_source: DataFrame, path: str) -> None:
    """Reset a results table to empty, keeping the schema."""
    df_schema_source.limit(0).write.mode("overwrite").parquet(path)


def append_batch(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def upsert_batches(spark: SparkSession, source: DataFrame, table_dir: str, key: str, batch_col: str,
                   winner_order, batches: list | None = None, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Merge new and changed batches of ``source`` (split by ``batch_col``) into a keyed table.

    With ``batches``, values of that column, only these are looked at, so a daily run reads its day and not the whole source; without,
    all batches are compared with what was merged.

    The table is split by a hash of the key into buckets of about ``rows_per_bucket`` rows, and a merge
    rewrites only the buckets that its rows fall into; a table that has outgrown its buckets is split anew. A log gets one line per
    merge, written after the data: where each bucket lies now, and the number
    and a checksum of each batch's rows. A stopped merge leaves no line and is
    done again; a batch with late, corrected or replaced rows is merged again,
    and its earlier rows are dropped; a rerun without changes writes nothing.
    If a dropped row was the winner of its key, the next best comes from
    ``source``, so that should still hold the batches of such keys. Only then are other batches read.

    ``winner_order`` lists sort expressions: among rows sharing ``key`` the
    greatest struct of them wins. It is computed with an aggregate, so a hot
    key is combined map-side rather than collected into one task.
    """
    log = f"{table_dir}/merges"
    merges = [json.loads(r.value) for r in spark.read.text(log).collect()] if path_exists(spark, log) else []
    last = max(merges, key=lambda m: m["number"], default={"number": 0, "batches": {}, "buckets": {}})
    last.setdefault("split", 0)

    batch = F.coalesce(F.col(batch_col).cast("string"), F.lit(""))
    row_hash = F.xxhash64(*source.columns, *(F.col(c).isNull() for c in source.columns))  # nulls alone leave a hash as it is
    looked_at = source if batches is None else source.where(F.col(batch_col).isin(batches))
    found = looked_at.groupBy(batch.alias("batch")).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash.cast("decimal(20,0)")).alias("hash"))
    contents = {r["batch"]: [r["rows"], str(r["hash"])] for r in found.collect()}
    changed = [b for b, c in contents.items() if last["batches"].get(b) != c]

    def read(places: dict[str, str]) -> DataFrame:
        folders = [f"{place}/_bucket={bucket}" for bucket, place in places.items()]
        return spark.read.schema(source.schema).parquet(*folders) if folders else source.limit(0)

    if changed:
        merged_batches = {**last["batches"], **contents}
        wanted = -(-sum(rows for rows, _ in merged_batches.values()) // rows_per_bucket)
        split = last["split"] if last["split"] and wanted <= 2 * last["split"] else wanted
        bucket = F.pmod(F.xxhash64(key), F.lit(split)).cast("int").alias("_bucket")
        new = looked_at.where(batch.isin(changed))
        again = any(b in last["batches"] for b in changed)
        if split != last["split"]:
            touched = set(last["buckets"])  # all that there are
            affected = None
        else:
            affected = new.select(bucket)
            if again:
                affected = affected.union(read(last["buckets"]).where(batch.isin(changed)).select(bucket))
            touched = {str(r["_bucket"]) for r in affected.distinct().collect()}
        kept = read({b: p for b, p in last["buckets"].items() if b in touched}).where(~batch.isin(changed))
        others = source.where(batch.isin([b for b in last["batches"] if b not in changed])) if again else source.limit(0)
        if affected is not None:
            others = others.where(bucket.isin([int(b) for b in touched]))
        order = [c.alias(f"_o{i}") for i, c in enumerate(winner_order)]
        best = (new.unionByName(others).unionByName(kept).groupBy(key)
                .agg(F.max(F.struct(*order, F.struct(*source.columns).alias("_row"))).alias("_w"))
                .select("_w._row.*"))
        place = f"{table_dir}/data-{uuid.uuid4().hex[:12]}"
        best.select("*", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(place)
        written = {str(r["_bucket"]) for r in spark.read.parquet(place).select("_bucket").distinct().collect()}
        buckets_now = {b: p for b, p in last["buckets"].items() if b not in touched} | dict.fromkeys(written, place)
        last = {"number": last["number"] + 1, "batches": merged_batches, "buckets": buckets_now, "split": split}
        spark.createDataFrame([(json.dumps(last),)], "value string").coalesce(1).write.mode("append").text(log)
    return read(last["buckets"])
