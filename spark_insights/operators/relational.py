"""Relational building blocks shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranks import materialize, null_safe_join


def first_non_null_by_time(df: DataFrame, key, ts: str, cols) -> list[Column]:
    """Aggregates giving, per group, the first non-null value of each column in time order.

    Among rows with the same time the smallest value wins. Expressed as a
    ``min`` over ``struct(ts, value)`` of non-null values, so it combines
    map-side instead of sorting each group.
    """
    return [F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(c).alias("v"))))["v"].alias(c)
            for c in cols]


def mark_membership(left: DataFrame, right: DataFrame, key: str, name: str) -> DataFrame:
    """Boolean column ``name``: whether the row's key occurs in ``right``."""
    keys = right.select(key).distinct().withColumn(name, F.lit(True))
    return left.join(keys, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def share_of_total(df: DataFrame, value: str, within=(), out: str = "share_pct") -> DataFrame:
    """Percentage of each row's ``value`` in the total over rows of the same ``within`` group.

    The totals come from a separate aggregate joined back, so no window
    collects a whole group into one task.
    """
    within = list(within)
    tot = df.groupBy(*within).agg(F.sum(value).alias("_tot"))
    j = null_safe_join(df, tot, within, "left") if within else df.crossJoin(tot)
    return j.withColumn(out, F.try_divide(F.col(value).cast("double") * 100.0, F.col("_tot").cast("double"))).drop("_tot")


def explode_dimensions(df: DataFrame, dims, name: str = "dimension", value: str = "value") -> DataFrame:
    """One row per (row, dimension) with the dimension's value as text."""
    pairs = F.array(*[F.struct(F.lit(d).alias("d"), F.col(d).cast("string").alias("v")) for d in dims])
    return (df.withColumn("_dv", F.explode(pairs))
              .withColumn(name, F.col("_dv.d")).withColumn(value, F.col("_dv.v")).drop("_dv"))


def month_changes(df: DataFrame, month: str, amount: str) -> DataFrame:
    """(month, amount, change) for every calendar month from the first to the last; the first has no change."""
    per = df.groupBy(F.col(month).alias("month")).agg(F.sum(amount).alias("amount"))
    span = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    every = per.agg(F.coalesce(span, F.array().cast("array<date>")).alias("m")).select(F.explode("m").alias("month"))
    filled = every.join(per, "month", "left").select("month", F.coalesce("amount", F.lit(0)).alias("amount"))
    return filled.withColumn("change", F.col("amount") - F.lag("amount").over(Window.orderBy("month")))  # a row per month


def steepest_fall(months: DataFrame) -> DataFrame:
    """``worst`` and ``before``: the month with the lowest change, the earliest if tied, and the one before it; no row for a single month."""
    return months.where("change IS NOT NULL").orderBy("change", "month").limit(1).select(
        F.col("month").alias("worst"), F.add_months("month", -1).alias("before"))


def top_per_group(df: DataFrame, by: list[str], order: list[Column], k: int, place: str = "place") -> DataFrame:
    """The first ``k`` rows of each group with their place from 1.

    Every task keeps k rows of a group at most before the shuffle, so a group of any size is cheap.
    """
    return df.withColumn(place, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(place) <= k)


def join_asof(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str) -> DataFrame:
    """Each left row with the columns of its key's latest right row at or before its time; left rows without one keep nulls.

    Among right rows of one key and time, the smallest row by its other columns wins. Both sides are laid out in one order of
    (key, time) and cut into even parts, so a key with very many rows spreads over many tasks; each part starts with the last right
    row of the parts before it. Rows with a null key or time match nothing.
    """
    others = [c for c in right.columns if c not in (key, right_time)]
    values = F.struct(F.col(right_time), *others)
    events = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).groupBy(key, right_time)
              .agg(F.min(values).alias("_found")).select(F.col(key).alias("_key"), F.col(right_time).alias("_time"), F.lit(0).alias("_side"), "_found"))
    rows = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    both = events.unionByName(rows, allowMissingColumns=True).withColumn("_turn", F.monotonically_increasing_id())
    order = ["_time", "_side", "_turn"]
    laid = materialize(both.repartitionByRange("_key", *order).withColumn("_part", F.spark_partition_id()), "asof")

    # only keys that go on from one part to the next need a carried row, so at most one for each part
    last = laid.where("_key IS NOT NULL").groupBy("_key", "_part").agg(F.max("_found").alias("_last"))
    parts = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("_carried", F.max("_last").over(parts)).where("_carried IS NOT NULL").drop("_last")
    inside = Window.partitionBy("_part", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = F.when(F.col("_time").isNotNull(), F.coalesce(F.last("_found", ignorenulls=True).over(inside), "_carried"))
    return (laid.join(carried, ["_key", "_part"], "left").withColumn("_latest", found).where("_side = 1")
            .select("_row.*", *(F.col("_latest")[c].alias(c) for c in (right_time, *others))))
