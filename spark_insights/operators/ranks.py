"""Exact order statistics without a single-task window.

An unpartitioned window (or one partitioned by a hot key) sorts everything
in one task. Instead, the rows are range-partitioned by (group, value,
tiebreak) over the session's shuffle partitions and written once with the
number of their partition. A running sum is then the sum of the partitions
before it (one small row per partition and group) plus the sum inside its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_scratch


def materialize(df: DataFrame, name: str = "ranks") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later plans that read the result several times start from the written
    files instead of recomputing the lineage, and the files survive the loss
    of the executors that wrote them.
    """
    path = run_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; keeps one copy of each key."""
    keys = list(keys)
    if not keys:
        return left.join(right, how=how) if how != "inner" else left.crossJoin(right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = e if cond is None else cond & e
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def prefix_sums(df: DataFrame, by, order: str, sums, tiebreak=(), inclusive: bool = False,
                totals: bool = False) -> DataFrame:
    """For each row, the sum of each ``sums`` column over earlier rows of its group.

    Rows are ordered by ``order`` then ``tiebreak``; the caller makes that
    order unique where ties matter. ``inclusive`` adds the row itself. Output
    columns are named ``<col>_before`` (or ``<col>_cum``), and with ``totals``
    also ``<col>_total``, the sum over the whole group.
    """
    by, sums, order_by = list(by or []), list(sums), [order, *tiebreak]
    rows = materialize(df.repartitionByRange(*by, *order_by).withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part", *by).agg(*[F.sum(c).alias(f"{c}_part") for c in sums])
    offsets = parts.select("_part", *by,
                           *[F.coalesce(F.sum(f"{c}_part").over(earlier), F.lit(0)).alias(f"{c}_off") for c in sums],
                           *[F.sum(f"{c}_part").over(group).alias(f"{c}_total") for c in sums if totals])
    inside = (Window.partitionBy("_part", *by).orderBy(*order_by)
                    .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    suffix = "_cum" if inclusive else "_before"
    return null_safe_join(rows, offsets, ["_part", *by]).select(
        *df.columns,
        *[(F.col(f"{c}_off") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}{suffix}") for c in sums],
        *[f"{c}_total" for c in sums if totals])


def value_counts_with_position(df: DataFrame, value: str, by=(), weight: str | None = None) -> DataFrame:
    """Distinct non-null values per group with ``_c`` (count or weight), ``_c_before`` and the group's ``_c_total``."""
    by = list(by or [])
    w = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(w.alias("_c"))
    return prefix_sums(counts, by, value, ["_c"], totals=True)


def exact_percentiles(df: DataFrame, value: str, probs, by=(), weight: str | None = None) -> DataFrame:
    """Linearly interpolated percentiles of non-null ``value`` per group, long form.

    Matches ``percentile``/``quantile_cont``: position ``h = p * (n - 1)`` in
    the sorted values, interpolated between its floor and ceiling. With
    ``weight`` each row counts that many times (integer weights). Only the
    one or two values at each position leave the scan.
    Returns ``(by..., p, value)``.
    """
    by = list(by or [])

    def holds(position: Column) -> Column:
        return (F.col("_c_before") <= position) & (position < F.col("_c_before") + F.col("_c"))

    def target(p: float) -> Column:
        h = F.lit(float(p)) * (F.col("_c_total") - 1)
        return F.struct(F.lit(float(p)).alias("p"), (h - F.floor(h)).alias("frac"),
                        holds(F.floor(h)).alias("low"), holds(F.ceil(h)).alias("high"))

    hits = value_counts_with_position(df, value, by, weight).select(
        *by, F.col(value).cast("double").alias("_v"),
        F.explode(F.filter(F.array(*map(target, probs)), lambda t: t["low"] | t["high"])).alias("_t"))
    low, high = F.max(F.when(F.col("_t.low"), F.col("_v"))), F.max(F.when(F.col("_t.high"), F.col("_v")))
    return hits.groupBy(*by, F.col("_t.p").alias("p")).agg(
        (low + (high - low) * F.max("_t.frac")).alias("value"))


def percentile_columns(df: DataFrame, value: str, named_probs: dict, by=(), weight: str | None = None) -> DataFrame:
    """Wide form of :func:`exact_percentiles`: one column per named probability."""
    long = exact_percentiles(df, value, list(named_probs.values()), by, weight)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(name) for name, p in named_probs.items()]
    return long.groupBy(*(by or [])).agg(*aggs)


def rank_table(df: DataFrame, value: str, by=(), out: str = "rank") -> DataFrame:
    """One row per distinct non-null ``value`` of each group with its 1-based average rank."""
    return value_counts_with_position(df, value, by).select(
        *(by or []), value, (F.col("_c_before") + (F.col("_c") + 1) / 2.0).alias(out))


def average_ranks(df: DataFrame, value: str, by=(), out: str = "rank") -> DataFrame:
    """Attach the 1-based average rank of ``value`` within its group (ties share the mean rank)."""
    return null_safe_join(df, rank_table(df, value, by, out), [*(by or []), value], "left")


def row_positions(df: DataFrame, order: str, by=(), tiebreak=(), out: str = "position") -> DataFrame:
    """1-based position of each row within its group in (order, tiebreak) order.

    Without a ``tiebreak``, rows of equal value get their positions in any
    order, so that a value that fills most of the table is still spread over tasks.
    """
    one = df.withColumns({"_one": F.lit(1), "_turn": F.monotonically_increasing_id()})
    pos = prefix_sums(one, by, order, ["_one"], tiebreak=[*tiebreak, "_turn"], inclusive=True)
    return pos.withColumnRenamed("_one_cum", out).drop("_one", "_turn")


def smallest_per_group(df: DataFrame, order: str, k_col: Column | int, by=(), tiebreak=()) -> DataFrame:
    """Rows whose position in (order, tiebreak) is at most ``k`` within their group.

    ``k_col`` may be a constant or a per-group column expression.
    """
    pos = row_positions(df, order, by, tiebreak, "_pos")
    k = F.lit(k_col) if isinstance(k_col, int) else k_col
    return pos.where(F.col("_pos") <= k).drop("_pos")
