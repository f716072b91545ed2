"""Two-arm experiment analysis: arm summaries, seeded samples and resampling tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ranks import percentile_columns, smallest_per_group, null_safe_join
from .relational import share_of_total, top_per_group

METRICS = ["retention_1", "retention_7", "mean", "median", "p75", "p95"]


def arm_summary(df: DataFrame, arm: str, metric: str) -> DataFrame:
    """Arm size and share, and distribution statistics of ``metric`` over non-null values."""
    base = df.groupBy(arm).agg(
        F.count(F.lit(1)).alias("users"), F.count(metric).alias("n"), F.min(metric).alias("min"),
        F.max(metric).alias("max"), F.avg(metric).alias("mean"), F.stddev_samp(metric).alias("stddev"))
    base = share_of_total(base, "users")
    pct = percentile_columns(df, metric, {"median": 0.5, "p75": 0.75, "p95": 0.95}, by=[arm])
    out = null_safe_join(base, pct, [arm], "left")
    return out.select(arm, "users", "share_pct", "n", "min", "max", "mean", "median", "p75", "p95", "stddev")


def arm_retention(df: DataFrame, arm: str, flags) -> DataFrame:
    """Retained rows and rate per (arm, flag); a null flag is not retained."""
    pairs = F.array(*[F.struct(F.lit(f).alias("f"), F.coalesce(F.col(f), F.lit(False)).alias("v")) for f in flags])
    long = df.select(arm, F.explode(pairs).alias("_p"))
    return (long.groupBy(arm, F.col("_p.f").alias("flag"))
                .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("_p.v")).alias("retained"))
                .withColumn("rate", F.col("retained") / F.col("users")))


def milestone_reach(df: DataFrame, arm: str, metric: str, thresholds) -> DataFrame:
    """Rows per arm reaching each threshold of ``metric`` (null does not reach)."""
    agg = df.groupBy(arm).agg(F.count(F.lit(1)).alias("_rows"),
                              *[F.count_if(F.col(metric) >= t).alias(f"_t{t}") for t in thresholds])
    long = agg.select(arm, "_rows", F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"_t{t}").alias("reached")) for t in thresholds])).alias("_x"))
    return long.select(arm, F.col("_x.threshold").cast("int").alias("threshold"), F.col("_x.reached").alias("reached"),
                       (100.0 * F.col("_x.reached") / F.col("_rows")).alias("pct"))


def sample_per_group(df: DataFrame, by: str, n: int, seed: int, position_cols=("_file", "_row")) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per group without replacement, chosen by a seeded hash.

    ``position_cols`` identify each stored row, so identical copies remain
    distinct candidates. Each task passes on n rows of a group at most.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in position_cols]))
    return top_per_group(keyed, [by], ["_h", *position_cols], n).drop("_h", "place")


def poisson_weights(count: Column, key: Column, seed: int, first: int, replicates: int) -> Column:
    """Array of one Poisson(count) draw per replicate; the same key and seed always give the same draws."""
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def draw(counts: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng([seed, first, k]).poisson(c, replicates) for c, k in zip(counts, keys)], dtype=object)

    return draw(count, F.pmod(key, F.lit(2 ** 62)))


def resample_replicates(df: DataFrame, arm: str, metric: str, flags=("retention_1", "retention_7"),
                        control: str = "gate_a", treatment: str = "gate_b", iterations: int = 1000,
                        seed: int = 42, first_replicate: int = 1, method: str = "poisson",
                        sample_size: int | None = None, position_cols=("_file", "_row")) -> DataFrame:
    """Per replicate: retention rates, mean, median, p75 and p95 of each arm, and their difference.

    ``method="poisson"`` is the Poisson bootstrap: every row gets a
    Poisson(1) weight per replicate, which approximates drawing each arm's
    size with replacement. Rows with equal values are first collapsed to one
    row with a count ``c``, whose weight is then one Poisson(c) draw, so the
    work grows with distinct values x replicates rather than rows x
    replicates. ``method="subsample"`` draws ``sample_size`` rows per arm
    without replacement in every replicate.
    Returns ``(replicate, metric, control, treatment, difference)``.
    """
    flags = list(flags)
    reps = F.explode(F.sequence(F.lit(first_replicate), F.lit(first_replicate + iterations - 1)))
    fl = {f: F.coalesce(F.col(f), F.lit(False)).cast("int") for f in flags}
    if method == "poisson":
        combos = df.groupBy(arm, metric, *[fl[f].alias(f) for f in flags]).agg(F.count(F.lit(1)).alias("_c"))
        weights = poisson_weights(F.col("_c"), F.xxhash64(arm, metric, *flags), seed, first_replicate, iterations)
        draws = combos.select(arm, metric, *flags, F.posexplode(weights).alias("_at", "_w")).where(F.col("_w") > 0)
        draws = draws.withColumn("replicate", F.col("_at") + first_replicate)
    elif method == "subsample":
        rows = df.select(arm, metric, *[fl[f].alias(f) for f in flags], *position_cols).withColumn("replicate", reps)
        rows = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col("replicate"), *[F.col(c) for c in position_cols]))
        draws = smallest_per_group(rows, "_h", int(sample_size or 1000), by=["replicate", arm],
                                   tiebreak=list(position_cols)).withColumn("_w", F.lit(1).cast("long"))
    else:
        raise ValueError(f"unknown method {method}")
    w = F.col("_w")
    per = draws.groupBy("replicate", arm).agg(
        *[(F.sum(w * F.col(f)) / F.sum(w)).alias(f) for f in flags],
        (F.sum(w * F.col(metric)) / F.sum(w)).alias("mean"),
        F.percentile(F.col(metric), F.array(F.lit(0.5), F.lit(0.75), F.lit(0.95)), w).alias("_q"))
    per = per.select("replicate", arm, *flags, "mean", F.col("_q")[0].alias("median"),
                     F.col("_q")[1].alias("p75"), F.col("_q")[2].alias("p95"))
    names = flags + ["mean", "median", "p75", "p95"]
    long = per.select("replicate", arm, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in names])).alias("_m"))
    wide = long.groupBy("replicate", F.col("_m.metric").alias("metric")).agg(
        F.max(F.when(F.col(arm) == control, F.col("_m.v"))).alias("control"),
        F.max(F.when(F.col(arm) == treatment, F.col("_m.v"))).alias("treatment"))
    return wide.withColumn("difference", F.col("treatment") - F.col("control"))


def bootstrap_test(replicates: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per metric: mean of each arm and of the difference, 2.5%/97.5% bounds and a two-sided p-value.

    ``p = 2 * min(P(d <= 0), P(d >= 0))``, capped at 1.
    """
    lo, hi = alpha / 2, 1 - alpha / 2
    d = F.col("difference")
    out = replicates.groupBy("metric").agg(
        F.avg("control").alias("control_mean"), F.avg("treatment").alias("treatment_mean"),
        F.avg(d).alias("mean_difference"),
        F.percentile(d, F.array(F.lit(lo), F.lit(hi))).alias("_ci"),
        F.avg((d <= 0).cast("double")).alias("_le"), F.avg((d >= 0).cast("double")).alias("_ge"))
    p = F.least(F.lit(1.0), 2 * F.least("_le", "_ge"))
    return out.select("metric", "control_mean", "treatment_mean", "mean_difference",
                      F.col("_ci")[0].alias("ci_lower"), F.col("_ci")[1].alias("ci_upper"),
                      p.alias("p_value"), (p < alpha).alias("is_significant"))


def approx_percentiles(df: DataFrame, arm: str, metric: str, probs, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per arm from a mergeable sketch; rank error about 1 / accuracy."""
    agg = df.groupBy(arm).agg(F.percentile_approx(metric, list(probs), accuracy).alias("_q"))
    return agg.select(arm, F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                                 F.col("_q").alias("value"))).alias("_z")) \
              .select(arm, F.col("_z.p").alias("p"), F.col("_z.value").alias("value"))
