"""Column profiles and distribution statistics of a table, computed in a few passes.

Wide statistics (null counts, moments, correlations) are single aggregates
over all columns, combined map-side. Order statistics (quartiles, ranks,
medians) go through the bucketed exact-rank helpers on a long
(column, value) form, so each column's sort is spread over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import norm_ppf
from .ranks import exact_percentiles, null_safe_join, prefix_sums, row_positions

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def numeric_columns_of(schema: T.StructType, exclude=()) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def long_values(df: DataFrame, cols, ids=(), name: str = "column", value: str = "value") -> DataFrame:
    """(ids..., column, value) with every listed column cast to double; null values dropped."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot(list(ids), list(cols), name, value).where(F.col(value).isNotNull())


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, non-null and null counts, null percentage; one pass."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    items = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column"),
                               F.lit(f.dataType.simpleString()).alias("type"),
                               F.col(f"_nn{i}").alias("non_null"))
                      for i, f in enumerate(df.schema.fields)])
    return (row.select("_rows", F.inline(items))
               .select("column", "type", "non_null", (F.col("_rows") - F.col("non_null")).alias("nulls"),
                       (100.0 * (F.col("_rows") - F.col("non_null")) / F.col("_rows")).alias("null_pct")))


def describe(df: DataFrame, cols=None) -> DataFrame:
    """count, mean, sample stddev, min, p25, p50, p75, max of each numeric column."""
    cols = cols or numeric_columns(df)
    long = long_values(df, cols)
    moments = long.groupBy("column").agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                                         F.stddev_samp("value").alias("stddev"),
                                         F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_percentiles(long, "value", [0.25, 0.5, 0.75], ["column"])
    wide = q.groupBy("column").agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
                                     for n, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))])
    listed = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")  # columns with nulls only have no moments
    return listed.join(moments, "column", "left").join(wide, "column", "left").select("column", F.coalesce("count", F.lit(0)).alias("count"), "mean", "stddev", "min", "p25", "p50", "p75",
                                               "max")


def value_counts(df: DataFrame, cols, label: str) -> DataFrame:
    """Rows per (column, value, label) with the share of the label's rows; null values kept."""
    long = df.select(label, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [label], list(cols), "column", "value")
    counts = long.groupBy("column", "value", label).agg(F.count(F.lit(1)).alias("count"))
    per_label = df.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    return (null_safe_join(counts, per_label, [label])
            .select("column", "value", label, "count", (100.0 * F.col("count") / F.col("_rows")).alias("share_pct")))


def histogram(df: DataFrame, cols=None) -> DataFrame:
    """Sturges bins (floor(log2 n) + 1 equal widths, last closed) of each numeric column, empty bins as 0."""
    cols = cols or numeric_columns(df)
    long = long_values(df, cols)
    ranges = long.groupBy("column").agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("_lo"),
                                        F.max("value").alias("_hi"))
    ranges = ranges.withColumn("_bins", F.when(F.col("_hi") > F.col("_lo"),
                                               F.floor(F.log2(F.col("_n"))).cast("int") + 1).otherwise(1))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))
    binned = long.join(ranges, "column").withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")), F.col("_bins") - 1).cast("int"))
    binned = binned.withColumn("bin", F.coalesce(F.col("bin"), F.lit(0)))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column", "_lo", "_hi", "_w", "_bins",
                         F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    return (grid.join(counts, ["column", "bin"], "left")
                .select("column", "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                        F.when(F.col("bin") == F.col("_bins") - 1, F.col("_hi"))
                         .otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, cols, by: str) -> DataFrame:
    """Quartiles, Tukey whiskers (1.5 IQR) and outlier counts per (column, group)."""
    long = long_values(df, cols, [by])
    q = exact_percentiles(long, "value", [0.25, 0.5, 0.75], ["column", by])
    quart = q.groupBy("column", by).agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
                                          for n, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    fenced = quart.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
                  .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = null_safe_join(long, fenced, ["column", by])
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    return joined.groupBy("column", by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"),
        F.count(F.when(~inside, 1)).alias("outliers"))


def _pairs(cols):
    return [(a, b) for i, a in enumerate(cols) for b in cols[i:]]


def _mirror(df: DataFrame, stat: str) -> DataFrame:
    swapped = df.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", stat)
    return df.unionByName(swapped)


def correlation(x: str, y: str) -> Column:
    """Pearson r over rows where both are present; null if either is constant there."""
    spread = F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    return F.try_divide(F.regr_sxy(y, x), spread)


def pearson_matrix(df: DataFrame, cols=None) -> DataFrame:
    """Pearson r of every ordered column pair over rows where both are present, in one aggregate."""
    cols = cols or numeric_columns(df)
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    pairs = _pairs(cols)
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n{i}"), correlation(a, b).alias(f"r{i}")]
    row = d.agg(*aggs)
    items = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{i}").alias("n"),
                               F.col(f"r{i}").alias("r")) for i, (a, b) in enumerate(pairs)])
    upper = row.select(F.inline(items))
    return _mirror(upper, "r")


def spearman_matrix(df: DataFrame, cols=None) -> DataFrame:
    """Spearman rho of every ordered pair: Pearson on average ranks among rows where both are present.

    The rank of a value depends on the other column of the pair only through the rows that lack it. So each
    column is sorted once, with a count of the rows that have each other column, and running
    sums of these counts give its ranks within all pairs. The ranks may be as many as
    the values themselves, so they are merged with the rows, not broadcast.
    """
    cols = cols or numeric_columns(df)
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).withColumn("_rid", F.monotonically_increasing_id())
    others = [f"_n{i}" for i in range(len(cols))]
    long = d.select("_rid", *[F.col(c).isNotNull().cast("long").alias(n) for c, n in zip(cols, others)],
                    F.inline(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(cols)]))).where("value IS NOT NULL")
    counts = prefix_sums(long.groupBy("column", "value").agg(*[F.sum(n).alias(n) for n in others]), ["column"], "value", others)
    ranks = counts.select("column", "value", F.array(*[F.col(f"{n}_before") + (F.col(n) + 1) / 2.0 for n in others]).alias("ranks"))
    rows = long.select("_rid", "column", "value").join(ranks.hint("merge"), ["column", "value"]).groupBy("_rid").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "ranks"))).alias("of"))
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    items = F.array(*[F.struct(F.lit(cols[i]).alias("a"), F.lit(cols[j]).alias("b"), F.try_element_at("of", F.lit(i))[j].alias("rx"),
                               F.try_element_at("of", F.lit(j))[i].alias("ry")) for i, j in pairs])
    stats = rows.select(F.inline(items)).where("rx IS NOT NULL AND ry IS NOT NULL").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), correlation("rx", "ry").alias("rho"))
    present = F.broadcast(d.sparkSession.createDataFrame(_pairs(cols), "a string, b string"))
    full = (present.join(stats, ["a", "b"], "left")
                   .select("a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "rho"))
    return _mirror(full, "rho")


def mean_interval(df: DataFrame, value: str, by: str, t_quantile, level: float = 0.95) -> DataFrame:
    """Mean with a Student-t confidence interval per group of at least 2 rows."""
    g = (df.where(F.col(value).isNotNull()).groupBy(by)
           .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("_sd"))
           .where(F.col("n") >= 2))
    t = t_quantile(1 - (1 - level) / 2, (F.col("n") - 1).cast("double"))
    half = t * F.col("_sd") / F.sqrt(F.col("n"))
    return g.select(by, "n", "mean", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


def grouped_target(df: DataFrame, target: str, factors: dict[str, Column]) -> DataFrame:
    """Rows, mean and median of ``target`` for each value of each factor (values as text, null kept)."""
    items = F.array(*[F.struct(F.lit(name).alias("factor"), expr.cast("string").alias("level"))
                      for name, expr in factors.items()])
    long = df.select(F.col(target).cast("double").alias("_t"), F.inline(items))
    stats = long.groupBy("factor", "level").agg(F.count(F.lit(1)).alias("listings"),
                                                F.avg("_t").alias(f"mean_{target}"))
    med = exact_percentiles(long, "_t", [0.5], ["factor", "level"]).select(
        "factor", "level", F.col("value").alias(f"median_{target}"))
    out = null_safe_join(stats, med, ["factor", "level"], "left")
    return out.select("factor", F.col("level").alias("value"), "listings", f"mean_{target}", f"median_{target}")


def kde_curve(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max; Scott-style bandwidth sd * n^(-1/5).

    Each partition adds up its kernels for all grid points in numpy and
    emits ``points`` partial sums; one small aggregate adds those up.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    n, sd, lo, hi = vals.agg(F.count(F.lit(1)), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    if not n or sd is None or sd == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = sd * n ** (-0.2)
    grid = np.linspace(lo, hi, points)

    def partial(batches):
        acc = np.zeros(points)
        for pdf in batches:
            v = pdf["v"].to_numpy()
            for start in range(0, len(v), 4096):
                z = (grid[:, None] - v[None, start:start + 4096]) / h
                acc += np.exp(-0.5 * z * z).sum(axis=1)
        yield pd.DataFrame({"point": np.arange(points, dtype="int32"), "s": acc})

    sums = vals.mapInPandas(partial, "point int, s double").groupBy("point").agg(F.sum("s").alias("s"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    xs = spark.createDataFrame([(i, float(x)) for i, x in enumerate(grid)], "point int, x double")
    return xs.join(sums, "point", "left").select("point", "x", (F.coalesce(F.col("s"), F.lit(0.0)) * norm)
                                                 .alias("density"))


def qq_points(df: DataFrame, value: str) -> DataFrame:
    """Sorted sample against normal quantiles at (i - 3/8) / (n + 1/4), with the least-squares line."""
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("sample"))
    pos = row_positions(vals, "sample", out="rank")
    n = vals.agg(F.count(F.lit(1)).alias("_n"))
    pts = pos.crossJoin(F.broadcast(n)).select(
        F.col("rank").cast("bigint").alias("rank"),
        norm_ppf((F.col("rank") - 0.375) / (F.col("_n") + 0.25)).alias("theoretical"), "sample")
    line = pts.agg((F.covar_pop("sample", "theoretical") / F.var_pop("theoretical")).alias("slope"),
                   F.avg("theoretical").alias("_mt"), F.avg("sample").alias("_ms"))
    line = line.select("slope", (F.col("_ms") - F.col("slope") * F.col("_mt")).alias("intercept"))
    return pts.crossJoin(F.broadcast(line))


# Royston's (1992, 1995) approximation for the Shapiro-Wilk test: corrections of
# the two extreme coefficients as polynomials in 1/sqrt(n), and the mean and
# log-sd of the normalising transform of W.
_SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
_SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
_SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
_SW_C6 = [-0.4803, -0.082676, 0.0030302]
_SW_G = [-2.273, 0.459]


def _poly_up(coefs, x: Column) -> Column:
    """c0 + c1 x + c2 x^2 + ... as a column expression."""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def _poly_py(coefs, x: float) -> float:
    return sum(c * x ** k for k, c in enumerate(coefs))


def _sw_pvalue(w: float, n: int) -> float | None:
    """Upper-tail p-value of W by Royston's normalising transform."""
    if n < 3 or w is None:
        return None
    if n == 3:
        return max(0.0, 6 / math.pi * (math.asin(math.sqrt(min(w, 1.0))) - math.asin(math.sqrt(0.75))))
    if w >= 1.0:
        return 1.0
    y = math.log1p(-w)
    if n <= 11:
        gamma = _poly_py(_SW_G, n)
        if y >= gamma:
            return 1e-99
        y = -math.log(gamma - y)
        m, s = _poly_py(_SW_C3, n), math.exp(_poly_py(_SW_C4, n))
    else:
        ln = math.log(n)
        m, s = _poly_py(_SW_C5, ln), math.exp(_poly_py(_SW_C6, ln))
    return 0.5 * math.erfc((y - m) / s / math.sqrt(2))


def moment_test(df: DataFrame, cols, by: str, alpha: float = 0.05) -> DataFrame:
    """Omnibus test of skewness and kurtosis per (column, group) with at least 20 values, from one aggregate.

    Both moments are turned into standard normal scores (D'Agostino 1970, Anscombe and Glynn 1983); the sum of their
    squares has a chi-squared distribution with two degrees of freedom if the values are normal.
    """
    moments = long_values(df, cols, [by]).groupBy("column", by).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.skewness("value").alias("skew"), (F.kurtosis("value") + 3).alias("kurt")).where("n >= 20")
    n, skew = F.col("n"), F.col("skew")
    y = skew * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta - 1)) - 1
    of_skew = F.asinh(y / F.sqrt(2 / (w2 - 1))) / F.sqrt(F.log(F.sqrt(w2)))
    spread = F.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))
    x = (F.col("kurt") - 3 * (n - 1) / (n + 1)) / spread
    third = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / third * (2 / third + F.sqrt(1 + 4 / third ** 2))
    of_kurt = (1 - 2 / (9 * a) - F.cbrt((1 - 2 / a) / (1 + x * F.sqrt(2 / (a - 4))))) / F.sqrt(2 / (9 * a))
    k2 = of_skew ** 2 + of_kurt ** 2
    return moments.select("column", by, n.cast("long").alias("n"), k2.alias("statistic"), F.exp(-k2 / 2).alias("p_value")).withColumn(
        "normal", F.col("p_value") > alpha)


def normality(df: DataFrame, cols, by: str, alpha: float = 0.05, most: int = 5000) -> DataFrame:
    """Shapiro-Wilk test for groups of up to ``most`` rows, for which its p-value holds, and a moment test for larger ones; ``method`` says which."""
    large = df.groupBy(by).agg((F.count(F.lit(1)) > most).alias("_large"))
    sized = null_safe_join(df, large, [by])
    small = shapiro_wilk(sized.where("NOT _large"), cols, by, alpha).withColumnRenamed("w", "statistic").withColumn("method", F.lit("shapiro_wilk"))
    return small.unionByName(moment_test(sized.where("_large"), cols, by, alpha).withColumn("method", F.lit("moments")))


def shapiro_wilk(df: DataFrame, cols, by: str, alpha: float = 0.05) -> DataFrame:
    """Shapiro-Wilk W and p-value per (column, group), with ``normal`` = p > alpha.

    Order statistics come from distributed row positions; the coefficients
    a_i are column expressions of (position, n), so W is two aggregates per
    group. Only the per-group p-value (one row per group) runs in Python.
    """
    long = long_values(df, cols, [by])
    pos = row_positions(long, "value", ["column", by], out="i")
    groups = long.groupBy("column", by).agg(F.count(F.lit(1)).alias("n"),
                                            F.var_samp("value").alias("_var"))

    def m_of(i: Column) -> Column:
        return norm_ppf((i - 0.375) / (F.col("n") + 0.25))

    j = null_safe_join(pos, groups, ["column", by]).where(F.col("n") >= 3)
    mm = j.groupBy("column", by).agg(F.sum(F.pow(m_of(F.col("i")), 2)).alias("_mm"))
    g = null_safe_join(groups.where(F.col("n") >= 3), mm, ["column", by])
    u = 1 / F.sqrt(F.col("n"))
    mn, mn1 = m_of(F.col("n")), m_of(F.col("n") - 1)
    an = mn / F.sqrt("_mm") + _poly_up(_SW_C1, u)
    an1 = mn1 / F.sqrt("_mm") + _poly_up(_SW_C2, u)
    big = F.col("n") > 5
    phi = F.when(big, (F.col("_mm") - 2 * mn * mn - 2 * mn1 * mn1) / (1 - 2 * an * an - 2 * an1 * an1)) \
           .otherwise((F.col("_mm") - 2 * mn * mn) / (1 - 2 * an * an))
    g = g.select("column", by, "n", "_var", "_mm", an.alias("_an"), an1.alias("_an1"), phi.alias("_phi"))
    jj = null_safe_join(pos, g, ["column", by])
    i, n = F.col("i"), F.col("n")
    a = (F.when(n == 3, F.when(i == 1, -math.sqrt(0.5)).when(i == 3, math.sqrt(0.5)).otherwise(0.0))
          .when(i == n, F.col("_an")).when(i == 1, -F.col("_an"))
          .when(big & (i == n - 1), F.col("_an1")).when(big & (i == 2), -F.col("_an1"))
          .otherwise(m_of(i) / F.sqrt("_phi")))
    w = jj.groupBy("column", by).agg(F.first("n").alias("n"), F.sum(a * F.col("value")).alias("_num"),
                                     F.first("_var").alias("_var"))
    w = w.select("column", by, "n",
                 F.when(F.col("_var") > 0, F.least(F.lit(1.0), F.pow("_num", 2) / (F.col("_var") * (F.col("n") - 1))))
                  .alias("w"))
    @F.pandas_udf(T.DoubleType())
    def _pv(ws: pd.Series, ns: pd.Series) -> pd.Series:
        return pd.Series([_sw_pvalue(a, int(b)) if pd.notna(a) else None for a, b in zip(ws, ns)], dtype="float64")

    return w.select("column", by, "n", "w", _pv("w", "n").alias("p_value")).withColumn(
        "normal", F.col("p_value") > alpha)
