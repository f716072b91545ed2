"""Model preparation and evaluation as DataFrame operations.

Splits are exact-size and seeded (a hash of seed and row id, then a
distributed k-smallest per class); encoders and scalers are small
vocabularies or one-row statistics fitted on training rows and joined
back; metrics are single aggregates. Nothing is collected per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranks import exact_percentiles, null_safe_join, prefix_sums, row_positions


def seeded_split(df: DataFrame, row_id: str, test_share: float, seed: int, by=None,
                 half_down: bool = False, out: str = "is_test") -> DataFrame:
    """Mark exactly round(test_share * m) rows of each ``by`` group (or the table) as test.

    Rows are ordered by a seeded hash of their id, so the same seed gives the
    same rows on any partitioning. ``half_down`` rounds x.5 down.
    """
    by = [by] if isinstance(by, str) else list(by or [])
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(row_id)))
    pos = row_positions(keyed, "_h", by, tiebreak=[row_id], out="_pos")
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_m")) if by else df.agg(F.count(F.lit(1)).alias("_m"))
    k = (F.ceil(F.col("_m") * test_share - 0.5) if half_down else F.round(F.col("_m") * test_share))
    sizes = sizes.withColumn("_k", k)
    joined = null_safe_join(pos, sizes, by) if by else pos.crossJoin(F.broadcast(sizes))
    return joined.withColumn(out, F.col("_pos") <= F.col("_k")).drop("_h", "_pos", "_m", "_k")


def vocabulary(train: DataFrame, cols) -> DataFrame:
    """(column, value, code): distinct non-null training values per column, codes 0.. in sorted order."""
    long = train.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    return distinct.withColumn("code", (F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1)
                               .cast("int"))


def one_hot_long(rows: DataFrame, id_col: str, cols, vocab: DataFrame, drop_first: bool = True) -> DataFrame:
    """(id, column, value, indicator) for every kept vocabulary value; null or unseen give all zeros."""
    kept = vocab.where(F.col("code") > 0) if drop_first else vocab
    long = rows.select(id_col, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [id_col], list(cols), "column", "_v")
    return (long.join(kept.select("column", "value"), "column")
                .select(id_col, "column", "value", (F.col("_v") == F.col("value")).cast("int").alias("indicator"))
                .fillna(0, subset=["indicator"]))


def ordinal_long(rows: DataFrame, id_col: str, cols, vocab: DataFrame) -> DataFrame:
    """(id, column, code) with the training code, -1 for null or unseen values."""
    long = rows.select(id_col, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [id_col], list(cols), "column", "value")
    return (long.join(vocab, ["column", "value"], "left")
                .select(id_col, "column", F.coalesce(F.col("code"), F.lit(-1)).cast("int").alias("code")))


def column_modes(train: DataFrame, cols) -> DataFrame:
    """(column, fill_value): commonest non-null training value per column, ties to the smallest."""
    long = train.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column", "v")
    counts = long.where(F.col("v").isNotNull()).groupBy("column", "v").agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy("column").agg(F.min(F.struct((-F.col("c")).alias("c"), F.col("v").alias("v")))["v"]
                                        .alias("fill_value"))


def scaler_stats(train: DataFrame, cols) -> DataFrame:
    """(column, mean, sd) with the population deviation of non-null training values."""
    long = train.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "column", "v")
    return long.groupBy("column").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd"))


def zscore_long(rows: DataFrame, id_col: str, cols, stats: DataFrame) -> DataFrame:
    """(id, column, scaled): (value - mean) / sd; null stays null; a zero deviation gives 0."""
    long = rows.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [id_col], list(cols), "column", "v")
    j = long.join(F.broadcast(stats), "column")
    scaled = F.when(F.col("v").isNull(), F.lit(None).cast("double")) \
              .when(F.col("sd") == 0, F.lit(0.0)) \
              .otherwise((F.col("v") - F.col("mean")) / F.col("sd"))
    return j.select(id_col, "column", scaled.alias("scaled"))


def zscore_columns(rows: DataFrame, cols, stats_row: dict) -> DataFrame:
    """Replace each column by its z-score using {column: (mean, sd)} fitted on training rows."""
    out = {}
    for c in cols:
        mean, sd = stats_row[c]
        v = F.col(c).cast("double")
        out[c] = F.lit(0.0) if not sd else (v - F.lit(mean)) / F.lit(sd)
        out[c] = F.when(v.isNull(), F.lit(None).cast("double")).otherwise(out[c])
    return rows.withColumns(out)


def regression_metrics(df: DataFrame, label: str, pred: str, by: str | None = None) -> DataFrame:
    """n, R squared (around the group's own mean), MSE, MAE and RMSE per group and overall (group null)."""
    err = F.col(label) - F.col(pred)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"), F.avg(F.abs(err)).alias("mae"),
            F.avg(F.col(label)).alias("_mean")]

    def finish(g: DataFrame, keys) -> DataFrame:
        dev = null_safe_join(df.select(*keys, label), g.select(*keys, "_mean"), keys) if keys else \
            df.select(label).crossJoin(g.select("_mean"))
        sst = (dev.groupBy(*keys).agg(F.sum(F.pow(F.col(label) - F.col("_mean"), 2)).alias("_sst")) if keys else
               dev.agg(F.sum(F.pow(F.col(label) - F.col("_mean"), 2)).alias("_sst")))
        j = null_safe_join(g, sst, keys) if keys else g.crossJoin(sst)
        return j.select(*keys, "n", (1 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
                        (F.col("_sse") / F.col("n")).alias("mse"), "mae",
                        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"))

    overall = finish(df.agg(*aggs), [])
    if by is None:
        return overall
    per = finish(df.groupBy(by).agg(*aggs), [by])
    return per.unionByName(overall.withColumn(by, F.lit(None).cast("string")).select(*per.columns))


def confusion(df: DataFrame, actual_pos: Column, predicted_pos: Column) -> DataFrame:
    """One row: tp, fp, tn, fn, accuracy, precision (null without positive predictions), recall."""
    a, p = F.coalesce(actual_pos, F.lit(False)), F.coalesce(predicted_pos, F.lit(False))
    c = df.agg(F.count(F.when(a & p, 1)).alias("tp"), F.count(F.when(~a & p, 1)).alias("fp"),
               F.count(F.when(~a & ~p, 1)).alias("tn"), F.count(F.when(a & ~p, 1)).alias("fn"))
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    return c.select("tp", "fp", "tn", "fn",
                    ((tp + tn) / (tp + fp + tn + fn)).alias("accuracy"),
                    F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
                    F.try_divide(tp.cast("double"), tp + fn).alias("recall"))


def roc_auc(df: DataFrame, score: str, positive: Column) -> DataFrame:
    """One row: positives, negatives, AUC = P(score_pos > score_neg) + 0.5 P(tie).

    Works on the distinct scores: each score's positives count the negatives
    below it (a distributed prefix sum) and half of the tied negatives.
    """
    rows = df.where(F.col(score).isNotNull()).select(F.col(score).cast("double").alias("_s"),
                                                     F.coalesce(positive, F.lit(False)).alias("_p"))
    per = rows.groupBy("_s").agg(F.count(F.when(F.col("_p"), 1)).alias("_pos"),
                                 F.count(F.when(~F.col("_p"), 1)).alias("_neg"))
    below = prefix_sums(per, [], "_s", ["_neg"])
    return below.agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                     F.sum(F.col("_pos") * (F.col("_neg_before") + 0.5 * F.col("_neg"))).alias("_u")) \
                .select("positives", "negatives",
                        F.try_divide(F.col("_u"), F.col("positives") * F.col("negatives")).alias("auc"))


def threshold_table(df: DataFrame, score: str, positive: Column, grid) -> DataFrame:
    """(threshold, tp, fp, fn) for each grid value, predicting positive when score >= threshold."""
    p = F.coalesce(positive, F.lit(False))
    s = F.col(score)
    aggs = []
    for i, t in enumerate(grid):
        aggs += [F.count(F.when(p & (s >= t), 1)).alias(f"tp{i}"), F.count(F.when(~p & (s >= t), 1)).alias(f"fp{i}"),
                 F.count(F.when(p & ~F.coalesce(s >= t, F.lit(False)), 1)).alias(f"fn{i}")]
    row = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                               F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn")) for i, t in enumerate(grid)])
    return row.select(F.inline(items))


def band_stats(df: DataFrame, value: str, band_of: str, bands: int = 10) -> DataFrame:
    """Equal-width bands of ``band_of`` (last closed): n, mean, sample sd, p05 and p95 of ``value``."""
    rng = df.agg(F.min(band_of).alias("_lo"), F.max(band_of).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bands
    banded = df.crossJoin(F.broadcast(rng)).withColumn(
        "band", F.coalesce(F.least(F.floor((F.col(band_of) - F.col("_lo")) / width), F.lit(bands - 1)),
                           F.lit(0)).cast("int"))
    stats = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_residual"),
                                       F.stddev_samp(value).alias("sd_residual"))
    q = exact_percentiles(banded, value, [0.05, 0.95], ["band"])
    qq = q.groupBy("band").agg(F.max(F.when(F.col("p") == 0.05, F.col("value"))).alias("p05"),
                               F.max(F.when(F.col("p") == 0.95, F.col("value"))).alias("p95"))
    return stats.join(qq, "band", "left")
