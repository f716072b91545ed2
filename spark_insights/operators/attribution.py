"""Marketing-touch attribution and game revenue metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import week_start
from .ranks import null_safe_join
from .relational import join_asof


def dedupe_transactions(tx: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per transaction id with its first non-null values; repeated ids are copies of one payment."""
    return tx.groupBy(key).agg(*(F.first(c, ignorenulls=True).alias(c) for c in tx.columns if c != key)).select(*tx.columns)


def last_touch(users: DataFrame, touches: DataFrame, anchor: str = "user_start_date",
               before_anchor: bool = True) -> DataFrame:
    """Latest touch at or before each user's anchor date; ties go to the smallest channel.

    Touches are first reduced to one row per (user, date) with the smallest
    channel, so repeated rows and busy users shrink map-side before the
    join. With ``before_anchor=False`` touches at any date count.
    """
    per_day = touches.groupBy("user_id", "touch_date").agg(F.min("channel").alias("channel"))
    cand = users.select("user_id", anchor).join(per_day, "user_id")
    if before_anchor:
        cand = cand.where(F.col("touch_date") <= F.col(anchor))
    best = cand.groupBy("user_id").agg(
        F.max(F.struct(F.col("touch_date").alias("d"), F.col("channel").alias("c"))).alias("_b"))
    return (users.join(best, "user_id", "left")
                 .withColumn("touch_date", F.col("_b.d")).withColumn("channel", F.col("_b.c")).drop("_b"))


def attribute_payments(tx: DataFrame, touches: DataFrame) -> DataFrame:
    """Each payment with its user's latest touch on or before the payment's date, the smallest channel of that date."""
    per_day = touches.groupBy("user_id", "touch_date").agg(F.min("channel").alias("channel"))
    return join_asof(dedupe_transactions(tx), per_day, "user_id", "event_date", "touch_date").select(
        "transaction_id", "user_id", "event_date", "revenue", "touch_date", "channel",
        F.datediff("event_date", "touch_date").alias("days_since_touch"))


def session_days(sessions: DataFrame, ts: str = "session_start") -> DataFrame:
    """Distinct (user_id, day) pairs with a session."""
    return sessions.select("user_id", F.to_date(ts).alias("day")).distinct()


def daily_revenue(tx: DataFrame, users: DataFrame, by=("product_id", "country")) -> DataFrame:
    """Revenue, transaction count and quantity per day and the requested user/product keys."""
    t = dedupe_transactions(tx).join(users.select("user_id", "country", "payer_segment", "platform"), "user_id", "left")
    return (t.groupBy("event_date", *by)
             .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                  F.count(F.lit(1)).alias("transactions"),
                  F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")))


def install_conversion(users: DataFrame, tx: DataFrame, dim: str) -> DataFrame:
    """New users per (install date, dim) and those paying on their install day."""
    paid_days = tx.select("user_id", F.col("event_date").alias("user_start_date")).distinct() \
                  .withColumn("_paid", F.lit(True))
    u = users.join(paid_days, ["user_id", "user_start_date"], "left")
    return (u.groupBy("user_start_date", dim)
             .agg(F.count(F.lit(1)).alias("new_users"), F.count_if(F.col("_paid")).alias("paying"))
             .withColumn("conversion", F.col("paying") / F.col("new_users")))


def weekly_cohorts(users: DataFrame) -> DataFrame:
    """Install-week cohorts with their sizes."""
    u = users.select("user_id", week_start("user_start_date").alias("cohort_week"))
    sizes = u.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return u, sizes


def weekly_retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Share of each install-week cohort active in each later calendar week."""
    u, sizes = weekly_cohorts(users)
    act = (sessions.select("user_id", week_start("session_start").alias("week")).distinct()
                   .join(u, "user_id").where(F.col("week") >= F.col("cohort_week"))
                   .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users")))
    return (act.join(sizes, "cohort_week")
               .select("cohort_week", "week", "cohort_size", "active_users",
                       (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def weekly_revenue(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Revenue, payers and revenue per payer and per cohort user on the install-week x week grid."""
    u, sizes = weekly_cohorts(users)
    t = (dedupe_transactions(tx).select("user_id", week_start("event_date").alias("week"), "revenue")
         .join(u, "user_id").where(F.col("week") >= F.col("cohort_week")))
    agg = t.groupBy("cohort_week", "week").agg(F.count_distinct("user_id").alias("payers"),
                                               F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
    return (agg.join(sizes, "cohort_week")
               .select("cohort_week", "week", "cohort_size", "payers", "revenue",
                       (F.col("revenue").cast("double") / F.col("payers")).alias("revenue_per_payer"),
                       (F.col("revenue").cast("double") / F.col("cohort_size")).alias("revenue_per_user")))


def cohort_ltv_curve(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Cumulative revenue of install-week cohorts by week of life, on a dense week grid.

    A payment's week of life counts whole weeks from the payer's own install
    date; payments dated before install are left out. Each cohort gets weeks
    0 .. the last week its first day can have reached by the latest payment
    date, so the curve runs flat through weeks without payments. Payments
    reduce to one row per (cohort, week of life) before the grid join, and
    the running sum is a window over at most one row per week of a cohort.
    """
    users = users.where(F.col("user_start_date").isNotNull())
    u, sizes = weekly_cohorts(users)
    starts = users.select("user_id", "user_start_date").join(u, "user_id")
    t = dedupe_transactions(tx)
    life = F.floor(F.datediff("event_date", "user_start_date") / 7).cast("int")
    weekly = (t.select("user_id", "event_date", "revenue").join(starts, "user_id")
               .withColumn("life_week", life).where(F.col("life_week") >= 0)
               .groupBy("cohort_week", "life_week")
               .agg(F.count_distinct("user_id").alias("payers"), F.sum("revenue").alias("_rev")))
    horizon = t.agg(F.max("event_date").alias("_end"))
    last_week = F.floor(F.datediff("_end", "cohort_week") / 7).cast("int")
    grid = (sizes.crossJoin(F.broadcast(horizon)).where(F.col("cohort_week") <= F.col("_end"))
                 .select("cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), last_week)).alias("life_week")))
    w = Window.partitionBy("cohort_week").orderBy("life_week").rowsBetween(Window.unboundedPreceding, 0)
    rev = F.coalesce(F.col("_rev"), F.lit(0))
    cum = F.sum(rev).over(w).cast("decimal(18,2)")
    return (grid.join(weekly, ["cohort_week", "life_week"], "left")
                .select("cohort_week", "life_week", "cohort_size",
                        F.coalesce(F.col("payers"), F.lit(0)).alias("payers"),
                        rev.cast("decimal(18,2)").alias("revenue"), cum.alias("cum_revenue"),
                        (cum.cast("double") / F.col("cohort_size")).alias("ltv")))


def daily_kpis(tx: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per transaction date: revenue, payers, DAU, ARPDAU and ARPPU."""
    t = dedupe_transactions(tx)
    rev = t.groupBy("event_date").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                                      F.count_distinct("user_id").alias("payers"))
    dau = (session_days(sessions).groupBy(F.col("day").alias("event_date"))
           .agg(F.count(F.lit(1)).alias("dau")))
    out = rev.join(dau, "event_date", "left").withColumn("dau", F.coalesce("dau", F.lit(0)))
    return out.select("event_date", "revenue", "payers", "dau",
                      F.try_divide(F.col("revenue").cast("double"), F.col("dau").cast("double")).alias("arpdau"),
                      F.try_divide(F.col("revenue").cast("double"), F.col("payers").cast("double")).alias("arppu"))


def clean_platform(users: DataFrame) -> DataFrame:
    return users.withColumn("platform", F.lower(F.trim("platform")))


def join_dims(df: DataFrame, users: DataFrame, cols) -> DataFrame:
    return df.join(users.select("user_id", *cols), "user_id", "left")


__all__ = ["attribute_payments", "dedupe_transactions", "last_touch", "session_days", "daily_revenue", "install_conversion",
           "weekly_retention", "weekly_revenue", "daily_kpis", "clean_platform", "join_dims", "null_safe_join"]
