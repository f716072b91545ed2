"""Cohort economics: user profiles, acquisition cost, retention, conversion, LTV and ROI.

Every function works on long-form tables ``(dims..., lifetime, ...)`` and
joins on ``user_id`` after aggregating, so a heavy user is combined map-side
and adaptive execution can split skewed join partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import elapsed_days, month_start
from .ranks import materialize, null_safe_join
from .relational import first_non_null_by_time

ALL_USERS = "All users"


def user_profiles(visits: DataFrame, purchases: DataFrame, costs: DataFrame) -> DataFrame:
    """One row per user: first visit, its channel/device/region, day, month, payer flag and cost.

    Channel, device and region are the first non-null values in session
    order (smallest value among equal starts). ``payer`` means any purchase
    at any time. Cost is the day's channel spend split equally over that
    day's new users of the channel; users without matching spend get 0.
    """
    first = visits.groupBy("user_id").agg(
        F.min("session_start").alias("first_ts"),
        *first_non_null_by_time(visits, "user_id", "session_start", ["channel", "device", "region"]))
    prof = (first.withColumn("dt", F.to_date("first_ts"))
                 .withColumn("month", month_start("first_ts")))
    payers = purchases.select("user_id").distinct().withColumn("payer", F.lit(True))
    prof = prof.join(payers, "user_id", "left").withColumn("payer", F.coalesce("payer", F.lit(False)))
    prof = materialize(prof, "user-profiles")  # read twice here and often by the caller; the visits are aggregated once
    alloc = allocate_cost(prof, costs).select("dt", "channel", "cost_per_user")
    prof = prof.join(alloc, ["dt", "channel"], "left")
    return prof.select("user_id", "first_ts", "channel", "device", "region", "dt", "month", "payer",
                       F.coalesce(F.col("cost_per_user"), F.lit(0.0)).alias("acquisition_cost"))


def allocate_cost(profiles: DataFrame, costs: DataFrame) -> DataFrame:
    """Per (dt, channel) with spend: summed spend, new users and spend per new user.

    Duplicate cost rows add up; spend on a day without new users stays with
    ``cost_per_user`` null. Both sides are reduced to one row per day and
    channel before the join, so the join is tiny whatever the user count.
    """
    spend = costs.groupBy("dt", "channel").agg(F.sum("costs").cast("decimal(18,2)").alias("spend"))
    new = profiles.groupBy("dt", "channel").agg(F.count(F.lit(1)).alias("new_users"))
    out = spend.join(new, ["dt", "channel"], "left").withColumn("new_users", F.coalesce("new_users", F.lit(0)))
    return out.withColumn("cost_per_user", F.try_divide(F.col("spend").cast("double"), F.col("new_users").cast("double")))


def eligible(profiles: DataFrame, observation_date, horizon_days: int, ignore_horizon: bool = False) -> DataFrame:
    """Profiles acquired early enough to be observed for the whole horizon."""
    obs = _as_date(observation_date)
    last = obs if ignore_horizon else obs - dt.timedelta(days=horizon_days - 1)
    return profiles.where(F.col("dt") <= F.lit(last))


def _as_date(d):
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _grid(groups: DataFrame, horizon_days: int) -> DataFrame:
    return groups.withColumn("lifetime", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))


def _with_group(df: DataFrame, dims) -> tuple[DataFrame, list[str]]:
    dims = list(dims)
    if dims:
        return df, dims
    return df.withColumn("cohort", F.lit(ALL_USERS)), ["cohort"]


def cohort_retention(profiles: DataFrame, visits: DataFrame, observation_date, horizon_days: int,
                     dims=(), ignore_horizon: bool = False, by_date: bool = False) -> DataFrame:
    """Share of each cohort with a visit on each lifetime day 0..horizon-1, split by payer first.

    Lifetime is whole days elapsed since the first visit. Lifetimes without
    any activity appear with retention 0.
    """
    dims = ["payer"] + [d for d in dims if d != "payer"] + (["dt"] if by_date else [])
    prof = eligible(profiles, observation_date, horizon_days, ignore_horizon)
    sizes = prof.groupBy(*dims).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (visits.select("user_id", "session_start")
                    .join(prof.select("user_id", "first_ts", *dims), "user_id")
                    .withColumn("lifetime", elapsed_days("first_ts", "session_start"))
                    .where(F.col("lifetime").between(0, horizon_days - 1))
                    .select("user_id", "lifetime", *dims).distinct()
                    .groupBy(*dims, "lifetime").agg(F.count(F.lit(1)).alias("active")))
    grid = _grid(sizes, horizon_days)
    out = null_safe_join(grid, active, dims + ["lifetime"], "left")
    return out.select(*dims, F.col("lifetime").cast("int").alias("lifetime"), "cohort_size",
                      (F.coalesce(F.col("active"), F.lit(0)) / F.col("cohort_size")).alias("retention"))


def cohort_conversion(profiles: DataFrame, purchases: DataFrame, observation_date, horizon_days: int,
                      dims=(), ignore_horizon: bool = False, by_date: bool = False) -> DataFrame:
    """Cumulative share of each cohort whose first purchase falls on or before each lifetime day.

    A first purchase dated before the first visit counts on no day.
    """
    prof = eligible(profiles, observation_date, horizon_days, ignore_horizon)
    prof, dims = _with_group(prof, list(dims) + (["dt"] if by_date else []))
    sizes = prof.groupBy(*dims).agg(F.count(F.lit(1)).alias("cohort_size"))
    first_buy = purchases.groupBy("user_id").agg(F.min("event_dt").alias("first_buy"))
    conv = (prof.select("user_id", "first_ts", *dims).join(first_buy, "user_id")
                .withColumn("lifetime", elapsed_days("first_ts", "first_buy"))
                .where(F.col("lifetime").between(0, horizon_days - 1))
                .groupBy(*dims, "lifetime").agg(F.count(F.lit(1)).alias("buyers")))
    grid = null_safe_join(_grid(sizes, horizon_days), conv, dims + ["lifetime"], "left")
    w = Window.partitionBy(*dims).orderBy("lifetime").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(*dims, F.col("lifetime").cast("int").alias("lifetime"), "cohort_size",
                       (F.sum(F.coalesce("buyers", F.lit(0))).over(w) / F.col("cohort_size")).alias("conversion"))


def cohort_ltv(profiles: DataFrame, purchases: DataFrame, observation_date, horizon_days: int,
               dims=(), ignore_horizon: bool = False, by_date: bool = False) -> DataFrame:
    """Cumulative revenue per cohort user by lifetime day, with CAC and ROI = LTV / CAC.

    Every purchase row counts. Purchases outside lifetime 0..horizon-1 are
    ignored. ROI is null when the cohort's mean acquisition cost is 0.
    """
    prof = eligible(profiles, observation_date, horizon_days, ignore_horizon)
    prof, dims = _with_group(prof, list(dims) + (["dt"] if by_date else []))
    sizes = prof.groupBy(*dims).agg(F.count(F.lit(1)).alias("cohort_size"),
                                    F.avg("acquisition_cost").alias("cac"))
    rev = (purchases.groupBy("user_id", "event_dt").agg(F.sum("revenue").alias("revenue"))
                    .join(prof.select("user_id", "first_ts", *dims), "user_id")
                    .withColumn("lifetime", elapsed_days("first_ts", "event_dt"))
                    .where(F.col("lifetime").between(0, horizon_days - 1))
                    .groupBy(*dims, "lifetime").agg(F.sum("revenue").alias("revenue")))
    grid = null_safe_join(_grid(sizes, horizon_days), rev, dims + ["lifetime"], "left")
    w = Window.partitionBy(*dims).orderBy("lifetime").rowsBetween(Window.unboundedPreceding, 0)
    ltv = F.sum(F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))).over(w) / F.col("cohort_size")
    out = grid.select(*dims, F.col("lifetime").cast("int").alias("lifetime"), "cohort_size",
                      ltv.alias("ltv"), "cac")
    return out.withColumn("roi", F.when(F.col("cac") != 0, F.col("ltv") / F.col("cac")))


def cohort_dynamics(profiles: DataFrame, visits: DataFrame, purchases: DataFrame, observation_date,
                    horizon_days: int, dim: str = "channel", window: int = 7) -> DataFrame:
    """Last-day retention, LTV, CAC and ROI per (dim, acquisition date), with trailing means.

    A smoothed value is the mean over the current and previous ``window - 1``
    cohort dates of the same series, null until ``window`` non-null values
    are available.
    """
    last = horizon_days - 1
    ret = cohort_retention(profiles, visits, observation_date, horizon_days, dims=[dim], by_date=True)
    ret = (ret.where(F.col("lifetime") == last)
              .groupBy(dim, "dt").agg((F.sum(F.col("retention") * F.col("cohort_size")) /
                                       F.sum("cohort_size")).alias("retention_13")))
    ltv = (cohort_ltv(profiles, purchases, observation_date, horizon_days, dims=[dim], by_date=True)
           .where(F.col("lifetime") == last)
           .select(dim, "dt", "cohort_size", F.col("ltv").alias("ltv_13"), "cac", F.col("roi").alias("roi_13")))
    out = null_safe_join(ltv, ret, [dim, "dt"], "left")
    w = Window.partitionBy(dim).orderBy("dt").rowsBetween(-(window - 1), 0)
    cols = ["retention_13", "ltv_13", "cac", "roi_13"]
    smooth = {f"{c}_smooth": F.when(F.count(F.lit(1)).over(w) == window, F.avg(c).over(w)) for c in cols}
    return out.select(dim, "dt", "cohort_size", *cols).withColumns(smooth)


def segment_payback(profiles: DataFrame, purchases: DataFrame, observation_date, horizon_days: int,
                    dims=("device", "region", "channel"), organic_channel: str = "organic") -> DataFrame:
    """LTV, CAC, ROI at the horizon and the first lifetime day with ROI >= 1, per dimension value.

    Computed twice: with all users and without the organic channel
    (``organic_included`` true / false).
    """
    prof = eligible(profiles, observation_date, horizon_days)
    flags = F.when(F.col("channel").eqNullSafe(F.lit(organic_channel)), F.array(F.lit(True))) \
             .otherwise(F.array(F.lit(True), F.lit(False)))
    pairs = F.array(*[F.struct(F.lit(d).alias("d"), F.col(d).cast("string").alias("v")) for d in dims])
    units = (prof.withColumn("organic_included", F.explode(flags))
                 .withColumn("_dv", F.explode(pairs))
                 .select("user_id", "first_ts", "acquisition_cost", "organic_included",
                         F.col("_dv.d").alias("dimension"), F.col("_dv.v").alias("value")))
    keys = ["organic_included", "dimension", "value"]
    sizes = units.groupBy(*keys).agg(F.count(F.lit(1)).alias("users"), F.avg("acquisition_cost").alias("cac"))
    user_rev = (purchases.join(prof.select("user_id", "first_ts"), "user_id")
                .withColumn("lifetime", elapsed_days("first_ts", "event_dt"))
                .where(F.col("lifetime").between(0, horizon_days - 1))
                .groupBy("user_id", "lifetime").agg(F.sum("revenue").alias("revenue")))
    rev = (units.select("user_id", *keys).join(user_rev, "user_id")
                .groupBy(*keys, "lifetime").agg(F.sum("revenue").alias("revenue")))
    grid = null_safe_join(_grid(sizes, horizon_days), rev, keys + ["lifetime"], "left")
    w = Window.partitionBy(*keys).orderBy("lifetime").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.withColumn("ltv", F.sum(F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))).over(w) / F.col("users"))
    cum = cum.withColumn("roi", F.when(F.col("cac") != 0, F.col("ltv") / F.col("cac")))
    return (cum.groupBy(*keys).agg(
                F.first("users").alias("users"), F.first("cac").alias("cac"),
                F.max(F.when(F.col("lifetime") == horizon_days - 1, F.col("ltv"))).alias("ltv_7"),
                F.max(F.when(F.col("lifetime") == horizon_days - 1, F.col("roi"))).alias("roi_7"),
                F.min(F.when(F.col("roi") >= 1, F.col("lifetime"))).cast("int").alias("payback_day")))
