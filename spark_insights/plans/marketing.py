"""Marketing cohort economics of a web service: visits, purchases and ad costs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import elapsed_seconds, week_start
from ..operators import cohorts
from ..operators.ranks import null_safe_join, percentile_columns
from ..operators.relational import explode_dimensions, share_of_total
from ..session import job_dir
from ..sources.sinks import write_and_read, write_table
from ..sources.tables import count_bad_rows, read_table

OBSERVATION_DATE = dt.date(2024, 10, 31)
HORIZON_DAYS = 14
PAYBACK_HORIZON_DAYS = 7


def _inputs(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "visits"), read_table(spark, base_dir, "purchases"),
            read_table(spark, base_dir, "costs"))


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    visits, purchases, costs = _inputs(spark, base_dir)
    return cohorts.user_profiles(visits, purchases, costs)


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per user with first-touch attributes, payer flag and acquisition cost."""
    return _profiles(spark, base_dir)


_PROFILES_CTE = """
firsts AS (SELECT user_id, min(session_start) AS first_ts FROM visits GROUP BY user_id),
ch AS (SELECT user_id, channel FROM (SELECT user_id, channel, row_number() OVER (PARTITION BY user_id
       ORDER BY session_start, channel) rn FROM visits WHERE channel IS NOT NULL) WHERE rn = 1),
dv AS (SELECT user_id, device FROM (SELECT user_id, device, row_number() OVER (PARTITION BY user_id
       ORDER BY session_start, device) rn FROM visits WHERE device IS NOT NULL) WHERE rn = 1),
rg AS (SELECT user_id, region FROM (SELECT user_id, region, row_number() OVER (PARTITION BY user_id
       ORDER BY session_start, region) rn FROM visits WHERE region IS NOT NULL) WHERE rn = 1),
base AS (SELECT f.user_id, f.first_ts, ch.channel, dv.device, rg.region, CAST(f.first_ts AS DATE) AS dt,
         CAST(date_trunc('month', f.first_ts) AS DATE) AS month,
         f.user_id IN (SELECT user_id FROM purchases) AS payer
         FROM firsts f LEFT JOIN ch USING (user_id) LEFT JOIN dv USING (user_id) LEFT JOIN rg USING (user_id)),
spend AS (SELECT dt, channel, sum(costs) AS spend FROM costs GROUP BY dt, channel),
newu AS (SELECT dt, channel, count(*) AS n FROM base GROUP BY dt, channel),
profiles AS (SELECT b.*, coalesce(CAST(s.spend AS DOUBLE) / n.n, 0.0) AS acquisition_cost
             FROM base b LEFT JOIN spend s ON s.dt = b.dt AND s.channel = b.channel
             LEFT JOIN newu n ON n.dt = b.dt AND n.channel = b.channel)
"""

USER_PROFILES_SQL = "WITH " + _PROFILES_CTE + " SELECT * FROM profiles"


def allocate_acquisition_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each (day, channel) with spend: spend, new users and spend per new user."""
    visits, purchases, costs = _inputs(spark, base_dir)
    prof = cohorts.user_profiles(visits, purchases, costs)
    return cohorts.allocate_cost(prof, costs).select("dt", "channel", "spend", "new_users", "cost_per_user")


ALLOCATE_ACQUISITION_COST_SQL = "WITH " + _PROFILES_CTE + """
SELECT s.dt, s.channel, CAST(s.spend AS DECIMAL(18,2)) AS spend, coalesce(n.n, 0) AS new_users,
       CAST(s.spend AS DOUBLE) / n.n AS cost_per_user
FROM spend s LEFT JOIN newu n ON n.dt = s.dt AND n.channel = s.channel"""

_ELIGIBLE = f"profiles WHERE dt <= DATE '{OBSERVATION_DATE}' - INTERVAL {HORIZON_DAYS - 1} DAY"


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention by payer flag and lifetime day 0..13 for users observable for 14 days."""
    visits, purchases, costs = _inputs(spark, base_dir)
    prof = cohorts.user_profiles(visits, purchases, costs)
    return cohorts.cohort_retention(prof, visits, OBSERVATION_DATE, HORIZON_DAYS)


COHORT_RETENTION_SQL = "WITH " + _PROFILES_CTE + f""",
elig AS (SELECT * FROM {_ELIGIBLE}),
sizes AS (SELECT payer, count(*) AS cohort_size FROM elig GROUP BY payer),
act AS (SELECT DISTINCT e.payer, e.user_id,
          CAST(floor(date_diff('microsecond', e.first_ts, v.session_start) / 86400000000.0) AS INT) AS lifetime
        FROM elig e JOIN visits v USING (user_id)),
cnt AS (SELECT payer, lifetime, count(*) AS active FROM act GROUP BY payer, lifetime)
SELECT s.payer, CAST(g.lifetime AS INT) AS lifetime, s.cohort_size,
       coalesce(c.active, 0) / s.cohort_size AS retention
FROM sizes s CROSS JOIN range(0, {HORIZON_DAYS}) g(lifetime)
LEFT JOIN cnt c ON c.payer = s.payer AND c.lifetime = g.lifetime"""


def cohort_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative first-purchase conversion of all eligible users by lifetime day."""
    visits, purchases, costs = _inputs(spark, base_dir)
    prof = cohorts.user_profiles(visits, purchases, costs)
    return cohorts.cohort_conversion(prof, purchases, OBSERVATION_DATE, HORIZON_DAYS).select(
        "lifetime", "cohort_size", "conversion")


COHORT_CONVERSION_SQL = "WITH " + _PROFILES_CTE + f""",
elig AS (SELECT * FROM {_ELIGIBLE}),
fb AS (SELECT user_id, min(event_dt) AS first_buy FROM purchases GROUP BY user_id),
lt AS (SELECT CAST(floor(date_diff('microsecond', e.first_ts, fb.first_buy) / 86400000000.0) AS INT) AS lifetime
       FROM elig e JOIN fb USING (user_id))
SELECT CAST(g.lifetime AS INT) AS lifetime, (SELECT count(*) FROM elig) AS cohort_size,
       (SELECT count(*) FROM lt WHERE lt.lifetime BETWEEN 0 AND g.lifetime) / (SELECT count(*) FROM elig) AS conversion
FROM range(0, {HORIZON_DAYS}) g(lifetime)"""


def cohort_ltv_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """LTV, CAC and ROI of all eligible users by lifetime day 0..13."""
    visits, purchases, costs = _inputs(spark, base_dir)
    prof = cohorts.user_profiles(visits, purchases, costs)
    return cohorts.cohort_ltv(prof, purchases, OBSERVATION_DATE, HORIZON_DAYS).select(
        "lifetime", "cohort_size", "ltv", "cac", "roi")


COHORT_LTV_ROI_SQL = "WITH " + _PROFILES_CTE + f""",
elig AS (SELECT * FROM {_ELIGIBLE}),
pl AS (SELECT CAST(floor(date_diff('microsecond', e.first_ts, p.event_dt) / 86400000000.0) AS INT) AS lifetime,
              p.revenue FROM elig e JOIN purchases p USING (user_id)),
g AS (SELECT CAST(l AS INT) AS lifetime FROM range(0, {HORIZON_DAYS}) t(l)),
agg AS (SELECT g.lifetime, (SELECT count(*) FROM elig) AS cohort_size,
          coalesce((SELECT sum(CAST(revenue AS DOUBLE)) FROM pl WHERE pl.lifetime BETWEEN 0 AND g.lifetime), 0)
            / (SELECT count(*) FROM elig) AS ltv,
          (SELECT avg(acquisition_cost) FROM elig) AS cac FROM g)
SELECT lifetime, cohort_size, ltv, cac, CASE WHEN cac <> 0 THEN ltv / cac END AS roi FROM agg"""


def cohort_dynamics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-13 metrics per (channel, acquisition date), with 7-cohort trailing means."""
    visits, purchases, costs = _inputs(spark, base_dir)
    prof = cohorts.user_profiles(visits, purchases, costs)
    return cohorts.cohort_dynamics(prof, visits, purchases, OBSERVATION_DATE, HORIZON_DAYS, "channel", 7)


COHORT_DYNAMICS_SQL = "WITH " + _PROFILES_CTE + f""",
elig AS (SELECT * FROM {_ELIGIBLE}),
grp AS (SELECT channel, dt, count(*) AS cohort_size, avg(acquisition_cost) AS cac FROM elig GROUP BY channel, dt),
act AS (SELECT e.channel, e.dt, count(DISTINCT e.user_id) AS active FROM elig e JOIN visits v USING (user_id)
        WHERE floor(date_diff('microsecond', e.first_ts, v.session_start) / 86400000000.0) = {HORIZON_DAYS - 1}
        GROUP BY e.channel, e.dt),
rev AS (SELECT e.channel, e.dt, sum(CAST(p.revenue AS DOUBLE)) AS revenue FROM elig e JOIN purchases p USING (user_id)
        WHERE floor(date_diff('microsecond', e.first_ts, p.event_dt) / 86400000000.0) BETWEEN 0 AND {HORIZON_DAYS - 1}
        GROUP BY e.channel, e.dt),
m AS (SELECT g.channel, g.dt, g.cohort_size, coalesce(a.active, 0) / g.cohort_size AS retention_13,
        coalesce(r.revenue, 0) / g.cohort_size AS ltv_13, g.cac,
        CASE WHEN g.cac <> 0 THEN (coalesce(r.revenue, 0) / g.cohort_size) / g.cac END AS roi_13
      FROM grp g LEFT JOIN act a ON a.channel IS NOT DISTINCT FROM g.channel AND a.dt = g.dt
      LEFT JOIN rev r ON r.channel IS NOT DISTINCT FROM g.channel AND r.dt = g.dt)
SELECT *,
  CASE WHEN count(*) OVER w = 7 THEN avg(retention_13) OVER w END AS retention_13_smooth,
  CASE WHEN count(*) OVER w = 7 THEN avg(ltv_13) OVER w END AS ltv_13_smooth,
  CASE WHEN count(*) OVER w = 7 THEN avg(cac) OVER w END AS cac_smooth,
  CASE WHEN count(*) OVER w = 7 THEN avg(roi_13) OVER w END AS roi_13_smooth
FROM m WINDOW w AS (PARTITION BY channel ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def payer_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, payers and payer percentage per value of region, device and channel."""
    prof = _profiles(spark, base_dir)
    long = explode_dimensions(prof, ["region", "device", "channel"])
    return (long.groupBy("dimension", "value")
                .agg(F.count(F.lit(1)).alias("users"), F.count_if("payer").alias("payers"))
                .withColumn("payer_pct", 100.0 * F.col("payers") / F.col("users")))


PAYER_SHARE_SQL = "WITH " + _PROFILES_CTE + """,
long AS (SELECT 'region' AS dimension, region AS value, payer FROM profiles
         UNION ALL SELECT 'device', device, payer FROM profiles
         UNION ALL SELECT 'channel', channel, payer FROM profiles)
SELECT dimension, value, count(*) AS users, count(*) FILTER (WHERE payer) AS payers,
       100.0 * count(*) FILTER (WHERE payer) / count(*) AS payer_pct
FROM long GROUP BY dimension, value"""


def spend_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad spend per channel overall, per ISO week and per month, with shares of the period."""
    costs = read_table(spark, base_dir, "costs")
    grains = F.array(
        F.struct(F.lit("total").alias("g"), F.lit(None).cast("date").alias("p")),
        F.struct(F.lit("week").alias("g"), week_start("dt").alias("p")),
        F.struct(F.lit("month").alias("g"), F.trunc("dt", "month").alias("p")))
    per = (costs.withColumn("_gp", F.explode(grains))
                .groupBy(F.col("_gp.g").alias("grain"), F.col("_gp.p").alias("period_start"), "channel")
                .agg(F.sum("costs").cast("decimal(18,2)").alias("spend")))
    return share_of_total(per, "spend", ["grain", "period_start"]).select(
        "grain", "period_start", "channel", "spend", "share_pct")


SPEND_BY_PERIOD_SQL = """
WITH long AS (SELECT 'total' AS grain, CAST(NULL AS DATE) AS period_start, channel, costs FROM costs
  UNION ALL SELECT 'week', CAST(date_trunc('week', dt) AS DATE), channel, costs FROM costs
  UNION ALL SELECT 'month', CAST(date_trunc('month', dt) AS DATE), channel, costs FROM costs),
agg AS (SELECT grain, period_start, channel, sum(costs) AS spend FROM long GROUP BY ALL)
SELECT grain, period_start, channel, CAST(spend AS DECIMAL(18,2)) AS spend,
  100.0 * CAST(spend AS DOUBLE) / sum(CAST(spend AS DOUBLE)) OVER (PARTITION BY grain, period_start) AS share_pct
FROM agg"""


def cac_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean acquisition cost of paid users: per channel and day, per channel, and overall."""
    prof = _profiles(spark, base_dir)
    paid = prof.where(F.col("channel").isNotNull() & (F.col("channel") != "organic"))
    roll = paid.rollup("channel", "dt").agg(F.count(F.lit(1)).alias("users"), F.avg("acquisition_cost").alias("cac"),
                                            F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "channel").otherwise("all")
    return roll.select(level.alias("level"), "channel", "dt", "users", "cac")


CAC_BY_CHANNEL_SQL = "WITH " + _PROFILES_CTE + """,
paid AS (SELECT * FROM profiles WHERE channel IS NOT NULL AND channel <> 'organic')
SELECT 'day' AS level, channel, dt, count(*) AS users, avg(acquisition_cost) AS cac FROM paid GROUP BY channel, dt
UNION ALL SELECT 'channel', channel, NULL, count(*), avg(acquisition_cost) FROM paid GROUP BY channel
UNION ALL SELECT 'all', NULL, NULL, count(*), avg(acquisition_cost) FROM paid"""


def channel_region_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and payers per (region, channel) and each channel's share of its region's users."""
    prof = _profiles(spark, base_dir)
    agg = (prof.groupBy("region", "channel")
               .agg(F.count(F.lit(1)).alias("users"), F.count_if("payer").alias("payers"))
               .withColumn("payer_pct", 100.0 * F.col("payers") / F.col("users")))
    return share_of_total(agg, "users", ["region"], "users_share_pct")


CHANNEL_REGION_PAYERS_SQL = "WITH " + _PROFILES_CTE + """
SELECT region, channel, count(*) AS users, count(*) FILTER (WHERE payer) AS payers,
  100.0 * count(*) FILTER (WHERE payer) / count(*) AS payer_pct,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY region) AS users_share_pct
FROM profiles GROUP BY region, channel"""


def segment_payback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day LTV, CAC, ROI and payback day per device, region and channel, with and without organic."""
    visits, purchases, costs = _inputs(spark, base_dir)
    prof = cohorts.user_profiles(visits, purchases, costs)
    return cohorts.segment_payback(prof, purchases, OBSERVATION_DATE, PAYBACK_HORIZON_DAYS)


SEGMENT_PAYBACK_SQL = "WITH " + _PROFILES_CTE + f""",
elig AS (SELECT * FROM profiles WHERE dt <= DATE '{OBSERVATION_DATE}' - INTERVAL {PAYBACK_HORIZON_DAYS - 1} DAY),
units AS (SELECT o.inc AS organic_included, d.dimension, d.value, e.user_id, e.first_ts, e.acquisition_cost
  FROM elig e, (VALUES (true), (false)) o(inc),
  LATERAL (SELECT 'device' AS dimension, e.device AS value UNION ALL SELECT 'region', e.region
           UNION ALL SELECT 'channel', e.channel) d
  WHERE o.inc OR e.channel IS DISTINCT FROM 'organic'),
sizes AS (SELECT organic_included, dimension, value, count(*) AS users, avg(acquisition_cost) AS cac
          FROM units GROUP BY ALL),
rev AS (SELECT u.organic_included, u.dimension, u.value,
          CAST(floor(date_diff('microsecond', u.first_ts, p.event_dt) / 86400000000.0) AS INT) AS lifetime,
          CAST(p.revenue AS DOUBLE) AS revenue
        FROM units u JOIN purchases p USING (user_id)),
days AS (SELECT s.*, CAST(g.l AS INT) AS lifetime,
          coalesce((SELECT sum(r.revenue) FROM rev r WHERE r.organic_included = s.organic_included
             AND r.dimension = s.dimension AND r.value IS NOT DISTINCT FROM s.value
             AND r.lifetime BETWEEN 0 AND g.l), 0) / s.users AS ltv
         FROM sizes s CROSS JOIN range(0, {PAYBACK_HORIZON_DAYS}) g(l))
SELECT organic_included, dimension, value, any_value(users) AS users, any_value(cac) AS cac,
  max(ltv) FILTER (WHERE lifetime = {PAYBACK_HORIZON_DAYS - 1}) AS ltv_7,
  max(CASE WHEN cac <> 0 THEN ltv / cac END) FILTER (WHERE lifetime = {PAYBACK_HORIZON_DAYS - 1}) AS roi_7,
  CAST(min(lifetime) FILTER (WHERE cac <> 0 AND ltv / cac >= 1) AS INT) AS payback_day
FROM days GROUP BY organic_included, dimension, value"""


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: new users and their conversion, active users, share of actives, new-to-active ratio."""
    visits, purchases, costs = _inputs(spark, base_dir)
    prof = cohorts.user_profiles(visits, purchases, costs)
    new = prof.groupBy("channel").agg(F.count(F.lit(1)).alias("new_users"), F.count_if("payer").alias("converted"))
    act = visits.select("channel", "user_id").distinct().groupBy("channel").agg(F.count(F.lit(1)).alias("active_users"))
    total_active = visits.agg(F.count_distinct("user_id").alias("_all"))
    out = null_safe_join(act, new, ["channel"], "left").crossJoin(total_active)
    return out.select(
        "channel", F.coalesce("new_users", F.lit(0)).alias("new_users"), F.coalesce("converted", F.lit(0)).alias("converted"),
        F.try_divide(F.col("converted").cast("double"), F.col("new_users").cast("double")).alias("conversion"),
        "active_users", (100.0 * F.col("active_users") / F.col("_all")).alias("active_share_pct"),
        (F.coalesce("new_users", F.lit(0)) / F.col("active_users")).alias("new_to_active"))


SOURCE_MIX_SQL = "WITH " + _PROFILES_CTE + """,
new AS (SELECT channel, count(*) AS new_users, count(*) FILTER (WHERE payer) AS converted FROM profiles GROUP BY channel),
act AS (SELECT channel, count(DISTINCT user_id) AS active_users FROM visits GROUP BY channel)
SELECT a.channel, coalesce(n.new_users, 0) AS new_users, coalesce(n.converted, 0) AS converted,
  n.converted / n.new_users AS conversion, a.active_users,
  100.0 * a.active_users / (SELECT count(DISTINCT user_id) FROM visits) AS active_share_pct,
  coalesce(n.new_users, 0) / a.active_users AS new_to_active
FROM act a LEFT JOIN new n ON n.channel IS NOT DISTINCT FROM a.channel"""


def period_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly revenue per region against the previous calendar week, worst drop marked."""
    visits, purchases, costs = _inputs(spark, base_dir)
    prof = cohorts.user_profiles(visits, purchases, costs).select("user_id", "region")
    weekly = (purchases.join(prof, "user_id", "left")
                       .groupBy("region", week_start("event_dt").alias("week"))
                       .agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue")))
    prev = weekly.select("region", F.date_add("week", 7).alias("week"), F.col("revenue").alias("prev_revenue"))
    out = null_safe_join(weekly, prev, ["region", "week"], "left")
    out = (out.withColumn("prev_revenue", F.coalesce("prev_revenue", F.lit(0).cast("decimal(18,2)")))
              .withColumn("change", (F.col("revenue") - F.col("prev_revenue")).cast("decimal(18,2)"))
              .withColumn("change_pct", F.when(F.col("prev_revenue") != 0,
                                               100.0 * F.col("change").cast("double") / F.col("prev_revenue").cast("double"))))
    worst = (out.where(F.col("change") < 0).groupBy("region")
                .agg(F.min(F.struct("change", "week"))["week"].alias("_wk")))
    out = null_safe_join(out, worst, ["region"], "left")
    return out.select("region", "week", "revenue", "prev_revenue", "change", "change_pct",
                      F.coalesce(F.col("week") == F.col("_wk"), F.lit(False)).alias("worst"))


PERIOD_CHANGE_SQL = "WITH " + _PROFILES_CTE + """,
wk AS (SELECT pr.region, CAST(date_trunc('week', p.event_dt) AS DATE) AS week, sum(p.revenue) AS revenue
       FROM purchases p LEFT JOIN profiles pr USING (user_id) GROUP BY ALL),
chg AS (SELECT a.region, a.week, CAST(a.revenue AS DECIMAL(18,2)) AS revenue,
          CAST(coalesce(b.revenue, 0) AS DECIMAL(18,2)) AS prev_revenue,
          CAST(a.revenue - coalesce(b.revenue, 0) AS DECIMAL(18,2)) AS change,
          CASE WHEN coalesce(b.revenue, 0) <> 0 THEN 100.0 * CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS change_pct
       FROM wk a LEFT JOIN wk b ON b.region IS NOT DISTINCT FROM a.region AND b.week = a.week - INTERVAL 7 DAY),
rk AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY change, week) AS rn FROM chg)
SELECT region, CAST(week AS DATE) AS week, revenue, prev_revenue, change, change_pct, (rn = 1 AND change < 0) AS worst FROM rk"""


def activity_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of users by their number of distinct visit rows."""
    visits = read_table(spark, base_dir, "visits").distinct()
    per_user = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))
    dist = per_user.groupBy("visits").agg(F.count(F.lit(1)).alias("users"))
    return share_of_total(dist, "users")


ACTIVITY_FREQUENCY_SQL = """
WITH u AS (SELECT user_id, count(*) AS visits FROM (SELECT DISTINCT * FROM visits) GROUP BY user_id)
SELECT visits, count(*) AS users, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct FROM u GROUP BY visits"""


def session_duration_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session length statistics per device, with sessions lacking a valid end counted."""
    visits = read_table(spark, base_dir, "visits")
    dur = visits.withColumn("duration", elapsed_seconds("session_start", "session_end"))
    valid = F.col("duration").isNotNull() & (F.col("session_end") >= F.col("session_start"))
    base = dur.groupBy("device").agg(F.count(F.lit(1)).alias("sessions"), F.count_if(~F.coalesce(valid, F.lit(False))).alias("invalid"),
                                     F.avg(F.when(valid, F.col("duration"))).alias("mean"))
    pct = percentile_columns(dur.where(valid), "duration", {"median": 0.5, "p95": 0.95}, by=["device"])
    return null_safe_join(base, pct, ["device"], "left").select("device", "sessions", "invalid", "mean", "median", "p95")


SESSION_DURATION_PROFILE_SQL = """
WITH d AS (SELECT device, date_diff('microsecond', session_start, session_end) / 1e6 AS duration,
             session_end IS NOT NULL AND session_end >= session_start AS valid FROM visits)
SELECT device, count(*) AS sessions, count(*) FILTER (WHERE NOT valid) AS invalid,
  avg(duration) FILTER (WHERE valid) AS mean,
  quantile_cont(duration, 0.5) FILTER (WHERE valid) AS median,
  quantile_cont(duration, 0.95) FILTER (WHERE valid) AS p95
FROM d GROUP BY device"""


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit rows that occur more than once, with their copy count."""
    visits = read_table(spark, base_dir, "visits")
    return (visits.groupBy(*visits.columns).agg(F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") > 1).withColumn("extra", F.col("copies") - 1))


DUPLICATE_REPORT_SQL = """
SELECT user_id, region, device, channel, session_start, session_end, count(*) AS copies, count(*) - 1 AS extra
FROM visits GROUP BY ALL HAVING count(*) > 1"""


def marketing_payback_study(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole cohort-economics job; returns the channel payback table and writes every table it uses.

    Writes (overwriting earlier runs): a data-quality report, user profiles,
    and long-form retention, conversion, LTV and ROI tables by payer,
    channel, device and region, then the per-channel payback summary.
    """
    out = job_dir(spark, "marketing_payback_study", output_dir)
    visits, purchases, costs = _inputs(spark, base_dir)
    quality = (count_bad_rows(visits, ["user_id", "session_start", "channel"],
                              {"end_before_start": F.col("session_end") < F.col("session_start")})
               .withColumn("table", F.lit("visits")))
    write_table(quality, f"{out}/quality_visits")
    write_table(count_bad_rows(purchases, ["user_id", "event_dt", "revenue"]), f"{out}/quality_purchases")
    write_table(count_bad_rows(costs, ["dt", "channel", "costs"]), f"{out}/quality_costs")

    prof = write_and_read(spark, cohorts.user_profiles(visits, purchases, costs), f"{out}/profiles")
    tables = []
    for dim in ["payer", "channel", "device", "region"]:
        value = F.col(dim).cast("string").alias("value")
        ret = cohorts.cohort_retention(prof, visits, OBSERVATION_DATE, HORIZON_DAYS, dims=[dim])
        ret = ret.select(F.lit(dim).alias("dimension"), value, "payer", "lifetime",
                         "cohort_size", "retention")
        conv = cohorts.cohort_conversion(prof, purchases, OBSERVATION_DATE, HORIZON_DAYS, dims=[dim])
        conv = conv.select(F.lit(dim).alias("dimension"), value, "lifetime", "cohort_size",
                           "conversion")
        ltv = cohorts.cohort_ltv(prof, purchases, OBSERVATION_DATE, HORIZON_DAYS, dims=[dim])
        ltv = ltv.select(F.lit(dim).alias("dimension"), value, "lifetime", "cohort_size",
                         "ltv", "cac", "roi")
        tables.append((ret, conv, ltv))
    from functools import reduce
    for i, name in enumerate(["retention", "conversion", "ltv_roi"]):
        write_table(reduce(lambda a, b: a.unionByName(b), [t[i] for t in tables]), f"{out}/{name}")

    elig = cohorts.eligible(prof, OBSERVATION_DATE, HORIZON_DAYS)
    base = elig.groupBy("channel").agg(F.count(F.lit(1)).alias("users"), F.avg("acquisition_cost").alias("cac"))
    life = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("ts")) / F.lit(86_400_000_000))
    rev = (purchases.select("user_id", F.col("event_dt").alias("ts"), "revenue")
                    .join(elig.select("user_id", "first_ts", "channel"), "user_id")
                    .where(life.between(0, HORIZON_DAYS - 1)))
    rev_agg = rev.groupBy("channel").agg(F.sum(F.col("revenue").cast("double")).alias("_rev"),
                                         F.count_distinct("user_id").alias("_buyers"))
    ret1 = (visits.select("user_id", F.col("session_start").alias("ts"))
                  .join(elig.select("user_id", "first_ts", "channel"), "user_id").where(life == 1)
                  .groupBy("channel").agg(F.count_distinct("user_id").alias("_ret1")))
    summary = null_safe_join(null_safe_join(base, rev_agg, ["channel"], "left"), ret1, ["channel"], "left")
    summary = summary.select(
        "channel", "users", "cac",
        (F.coalesce("_rev", F.lit(0.0)) / F.col("users")).alias("ltv_14"),
        F.when(F.col("cac") != 0, F.coalesce("_rev", F.lit(0.0)) / F.col("users") / F.col("cac")).alias("roi_14"),
        (F.coalesce("_ret1", F.lit(0)) / F.col("users")).alias("retention_1"),
        (F.coalesce("_buyers", F.lit(0)) / F.col("users")).alias("conversion_14"))
    return write_and_read(spark, summary, f"{out}/payback_by_channel")


MARKETING_PAYBACK_STUDY_SQL = "WITH " + _PROFILES_CTE + f""",
elig AS (SELECT * FROM {_ELIGIBLE}),
rv AS (SELECT e.channel, sum(CAST(p.revenue AS DOUBLE)) AS rev, count(DISTINCT e.user_id) AS buyers
       FROM elig e JOIN purchases p USING (user_id)
       WHERE floor(date_diff('microsecond', e.first_ts, p.event_dt) / 86400000000.0) BETWEEN 0 AND {HORIZON_DAYS - 1}
       GROUP BY e.channel),
r1 AS (SELECT e.channel, count(DISTINCT e.user_id) AS ret1 FROM elig e JOIN visits v USING (user_id)
       WHERE floor(date_diff('microsecond', e.first_ts, v.session_start) / 86400000000.0) = 1 GROUP BY e.channel),
b AS (SELECT channel, count(*) AS users, avg(acquisition_cost) AS cac FROM elig GROUP BY channel)
SELECT b.channel, b.users, b.cac, coalesce(rv.rev, 0) / b.users AS ltv_14,
  CASE WHEN b.cac <> 0 THEN coalesce(rv.rev, 0) / b.users / b.cac END AS roi_14,
  coalesce(r1.ret1, 0) / b.users AS retention_1, coalesce(rv.buyers, 0) / b.users AS conversion_14
FROM b LEFT JOIN rv ON rv.channel IS NOT DISTINCT FROM b.channel LEFT JOIN r1 ON r1.channel IS NOT DISTINCT FROM b.channel"""
