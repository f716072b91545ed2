"""Revenue metrics and install attribution of a mobile game."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attribution as attr
from ..operators.ranks import null_safe_join
from ..operators.relational import explode_dimensions, month_changes, steepest_fall
from ..session import job_dir
from ..sources.sinks import write_and_read, write_table
from ..sources.tables import read_table

SEGMENT_START = dt.date(2024, 6, 1)
SEGMENT_END = dt.date(2024, 8, 31)


def _t(spark, base, name):
    return read_table(spark, base, name)


_TX = "tx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) rn FROM transactions) WHERE rn = 1)"
_LT = """pd AS (SELECT user_id, touch_date, min(channel) AS channel FROM users_touches GROUP BY ALL),
lt AS (SELECT u.user_id, u.user_start_date, b.touch_date, b.channel FROM user_info u LEFT JOIN (
  SELECT user_id, touch_date, channel FROM (SELECT p.*, row_number() OVER (PARTITION BY p.user_id
    ORDER BY p.touch_date DESC, p.channel) rn FROM pd p JOIN user_info u USING (user_id)
    WHERE p.touch_date <= u.user_start_date) WHERE rn = 1) b USING (user_id))"""


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, transactions and quantity per (day, product, country)."""
    return attr.daily_revenue(_t(spark, base_dir, "transactions"), _t(spark, base_dir, "user_info"),
                              ["product_id", "country"])


DAILY_REVENUE_SQL = "WITH " + _TX + """
SELECT t.event_date, t.product_id, u.country, CAST(coalesce(sum(t.revenue), 0) AS DECIMAL(18,2)) AS revenue,
  count(*) AS transactions, CAST(coalesce(sum(t.quantity), 0) AS BIGINT) AS quantity
FROM tx t LEFT JOIN user_info u USING (user_id) GROUP BY ALL"""


def last_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest marketing touch at or before each user's install date."""
    users = _t(spark, base_dir, "user_info")
    return attr.last_touch(users, _t(spark, base_dir, "users_touches")).select(
        "user_id", "user_start_date", "touch_date", "channel")


LAST_TOUCH_ATTRIBUTION_SQL = "WITH " + _LT + " SELECT * FROM lt"


def _attributed(spark, base_dir):
    users = _t(spark, base_dir, "user_info")
    return attr.last_touch(users, _t(spark, base_dir, "users_touches"))


def attributed_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users counted once on their last-touch date, per channel and country."""
    a = _attributed(spark, base_dir).where(F.col("touch_date").isNotNull())
    return a.groupBy("touch_date", "channel", "country").agg(F.count_distinct("user_id").alias("users"))


ATTRIBUTED_USERS_SQL = "WITH " + _LT + """
SELECT lt.touch_date, lt.channel, u.country, count(DISTINCT user_id) AS users
FROM lt JOIN user_info u USING (user_id) WHERE lt.touch_date IS NOT NULL GROUP BY ALL"""


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users with a session per day and platform."""
    users = attr.clean_platform(_t(spark, base_dir, "user_info"))
    days = attr.session_days(_t(spark, base_dir, "visits"))
    return (attr.join_dims(days, users, ["platform"])
                .groupBy("day", "platform").agg(F.count(F.lit(1)).alias("dau")))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(v.session_start AS DATE) AS day, lower(trim(u.platform)) AS platform, count(DISTINCT v.user_id) AS dau
FROM visits v LEFT JOIN user_info u USING (user_id) GROUP BY ALL"""


def arpdau_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per daily active user by country, both sides matched on date and country."""
    users = _t(spark, base_dir, "user_info")
    dau = (attr.join_dims(attr.session_days(_t(spark, base_dir, "visits")), users, ["country"])
               .groupBy("day", "country").agg(F.count(F.lit(1)).alias("dau")))
    tx = attr.join_dims(attr.dedupe_transactions(_t(spark, base_dir, "transactions")), users, ["country"])
    rev = tx.groupBy(F.col("event_date").alias("day"), "country").agg(F.sum("revenue").alias("revenue"))
    out = null_safe_join(dau, rev, ["day", "country"], "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)")
    return out.select("day", "country", "dau", revenue.alias("revenue"),
                      (revenue.cast("double") / F.col("dau")).alias("arpdau"))


ARPDAU_BY_COUNTRY_SQL = "WITH " + _TX + """,
d AS (SELECT CAST(v.session_start AS DATE) AS day, u.country, count(DISTINCT v.user_id) AS dau
      FROM visits v LEFT JOIN user_info u USING (user_id) GROUP BY ALL),
r AS (SELECT t.event_date AS day, u.country, sum(t.revenue) AS revenue FROM tx t LEFT JOIN user_info u USING (user_id) GROUP BY ALL)
SELECT d.day, d.country, d.dau, CAST(coalesce(r.revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(r.revenue, 0) AS DOUBLE) / d.dau AS arpdau
FROM d LEFT JOIN r ON r.day = d.day AND r.country IS NOT DISTINCT FROM d.country"""


def new_installs_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installs per attributed channel, dated by the touch; unattributed users under nulls."""
    a = _attributed(spark, base_dir)
    return a.groupBy("touch_date", "channel").agg(F.count_distinct("user_id").alias("installs"))


NEW_INSTALLS_BY_CHANNEL_SQL = "WITH " + _LT + """
SELECT touch_date, channel, count(DISTINCT user_id) AS installs FROM lt GROUP BY ALL"""


def next_day_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of attributed users with a session the day after their touch, per channel."""
    a = _attributed(spark, base_dir).where(F.col("touch_date").isNotNull())
    days = attr.session_days(_t(spark, base_dir, "visits"))
    back = (a.select("user_id", F.date_add("touch_date", 1).alias("day"))
             .join(days, ["user_id", "day"], "left_semi").select("user_id").withColumn("_ret", F.lit(True)))
    out = a.join(back, "user_id", "left")
    return (out.groupBy("channel").agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("_ret")).alias("returned"))
               .withColumn("return_rate", F.col("returned") / F.col("users")))


NEXT_DAY_RETURN_SQL = "WITH " + _LT + """
SELECT channel, count(*) AS users,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM visits v WHERE v.user_id = lt.user_id
                   AND CAST(v.session_start AS DATE) = lt.touch_date + INTERVAL 1 DAY)) AS returned,
  returned / users AS return_rate
FROM lt WHERE touch_date IS NOT NULL GROUP BY channel"""


def install_day_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of new users paying on their install day per country, and against all new users that day."""
    users = _t(spark, base_dir, "user_info")
    conv = attr.install_conversion(users, _t(spark, base_dir, "transactions"), "country")
    day = conv.groupBy("user_start_date").agg(F.sum("new_users").alias("_all"))
    return (conv.join(day, "user_start_date")
                .select("user_start_date", "country", "new_users", "paying", "conversion",
                        (F.col("paying") / F.col("_all")).alias("conversion_all")))


INSTALL_DAY_CONVERSION_SQL = """
WITH u AS (SELECT u.*, EXISTS (SELECT 1 FROM transactions t WHERE t.user_id = u.user_id
             AND t.event_date = u.user_start_date) AS paid FROM user_info u)
SELECT user_start_date, country, count(*) AS new_users, count(*) FILTER (WHERE paid) AS paying,
  count(*) FILTER (WHERE paid) / count(*) AS conversion,
  count(*) FILTER (WHERE paid) / sum(count(*)) OVER (PARTITION BY user_start_date) AS conversion_all
FROM u GROUP BY user_start_date, country"""


def channel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Install-day payment conversion per install date and latest-touch channel (any touch date)."""
    users = _t(spark, base_dir, "user_info")
    a = attr.last_touch(users, _t(spark, base_dir, "users_touches"), before_anchor=False)
    return attr.install_conversion(a, _t(spark, base_dir, "transactions"), "channel")


CHANNEL_CONVERSION_SQL = """
WITH pd AS (SELECT user_id, touch_date, min(channel) AS channel FROM users_touches GROUP BY ALL),
lt AS (SELECT user_id, channel FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY touch_date DESC, channel) rn
       FROM pd) WHERE rn = 1),
u AS (SELECT u.user_id, u.user_start_date, lt.channel, EXISTS (SELECT 1 FROM transactions t WHERE t.user_id = u.user_id
        AND t.event_date = u.user_start_date) AS paid FROM user_info u LEFT JOIN lt USING (user_id))
SELECT user_start_date, channel, count(*) AS new_users, count(*) FILTER (WHERE paid) AS paying,
  paying / new_users AS conversion FROM u GROUP BY ALL"""


def arppu_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per distinct paying user per day and payer segment."""
    users = _t(spark, base_dir, "user_info")
    tx = attr.join_dims(attr.dedupe_transactions(_t(spark, base_dir, "transactions")), users, ["payer_segment"])
    return (tx.groupBy("event_date", "payer_segment")
              .agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"), F.count_distinct("user_id").alias("payers"))
              .withColumn("arppu", F.col("revenue").cast("double") / F.col("payers")))


ARPPU_BY_SEGMENT_SQL = "WITH " + _TX + """
SELECT t.event_date, u.payer_segment, CAST(sum(t.revenue) AS DECIMAL(18,2)) AS revenue, count(DISTINCT t.user_id) AS payers,
  CAST(sum(t.revenue) AS DOUBLE) / count(DISTINCT t.user_id) AS arppu
FROM tx t LEFT JOIN user_info u USING (user_id) GROUP BY ALL"""


def segment_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average check and transaction count by country, platform and payer segment within the date range."""
    users = attr.clean_platform(_t(spark, base_dir, "user_info"))
    tx = (attr.dedupe_transactions(_t(spark, base_dir, "transactions"))
              .where(F.col("event_date").between(F.lit(SEGMENT_START), F.lit(SEGMENT_END)))
              .join(users.select("user_id", "country", "platform", "payer_segment"), "user_id"))
    return tx.groupBy("country", "platform", "payer_segment").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.avg(F.col("revenue").cast("double")).alias("avg_check"))


SEGMENT_TRANSACTIONS_SQL = "WITH " + _TX + f"""
SELECT u.country, lower(trim(u.platform)) AS platform, u.payer_segment, count(*) AS transactions,
  CAST(sum(t.revenue) AS DECIMAL(18,2)) AS revenue, avg(CAST(t.revenue AS DOUBLE)) AS avg_check
FROM tx t JOIN user_info u USING (user_id)
WHERE t.event_date BETWEEN DATE '{SEGMENT_START}' AND DATE '{SEGMENT_END}' GROUP BY ALL"""


def weekly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Install-week cohorts active in each later calendar week."""
    return attr.weekly_retention(_t(spark, base_dir, "user_info"), _t(spark, base_dir, "visits"))


WEEKLY_COHORT_RETENTION_SQL = """
WITH u AS (SELECT user_id, CAST(date_trunc('week', user_start_date) AS DATE) AS cohort_week FROM user_info),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY ALL),
a AS (SELECT u.cohort_week, CAST(date_trunc('week', v.session_start) AS DATE) AS week, count(DISTINCT v.user_id) AS active_users
      FROM visits v JOIN u USING (user_id) WHERE date_trunc('week', v.session_start) >= u.cohort_week GROUP BY ALL)
SELECT a.cohort_week, a.week, s.cohort_size, a.active_users, a.active_users / s.cohort_size AS retention
FROM a JOIN s USING (cohort_week)"""


def weekly_cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and payers of install-week cohorts per calendar week."""
    return attr.weekly_revenue(_t(spark, base_dir, "user_info"), _t(spark, base_dir, "transactions"))


WEEKLY_COHORT_REVENUE_SQL = "WITH " + _TX + """,
u AS (SELECT user_id, CAST(date_trunc('week', user_start_date) AS DATE) AS cohort_week FROM user_info),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY ALL),
a AS (SELECT u.cohort_week, CAST(date_trunc('week', t.event_date) AS DATE) AS week, count(DISTINCT t.user_id) AS payers,
        sum(t.revenue) AS revenue FROM tx t JOIN u USING (user_id) WHERE date_trunc('week', t.event_date) >= u.cohort_week
      GROUP BY ALL)
SELECT a.cohort_week, a.week, s.cohort_size, a.payers, CAST(a.revenue AS DECIMAL(18,2)) AS revenue,
  CAST(a.revenue AS DOUBLE) / a.payers AS revenue_per_payer, CAST(a.revenue AS DOUBLE) / s.cohort_size AS revenue_per_user
FROM a JOIN s USING (cohort_week)"""


def install_cohort_ltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative revenue per user of install-week cohorts by week of life."""
    return attr.cohort_ltv_curve(_t(spark, base_dir, "user_info"), _t(spark, base_dir, "transactions"))


INSTALL_COHORT_LTV_SQL = "WITH " + _TX + """,
u AS (SELECT user_id, user_start_date, CAST(date_trunc('week', user_start_date) AS DATE) AS cohort_week
      FROM user_info WHERE user_start_date IS NOT NULL),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY ALL),
p AS (SELECT u.cohort_week, CAST(floor(date_diff('day', u.user_start_date, t.event_date) / 7) AS INT) AS life_week,
        t.user_id, t.revenue FROM tx t JOIN u USING (user_id)),
e AS (SELECT max(event_date) AS end_date FROM tx),
g AS (SELECT s.cohort_week, s.cohort_size,
        CAST(unnest(range(0, CAST(floor(date_diff('day', s.cohort_week, e.end_date) / 7) AS INT) + 1)) AS INT) AS life_week
      FROM s, e WHERE s.cohort_week <= e.end_date)
SELECT g.cohort_week, g.life_week, g.cohort_size, count(DISTINCT p.user_id) AS payers,
  CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(18,2)) AS revenue,
  CAST((SELECT coalesce(sum(q.revenue), 0) FROM p q WHERE q.cohort_week = g.cohort_week
          AND q.life_week BETWEEN 0 AND g.life_week) AS DECIMAL(18,2)) AS cum_revenue,
  CAST((SELECT coalesce(sum(q.revenue), 0) FROM p q WHERE q.cohort_week = g.cohort_week
          AND q.life_week BETWEEN 0 AND g.life_week) AS DOUBLE) / g.cohort_size AS ltv
FROM g LEFT JOIN p ON p.cohort_week = g.cohort_week AND p.life_week = g.life_week
GROUP BY g.cohort_week, g.life_week, g.cohort_size"""


def payment_attribution_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Credit every payment to the marketing touch that came last before it.

    Writes the attributed payments, and payments and revenue per channel and month with those without a touch under a null channel.
    """
    out = job_dir(spark, "payment_attribution_job", output_dir)
    paid = write_and_read(spark, attr.attribute_payments(_t(spark, base_dir, "transactions"), _t(spark, base_dir, "users_touches")), f"{out}/payments")
    write_table(paid.groupBy("channel", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue")), f"{out}/channel_months")
    return paid


PAYMENT_ATTRIBUTION_JOB_SQL = "WITH " + _TX + """,
pd AS (SELECT user_id, touch_date, min(channel) AS channel FROM users_touches GROUP BY ALL)
SELECT transaction_id, tx.user_id, event_date, revenue, touch_date, channel, date_diff('day', touch_date, event_date)::INT AS days_since_touch
FROM tx ASOF LEFT JOIN pd ON pd.user_id = tx.user_id AND pd.touch_date <= tx.event_date"""


def game_revenue_drop_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Find the month in which revenue fell most, and each product's, country's, payer segment's and channel's part in the fall.

    A buyer's channel is the last one that touched them before their install. Writes revenue per month and the table of causes; a rerun
    replaces both.
    """
    out = job_dir(spark, "game_revenue_drop_job", output_dir)
    buyers = last_touch_attribution(spark, base_dir).select("user_id", "channel").join(
        _t(spark, base_dir, "user_info").select("user_id", "country", "payer_segment"), "user_id")
    paid = write_and_read(spark, attr.dedupe_transactions(_t(spark, base_dir, "transactions")).groupBy(
        F.trunc("event_date", "month").alias("month"), "user_id", F.col("product_id").alias("product")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue")), f"{out}/buyer_months")
    months = write_and_read(spark, month_changes(paid, "month", "revenue"), f"{out}/months")
    fall = steepest_fall(months)
    dims = ["product", "country", "payer_segment", "channel"]
    long = explode_dimensions(paid.join(F.broadcast(fall), (F.col("month") == F.col("worst")) | (F.col("month") == F.col("before")))
                                   .join(buyers, "user_id", "left").withColumn("is_worst", F.col("month") == F.col("worst")), dims)

    def part(is_worst, suffix):
        here = F.col("is_worst") == is_worst
        return (F.coalesce(F.sum(F.when(here, F.col("revenue"))), F.lit(0)).cast("decimal(18,2)").alias(f"revenue{suffix}"),
                F.count_distinct(F.when(here, F.col("user_id"))).alias(f"payers{suffix}"))

    causes = long.groupBy("worst", "dimension", "value").agg(*part(False, "_before"), *part(True, ""))
    arppu = {f"arppu{s}": F.try_divide(F.col(f"revenue{s}").cast("double"), F.col(f"payers{s}")) for s in ("_before", "")}
    return write_and_read(spark, causes.withColumns(arppu).select(
        F.col("worst").alias("month"), "dimension", "value", "revenue_before", "revenue",
        (F.col("revenue") - F.col("revenue_before")).cast("decimal(18,2)").alias("change"), "payers_before", "payers", "arppu_before", "arppu"), f"{out}/causes")


GAME_REVENUE_DROP_JOB_SQL = "WITH " + _TX + ", " + _LT + """,
p AS (SELECT date_trunc('month', event_date)::DATE AS month, tx.user_id, product_id::VARCHAR AS product, country, payer_segment::VARCHAR AS payer_segment,
        channel, coalesce(revenue, 0) AS revenue FROM tx LEFT JOIN user_info u ON u.user_id = tx.user_id LEFT JOIN lt ON lt.user_id = tx.user_id),
g AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM p),
m AS (SELECT g.month, coalesce(sum(revenue), 0) AS revenue FROM g LEFT JOIN p USING (month) GROUP BY ALL),
w AS (SELECT month AS worst, before FROM (SELECT month, lag(month) OVER o AS before, revenue - lag(revenue) OVER o AS change FROM m WINDOW o AS (ORDER BY month))
      WHERE before IS NOT NULL ORDER BY change, month LIMIT 1),
l AS (UNPIVOT (SELECT worst, month = worst AS now, user_id, revenue, coalesce(product, '\0') AS product, coalesce(country, '\0') AS country,
        coalesce(payer_segment, '\0') AS payer_segment, coalesce(channel, '\0') AS channel FROM p, w WHERE month IN (worst, before))
      ON product, country, payer_segment, channel INTO NAME dimension VALUE value),
c AS (SELECT worst AS month, dimension, nullif(value, '\0') AS value, coalesce(sum(revenue) FILTER (WHERE NOT now), 0) AS revenue_before,
        coalesce(sum(revenue) FILTER (WHERE now), 0) AS revenue, count(DISTINCT user_id) FILTER (WHERE NOT now) AS payers_before,
        count(DISTINCT user_id) FILTER (WHERE now) AS payers FROM l GROUP BY ALL)
SELECT *, revenue - revenue_before AS change, revenue_before::DOUBLE / nullif(payers_before, 0) AS arppu_before, revenue::DOUBLE / nullif(payers, 0) AS arppu FROM c"""


def game_revenue_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole revenue-metrics job: writes every metric table and returns the daily KPI table."""
    out = job_dir(spark, "game_revenue_report", output_dir)
    users = _t(spark, base_dir, "user_info")
    tx = write_and_read(spark, attr.dedupe_transactions(_t(spark, base_dir, "transactions")), f"{out}/transactions_dedup")
    visits = _t(spark, base_dir, "visits")
    write_table(attr.daily_revenue(tx, users, ["product_id", "country"]), f"{out}/daily_revenue")
    write_table(attr.session_days(visits).groupBy("day").agg(F.count(F.lit(1)).alias("dau")), f"{out}/dau")
    kpis = attr.daily_kpis(tx, visits)
    write_table(kpis.select("event_date", "arpdau"), f"{out}/arpdau")
    write_table(kpis.select("event_date", "arppu"), f"{out}/arppu")
    write_table(attr.install_conversion(users, tx, "country"), f"{out}/install_conversion")
    write_table(attr.last_touch(users, _t(spark, base_dir, "users_touches")), f"{out}/attributed_installs")
    write_table(attr.weekly_retention(users, visits), f"{out}/weekly_retention")
    write_table(attr.weekly_revenue(users, tx), f"{out}/weekly_revenue")
    return write_and_read(spark, kpis, f"{out}/daily_kpis")


GAME_REVENUE_REPORT_SQL = "WITH " + _TX + """,
d AS (SELECT CAST(session_start AS DATE) AS event_date, count(DISTINCT user_id) AS dau FROM visits GROUP BY ALL),
r AS (SELECT event_date, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue, count(DISTINCT user_id) AS payers FROM tx GROUP BY ALL)
SELECT r.event_date, r.revenue, r.payers, coalesce(d.dau, 0) AS dau,
  CASE WHEN coalesce(d.dau, 0) > 0 THEN CAST(r.revenue AS DOUBLE) / d.dau END AS arpdau,
  CAST(r.revenue AS DOUBLE) / r.payers AS arppu
FROM r LEFT JOIN d USING (event_date)"""


def transactions_upsert(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge daily transaction batches into a table keyed by transaction id, restartably.

    A day is merged again when rows arrive late for it.
    The table folder is derived from the source folder, so two different
    sources never share merge state.
    """
    import hashlib
    from ..sources.sinks import upsert_batches
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:10]
    table = job_dir(spark, f"transactions_upsert/{tag}", output_dir)
    tx = _t(spark, base_dir, "transactions")
    winner = [F.col("event_date"), F.col("revenue").isNotNull(), F.col("revenue"), F.col("quantity"),
              F.col("product_name"), F.col("product_id"), F.col("user_id")]
    return upsert_batches(spark, tx, table, "transaction_id", "event_date", winner)


TRANSACTIONS_UPSERT_SQL = """
SELECT transaction_id, user_id, event_date, product_id, product_name, revenue, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_date DESC, revenue IS NOT NULL DESC,
    revenue DESC, quantity DESC, product_name DESC, product_id DESC, user_id DESC) rn FROM transactions) WHERE rn = 1"""
