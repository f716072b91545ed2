"""Customer tables for activity models, and profiles of customers at risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import elapsed_seconds
from ..operators.ranks import null_safe_join, percentile_columns
from ..session import job_dir
from ..sources.sinks import write_and_read
from ..sources.tables import read_table

MONTHS = {"before_previous": "2024-08", "previous": "2024-09", "current": "2024-10"}
RISK_CATEGORY = "kids"
RISK_FEATURES = ["promo_share", "categories_per_visit", "unpaid_items", "pages_per_visit"]


def customer_months_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Revenue and minutes on site of every visitor, with one column per month.

    Each table is reduced to one row per user before they meet. Repeated visit rows
    count once and repeated purchase rows all count; months without rows are 0.
    """
    def in_month(ts: str, month: str, value: Column, zero: str) -> Column:
        return F.coalesce(F.sum(F.when(F.date_format(ts, "yyyy-MM") == MONTHS[month], value)), F.lit(0)).cast(zero)

    length = F.greatest(F.coalesce(elapsed_seconds("session_start", "session_end"), F.lit(0.0)), F.lit(0.0)) / 60
    minutes = read_table(spark, base_dir, "visits").distinct().groupBy("user_id").agg(
        *[in_month("session_start", m, length, "double").alias(f"minutes_{m}") for m in ("previous", "current")])
    revenue = read_table(spark, base_dir, "purchases").groupBy("user_id").agg(
        *[in_month("event_dt", m, F.col("revenue"), "decimal(18,2)").alias(f"revenue_{m}") for m in MONTHS])
    joined = minutes.join(revenue, "user_id", "left").fillna(0, [f"revenue_{m}" for m in MONTHS])
    table = joined.select(
        "user_id", *[f"revenue_{m}" for m in MONTHS],
        (F.col("revenue_previous") + F.col("revenue_current")).cast("decimal(18,2)").alias("revenue_last_two"),
        "minutes_previous", "minutes_current")
    return write_and_read(spark, table, f"{job_dir(spark, 'customer_months_job', output_dir)}/customers")


CUSTOMER_MONTHS_JOB_SQL = """
WITH v AS (SELECT user_id, strftime(session_start, '%Y-%m') AS month,
             greatest(coalesce(date_diff('microsecond', session_start, session_end) / 6e7, 0), 0) AS minutes
           FROM (SELECT DISTINCT * FROM visits)),
m AS (SELECT user_id, coalesce(sum(minutes) FILTER (WHERE month = '2024-09'), 0) AS minutes_previous,
        coalesce(sum(minutes) FILTER (WHERE month = '2024-10'), 0) AS minutes_current FROM v GROUP BY user_id),
r AS (SELECT user_id, sum(revenue) FILTER (WHERE strftime(event_dt, '%Y-%m') = '2024-08') AS a,
        sum(revenue) FILTER (WHERE strftime(event_dt, '%Y-%m') = '2024-09') AS b,
        sum(revenue) FILTER (WHERE strftime(event_dt, '%Y-%m') = '2024-10') AS c FROM purchases GROUP BY user_id)
SELECT m.user_id, CAST(coalesce(a, 0) AS DECIMAL(18,2)) AS revenue_before_previous,
  CAST(coalesce(b, 0) AS DECIMAL(18,2)) AS revenue_previous, CAST(coalesce(c, 0) AS DECIMAL(18,2)) AS revenue_current,
  CAST(coalesce(b, 0) + coalesce(c, 0) AS DECIMAL(18,2)) AS revenue_last_two, minutes_previous, minutes_current
FROM m LEFT JOIN r ON r.user_id = m.user_id"""


def risk_segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and quartiles of behaviour features by activity class, among buyers of children's goods."""
    segment = read_table(spark, base_dir, "market").dropDuplicates(["id"]).where(F.col("category") == RISK_CATEGORY)
    long = segment.select("activity", *[F.col(c).cast("double").alias(c) for c in RISK_FEATURES]).unpivot(
        ["activity"], RISK_FEATURES, "feature", "value")
    means = long.groupBy("feature", "activity").agg(F.count(F.lit(1)).alias("customers"), F.avg("value").alias("mean"))
    quartiles = percentile_columns(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["feature", "activity"])
    return null_safe_join(means, quartiles, ["feature", "activity"], "left").select(
        "feature", "activity", "customers", "mean", "q1", "median", "q3")


RISK_SEGMENT_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM market),
s AS (SELECT activity, unnest(['promo_share', 'categories_per_visit', 'unpaid_items', 'pages_per_visit']) AS feature,
        unnest([promo_share, categories_per_visit, unpaid_items, pages_per_visit]::DOUBLE[]) AS value FROM m WHERE category = 'kids')
SELECT feature, activity, count(*) AS customers, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM s GROUP BY ALL"""
