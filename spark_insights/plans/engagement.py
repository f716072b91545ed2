"""Campaign, viewing, category and market reports on the ad log, web-service visits, car adverts and flat listings.

These reports follow analyses that name their metrics but leave the
formulas open; the definitions used here are stated in each docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import elapsed_seconds
from ..functions.text import normalize_name
from ..operators import cleaning as cl
from ..operators.profiling import correlation
from ..operators.ranks import exact_percentiles, materialize, null_safe_join, smallest_per_group
from ..operators.relational import month_changes, steepest_fall
from ..sources.tables import read_table

TOP_BRANDS = 5


def _visits(spark, base_dir):
    return read_table(spark, base_dir, "visits").distinct()


def _ratio(top, bottom):
    return F.try_divide(F.col(top).cast("double"), F.col(bottom).cast("double"))


def _campaign_totals(spark, base_dir, *by):
    """Adverts, goals, spend and revenue per campaign and the given columns; copies count once, rows without a campaign not at all."""
    log = read_table(spark, base_dir, "ad_log").where(F.col("campaign_id").isNotNull()).dropDuplicates(["entry_id"])

    def total(column, action):
        return F.coalesce(F.sum(F.when(F.col("action") == action, F.col(column))), F.lit(0))

    return log.groupBy("campaign_id", *by).agg(
        F.min("campaign_name").alias("campaign_name"),
        total("impressions", "ads").alias("impressions"), total("clicks", "ads").alias("clicks"),
        F.count_if(F.col("action") == "cart").alias("carts"), F.count_if(F.col("action") == "order").alias("orders"),
        total("spend", "ads").cast("decimal(18,2)").alias("spend"),
        total("revenue", "order").cast("decimal(18,2)").alias("revenue"))


def campaign_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: advert totals, shop goals, their rates and costs, and the return on spend.

    Rows with the same entry_id count once and rows without a campaign are left
    out. Rates are ratios of the campaign's totals, null where the divisor is 0.
    """
    return _campaign_totals(spark, base_dir).select(
        "*", _ratio("clicks", "impressions").alias("ctr"), _ratio("carts", "clicks").alias("cart_rate"),
        _ratio("orders", "carts").alias("order_rate"), _ratio("spend", "carts").alias("cpa"),
        _ratio("spend", "orders").alias("cpo"), _ratio("spend", "revenue").alias("ad_share"),
        F.try_divide((F.col("revenue") - F.col("spend")).cast("double"), F.col("spend").cast("double")).alias("romi"))


CAMPAIGN_KPIS_SQL = """
WITH l AS (SELECT DISTINCT ON (entry_id) * FROM ad_log WHERE campaign_id IS NOT NULL),
t AS (SELECT campaign_id, min(campaign_name) AS campaign_name,
        coalesce(sum(impressions) FILTER (WHERE action = 'ads'), 0) AS impressions,
        coalesce(sum(clicks) FILTER (WHERE action = 'ads'), 0) AS clicks,
        count(*) FILTER (WHERE action = 'cart') AS carts, count(*) FILTER (WHERE action = 'order') AS orders,
        coalesce(sum(spend) FILTER (WHERE action = 'ads'), 0) AS spend,
        coalesce(sum(revenue) FILTER (WHERE action = 'order'), 0) AS revenue
      FROM l GROUP BY campaign_id)
SELECT *, clicks::DOUBLE / nullif(impressions, 0) AS ctr, carts::DOUBLE / nullif(clicks, 0) AS cart_rate,
  orders::DOUBLE / nullif(carts, 0) AS order_rate, spend::DOUBLE / nullif(carts, 0) AS cpa,
  spend::DOUBLE / nullif(orders, 0) AS cpo, spend::DOUBLE / nullif(revenue, 0)::DOUBLE AS ad_share,
  (revenue - spend)::DOUBLE / nullif(spend, 0)::DOUBLE AS romi
FROM t"""


def campaign_profit_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The month in which advertising profit fell most, and each campaign's part in the fall.

    Profit is revenue less spend. Months between the first and the last without any row have none. Campaigns active in that month or the one before are
    listed, with the cart rate and the share of spend in revenue of both months.
    """
    months = materialize(_campaign_totals(spark, base_dir, F.trunc("entry_time", "month").alias("month"))
                         .withColumn("profit", F.col("revenue") - F.col("spend")), "campaign_months")
    fall = steepest_fall(month_changes(months, "month", "profit"))
    part = months.select("campaign_id", "month", "profit", _ratio("carts", "clicks").alias("cart_rate"), _ratio("spend", "revenue").alias("ad_share"))
    both = part.join(F.broadcast(fall), (F.col("month") == F.col("worst")) | (F.col("month") == F.col("before")))

    def of(column, when):
        return F.max(F.when(F.col("month") == F.col(when), F.col(column)))

    return both.groupBy("campaign_id", F.col("worst").alias("month")).agg(
        *(F.coalesce(of("profit", when), F.lit(0)).cast("decimal(18,2)").alias(name) for name, when in (("profit_before", "before"), ("profit", "worst"))),
        of("cart_rate", "before").alias("cart_rate_before"), of("cart_rate", "worst").alias("cart_rate"),
        of("ad_share", "before").alias("ad_share_before"), of("ad_share", "worst").alias("ad_share")).select(
        "month", "campaign_id", "profit_before", "profit", (F.col("profit") - F.col("profit_before")).cast("decimal(18,2)").alias("change"),
        "cart_rate_before", "cart_rate", "ad_share_before", "ad_share")


CAMPAIGN_PROFIT_DROP_SQL = """
WITH l AS (SELECT DISTINCT ON (entry_id) * FROM ad_log WHERE campaign_id IS NOT NULL),
p AS (SELECT campaign_id, date_trunc('month', entry_time)::DATE AS month,
        coalesce(sum(revenue) FILTER (WHERE action = 'order'), 0) AS revenue, coalesce(sum(spend) FILTER (WHERE action = 'ads'), 0) AS spend,
        count(*) FILTER (WHERE action = 'cart') / nullif(coalesce(sum(clicks) FILTER (WHERE action = 'ads'), 0), 0) AS cart_rate
      FROM l GROUP BY ALL),
g AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM p),
m AS (SELECT g.month, coalesce(sum(revenue - spend), 0) AS profit FROM g LEFT JOIN p USING (month) GROUP BY ALL),
w AS (SELECT month, before FROM (SELECT month, lag(month) OVER o AS before, profit - lag(profit) OVER o AS change FROM m WINDOW o AS (ORDER BY month))
      WHERE before IS NOT NULL ORDER BY change, month LIMIT 1),
b AS (SELECT p.* FROM p, w WHERE p.month = before), n AS (SELECT p.* FROM p, w WHERE p.month = w.month)
SELECT (SELECT month FROM w) AS month, coalesce(b.campaign_id, n.campaign_id) AS campaign_id, coalesce(b.revenue - b.spend, 0) AS profit_before,
  coalesce(n.revenue - n.spend, 0) AS profit, coalesce(n.revenue - n.spend, 0) - coalesce(b.revenue - b.spend, 0) AS change,
  b.cart_rate AS cart_rate_before, n.cart_rate, b.spend::DOUBLE / nullif(b.revenue, 0)::DOUBLE AS ad_share_before, n.spend::DOUBLE / nullif(n.revenue, 0)::DOUBLE AS ad_share
FROM b FULL JOIN n ON n.campaign_id = b.campaign_id"""


def watch_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean viewing hours per user per day by traffic source.

    Valid sessions (end at or after start) are summed per (channel, user,
    day of start); the mean is over those user-days.
    """
    v = _visits(spark, base_dir)
    dur = elapsed_seconds("session_start", "session_end")
    per = (v.where(dur.isNotNull() & (dur >= 0))
            .groupBy("channel", "user_id", F.to_date("session_start").alias("day"))
            .agg((F.sum(dur) / 3600.0).alias("hours")))
    return per.groupBy("channel").agg(F.count(F.lit(1)).alias("user_days"),
                                      F.sum("hours").alias("total_hours"),
                                      F.avg("hours").alias("mean_hours_per_user_day"))


WATCH_TIME_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
p AS (SELECT channel, user_id, CAST(session_start AS DATE) AS day,
        sum(epoch_us(session_end) - epoch_us(session_start)) / 1e6 / 3600 AS hours
      FROM v WHERE session_end >= session_start GROUP BY ALL)
SELECT channel, count(*) AS user_days, sum(hours) AS total_hours, avg(hours) AS mean_hours_per_user_day
FROM p GROUP BY channel"""


def category_trends(spark: SparkSession, base_dir: str, k: int = TOP_BRANDS) -> DataFrame:
    """Adverts per registration year for the k commonest brands, the rest as 'other', with yearly shares.

    Years outside 1960 .. latest crawl year + 1 are left out as implausible.
    """
    autos = read_table(spark, base_dir, "autos")
    plausible = cl.filter_year_range(autos, "registration_year", "date_crawled", 1960)
    brand_counts = plausible.groupBy("brand").agg(F.count(F.lit(1)).alias("_n"))
    top = smallest_per_group(brand_counts.withColumn("_o", -F.col("_n")), "_o", k, [], ["brand"]) \
        .select("brand", F.lit(True).alias("_top"))
    tagged = null_safe_join(plausible, top, ["brand"], "left").withColumn(
        "category", F.when(F.col("_top"), F.coalesce(F.col("brand"), F.lit("unknown"))).otherwise("other"))
    per = tagged.groupBy(F.col("registration_year").alias("year"), "category").agg(F.count(F.lit(1)).alias("adverts"))
    total = per.groupBy("year").agg(F.sum("adverts").alias("_y"))
    return per.join(total, "year").select("year", "category", "adverts",
                                          (100.0 * F.col("adverts") / F.col("_y")).alias("share_pct"))


CATEGORY_TRENDS_SQL = """
WITH a AS (SELECT * FROM autos WHERE registration_year BETWEEN 1960 AND (SELECT year(max(date_crawled)) + 1 FROM autos)),
b AS (SELECT brand, row_number() OVER (ORDER BY count(*) DESC, brand NULLS FIRST) AS r FROM a GROUP BY brand),
t AS (SELECT registration_year AS year, CASE WHEN b.r <= 5 THEN coalesce(a.brand, 'unknown') ELSE 'other' END AS category
      FROM a LEFT JOIN b ON b.brand IS NOT DISTINCT FROM a.brand),
p AS (SELECT year, category, count(*) AS adverts FROM t GROUP BY ALL)
SELECT year, category, adverts, 100.0 * adverts / sum(adverts) OVER (PARTITION BY year) AS share_pct FROM p"""


def engagement_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle type: adverts, mean price, mean days online, and how days online move with price.

    Days online = last_seen - date_created in days; corr_days_price is the
    Pearson correlation of days online against price (null under 2 rows).
    """
    autos = read_table(spark, base_dir, "autos")
    days = (F.unix_micros(F.col("last_seen").cast("timestamp"))
            - F.unix_micros(F.col("date_created").cast("timestamp"))) / 86400e6
    d = autos.withColumn("days_online", days)
    out = d.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("adverts"), F.avg("price").alias("mean_price"),
                                        F.avg("days_online").alias("mean_days_online"),
                                        correlation("days_online", "price").alias("corr_days_price"))
    return out


ENGAGEMENT_BY_CATEGORY_SQL = """
WITH d AS (SELECT vehicle_type, price, (epoch_us(last_seen) - epoch_us(date_created)) / 86400e6 AS days FROM autos)
SELECT vehicle_type, count(*) AS adverts, avg(price) AS mean_price, avg(days) AS mean_days_online,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND days IS NOT NULL) >= 2 AND NOT isnan(corr(days, price))
       THEN corr(days, price) END AS corr_days_price
FROM d GROUP BY vehicle_type"""


def venue_market_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing counts, share, median price and median price per square metre by rooms, locality and floor type.

    One row per (dimension, value); locality is the normalised place name;
    null values are their own group.
    """
    df = read_table(spark, base_dir, "listings").withColumns({
        "price_per_m2": F.try_divide("last_price", "total_area"),
        "locality": normalize_name("locality_name"),
        "floor_type": cl.floor_type(F.col("floor"), F.col("floors_total")),
    })
    items = F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(n).cast("string").alias("level"))
                      for n in ("rooms", "locality", "floor_type")])
    long = df.select("last_price", "price_per_m2", F.inline(items))
    counts = long.groupBy("dimension", "level").agg(F.count(F.lit(1)).alias("listings"))
    totals = long.groupBy("dimension").agg(F.count(F.lit(1)).alias("_all"))
    med_p = exact_percentiles(long, "last_price", [0.5], ["dimension", "level"]).select(
        "dimension", "level", F.col("value").alias("median_price"))
    med_m = exact_percentiles(long, "price_per_m2", [0.5], ["dimension", "level"]).select(
        "dimension", "level", F.col("value").alias("median_price_per_m2"))
    out = null_safe_join(null_safe_join(counts, med_p, ["dimension", "level"], "left"), med_m,
                         ["dimension", "level"], "left").join(totals, "dimension")
    return out.select("dimension", F.col("level").alias("value"), "listings",
                      (100.0 * F.col("listings") / F.col("_all")).alias("share_pct"), "median_price",
                      "median_price_per_m2")


def _venue_sql() -> str:
    from .cleaning import _NORM_SQL
    return f"""
WITH l AS (SELECT last_price, last_price / total_area AS pm, CAST(rooms AS VARCHAR) AS rooms,
        {_NORM_SQL} AS locality,
        CASE WHEN floor = floors_total THEN 'last' WHEN floor = 1 THEN 'first' ELSE 'other' END AS floor_type
      FROM listings),
u AS (SELECT 'rooms' AS dimension, rooms AS value, last_price, pm FROM l UNION ALL
      SELECT 'locality', locality, last_price, pm FROM l UNION ALL
      SELECT 'floor_type', floor_type, last_price, pm FROM l)
SELECT dimension, value, count(*) AS listings,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share_pct,
  quantile_cont(last_price, 0.5) AS median_price, quantile_cont(pm, 0.5) AS median_price_per_m2
FROM u GROUP BY dimension, value"""


VENUE_MARKET_STRUCTURE_SQL = _venue_sql()
