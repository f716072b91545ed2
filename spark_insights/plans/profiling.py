"""Exploratory profiles of the listings and store-customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import weekday
from ..functions.stats import t_ppf
from ..functions.text import normalize_name
from ..operators import cleaning as cl
from ..operators import profiling as pr
from ..sources.schemas import SCHEMAS
from ..sources.tables import read_table

LISTING_NUMERIC = pr.numeric_columns_of(SCHEMAS["listings"])
MARKET_NUMERIC = pr.numeric_columns_of(SCHEMAS["market"], exclude=("id",))
MARKET_LABEL = "activity"


def _listings(spark, base_dir):
    return read_table(spark, base_dir, "listings")


def _market(spark, base_dir):
    return read_table(spark, base_dir, "market")


def _union_sql(template: str, cols) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in cols)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, non-null and null counts and null share of every listings column."""
    return pr.null_profile(_listings(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each numeric listings column."""
    return pr.describe(_listings(spark, base_dir), LISTING_NUMERIC)


DESCRIBE_NUMERIC_SQL = _union_sql(
    "SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    "min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    "quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM listings", LISTING_NUMERIC)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category counts and shares per churn label for each text column of the store table."""
    df = _market(spark, base_dir)
    cols = [c for c in pr.string_columns(df) if c != MARKET_LABEL]
    return pr.value_counts(df, cols, MARKET_LABEL)


VALUE_COUNTS_SQL = "WITH t AS (SELECT activity, count(*) AS rows FROM market GROUP BY activity)\n" + _union_sql(
    "SELECT '{c}' AS \"column\", {c} AS value, m.activity, count(*) AS count, 100.0 * count(*) / any_value(t.rows) "
    "AS share_pct FROM market m JOIN t ON t.activity IS NOT DISTINCT FROM m.activity GROUP BY {c}, m.activity",
    ["service", "allow_messages", "category"])


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sturges-binned histogram of each numeric listings column."""
    return pr.histogram(_listings(spark, base_dir), LISTING_NUMERIC)


HISTOGRAM_SQL = "WITH r AS (" + _union_sql(
    "SELECT '{c}' AS col, count({c}) AS n, min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi FROM listings",
    LISTING_NUMERIC) + """),
rb AS (SELECT *, CASE WHEN hi > lo THEN floor(log2(n))::INT + 1 ELSE 1 END AS bins FROM r WHERE n > 0),
rw AS (SELECT *, (hi - lo) / bins AS w FROM rb),
v AS (""" + _union_sql("SELECT '{c}' AS col, {c}::DOUBLE AS x FROM listings WHERE {c} IS NOT NULL",
                       LISTING_NUMERIC) + """),
b AS (SELECT v.col, coalesce(least(floor((x - lo) / w), bins - 1), 0)::INT AS bin FROM v JOIN rw USING (col)),
c AS (SELECT col, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT col, lo, hi, w, bins, unnest(range(bins)) AS bin FROM rw)
SELECT g.col AS "column", g.bin::INT AS bin, lo + g.bin * w AS lower,
  CASE WHEN g.bin = bins - 1 THEN hi ELSE lo + (g.bin + 1) * w END AS upper, coalesce(cnt, 0) AS count
FROM g LEFT JOIN c ON c.col = g.col AND c.bin = g.bin"""

BOX_COLUMNS = [c for c in LISTING_NUMERIC if c != "rooms"]


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of numeric listings columns by room count."""
    return pr.box_stats(_listings(spark, base_dir), BOX_COLUMNS, "rooms")


BOX_STATS_SQL = "WITH v AS (" + _union_sql(
    "SELECT '{c}' AS col, rooms, {c}::DOUBLE AS x FROM listings WHERE {c} IS NOT NULL", BOX_COLUMNS) + """),
q AS (SELECT col, rooms, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY col, rooms),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.col AS "column", f.rooms, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  min(x) FILTER (WHERE x >= lo) AS whisker_low, max(x) FILTER (WHERE x <= hi) AS whisker_high,
  count(*) FILTER (WHERE x < lo OR x > hi) AS outliers
FROM f JOIN v ON v.col = f.col AND v.rooms IS NOT DISTINCT FROM f.rooms GROUP BY f.col, f.rooms"""


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of numeric listings columns."""
    return pr.pearson_matrix(_listings(spark, base_dir), LISTING_NUMERIC)


def _pair_sql(stat: str) -> str:
    return _union_sql("SELECT {c}", [
        f"'{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
        f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 THEN "
        f"{stat.format(a=a, b=b)} END AS r FROM listings"
        for a in LISTING_NUMERIC for b in LISTING_NUMERIC])


PEARSON_MATRIX_SQL = ("SELECT a, b, n, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM ("
                      + _pair_sql("corr({a}::DOUBLE, {b}::DOUBLE)") + ")")


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Spearman correlation of numeric listings columns."""
    return pr.spearman_matrix(_listings(spark, base_dir), LISTING_NUMERIC)


SPEARMAN_MATRIX_SQL = "SELECT a, b, n, CASE WHEN isnan(r) THEN NULL ELSE r END AS rho FROM (" + _union_sql(
    "SELECT {c}", [
        f"'{a}' AS a, '{b}' AS b, count(*) AS n, CASE WHEN count(*) >= 2 THEN corr(ra, rb) END AS r FROM ("
        f"SELECT rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS ra, "
        f"rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS rb "
        f"FROM listings WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
        for a in LISTING_NUMERIC for b in LISTING_NUMERIC]) + ")"


def _price_per_m2(df: DataFrame) -> DataFrame:
    return df.withColumn("price_per_m2", F.col("last_price") / F.col("total_area"))


def mean_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """95% Student-t interval of mean price per square metre per normalised locality."""
    df = _price_per_m2(_listings(spark, base_dir)).withColumn("locality", normalize_name("locality_name"))
    return pr.mean_interval(df.where(F.col("locality").isNotNull()), "price_per_m2", "locality", t_ppf)


def target_by_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median price per square metre for each value of each listing factor."""
    df = _price_per_m2(_listings(spark, base_dir))
    ts = F.col("first_day_exposition")
    factors = {
        "rooms": F.col("rooms"),
        "floor_type": cl.floor_type(F.col("floor"), F.col("floors_total")),
        "city_centers_km": F.round(F.col("city_centers_nearest") / 1000.0),
        "weekday": weekday(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }
    return pr.grouped_target(df, "price_per_m2", factors)


TARGET_BY_FACTORS_SQL = """
WITH l AS (SELECT last_price / total_area AS p, CAST(rooms AS VARCHAR) AS rooms,
  CASE WHEN floor = floors_total THEN 'last' WHEN floor = 1 THEN 'first' ELSE 'other' END AS floor_type,
  CAST(round(city_centers_nearest / 1000) AS VARCHAR) AS city_centers_km,
  CAST(isodow(first_day_exposition) - 1 AS VARCHAR) AS weekday, CAST(month(first_day_exposition) AS VARCHAR) AS month,
  CAST(year(first_day_exposition) AS VARCHAR) AS year FROM listings),
u AS (UNPIVOT l ON rooms, floor_type, city_centers_km, weekday, month, year INTO NAME factor VALUE value)
SELECT factor, value, count(*) AS listings, avg(p) AS mean_price_per_m2, quantile_cont(p, 0.5) AS median_price_per_m2
FROM u GROUP BY factor, value
UNION ALL
SELECT factor, NULL, count(*), avg(p), quantile_cont(p, 0.5) FROM (
  SELECT 'rooms' AS factor, p FROM l WHERE rooms IS NULL UNION ALL
  SELECT 'city_centers_km', p FROM l WHERE city_centers_km IS NULL UNION ALL
  SELECT 'weekday', p FROM l WHERE weekday IS NULL UNION ALL
  SELECT 'month', p FROM l WHERE month IS NULL UNION ALL
  SELECT 'year', p FROM l WHERE year IS NULL) GROUP BY factor"""


def kde_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian density of price per square metre on a 200-point grid."""
    return pr.kde_curve(_price_per_m2(_listings(spark, base_dir)), "price_per_m2", 200)


KDE_CURVE_SQL = """
WITH v AS (SELECT last_price / total_area AS x FROM listings),
s AS (SELECT count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT i::INT AS point, CASE WHEN i = 199 THEN hi ELSE lo + i * (hi - lo) / 199 END AS gx,
        sd * pow(n, -0.2) AS h, n FROM s, range(200) t(i))
SELECT point, gx AS x, sum(exp(-0.5 * pow((gx - v.x) / h, 2))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM g, v WHERE v.x IS NOT NULL GROUP BY point, gx"""


def qq_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal Q-Q points of price per square metre with the fitted line."""
    return pr.qq_points(_price_per_m2(_listings(spark, base_dir)), "price_per_m2")


def normality_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normality test of each numeric store feature within each churn class: Shapiro-Wilk, or moments above 5,000 rows.

    Customers are deduplicated by id first (repeated ids are copies).
    """
    df = _market(spark, base_dir).dropDuplicates(["id"])
    return pr.normality(df, MARKET_NUMERIC, MARKET_LABEL, 0.05)
