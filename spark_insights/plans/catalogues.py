"""Cleaning and reports of eating places, and feed plans of a dairy herd."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import extract_street, parse_decimal_comma, price_range_midpoint
from ..operators.cleaning import null_counts
from ..operators.ranks import null_safe_join
from ..operators.relational import explode_dimensions
from ..session import job_dir
from ..sources.sinks import write_and_read, write_table
from ..sources.tables import read_table

CATEGORIES = ["cafe", "restaurant", "coffee_shop", "bar", "pizzeria", "fast_food", "canteen", "bakery"]
TOP_CHAINS = 15
FEED_RAISE = 1.05
TOP_YIELD = 8000


def _venues(spark, base_dir):
    """Places in lower case, the smallest id of each name and address, with what their texts say."""
    places = read_table(spark, base_dir, "venues").withColumns({"name": F.lower("name"), "address": F.lower("address")})
    kept = places.groupBy("name", "address").agg(F.min_by(F.struct("*"), "venue_id").alias("row")).select("row.*")
    return kept.withColumns({
        "street": extract_street("address"), "is_24_7": F.coalesce(F.col("hours") == "daily, 24 hours", F.lit(False)),
        "middle_avg_bill": price_range_midpoint("avg_bill", "Average bill"), "middle_coffee_cup": price_range_midpoint("avg_bill", "Cup of cappuccino")})


_VENUES_SQL = """
v AS (SELECT * REPLACE (lower(name) AS name, lower(address) AS address), coalesce(hours = 'daily, 24 hours', false) AS is_24_7,
        CASE WHEN lower(avg_bill) LIKE 'average bill%' THEN list_avg(regexp_extract_all(avg_bill, '\\d+')::DOUBLE[]) END AS bill,
        CASE WHEN lower(avg_bill) LIKE 'cup of cappuccino%' THEN list_avg(regexp_extract_all(avg_bill, '\\d+')::DOUBLE[]) END AS cup
      FROM venues QUALIFY row_number() OVER (PARTITION BY lower(name), lower(address) ORDER BY venue_id) = 1)"""


def venues_cleaning_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Eating places without hidden duplicates, with street, opening and prices read from their texts.

    Writes the clean table, the number of duplicates removed and the nulls of each of its columns.
    """
    out = job_dir(spark, "venues_cleaning_job", output_dir)
    clean = write_and_read(spark, _venues(spark, base_dir).select(
        "venue_id", "name", "category", "address", "street", "district", "is_24_7", "lat", "lng", "rating", "middle_avg_bill", "middle_coffee_cup",
        "chain", "seats"), f"{out}/venues")
    before = read_table(spark, base_dir, "venues").agg(F.count(F.lit(1)).alias("rows_before"))
    write_table(before.crossJoin(clean.agg(F.count(F.lit(1)).alias("rows_left"))).withColumn(
        "duplicates", F.col("rows_before") - F.col("rows_left")), f"{out}/duplicates")
    write_table(null_counts(clean, "clean"), f"{out}/null_counts")
    return clean


VENUES_CLEANING_JOB_SQL = f"""
WITH {_VENUES_SQL}
SELECT venue_id, name, category, address, nullif(trim(split_part(address, ',', 2)), '') AS street, district, is_24_7, lat, lng, rating,
  bill AS middle_avg_bill, cup AS middle_coffee_cup, chain, seats FROM v"""


def venue_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places, share of chains, median bill and mean rating by category, by district and by street."""
    long = explode_dimensions(_venues(spark, base_dir), ["category", "district", "street"])
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("venues"), (100 * F.avg(F.col("chain").cast("double"))).alias("chain_pct"),
        F.median("middle_avg_bill").alias("median_bill"), F.avg("rating").alias("mean_rating"))


VENUE_STRUCTURE_SQL = f"""
WITH {_VENUES_SQL}, s AS (SELECT *, nullif(trim(split_part(address, ',', 2)), '') AS street FROM v),
l AS ({" UNION ALL ".join(f"SELECT '{d}' AS dimension, {d} AS value, chain, bill, rating FROM s" for d in ("category", "district", "street"))})
SELECT dimension, value, count(*) AS venues, 100.0 * avg(chain) AS chain_pct, median(bill) AS median_bill, avg(rating) AS mean_rating FROM l GROUP BY ALL"""


def venue_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places, centre and mean rating of each square of 0.01 degrees."""
    def cell(name):  # decimals, since 57.29 * 100 is less than 5729 in doubles
        return F.floor(F.col(name).cast("decimal(12,8)") * 100).cast("int").alias(f"cell_{name}")

    return _venues(spark, base_dir).where("lat IS NOT NULL AND lng IS NOT NULL").groupBy(cell("lat"), cell("lng")).agg(
        F.count(F.lit(1)).alias("venues"), F.avg("lat").alias("centre_lat"), F.avg("lng").alias("centre_lng"),
        F.avg("rating").alias("mean_rating"))


VENUE_CLUSTERS_SQL = f"""
WITH {_VENUES_SQL}
SELECT floor(lat::DECIMAL(12,8) * 100)::INT AS cell_lat, floor(lng::DECIMAL(12,8) * 100)::INT AS cell_lng, count(*) AS venues,
  avg(lat) AS centre_lat, avg(lng) AS centre_lng, avg(rating) AS mean_rating
FROM v WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1, 2"""


def top_chain_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest chains by number of places, and how many of these each category has."""
    per = _venues(spark, base_dir).where("chain = 1").groupBy("name", "category").agg(F.count(F.lit(1)).alias("venues"))
    chains = per.groupBy("name").agg(F.sum("venues").alias("chain_venues")).orderBy(F.desc("chain_venues"), "name").limit(TOP_CHAINS)
    placed = chains.withColumn("place", F.row_number().over(Window.orderBy(F.desc("chain_venues"), "name")))
    return null_safe_join(per, placed, ["name"], "inner").select("place", "name", "chain_venues", "category", "venues")


TOP_CHAIN_CATEGORIES_SQL = f"""
WITH {_VENUES_SQL},
c AS (SELECT name, count(*) AS chain_venues, row_number() OVER (ORDER BY count(*) DESC, name NULLS FIRST) AS place
      FROM v WHERE chain = 1 GROUP BY name)
SELECT place, c.name, chain_venues, category, count(*) AS venues
FROM c JOIN v ON v.name IS NOT DISTINCT FROM c.name AND chain = 1 WHERE place <= 15 GROUP BY ALL"""


def coffee_shop_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coffee shops per district: share, round-the-clock share, mean rating and median price of a cup."""
    per = _venues(spark, base_dir).where("category = 'coffee_shop'").groupBy("district").agg(
        F.count(F.lit(1)).alias("coffee_shops"), (100 * F.avg(F.col("is_24_7").cast("double"))).alias("open_24_7_pct"),
        F.avg("rating").alias("mean_rating"), F.median("middle_coffee_cup").alias("median_cup"))
    return per.crossJoin(per.agg(F.sum("coffee_shops").alias("_all"))).select(
        "district", "coffee_shops", (100.0 * F.col("coffee_shops") / F.col("_all")).alias("share_pct"),
        "open_24_7_pct", "mean_rating", "median_cup")


COFFEE_SHOP_DISTRICTS_SQL = f"""
WITH {_VENUES_SQL}
SELECT district, count(*) AS coffee_shops, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
  100 * avg(is_24_7::INT) AS open_24_7_pct, avg(rating) AS mean_rating, median(cup) AS median_cup
FROM v WHERE category = 'coffee_shop' GROUP BY district"""


def district_category_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places per district, in all and by category."""
    return _venues(spark, base_dir).groupBy("district").agg(
        F.count(F.lit(1)).alias("total"), *(F.count_if(F.col("category") == c).alias(c) for c in CATEGORIES))


DISTRICT_CATEGORY_MATRIX_SQL = f"""
WITH {_VENUES_SQL}
SELECT district, count(*) AS total, {", ".join(f"count(*) FILTER (WHERE category = '{c}') AS {c}" for c in CATEGORIES)}
FROM v GROUP BY district"""


def offer_feed_scenario(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed values planned for cows on offer: the means of the herd raised by 5 %.

    Cows without a yield are on offer; yields of 8000 or more are taken for errors.
    """
    cows = parse_decimal_comma(read_table(spark, base_dir, "herd").dropDuplicates(["cow_id"]), ["feed_units", "sugar_protein"])
    planned = cows.where(F.col("milk_yield") < TOP_YIELD).agg(
        *(F.round(FEED_RAISE * F.avg(c), 2).alias(c) for c in ("feed_units", "raw_protein")),
        (FEED_RAISE * F.avg("sugar_protein")).alias("sugar_protein"))
    return cows.where("milk_yield IS NULL").select("cow_id").crossJoin(planned).select(
        "cow_id", "feed_units", F.round(F.col("feed_units") * F.col("feed_units"), 2).alias("feed_units_squared"),
        "raw_protein", "sugar_protein", (F.col("sugar_protein") > 0.92).alias("high_sugar_protein"))


OFFER_FEED_SCENARIO_SQL = """
WITH h AS (SELECT DISTINCT ON (cow_id) * FROM herd),
p AS (SELECT round(1.05 * avg(replace(feed_units, ',', '.')::DOUBLE), 2) AS f, round(1.05 * avg(raw_protein), 2) AS r,
        1.05 * avg(replace(sugar_protein, ',', '.')::DOUBLE) AS s FROM h WHERE milk_yield < 8000)
SELECT cow_id, f AS feed_units, round(f * f, 2) AS feed_units_squared, r AS raw_protein, s AS sugar_protein,
  s > 0.92 AS high_sugar_protein FROM h, p WHERE milk_yield IS NULL"""
