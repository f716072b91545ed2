"""Flat adverts: import from text files, counts of nearby places, and the market report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import set_when_missing
from ..session import job_dir
from ..sources.delimited import import_delimited
from ..sources.schemas import SCHEMAS
from ..sources.sinks import write_and_read, write_table
from ..sources.tables import read_table
from .cleaning import LISTINGS_CLEANING_JOB_SQL, cleaned_listings

#: Adverts outside these bounds are taken for errors or for another market.
MARKET_BOUNDS = """
total_area > 10 AND total_area < 250 AND living_area > 5 AND living_area < 150 AND kitchen_area < 45
AND last_price > 100000 AND last_price < 150000000 AND rooms BETWEEN 1 AND 7 AND (floors_total <= 35 OR floors_total IS NULL) AND price_per_m2 < 650000"""
FAST_DAYS, SLOW_DAYS = 14, 547
TOP_PLACES = 10


def import_listings(spark: SparkSession, paths: list[str], output_dir: str) -> DataFrame:
    """Typed adverts from ``;``-separated files with decimal commas; see :func:`import_delimited` for what is written."""
    return import_delimited(spark, paths, SCHEMAS["listings"], output_dir, sep=";", decimal_mark=",")


def fill_nearby_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """No nearest park or pond means that there are none around, whatever the count says."""
    df = read_table(spark, base_dir, "listings").select(
        "last_price", "total_area", "locality_name", "parks_nearest", "parks_around3000", "ponds_nearest", "ponds_around3000")
    return set_when_missing(df, {"parks_around3000": "parks_nearest", "ponds_around3000": "ponds_nearest"}, 0)


FILL_NEARBY_COUNTS_SQL = """
SELECT last_price, total_area, locality_name, parks_nearest, CASE WHEN parks_nearest IS NULL THEN 0 ELSE parks_around3000 END AS parks_around3000,
  ponds_nearest, CASE WHEN ponds_nearest IS NULL THEN 0 ELSE ponds_around3000 END AS ponds_around3000 FROM listings"""


def flat_market_report_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """How dear flats are and how fast they sell, per place, after outliers are removed.

    Sold means taken down, in under 14 days if fast and over 547 if slow. Also writes the share of adverts kept, the places with
    most adverts, the dearest and cheapest ones per square metre, and the mean price per whole kilometre from the centre.
    """
    out = job_dir(spark, "flat_market_report_job", output_dir)
    cleaned = cleaned_listings(spark, base_dir)
    kept = write_and_read(spark, cleaned.where(MARKET_BOUNDS), f"{out}/adverts")
    total = read_table(spark, base_dir, "listings").agg(F.count(F.lit(1)).alias("adverts"))
    write_table(total.crossJoin(kept.agg(F.count(F.lit(1)).alias("kept"))).withColumn(
        "kept_pct", F.try_divide(100.0 * F.col("kept"), "adverts")), f"{out}/kept")

    days = F.col("days_exposition")
    places = write_and_read(spark, kept.groupBy("locality_name").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price_per_m2").alias("mean_price_per_m2"), F.count(days).alias("sold"), F.avg(days).alias("mean_days"),
        F.median(days).alias("median_days"), F.try_divide(100.0 * F.count_if(days < FAST_DAYS), F.count(days)).alias("fast_pct"),
        F.try_divide(100.0 * F.count_if(days > SLOW_DAYS), F.count(days)).alias("slow_pct")), f"{out}/places")
    for name, order in {"most_adverts": F.desc("listings"), "dearest": F.desc("mean_price_per_m2"), "cheapest": F.asc("mean_price_per_m2")}.items():
        write_table(places.orderBy(order, "locality_name").limit(TOP_PLACES), f"{out}/{name}")
    write_table(kept.where("city_centers_km IS NOT NULL").groupBy("city_centers_km").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("last_price").alias("mean_price")), f"{out}/price_by_km")
    return places


FLAT_MARKET_REPORT_JOB_SQL = f"""
WITH c AS ({LISTINGS_CLEANING_JOB_SQL})
SELECT locality_name, count(*) AS listings, avg(price_per_m2) AS mean_price_per_m2, count(days_exposition) AS sold, avg(days_exposition) AS mean_days,
  median(days_exposition) AS median_days, 100.0 * count(*) FILTER (WHERE days_exposition < 14) / nullif(count(days_exposition), 0) AS fast_pct,
  100.0 * count(*) FILTER (WHERE days_exposition > 547) / nullif(count(days_exposition), 0) AS slow_pct
FROM c WHERE {MARKET_BOUNDS} GROUP BY locality_name"""
