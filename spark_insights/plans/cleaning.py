"""Cleaning of used-car adverts and flat listings before modelling and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_name
from ..operators import cleaning as cl
from ..session import job_dir
from ..sources.sinks import write_table
from ..sources.tables import read_table

# Columns of the adverts kept for modelling; the rest carry no signal.
AUTO_COLUMNS = ["date_crawled", "vehicle_type", "registration_year", "gearbox", "power", "model", "kilometer",
                "fuel_type", "brand", "repaired", "price"]
AUTO_DROPPED = ["number_of_pictures", "postal_code", "date_created", "last_seen", "registration_month"]
PRICE_RANGE = (499, 7800)
POWER_RANGE = (30, 300)
FIRST_YEAR = 1960

LISTING_COLUMNS = ["locality_name", "last_price", "total_area", "rooms", "ceiling_height", "floor", "floors_total",
                   "floor_type", "price_per_m2", "city_centers_km", "living_area", "kitchen_area", "balcony",
                   "days_exposition"]


def _autos(spark, base_dir):
    return read_table(spark, base_dir, "autos")


_AUTO_COLS_SQL = ", ".join(AUTO_COLUMNS)


def dedupe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct full rows of the adverts."""
    return cl.dedupe(_autos(spark, base_dir)).select(*AUTO_COLUMNS)


DEDUPE_ROWS_SQL = f"SELECT {_AUTO_COLS_SQL} FROM (SELECT DISTINCT * FROM autos)"


def trim_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverts priced within the 10%..80% price quantiles."""
    return cl.trim_quantiles(_autos(spark, base_dir), "price", 0.1, 0.8).select(*AUTO_COLUMNS)


TRIM_PRICE_QUANTILES_SQL = f"""
WITH q AS (SELECT quantile_cont(price, 0.1) AS lo, quantile_cont(price, 0.8) AS hi FROM autos)
SELECT {_AUTO_COLS_SQL} FROM autos, q WHERE price >= lo AND price <= hi"""


def filter_plausible_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverts registered between 1960 and the year after the latest crawl."""
    return cl.filter_year_range(_autos(spark, base_dir), "registration_year", "date_crawled",
                                FIRST_YEAR).select(*AUTO_COLUMNS)


FILTER_PLAUSIBLE_YEAR_SQL = f"""
SELECT {_AUTO_COLS_SQL} FROM autos
WHERE registration_year BETWEEN 1960 AND (SELECT year(max(date_crawled)) + 1 FROM autos)"""


def fill_group_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing vehicle and fuel types filled with the brand's commonest value."""
    df = _autos(spark, base_dir).select(*AUTO_COLUMNS)
    return cl.fill_group_mode(df, ["vehicle_type", "fuel_type"], "brand")


def _mode_sql(col):
    return f"""(SELECT brand, {col} AS v, row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, {col}) AS r
   FROM autos WHERE {col} IS NOT NULL GROUP BY brand, {col})"""


FILL_GROUP_MODE_SQL = f"""
WITH mv AS {_mode_sql('vehicle_type')}, mf AS {_mode_sql('fuel_type')}
SELECT a.date_crawled, coalesce(a.vehicle_type, mv.v, 'unknown') AS vehicle_type, a.registration_year, a.gearbox,
  a.power, a.model, a.kilometer, coalesce(a.fuel_type, mf.v, 'unknown') AS fuel_type, a.brand, a.repaired, a.price
FROM autos a
LEFT JOIN mv ON mv.brand IS NOT DISTINCT FROM a.brand AND mv.r = 1
LEFT JOIN mf ON mf.brand IS NOT DISTINCT FROM a.brand AND mf.r = 1"""


def autos_checks() -> dict:
    """Row bounds of the adverts, applied in order (``_max_year`` comes from the raw table)."""
    return {
        "price": F.col("price").between(*PRICE_RANGE),
        "registration_year": F.col("registration_year").between(F.lit(FIRST_YEAR), F.col("_max_year")),
        "power": F.col("power").between(*POWER_RANGE),
    }


def clean_autos(raw: DataFrame) -> DataFrame:
    """Distinct adverts within the price, year and power bounds, categories filled."""
    bound = F.broadcast(raw.agg((F.year(F.max("date_crawled")) + 1).alias("_max_year")))
    kept = cl.dedupe(raw).drop(*AUTO_DROPPED).crossJoin(bound)
    for cond in autos_checks().values():
        kept = kept.where(cond)
    filled = cl.fill_group_mode(kept.drop("_max_year"), ["vehicle_type", "fuel_type"], "brand")
    return filled.fillna("unknown", subset=["gearbox", "model", "repaired"]).select(*AUTO_COLUMNS)


def autos_cleaning_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole adverts cleaning job: repeats, price/year/power bounds, category fills.

    Writes the clean table and a report of rows kept after each step (with
    their share of the raw rows); returns the clean table.
    """
    out = job_dir(spark, "autos_cleaning_job", output_dir)
    raw = _autos(spark, base_dir)
    bound = F.broadcast(raw.agg((F.year(F.max("date_crawled")) + 1).alias("_max_year")))
    staged = cl.dedupe(raw).drop(*AUTO_DROPPED).crossJoin(bound)
    raw_report = raw.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(-1).alias("step_no"), F.lit("raw").alias("step"), "rows", F.lit(1.0).alias("share"))
    dist_report = cl.step_counts(staged, {"distinct": F.lit(True), **autos_checks()}).crossJoin(
        raw.agg(F.count(F.lit(1)).alias("_raw"))).select(
        "step_no", "step", "rows", (F.col("rows") / F.col("_raw")).alias("share"))
    write_table(raw_report.unionByName(dist_report).coalesce(1), f"{out}/retention_report")
    write_table(clean_autos(raw), f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


AUTOS_CLEANING_JOB_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM autos),
k AS (SELECT * FROM d WHERE price BETWEEN 499 AND 7800
        AND registration_year BETWEEN 1960 AND (SELECT year(max(date_crawled)) + 1 FROM autos)
        AND power BETWEEN 30 AND 300),
mv AS (SELECT brand, vehicle_type AS v, row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, vehicle_type) AS r
       FROM k WHERE vehicle_type IS NOT NULL GROUP BY brand, vehicle_type),
mf AS (SELECT brand, fuel_type AS v, row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, fuel_type) AS r
       FROM k WHERE fuel_type IS NOT NULL GROUP BY brand, fuel_type)
SELECT k.date_crawled, coalesce(k.vehicle_type, mv.v, 'unknown') AS vehicle_type, k.registration_year,
  coalesce(k.gearbox, 'unknown') AS gearbox, k.power, coalesce(k.model, 'unknown') AS model, k.kilometer,
  coalesce(k.fuel_type, mf.v, 'unknown') AS fuel_type, k.brand, coalesce(k.repaired, 'unknown') AS repaired, k.price
FROM k LEFT JOIN mv ON mv.brand IS NOT DISTINCT FROM k.brand AND mv.r = 1
LEFT JOIN mf ON mf.brand IS NOT DISTINCT FROM k.brand AND mf.r = 1"""


def _listings(spark, base_dir):
    return read_table(spark, base_dir, "listings")


def normalize_locality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw place name with its canonical form."""
    names = _listings(spark, base_dir).select("locality_name").distinct()
    return names.select("locality_name", normalize_name("locality_name").alias("normalized"))


def fill_group_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing living and kitchen areas filled with the median for the same room count."""
    df = _listings(spark, base_dir).select("rooms", "total_area", "living_area", "kitchen_area")
    return cl.fill_group_median(df, ["living_area", "kitchen_area"], "rooms")


FILL_GROUP_MEDIAN_SQL = """
WITH m AS (SELECT rooms, quantile_cont(living_area, 0.5) AS ml, quantile_cont(kitchen_area, 0.5) AS mk
           FROM listings GROUP BY rooms)
SELECT l.rooms, l.total_area, coalesce(l.living_area, m.ml) AS living_area, coalesce(l.kitchen_area, m.mk) AS kitchen_area
FROM listings l LEFT JOIN m ON m.rooms IS NOT DISTINCT FROM l.rooms"""


def repair_ceiling_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ceiling heights with a lost decimal point fixed; implausible ones dropped."""
    return cl.repair_ceiling(_listings(spark, base_dir).select("total_area", "ceiling_height"))


REPAIR_CEILING_SCALE_SQL = """
SELECT total_area, h AS ceiling_height FROM (
  SELECT total_area, CASE WHEN ceiling_height >= 15 THEN ceiling_height / 10 ELSE ceiling_height END AS h FROM listings)
WHERE h IS NULL OR h < 7"""


def label_floor_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Floor label per listing: last, first or other."""
    df = _listings(spark, base_dir)
    return df.select("floor", "floors_total", cl.floor_type(F.col("floor"), F.col("floors_total")).alias("floor_type"))


LABEL_FLOOR_POSITION_SQL = """
SELECT floor, floors_total,
  CASE WHEN floor = floors_total THEN 'last' WHEN floor = 1 THEN 'first' ELSE 'other' END AS floor_type
FROM listings"""


def clean_listings(df: DataFrame) -> tuple[DataFrame, dict]:
    """Listings cleaning steps; returns the clean rows and the per-rule drop predicates."""
    filled = cl.fill_group_median(df, ["living_area", "kitchen_area"], "rooms")
    shaped = filled.withColumns({
        "locality_name": normalize_name("locality_name"),
        "balcony": F.coalesce(F.col("balcony"), F.lit(0)),
        "ceiling_height": cl.repair_decimal_shift(F.col("ceiling_height")),
        "floor_type": cl.floor_type(F.col("floor"), F.col("floors_total")),
        "price_per_m2": F.try_divide("last_price", "total_area"),
        "city_centers_km": F.round(F.col("city_centers_nearest") / 1000.0),
    })
    keep = {
        "ceiling_height": F.col("ceiling_height").isNull() | (F.col("ceiling_height") < 7),
        "locality_name": F.col("locality_name").isNotNull(),
    }
    return shaped, keep


def cleaned_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that pass all cleaning rules, with the columns of the clean table."""
    kept, keep = clean_listings(_listings(spark, base_dir))
    for cond in keep.values():
        kept = kept.where(cond)
    return kept.select(*LISTING_COLUMNS)


def listings_cleaning_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole listings cleaning job.

    Normalises place names, fills balcony and area gaps, repairs ceiling
    heights, derives floor type, price per square metre and centre distance
    in km. Writes the clean table, null counts before and after, and the rows
    dropped by each rule; returns the clean table.
    """
    out = job_dir(spark, "listings_cleaning_job", output_dir)
    raw = _listings(spark, base_dir)
    shaped, keep = clean_listings(raw)
    write_table(cleaned_listings(spark, base_dir), f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    nulls = cl.null_counts(raw, "before").unionByName(cl.null_counts(clean, "after"))
    write_table(nulls.coalesce(1), f"{out}/null_counts")
    passed = cl.step_counts(shaped, keep)
    raw_rows = raw.count()
    before = F.coalesce(F.lag("rows").over(Window.orderBy("step_no")), F.lit(raw_rows))
    dropped = passed.select("step", (before - F.col("rows")).alias("dropped"), F.col("rows").alias("rows_left"))
    write_table(dropped.coalesce(1), f"{out}/dropped_by_rule")
    return clean


_NORM_SQL = """lower(trim(regexp_replace(locality_name,
  '(?i)(^|[^\\pL\\pN_])(городской\\s+посёлок|посёлок\\s+городского\\s+типа|поселок\\s+городского\\s+типа|посёлок\\s+станции|поселок\\s+станции|садовое\\s+товарищество|коттеджный\\s+посёлок|посёлок|поселок|деревня|село)($|[^\\pL\\pN_])',
  '\\1\\3', 'g')))"""

NORMALIZE_LOCALITY_SQL = f"SELECT locality_name, {_NORM_SQL} AS normalized FROM (SELECT DISTINCT locality_name FROM listings)"

LISTINGS_CLEANING_JOB_SQL = f"""
WITH m AS (SELECT rooms, quantile_cont(living_area, 0.5) AS ml, quantile_cont(kitchen_area, 0.5) AS mk
           FROM listings GROUP BY rooms),
s AS (SELECT {_NORM_SQL} AS locality_name, last_price, total_area, l.rooms,
        CASE WHEN ceiling_height >= 15 THEN ceiling_height / 10 ELSE ceiling_height END AS ceiling_height,
        floor, floors_total,
        CASE WHEN floor = floors_total THEN 'last' WHEN floor = 1 THEN 'first' ELSE 'other' END AS floor_type,
        last_price / total_area AS price_per_m2, round(city_centers_nearest / 1000) AS city_centers_km,
        coalesce(living_area, m.ml) AS living_area, coalesce(kitchen_area, m.mk) AS kitchen_area,
        coalesce(balcony, 0) AS balcony, days_exposition
      FROM listings l LEFT JOIN m ON m.rooms IS NOT DISTINCT FROM l.rooms)
SELECT * FROM s WHERE (ceiling_height IS NULL OR ceiling_height < 7) AND locality_name IS NOT NULL"""
