"""Recorded conference talks: the catalogue, rankings, trends and the speakers' occupations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profiling import correlation
from ..operators.ranks import null_safe_join
from ..operators.relational import top_per_group
from ..session import job_dir
from ..sources.sinks import write_and_read, write_table
from ..sources.tables import read_table

TOP_TALKS = 50
TOP_TAGS = 5


def _distinct_talks(talks: DataFrame) -> DataFrame:
    """One row per talk id; tags in lower case without outer spaces."""
    return talks.dropDuplicates(["talk_id"]).withColumn("main_tag", F.lower(F.trim("main_tag")))


_TALKS = "t AS (SELECT DISTINCT ON (talk_id) * REPLACE (lower(trim(main_tag)) AS main_tag) FROM talks)"


def talk_catalogue(talks: DataFrame, conferences: DataFrame, speakers: DataFrame, output_dir: str, conference_key: str = "conf_id",
                   speaker_key: str = "author_id") -> DataFrame:
    """Talks with the names of their conference and speaker, and the speaker's number of talks.

    Each dictionary has one row per id, under its own name for the key. Talks without an entry stay, with nulls.
    Writes the enriched talks, and a report of how many found no conference or speaker; a rerun replaces both.
    """
    rows = _distinct_talks(talks)
    counts = rows.groupBy("speaker_id").agg(F.count(F.lit(1)).alias("speaker_talks"))
    joined = (null_safe_join(rows, counts, ["speaker_id"], "left")
              .join(conferences, F.col("event_id") == conferences[conference_key], "left")
              .join(speakers, F.col("speaker_id") == speakers[speaker_key], "left"))
    write_table(joined.agg(F.count_if(F.col(conference_key).isNull()).alias("without_conference"),
                           F.count_if(F.col(speaker_key).isNull()).alias("without_speaker")), f"{output_dir}/unmatched")
    return write_and_read(rows.sparkSession, joined.select(
        "talk_id", "title", "film_date", "duration", "views", "main_tag", "event", "country", "speaker_id", "speaker_name",
        "speaker_occupation", "speaker_talks"), f"{output_dir}/talks")


def top_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 most and least viewed, and best and worst rated, talks of each main tag."""
    talks = _distinct_talks(read_table(spark, base_dir, "talks")).select("main_tag", "talk_id", "title", "views", "rating")
    measured = talks.select("*", F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), F.lit(s).alias("side"))
                                                     for m in ("views", "rating") for s in ("top", "bottom")))).alias("x"))
    ranked = measured.select("*", "x.*").where("value IS NOT NULL").withColumn("down", F.when(F.col("side") == "top", -F.col("value")).otherwise(F.col("value")))
    return top_per_group(ranked, ["main_tag", "measure", "side"], ["down", "talk_id"], TOP_TALKS).select(
        "main_tag", "measure", "side", "place", "talk_id", "title", "views", "rating")


TOP_CONTENT_SQL = f"WITH {_TALKS}, r AS (" + " UNION ALL ".join(f"""
SELECT main_tag, '{m}' AS measure, '{side}' AS side, row_number() OVER (PARTITION BY main_tag ORDER BY {m} {way}, talk_id) AS place, talk_id, title, views, rating
FROM t WHERE {m} IS NOT NULL""" for m in ("views", "rating") for side, way in (("top", "DESC"), ("bottom", "ASC"))) + ") SELECT * FROM r WHERE place <= 50"


def talk_category_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Talks and views per year of the five commonest main tags, the rest as 'other', with their share of the year's talks."""
    talks = _distinct_talks(read_table(spark, base_dir, "talks")).where("film_date IS NOT NULL")
    per = talks.groupBy(F.year("film_date").alias("year"), "main_tag").agg(F.count(F.lit(1)).alias("n"), F.sum("views").alias("v"))
    top = per.where("main_tag IS NOT NULL").groupBy("main_tag").agg(F.sum("n").alias("all")).orderBy(F.desc("all"), "main_tag").limit(TOP_TAGS)
    named = per.join(F.broadcast(top.select("main_tag", F.col("main_tag").alias("category"))), "main_tag", "left")
    years = per.groupBy("year").agg(F.sum("n").alias("of_year"))
    return (named.groupBy("year", F.coalesce("category", F.lit("other")).alias("category")).agg(F.sum("n").alias("talks"), F.sum("v").alias("views"))
            .join(years, "year").select("year", "category", "talks", "views", (100.0 * F.col("talks") / F.col("of_year")).alias("share_pct")))


TALK_CATEGORY_TRENDS_SQL = f"""
WITH {_TALKS}, k AS (SELECT main_tag FROM t WHERE main_tag IS NOT NULL AND film_date IS NOT NULL GROUP BY main_tag ORDER BY count(*) DESC, main_tag LIMIT 5),
c AS (SELECT year(film_date) AS year, coalesce(k.main_tag, 'other') AS category, views FROM t LEFT JOIN k USING (main_tag) WHERE film_date IS NOT NULL),
n AS (SELECT year, category, count(*) AS talks, sum(views) AS views FROM c GROUP BY ALL)
SELECT *, 100.0 * talks / sum(talks) OVER (PARTITION BY year) AS share_pct FROM n"""


def talk_reactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per main tag: laughter and applause per talk and per hour, and how views move with length and reactions.

    Correlations are null for tags with fewer than two talks or without variation.
    """
    talks = _distinct_talks(read_table(spark, base_dir, "talks")).withColumn("reactions", F.col("laughter_count") + F.col("applause_count"))
    hours = F.sum(F.when(F.col("reactions").isNotNull(), F.col("duration"))) / 3600
    return talks.groupBy("main_tag").agg(
        F.count(F.lit(1)).alias("talks"), F.avg("views").alias("mean_views"), F.avg("laughter_count").alias("mean_laughter"),
        F.avg("applause_count").alias("mean_applause"), F.try_divide(F.sum("reactions"), hours).alias("reactions_per_hour"),
        correlation("duration", "views").alias("corr_duration_views"), correlation("reactions", "views").alias("corr_reactions_views"))


TALK_REACTIONS_SQL = f"""
WITH {_TALKS}, r AS (SELECT *, laughter_count + applause_count AS reactions FROM t)
SELECT main_tag, count(*) AS talks, avg(views) AS mean_views, avg(laughter_count) AS mean_laughter, avg(applause_count) AS mean_applause,
  sum(reactions) / nullif(sum(duration) FILTER (WHERE reactions IS NOT NULL) / 3600, 0) AS reactions_per_hour,
  corr(duration, views) AS corr_duration_views, corr(reactions, views) AS corr_reactions_views
FROM r GROUP BY main_tag"""


def speaker_occupations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speakers, talks and newcomers per occupation, with its busiest speaker and that speaker's least viewed talk."""
    talks = read_table(spark, base_dir, "talks")
    names = talks.groupBy("speaker_id").agg(F.min("speaker_name").alias("speaker_name"), F.min("speaker_occupation").alias("speaker_occupation"))
    each = _distinct_talks(talks).groupBy("speaker_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("views", "talk_id", "title")).alias("least"))
    return null_safe_join(each, names, ["speaker_id"]).groupBy("speaker_occupation").agg(
        F.count(F.lit(1)).alias("speakers"), F.sum("n").alias("talks"), (100.0 * F.count_if(F.col("n") == 1) / F.count(F.lit(1))).alias("one_talk_pct"),
        F.min(F.struct((-F.col("n")).alias("n"), "speaker_id", "speaker_name", "least")).alias("top")).select(
        "speaker_occupation", "speakers", "talks", "one_talk_pct", F.col("top.speaker_id").alias("top_speaker_id"),
        F.col("top.speaker_name").alias("top_speaker_name"), (-F.col("top.n")).alias("top_speaker_talks"),
        F.col("top.least.talk_id").alias("least_viewed_talk_id"), F.col("top.least.title").alias("least_viewed_title"))


SPEAKER_OCCUPATIONS_SQL = f"""
WITH {_TALKS},
n AS (SELECT speaker_id, min(speaker_name) AS name, min(speaker_occupation) AS occupation FROM talks GROUP BY speaker_id),
e AS (SELECT speaker_id, count(*) AS n, first(talk_id ORDER BY views, talk_id) AS least_id, first(title ORDER BY views, talk_id) AS least_title FROM t GROUP BY speaker_id),
s AS (SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY n DESC, speaker_id) AS place FROM e JOIN n USING (speaker_id))
SELECT occupation AS speaker_occupation, count(*) AS speakers, sum(n) AS talks, 100.0 * count(*) FILTER (WHERE n = 1) / count(*) AS one_talk_pct,
  max(speaker_id) FILTER (WHERE place = 1) AS top_speaker_id, max(name) FILTER (WHERE place = 1) AS top_speaker_name, max(n) AS top_speaker_talks,
  max(least_id) FILTER (WHERE place = 1) AS least_viewed_talk_id, max(least_title) FILTER (WHERE place = 1) AS least_viewed_title
FROM s GROUP BY occupation"""
