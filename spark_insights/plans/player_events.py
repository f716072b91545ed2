"""Player behaviour study over the raw game event log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import int_or_null
from ..operators import gameplay as gp
from ..operators.ranks import materialize
from ..session import job_dir
from ..sources.schemas import SCHEMAS
from ..sources.sinks import write_and_read, write_table
from ..sources.tables import read_table, table_path
from ..streaming.cheater_watch import watch_cheaters

CHEATER_QUANTILE = 0.005


def _parsed(spark, base_dir):
    return gp.parse_event_log(read_table(spark, base_dir, "all_events"))


def _attempts(spark, base_dir):
    return gp.extract_attempts(_parsed(spark, base_dir))


def _written_attempts(spark, base_dir):
    """Attempts written once, for queries that read them several times."""
    return materialize(_attempts(spark, base_dir), "attempts")


def extract_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid session-start rows with typed profile fields."""
    return gp.extract_sessions(_parsed(spark, base_dir))


def extract_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid payment rows with typed amounts and repaired product names."""
    return gp.extract_payments(_parsed(spark, base_dir))


def extract_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid level attempts with typed counters."""
    return _attempts(spark, base_dir)


def detect_cheaters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users finishing levels implausibly fast."""
    return gp.detect_cheaters(_attempts(spark, base_dir), CHEATER_QUANTILE)


def cheater_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged users as a percentage of players with attempts."""
    att = _written_attempts(spark, base_dir)
    return gp.cheater_share(att, gp.detect_cheaters(att, CHEATER_QUANTILE))


def level_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time per attempt on each level, cheaters excluded."""
    att = _written_attempts(spark, base_dir)
    return gp.level_time(att, gp.detect_cheaters(att, CHEATER_QUANTILE))


def first_try_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-attempt wins per player by gaming skill."""
    return gp.first_try_wins(_written_attempts(spark, base_dir))


def content_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far players get through the level catalogue."""
    return gp.content_progress(_attempts(spark, base_dir))


def level_difficulty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean winning attempt per level, averaged per hardness."""
    return gp.level_difficulty(_attempts(spark, base_dir))


def overall_difficulty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean winning attempt over all wins."""
    return gp.overall_difficulty(_attempts(spark, base_dir))


def level_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of players of each install-week cohort whose best won level reaches each level."""
    att = _parsed(spark, base_dir).where(F.col("valid") & F.col("event_name").isin(gp.WIN, gp.LOSS))
    return gp.level_funnel(att.select("user_id", "install_date", "event_name",
                                      int_or_null(F.col("ep.level_number")).alias("level_number")))


def cheater_traits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors, bonus use and first-try wins of flagged players against everybody else."""
    att = _written_attempts(spark, base_dir)
    flagged = gp.detect_cheaters(att, CHEATER_QUANTILE).select("user_id", F.lit(True).alias("flagged"))
    won = F.col("event_name") == gp.WIN
    bonus = (F.col("currency_spent_clues") > 0) | (F.col("currency_spent_lives") > 0)
    return (att.join(flagged, "user_id", "left")
               .groupBy(F.coalesce("flagged", F.lit(False)).alias("is_cheater"))
               .agg(F.count_distinct("user_id").alias("players"), F.count(F.lit(1)).alias("attempts"),
                    F.count_if(won).alias("wins"), F.avg("errors").alias("mean_errors"),
                    (100.0 * F.count_if(bonus) / F.count(F.lit(1))).alias("bonus_pct"),
                    F.try_divide(100.0 * F.count_if(won & (F.col("attempt") == 1)), F.count_if(won)).alias("first_try_pct")))


PLAYER_TABLES = ["all_events", "user_info", "visits", "purchases", "transactions", "users_touches", "ab_results"]


def player_tables_cleaning_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Remove flagged players from every table about players and report what was removed.

    Writes the list of flagged players and each cleaned table; a rerun replaces them.
    """
    out = job_dir(spark, "player_tables_cleaning_job", output_dir)
    flagged = write_and_read(spark, gp.detect_cheaters(_attempts(spark, base_dir), CHEATER_QUANTILE), f"{out}/flagged_players")
    flagged = flagged.select("user_id")
    reports = []
    for name in PLAYER_TABLES:
        table = read_table(spark, base_dir, name)
        write_table(table.join(flagged, "user_id", "left_anti").select(*table.columns), f"{out}/{name}")
        removed = table.select("user_id").join(flagged.withColumn("flagged", F.col("user_id")), "user_id", "left")
        reports.append(removed.agg(F.count(F.lit(1)).alias("rows_before"), F.count("flagged").alias("rows_removed"),
                                   F.count_distinct("flagged").alias("players_removed")).withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.unionByName, reports).select(
        "table_name", "rows_before", "rows_removed", "players_removed",
        (F.col("rows_before") - F.col("rows_removed")).alias("rows_left"))


def cheater_watch_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how many active players have by then finished levels implausibly fast, from the log read as a stream."""
    return watch_cheaters(spark, table_path(base_dir, "all_events"), SCHEMAS["all_events"], CHEATER_QUANTILE)


def approx_daily_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct players per day (HyperLogLog++, 1% target error) and exact event counts."""
    ev = read_table(spark, base_dir, "all_events").where(F.col("event_time").isNotNull())
    return ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("user_id", 0.01).alias("players"), F.count(F.lit(1)).alias("events"))


def player_event_etl(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole event-log job: stage sessions, payments and attempts; quarantine unparsable rows.

    Returns row counts per (event_name, outcome). Outputs are overwritten on
    rerun; the classified log is written once and every staged table reads it.
    """
    out = job_dir(spark, "player_event_etl", output_dir)
    classified = gp.classify_rows(_parsed(spark, base_dir))
    staged = write_and_read(spark, classified, f"{out}/_classified")
    write_table(staged.where(F.col("outcome") == "quarantined")
                      .select("user_id", "event_time", "event_name", "user_properties", "event_properties",
                              "app_version", "platform", "country"), f"{out}/quarantine")
    write_table(gp.extract_sessions(staged), f"{out}/sessions")
    write_table(gp.extract_payments(staged), f"{out}/payments")
    write_table(gp.extract_attempts(staged), f"{out}/attempts")
    return staged.groupBy("event_name", "outcome").agg(F.count(F.lit(1)).alias("rows"))


_VALID = """p AS (SELECT *, coalesce(json_valid(user_properties) AND json_valid(event_properties), false) AS ok,
  TRY_CAST(user_properties->>'$.first_install_date' AS DATE) AS install FROM all_events),
v AS (SELECT * FROM p WHERE ok AND install IS NOT NULL AND CAST(event_time AS DATE) >= install)"""
_ATT = _VALID + """,
att AS (SELECT user_id, event_time, event_name,
  TRY_CAST(event_properties->>'$.errors' AS INT) AS errors, TRY_CAST(event_properties->>'$.attempt' AS INT) AS attempt,
  TRY_CAST(event_properties->>'$.level_number' AS INT) AS level_number,
  TRY_CAST(event_properties->>'$.level_hardness' AS INT) AS level_hardness,
  CASE WHEN coalesce(trim(event_properties->>'$.currency_spent_clues'), '') = '' THEN 0
       ELSE TRY_CAST(event_properties->>'$.currency_spent_clues' AS INT) END AS currency_spent_clues,
  CASE WHEN coalesce(trim(event_properties->>'$.currency_spent_lives'), '') = '' THEN 0
       ELSE TRY_CAST(event_properties->>'$.currency_spent_lives' AS INT) END AS currency_spent_lives,
  TRY_CAST(user_properties->>'$.segments.gaming_skill' AS INT) AS gaming_skill,
  json_extract_string(user_properties, '$.channels_touch[#-1]') AS last_channel_touch, platform
  FROM v WHERE event_name IN ('level_completed', 'level_failed'))"""
_CHEAT = _ATT + f""",
g0 AS (SELECT user_id, date_diff('microsecond', lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time), event_time) / 1e6 AS gap
       FROM att WHERE event_name = 'level_completed'),
g AS (SELECT * FROM g0 WHERE gap > 0),
thr AS (SELECT quantile_cont(gap, {CHEATER_QUANTILE}) AS t FROM g),
cheat AS (SELECT user_id, count(*) AS fast_gaps, avg(gap) AS mean_gap FROM g, thr WHERE gap < t GROUP BY user_id HAVING count(*) > 3)"""

EXTRACT_SESSIONS_SQL = "WITH " + _VALID + """
SELECT user_id, event_time, TRY_CAST(user_properties->>'$.segments.gaming_skill' AS INT) AS gaming_skill,
  TRY_CAST(user_properties->>'$.segments.payer_segment' AS INT) AS payer_segment, user_properties->>'$.timezone' AS timezone,
  json_extract_string(user_properties, '$.channels_touch[#-1]') AS last_channel_touch, install AS first_install_date,
  app_version, platform, country FROM v WHERE event_name = 'session_start'"""

EXTRACT_PAYMENTS_SQL = "WITH " + _VALID + """,
t AS (SELECT *, CASE WHEN coalesce(trim(event_properties->>'$.transaction.revenue'), '') = '' THEN 0
        ELSE TRY_CAST(event_properties->>'$.transaction.revenue' AS DECIMAL(18,2)) END AS rev FROM v WHERE event_name = 'transaction')
SELECT user_id, event_time, rev AS revenue,
  CASE WHEN coalesce(trim(event_properties->>'$.transaction.quantity'), '') = '' THEN 0
       ELSE TRY_CAST(event_properties->>'$.transaction.quantity' AS INT) END AS quantity,
  CASE WHEN coalesce(trim(event_properties->>'$.transaction.product_id'), '') = '' THEN 0
       ELSE TRY_CAST(event_properties->>'$.transaction.product_id' AS INT) END AS product_id,
  coalesce(lower(event_properties->>'$.transaction.product_name'),
    CASE rev WHEN 3.99 THEN 'sale' WHEN 5.99 THEN 'hard_currency' WHEN 10.99 THEN 'season' END) AS product_name,
  CASE WHEN coalesce(trim(event_properties->>'$.transaction.transaction_id'), '') = '' THEN 0
       ELSE TRY_CAST(event_properties->>'$.transaction.transaction_id' AS BIGINT) END AS transaction_id,
  json_extract_string(user_properties, '$.channels_touch[#-1]') AS last_channel_touch, app_version, platform, country
FROM t"""

EXTRACT_ATTEMPTS_SQL = "WITH " + _ATT + " SELECT * FROM att"
DETECT_CHEATERS_SQL = "WITH " + _CHEAT + " SELECT * FROM cheat"
CHEATER_WATCH_STREAM_SQL = "WITH " + _ATT + f""",
w AS (SELECT DISTINCT user_id, event_time, event_time::DATE AS day FROM att WHERE event_name = 'level_completed'),
g AS (SELECT user_id, day, date_diff('microsecond', lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time), event_time) / 1e6 AS gap FROM w),
thr AS (SELECT quantile_cont(gap, {CHEATER_QUANTILE}) AS t FROM g),
d AS (SELECT user_id, day, count(*) FILTER (WHERE gap < t) AS fast FROM g, thr GROUP BY ALL),
c AS (SELECT *, sum(fast) OVER (PARTITION BY user_id ORDER BY day) AS so_far FROM d)
SELECT day, count(*) AS players, sum(fast) AS fast_gaps, count(*) FILTER (WHERE so_far > 3) AS flagged,
  100.0 * count(*) FILTER (WHERE so_far > 3) / count(*) AS flagged_pct FROM c GROUP BY day"""
CHEATER_SHARE_SQL = "WITH " + _CHEAT + """
SELECT players, cheaters, 100.0 * cheaters / players AS cheater_pct
FROM (SELECT (SELECT count(DISTINCT user_id) FROM att) AS players, (SELECT count(*) FROM cheat) AS cheaters)"""
LEVEL_TIME_SQL = "WITH " + _CHEAT + """,
ul AS (SELECT user_id, level_number, date_diff('microsecond', min(event_time), max(event_time)) / 1e6 / count(*) AS t
       FROM att WHERE user_id NOT IN (SELECT user_id FROM cheat) GROUP BY ALL HAVING count(*) > 1)
SELECT level_number, avg(t) AS mean_seconds, count(*) AS users FROM ul GROUP BY level_number"""
CHEATER_TRAITS_SQL = "WITH " + _CHEAT + """
SELECT c.user_id IS NOT NULL AS is_cheater, count(DISTINCT a.user_id) AS players, count(*) AS attempts,
  count(*) FILTER (WHERE event_name = 'level_completed') AS wins, avg(errors) AS mean_errors,
  100.0 * count(*) FILTER (WHERE currency_spent_clues > 0 OR currency_spent_lives > 0) / count(*) AS bonus_pct,
  100.0 * count(*) FILTER (WHERE event_name = 'level_completed' AND attempt = 1)
    / nullif(count(*) FILTER (WHERE event_name = 'level_completed'), 0) AS first_try_pct
FROM att a LEFT JOIN cheat c ON c.user_id = a.user_id GROUP BY ALL"""
PLAYER_TABLES_CLEANING_JOB_SQL = "WITH " + _CHEAT + " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) AS rows_before, count(c.user_id) AS rows_removed,
  count(DISTINCT c.user_id) AS players_removed, count(*) - count(c.user_id) AS rows_left
FROM {name} t LEFT JOIN cheat c ON c.user_id = t.user_id""" for name in PLAYER_TABLES)
FIRST_TRY_WINS_SQL = "WITH " + _ATT + """,
sk AS (SELECT user_id, min(gaming_skill) AS gaming_skill FROM att GROUP BY user_id),
w AS (SELECT user_id, count(*) AS n FROM att WHERE event_name = 'level_completed' AND attempt = 1 GROUP BY user_id)
SELECT sk.gaming_skill, count(*) AS players, avg(n) AS mean_first_try_wins FROM w JOIN sk USING (user_id) GROUP BY ALL"""
CONTENT_PROGRESS_SQL = "WITH " + _ATT + """,
pu AS (SELECT user_id, coalesce(max(level_number) FILTER (WHERE event_name = 'level_completed'), 0) AS completed FROM att GROUP BY user_id)
SELECT CAST(max(completed) AS INT) AS top_level, avg(completed / 1000.0) AS mean_fraction,
  quantile_cont(completed / 1000.0, 0.25) AS p25, quantile_cont(completed / 1000.0, 0.5) AS p50,
  quantile_cont(completed / 1000.0, 0.75) AS p75, quantile_cont(completed / 1000.0, 0.95) AS p95,
  100.0 * count(*) FILTER (WHERE completed = 1000) / count(*) AS finished_pct,
  (SELECT min(event_time) FROM att) AS first_event, (SELECT max(event_time) FROM att) AS last_event FROM pu"""
LEVEL_DIFFICULTY_SQL = "WITH " + _ATT + """,
pl AS (SELECT level_number, level_hardness, avg(attempt) AS a,
         avg(attempt) FILTER (WHERE NOT (currency_spent_clues > 0 OR currency_spent_lives > 0)) AS nb
       FROM att WHERE event_name = 'level_completed' GROUP BY ALL)
SELECT level_hardness, count(*) AS levels, avg(a) AS mean_attempt_all, avg(nb) AS mean_attempt_no_bonus FROM pl GROUP BY ALL"""
LEVEL_FUNNEL_SQL = "WITH " + _VALID + """,
a AS (SELECT user_id, install, event_name, TRY_CAST(event_properties->>'$.level_number' AS INT) AS level_number
      FROM v WHERE event_name IN ('level_completed', 'level_failed')),
pu AS (SELECT user_id, CAST(date_trunc('week', min(install)) AS DATE) AS cohort_week,
         max(level_number) FILTER (WHERE event_name = 'level_completed') AS best FROM a GROUP BY user_id),
pl AS (SELECT cohort_week, count(*) AS players FROM pu GROUP BY ALL),
t AS (SELECT max(best) AS top FROM pu),
g AS (SELECT pl.cohort_week, pl.players, CAST(unnest(range(1, t.top + 1)) AS INT) AS level_number FROM pl, t WHERE t.top >= 1)
SELECT g.cohort_week, g.level_number, g.players, count(pu.user_id) AS reached, count(pu.user_id) / g.players AS reached_share
FROM g LEFT JOIN pu ON pu.cohort_week = g.cohort_week AND pu.best >= g.level_number
GROUP BY g.cohort_week, g.level_number, g.players"""
OVERALL_DIFFICULTY_SQL = "WITH " + _ATT + """
SELECT count(*) AS wins, avg(attempt) AS mean_attempt_all,
  count(*) FILTER (WHERE NOT (currency_spent_clues > 0 OR currency_spent_lives > 0)) AS wins_no_bonus,
  avg(attempt) FILTER (WHERE NOT (currency_spent_clues > 0 OR currency_spent_lives > 0)) AS mean_attempt_no_bonus
FROM att WHERE event_name = 'level_completed'"""
PLAYER_EVENT_ETL_SQL = """
WITH p AS (SELECT event_name, coalesce(json_valid(user_properties) AND json_valid(event_properties), false) AS ok,
  TRY_CAST(user_properties->>'$.first_install_date' AS DATE) AS install, event_time FROM all_events)
SELECT event_name, CASE WHEN event_name IS NULL OR event_name NOT IN ('session_start', 'transaction', 'level_completed', 'level_failed') THEN 'ignored'
  WHEN NOT ok THEN 'quarantined' WHEN install IS NOT NULL AND CAST(event_time AS DATE) >= install THEN 'staged'
  ELSE 'before_install' END AS outcome, count(*) AS rows FROM p GROUP BY ALL"""
