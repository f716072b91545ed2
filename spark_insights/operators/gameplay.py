"""Player behaviour from the game event log: staging, cheaters, level difficulty, progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import elapsed_seconds, week_start
from ..functions.json import int_or_null, number_or_zero, parse_event_log
from .ranks import exact_percentiles, materialize, percentile_columns

SESSION = "session_start"
PAYMENT = "transaction"
WIN, LOSS = "level_completed", "level_failed"
KNOWN_EVENTS = [SESSION, PAYMENT, WIN, LOSS]

# Product names inferred from the price when a payment carries none.
PRICE_NAMES = [("3.99", "sale"), ("5.99", "hard_currency"), ("10.99", "season")]


def extract_sessions(parsed: DataFrame) -> DataFrame:
    """Valid ``session_start`` rows with segment fields, time zone, last channel and install date."""
    s = parsed.where(F.col("valid") & (F.col("event_name") == SESSION))
    return s.select("user_id", "event_time",
                    int_or_null(F.col("up.segments.gaming_skill")).alias("gaming_skill"),
                    int_or_null(F.col("up.segments.payer_segment")).alias("payer_segment"),
                    F.col("up.timezone").alias("timezone"), "last_channel_touch",
                    F.col("install_date").alias("first_install_date"), "app_version", "platform", "country")


def extract_payments(parsed: DataFrame) -> DataFrame:
    """Valid payment rows; blank numbers are 0 and a missing name is inferred from the price."""
    p = parsed.where(F.col("valid") & (F.col("event_name") == PAYMENT))
    tx = F.col("ep.transaction")
    revenue = number_or_zero(tx["revenue"], "decimal(18,2)")
    by_price = F.lit(None).cast("string")
    for price, name in reversed(PRICE_NAMES):
        by_price = F.when(revenue == F.lit(price).cast("decimal(18,2)"), F.lit(name)).otherwise(by_price)
    return p.select("user_id", "event_time", revenue.alias("revenue"),
                    number_or_zero(tx["quantity"], "int").alias("quantity"),
                    number_or_zero(tx["product_id"], "int").alias("product_id"),
                    F.coalesce(F.lower(tx["product_name"]), by_price).alias("product_name"),
                    number_or_zero(tx["transaction_id"], "bigint").alias("transaction_id"),
                    "last_channel_touch", "app_version", "platform", "country")


def extract_attempts(parsed: DataFrame) -> DataFrame:
    """Valid level wins and losses with attempt, errors, hardness and bonus spend."""
    a = parsed.where(F.col("valid") & F.col("event_name").isin(WIN, LOSS))
    return a.select("user_id", "event_time", "event_name",
                    int_or_null(F.col("ep.errors")).alias("errors"),
                    int_or_null(F.col("ep.attempt")).alias("attempt"),
                    int_or_null(F.col("ep.level_number")).alias("level_number"),
                    int_or_null(F.col("ep.level_hardness")).alias("level_hardness"),
                    number_or_zero(F.col("ep.currency_spent_clues"), "int").alias("currency_spent_clues"),
                    number_or_zero(F.col("ep.currency_spent_lives"), "int").alias("currency_spent_lives"),
                    int_or_null(F.col("up.segments.gaming_skill")).alias("gaming_skill"),
                    "last_channel_touch", "platform")


def classify_rows(parsed: DataFrame) -> DataFrame:
    """Each row's outcome: staged, before_install, quarantined, or ignored (unknown event)."""
    outcome = (F.when(~F.col("event_name").isin(*KNOWN_EVENTS) | F.col("event_name").isNull(), "ignored")
                .when(~F.col("parsed"), "quarantined")
                .when(F.col("valid"), "staged")
                .otherwise("before_install"))
    return parsed.withColumn("outcome", outcome)


def consecutive_gaps(df: DataFrame, key: str, ts: str, slice_unit: str = "hour") -> DataFrame:
    """Positive gaps in seconds between a key's consecutive distinct event times.

    A per-key window would put a heavy key (a load-test account) in one task.
    Here the window runs per (key, time slice); the first event of each slice
    takes its predecessor from a small per-(key, slice) summary, whose window
    is bounded by the number of slices in the time span, not of events.
    """
    d = df.select(key, ts).distinct().withColumn("_slice", F.date_trunc(slice_unit, ts))
    w = Window.partitionBy(key, "_slice").orderBy(ts)
    local = d.withColumn("_prev", F.lag(ts).over(w))
    slices = d.groupBy(key, "_slice").agg(F.max(ts).alias("_last"))
    ws = Window.partitionBy(key).orderBy("_slice")
    carry = slices.select(key, "_slice", F.lag("_last").over(ws).alias("_carry"))
    firsts = local.where(F.col("_prev").isNull()).join(carry, [key, "_slice"]) \
                  .select(key, ts, F.col("_carry").alias("_prev"))
    rest = local.where(F.col("_prev").isNotNull()).select(key, ts, "_prev")
    gaps = firsts.unionByName(rest).where(F.col("_prev").isNotNull())
    return gaps.select(key, ts, elapsed_seconds("_prev", ts).alias("gap")).where(F.col("gap") > 0)


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast, constant join key)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def detect_cheaters(attempts: DataFrame, q: float = 0.005, more_than: int = 3) -> DataFrame:
    """Users with more than ``more_than`` win-to-win gaps strictly below the global ``q`` quantile.

    The gaps feed both the quantile and the filter, so they are written once
    to the shared checkpoint folder instead of being derived twice from the log.
    """
    wins = attempts.where(F.col("event_name") == WIN)
    gaps = materialize(consecutive_gaps(wins, "user_id", "event_time"), "win_gaps")
    thr = exact_percentiles(gaps, "gap", [q]).select(F.col("value").alias("_thr"))
    fast = attach_scalar(gaps, thr).where(F.col("gap") < F.col("_thr"))
    return (fast.groupBy("user_id").agg(F.count(F.lit(1)).alias("fast_gaps"), F.avg("gap").alias("mean_gap"))
                .where(F.col("fast_gaps") > more_than))


def cheater_share(attempts: DataFrame, cheaters: DataFrame) -> DataFrame:
    players = attempts.select("user_id").distinct().agg(F.count(F.lit(1)).alias("players"))
    flagged = cheaters.agg(F.count(F.lit(1)).alias("cheaters"))
    return attach_scalar(players, flagged).withColumn("cheater_pct", 100.0 * F.col("cheaters") / F.col("players"))


def level_time(attempts: DataFrame, cheaters: DataFrame) -> DataFrame:
    """Mean of (last - first attempt time) / attempts per level over user-levels with repeats."""
    honest = attempts.join(cheaters.select("user_id"), "user_id", "left_anti")
    per = (honest.groupBy("user_id", "level_number")
                 .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
                      F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1)
                 .withColumn("_t", elapsed_seconds("_first", "_last") / F.col("_n")))
    return per.groupBy("level_number").agg(F.avg("_t").alias("mean_seconds"), F.count(F.lit(1)).alias("users"))


def first_try_wins(attempts: DataFrame) -> DataFrame:
    skill = attempts.groupBy("user_id").agg(F.min("gaming_skill").alias("gaming_skill"))
    wins = (attempts.where((F.col("event_name") == WIN) & (F.col("attempt") == 1))
                    .groupBy("user_id").agg(F.count(F.lit(1)).alias("_w")))
    return (wins.join(skill, "user_id").groupBy("gaming_skill")
                .agg(F.count(F.lit(1)).alias("players"), F.avg("_w").alias("mean_first_try_wins")))


def level_funnel(attempts: DataFrame) -> DataFrame:
    """Share of each install-week cohort's players whose best won level is at least each level.

    ``attempts`` carries ``user_id``, ``install_date``, ``event_name`` and
    ``level_number``. Players are users with any attempt, in the week of their
    earliest install date; a player reaches level L when their highest won
    level is L or more. Users reduce to one row, then to a count per (cohort,
    best level); the count from the top level down is a window over at most
    one row per level of a cohort, whatever the number of players.
    """
    per_user = (attempts.groupBy("user_id")
                        .agg(week_start(F.min("install_date")).alias("cohort_week"),
                             F.max(F.when(F.col("event_name") == WIN, F.col("level_number"))).alias("best"))
                        .where(F.col("cohort_week").isNotNull()))
    hist = per_user.groupBy("cohort_week", "best").agg(F.count(F.lit(1)).alias("_n"))
    players = hist.groupBy("cohort_week").agg(F.sum("_n").alias("players"))
    top = hist.agg(F.max("best").alias("_top"))
    grid = (players.crossJoin(F.broadcast(top)).where(F.col("_top") >= 1)
                   .select("cohort_week", "players", F.explode(F.sequence(F.lit(1), F.col("_top"))).alias("level_number")))
    at = hist.where(F.col("best") >= 1).withColumnRenamed("best", "level_number")
    w = Window.partitionBy("cohort_week").orderBy(F.desc("level_number")).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(w)
    return (grid.join(at, ["cohort_week", "level_number"], "left")
                .select("cohort_week", "level_number", "players", reached.alias("reached"))
                .withColumn("reached_share", F.col("reached") / F.col("players")))


def content_progress(attempts: DataFrame, total_levels: int = 1000) -> DataFrame:
    """Best won level per player as a share of the catalogue: mean, quartiles, p95, finished share, time span.

    Attempts reduce once to one row per player (best won level, first and
    last attempt time), written to the shared checkpoint folder; every
    statistic, the percentiles included, reads that per-player table, so the
    event log is parsed a single time.
    """
    per = materialize(
        attempts.groupBy("user_id")
                .agg(F.coalesce(F.max(F.when(F.col("event_name") == WIN, F.col("level_number"))), F.lit(0))
                     .alias("completed"),
                     F.min("event_time").alias("_first"), F.max("event_time").alias("_last")),
        "content_progress")
    per = per.withColumn("fraction", F.col("completed") / float(total_levels))
    stats = per.agg(F.max("completed").cast("int").alias("top_level"), F.avg("fraction").alias("mean_fraction"),
                    (100.0 * F.count_if(F.col("completed") == total_levels) / F.count(F.lit(1))).alias("finished_pct"),
                    F.min("_first").alias("first_event"), F.max("_last").alias("last_event"))
    pct = percentile_columns(per, "fraction", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95})
    out = attach_scalar(stats, pct)
    return out.select("top_level", "mean_fraction", "p25", "p50", "p75", "p95", "finished_pct",
                      "first_event", "last_event")


def _bonus():
    return (F.col("currency_spent_clues") > 0) | (F.col("currency_spent_lives") > 0)


def level_difficulty(attempts: DataFrame) -> DataFrame:
    wins = attempts.where(F.col("event_name") == WIN)
    per_level = wins.groupBy("level_number", "level_hardness").agg(
        F.avg("attempt").alias("_all"), F.avg(F.when(~_bonus(), F.col("attempt"))).alias("_nb"))
    return per_level.groupBy("level_hardness").agg(
        F.count(F.lit(1)).alias("levels"), F.avg("_all").alias("mean_attempt_all"),
        F.avg("_nb").alias("mean_attempt_no_bonus"))


def overall_difficulty(attempts: DataFrame) -> DataFrame:
    wins = attempts.where(F.col("event_name") == WIN)
    return wins.agg(F.count(F.lit(1)).alias("wins"), F.avg("attempt").alias("mean_attempt_all"),
                    F.count_if(~_bonus()).alias("wins_no_bonus"),
                    F.avg(F.when(~_bonus(), F.col("attempt"))).alias("mean_attempt_no_bonus"))


__all__ = ["parse_event_log", "extract_sessions", "extract_payments", "extract_attempts", "classify_rows",
           "consecutive_gaps", "detect_cheaters", "cheater_share", "level_time", "first_try_wins",
           "content_progress", "level_difficulty", "overall_difficulty"]
