"""A continuous watch for players who finish levels implausibly fast.

Whether a win is suspicious depends on the player's win before it, and on a threshold that all gaps between wins set. A late win splits
a gap in two and may move the threshold. So each micro-batch keeps its distinct wins, and the daily table is derived from all wins so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import parse_event_log
from ..operators.gameplay import WIN, attach_scalar, consecutive_gaps
from ..operators.ranks import exact_percentiles, materialize
from .epochs import read_epochs, start_epochs, state_folder


def distinct_wins(batch: DataFrame) -> DataFrame:
    """Valid level wins; every other row is dropped before its payload is parsed."""
    return parse_event_log(batch.where(F.col("event_name") == WIN)).where("valid").select("user_id", "event_time").distinct()


def daily_watch(wins: DataFrame, quantile: float, more_than: int = 3) -> DataFrame:
    """Per day with wins: players, fast gaps, and the players with more than ``more_than`` fast gaps by the end of that day."""
    gaps = materialize(consecutive_gaps(wins, "user_id", "event_time"), "win_gaps")
    threshold = exact_percentiles(gaps, "gap", [quantile]).select(F.col("value").alias("_thr"))
    fast = attach_scalar(gaps, threshold).where("gap < _thr").groupBy("user_id", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("fast"))
    days = wins.select("user_id", F.to_date("event_time").alias("day")).distinct().join(fast, ["user_id", "day"], "left")
    so_far = F.sum("fast").over(Window.partitionBy("user_id").orderBy("day"))  # a row per day at most
    return (days.withColumn("so_far", so_far).groupBy("day")
            .agg(F.count(F.lit(1)).alias("players"), F.coalesce(F.sum("fast"), F.lit(0)).alias("fast_gaps"), F.count_if(F.col("so_far") > more_than).alias("flagged"))
            .withColumn("flagged_pct", 100.0 * F.col("flagged") / F.col("players")))


def watch_cheaters(spark: SparkSession, source: str, schema, quantile: float, output_dir: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available now; write the daily table and return it."""
    state = state_folder(spark, "cheater_watch_stream", source, output_dir)
    start_epochs(spark, source, schema, state, distinct_wins, files_per_trigger).awaitTermination()
    wins = read_epochs(spark, state, "user_id bigint, event_time timestamp_ntz")
    daily_watch(wins, quantile).write.mode("overwrite").parquet(f"{state}/daily")
    return spark.read.parquet(f"{state}/daily")
