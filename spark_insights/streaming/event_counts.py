"""Running per-day event and player counts over an event log read as a stream.

Each micro-batch counts its own rows per (day, event name, user). The running table adds these up, so late rows, however
late, still update their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .epochs import read_epochs, start_epochs, state_folder


def count_events(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("event_time").isNotNull()).groupBy(F.to_date("event_time").alias("day"), "event_name", "user_id")
            .agg(F.count(F.lit(1)).alias("events")))


def running_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current result: the counts of all micro-batches, added up per (day, event name)."""
    found = read_epochs(spark, state_dir, "day date, event_name string, user_id bigint, events bigint")
    per_user = found.groupBy("day", "event_name", "user_id").agg(F.sum("events").alias("events"))
    return per_user.groupBy("day", "event_name").agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("users"))


def daily_counts(spark: SparkSession, source: str, schema, output_dir: str | None = None) -> DataFrame:
    """Run the stream over everything available now; write the running table and return it."""
    state = state_folder(spark, "event_stream_daily_counts", source, output_dir)
    start_epochs(spark, source, schema, state, count_events).awaitTermination()
    running_table(spark, state).write.mode("overwrite").parquet(f"{state}/running")
    return spark.read.parquet(f"{state}/running")
