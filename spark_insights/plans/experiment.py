"""A two-arm game experiment: progression gate moved from level 30 (gate_a) to 40 (gate_b)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import experiments as ex
from ..session import job_dir
from ..sources.sinks import append_batch, reset_table, write_table
from ..sources.tables import read_table, read_with_position
from ..streaming.event_counts import daily_counts
from ..sources.schemas import SCHEMAS
from ..sources.tables import table_path

ARM, METRIC = "version", "sum_gamerounds"
CONTROL, TREATMENT = "gate_a", "gate_b"
FLAGS = ["retention_1", "retention_7"]
THRESHOLDS = [30, 40, 50, 60, 70]
ITERATIONS, SEED, SAMPLE_N = 1000, 42, 1000


def _ab(spark, base_dir):
    return read_table(spark, base_dir, "ab_results")


def arm_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, share and game-round statistics per arm."""
    return ex.arm_summary(_ab(spark, base_dir), ARM, METRIC)


ARM_SUMMARY_SQL = """
SELECT version, count(*) AS users, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct, count(sum_gamerounds) AS n,
  min(sum_gamerounds) AS min, max(sum_gamerounds) AS max, avg(sum_gamerounds) AS mean,
  quantile_cont(sum_gamerounds, 0.5) AS median, quantile_cont(sum_gamerounds, 0.75) AS p75,
  quantile_cont(sum_gamerounds, 0.95) AS p95, stddev_samp(sum_gamerounds) AS stddev
FROM ab_results GROUP BY version"""


def arm_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-1 and day-7 retention per arm."""
    return ex.arm_retention(_ab(spark, base_dir), ARM, FLAGS)


ARM_RETENTION_SQL = """
SELECT version, 'retention_1' AS flag, count(*) AS users, count(*) FILTER (WHERE retention_1) AS retained,
  count(*) FILTER (WHERE retention_1) / count(*) AS rate FROM ab_results GROUP BY version
UNION ALL
SELECT version, 'retention_7', count(*), count(*) FILTER (WHERE retention_7), count(*) FILTER (WHERE retention_7) / count(*)
FROM ab_results GROUP BY version"""


def milestone_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players per arm reaching 30..70 game rounds."""
    return ex.milestone_reach(_ab(spark, base_dir), ARM, METRIC, THRESHOLDS)


MILESTONE_REACH_SQL = """
SELECT version, CAST(t AS INT) AS threshold, count(*) FILTER (WHERE sum_gamerounds >= t) AS reached,
  100.0 * count(*) FILTER (WHERE sum_gamerounds >= t) / count(*) AS pct
FROM ab_results, (VALUES (30), (40), (50), (60), (70)) th(t) GROUP BY version, t"""


def sample_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded sample of 1000 rows per arm without replacement."""
    df = read_with_position(spark, base_dir, "ab_results")
    return ex.sample_per_group(df, ARM, SAMPLE_N, SEED).drop("_file", "_row")


def resample_replicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """1000 Poisson-bootstrap replicates of each arm's metrics and their differences."""
    return ex.resample_replicates(_ab(spark, base_dir), ARM, METRIC, FLAGS, CONTROL, TREATMENT, ITERATIONS, SEED)


def bootstrap_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap confidence bounds and p-values of the treatment-minus-control differences."""
    return ex.bootstrap_test(resample_replicates(spark, base_dir))


def approx_round_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based game-round percentiles per arm."""
    return ex.approx_percentiles(_ab(spark, base_dir), ARM, METRIC, [0.5, 0.75, 0.95, 0.99])


def ab_test_report(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                   batch_size: int = 250) -> DataFrame:
    """Whole experiment job: summaries, a reset-then-appended replicate table, and the test table."""
    out = job_dir(spark, "ab_test_report", output_dir)
    ab = _ab(spark, base_dir)
    write_table(ex.arm_summary(ab, ARM, METRIC), f"{out}/arm_summary")
    write_table(ex.arm_retention(ab, ARM, FLAGS), f"{out}/arm_retention")
    write_table(ex.milestone_reach(ab, ARM, METRIC, THRESHOLDS), f"{out}/milestone_reach")
    results = f"{out}/replicates"
    first = ex.resample_replicates(ab, ARM, METRIC, FLAGS, CONTROL, TREATMENT, 1, SEED)
    reset_table(first, results)
    for start in range(1, ITERATIONS + 1, batch_size):
        n = min(batch_size, ITERATIONS - start + 1)
        append_batch(ex.resample_replicates(ab, ARM, METRIC, FLAGS, CONTROL, TREATMENT, n, SEED,
                                            first_replicate=start), results)
    test = ex.bootstrap_test(spark.read.parquet(results))
    write_table(test, f"{out}/bootstrap_test")
    return spark.read.parquet(f"{out}/bootstrap_test")


def event_stream_daily_counts(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Events and distinct players per day and event name, maintained by a restartable stream."""
    return daily_counts(spark, table_path(base_dir, "all_events"), SCHEMAS["all_events"], output_dir)


EVENT_STREAM_DAILY_COUNTS_SQL = """
SELECT CAST(event_time AS DATE) AS day, event_name, count(*) AS events, count(DISTINCT user_id) AS users
FROM all_events WHERE event_time IS NOT NULL GROUP BY ALL"""
