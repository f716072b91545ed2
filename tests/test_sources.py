import pytest
from pyspark.sql import functions as F

from spark_insights.operators.profiling import correlation, pearson_matrix, spearman_matrix
from spark_insights.session import path_exists
from spark_insights.sources.sinks import upsert_batches
from spark_insights.streaming.event_counts import daily_counts

EVENTS = "event_time timestamp, event_name string, user_id long"


def test_path_exists_asks_the_file_system(spark, tmp_path):
    assert path_exists(spark, f"file://{tmp_path}") and path_exists(spark, str(tmp_path))
    assert not path_exists(spark, f"{tmp_path}/missing")


def test_constant_columns_have_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "a double, b double, c double")
    assert df.select(correlation("a", "b")).first()[0] is None
    for matrix, value in ((pearson_matrix(df), "r"), (spearman_matrix(df), "rho")):
        found = {(x.a, x.b): x[value] for x in matrix.collect()}
        assert found["a", "b"] is None and found["a", "c"] == pytest.approx(1)


def test_stream_counts_late_rows_once_and_restarts(spark, tmp_path):
    source, out = f"{tmp_path}/log", f"{tmp_path}/out"
    first = spark.createDataFrame([("2024-05-01 10:00:00", "a", 1), ("2024-05-02 10:00:00", "a", 1)], "t string, event_name string, user_id long")
    rows = first.select(F.to_timestamp("t").alias("event_time"), "event_name", "user_id")
    counts = []
    for _ in range(2):  # the second batch arrives late for both days
        rows.coalesce(1).write.mode("append").parquet(source)
        daily_counts(spark, source, EVENTS, out)
        counts.append(sorted((str(r.day), r.events, r.users) for r in daily_counts(spark, source, EVENTS, out).collect()))
    assert counts == [[("2024-05-01", n, 1), ("2024-05-02", n, 1)] for n in (1, 2)]


def test_upsert_takes_late_rows_and_rewrites_only_their_buckets(spark, tmp_path):
    schema = "id long, day date, amount int"
    rows = [(i, "2024-01-01", i) for i in range(50)] + [(3, "2024-01-02", 7)]

    def merge(data):
        source = spark.createDataFrame(data, "id long, day string, amount int").withColumn("day", F.col("day").cast("date"))
        got = upsert_batches(spark, source, str(tmp_path / "table"), "id", "day", [F.col("day"), F.col("amount")], rows_per_bucket=4)
        assert got.schema.simpleString() == f"struct<{schema.replace(', ', ',').replace(' ', ':').replace('long', 'bigint')}>"
        return {r["id"]: r["amount"] for r in got.collect()}, {p.name for p in (tmp_path / "table").glob("data-*")}

    first, folders = merge(rows)
    assert first == {**{i: i for i in range(50)}, 3: 7}
    assert merge(rows) == (first, folders)  # a rerun writes nothing
    late, more = merge(rows + [(100, "2024-01-03", 1)])
    assert late == {**first, 100: 1}
    (new,) = more - folders
    assert len(list((tmp_path / "table" / new).glob("_bucket=*"))) == 1
    assert merge(rows + [(100, "2024-01-03", 1), (101, "2024-01-03", 2)])[0] == {**late, 101: 2}


def test_upsert_takes_corrected_and_replaced_rows(spark, tmp_path):
    def merge(*data):
        source = spark.createDataFrame(data, "id long, day string, amount int")
        got = upsert_batches(spark, source, str(tmp_path / "table"), "id", "day", [F.col("day"), F.col("amount")])
        return {r["id"]: r["amount"] for r in got.collect()}

    assert merge((1, "a", 10), (2, "a", 20), (1, "b", 30)) == {1: 30, 2: 20}
    assert merge((1, "a", 10), (2, "a", 5), (1, "b", 30)) == {1: 30, 2: 5}  # corrected to less
    assert merge((1, "a", 10), (2, "a", 5), (3, "b", 7)) == {1: 10, 2: 5, 3: 7}  # replaced: the older row of 1 wins again
    assert merge((1, "a", 10), (4, "a", 5), (3, "b", 7)) == {1: 10, 4: 5, 3: 7}  # nothing is left of 2


def test_upsert_of_one_day_reads_that_day_and_splits_a_grown_table(spark, tmp_path):
    def merge(data, batches=None):
        source = spark.createDataFrame(data, "id long, day string, amount int")
        got = upsert_batches(spark, source, str(tmp_path / "table"), "id", "day", [F.col("day"), F.col("amount")], batches, rows_per_bucket=10)
        return {r["id"]: r["amount"] for r in got.collect()}

    def buckets():
        return {p.name for p in (tmp_path / "table").glob("data-*/_bucket=*")}

    assert merge([(i, "a", i) for i in range(10)]) == {i: i for i in range(10)} and len(buckets()) == 1
    # rows of other days, here only made up to be noticed, aren't looked at
    grown = merge([(i, "b", 2 * i) for i in range(5, 60)] + [(1, "c", -1)], ["b"])
    assert grown == {i: i if i < 5 else 2 * i for i in range(60)} and len(buckets()) > 3
    assert merge([(7, "b", 3)], ["b"]) == {**{i: i for i in range(5)}, 7: 3}  # of a day merged again, only its present rows stay
