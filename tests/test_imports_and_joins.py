"""Import of text files, the as-of join and the cheater watch, on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_insights.operators.gameplay import detect_cheaters
from spark_insights.operators.relational import join_asof, month_changes, steepest_fall, top_per_group
from spark_insights.sources.delimited import import_delimited
from spark_insights.streaming.cheater_watch import watch_cheaters

SCHEMA = T.StructType([T.StructField("last_price", T.DoubleType()), T.StructField("rooms", T.IntegerType()), T.StructField("name", T.StringType())])


def test_import_keeps_values_and_sets_bad_lines_aside(spark, tmp_path):
    # made-up adverts: lines 4 to 6 have a word for a number, a field too many and a fraction for a whole number
    (tmp_path / "a.csv").write_text(
        'LAST PRICE;Rooms;Place\n13000000,5;3;" Old; Town"\n0,1;;"two\nlines ""quoted"""\ncheap;1;x\n1,5;2;y;z\n2,5;1,5;w\n;;""\n3,0;1;\n', encoding="utf-8")
    paths = [f"{tmp_path}/missing.csv", f"{tmp_path}/a.csv"]
    for _ in range(2):  # a rerun replaces the first output
        found = import_delimited(spark, paths, SCHEMA, f"{tmp_path}/out", sep=";", decimal_mark=",", rename={"Place": "name"})
        assert found.schema.names == SCHEMA.names
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(
            [(13000000.5, 3, " Old; Town"), (0.1, None, 'two\nlines "quoted"'), (None, None, ""), (3.0, 1, None)], key=repr)
        assert spark.read.parquet(f"{tmp_path}/out/report").first().asDict() == {"lines": 7, "set_aside": 3}
    aside = spark.read.parquet(f"{tmp_path}/out/lines").where("NOT fits").select("_bad_line", "_wrong_columns").collect()
    assert sorted(tuple(r) for r in aside)[-1] == ("cheap;1;x", ["last_price"])


def test_import_needs_its_columns_and_a_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("rooms,name\n1,x\n")
    with pytest.raises(ValueError, match="last_price"):
        import_delimited(spark, f"{tmp_path}/a.csv", SCHEMA, f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError):
        import_delimited(spark, [f"{tmp_path}/b.csv"], SCHEMA, f"{tmp_path}/out")


def test_asof_join_against_a_search(spark):
    pick = random.Random(8)
    # one busy key has most rows; times are often equal
    keys = [None, 1, 2, 3] + [4] * 12
    left = [(pick.choice(keys), pick.choice([None, *range(300)]), i) for i in range(3000)]
    right = [(pick.choice(keys), pick.choice([None, *range(0, 300, 7)]), pick.choice("abc")) for _ in range(200)]
    found = join_asof(spark.createDataFrame(left, "k int, t int, i int"), spark.createDataFrame(right, "k int, since int, v string"), "k", "t", "since")

    def latest(k, t):
        fits = [(-s, v) for key, s, v in right if None not in (k, t, s) and key == k and s <= t]
        return (-min(fits)[0], min(fits)[1]) if fits else (None, None)

    assert {r.i: (r.since, r.v) for r in found.collect()} == {i: latest(k, t) for k, t, i in left}
    assert found.columns == ["k", "t", "i", "since", "v"]


def test_top_rows_are_cut_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    top = top_per_group(df, ["g"], [F.desc("id")], 2)
    assert sorted(map(tuple, top.select("g", "id", "place").collect())) == [(0, 996, 2), (0, 999, 1), (1, 994, 2), (1, 997, 1), (2, 995, 2), (2, 998, 1)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") < plan.rindex("WindowGroupLimit")  # further down means earlier


def test_steepest_fall_counts_empty_months(spark):
    rows = [(dt.date(2024, 1, 1), 5), (dt.date(2024, 2, 1), 9), (dt.date(2024, 4, 1), 9), (dt.date(2024, 5, 1), 0)]
    months = month_changes(spark.createDataFrame(rows, "month date, amount int"), "month", "amount")
    assert months.count() == 5
    assert tuple(steepest_fall(months).first()) == (dt.date(2024, 3, 1), dt.date(2024, 2, 1))
    assert steepest_fall(months.where("month < '2024-02-01'")).count() == 0


def test_watch_equals_a_batch_run_with_late_rows_and_a_restart(spark, tmp_path, sf001):
    events = spark.read.parquet(f"{sf001}/all_events.parquet")
    source, out = f"{tmp_path}/log", f"{tmp_path}/out"
    late = F.pmod(F.xxhash64("user_id", "event_time"), F.lit(3))  # the second batch lies between the rows of the first
    events.where(late > 0).coalesce(2).write.parquet(source)
    watch_cheaters(spark, source, events.schema, 0.005, out, files_per_trigger=1)
    events.where(late == 0).coalesce(1).write.mode("append").parquet(source)
    watched = [sorted(map(tuple, watch_cheaters(spark, source, events.schema, 0.005, out).collect())) for _ in range(2)]
    assert watched[0] == watched[1] == sorted(map(tuple, watch_cheaters(spark, source, events.schema, 0.005, f"{tmp_path}/other").collect()))
    wins = spark.read.parquet(f"{out}/epochs").distinct().withColumn("event_name", F.lit("level_completed"))
    days = wins.join(detect_cheaters(wins), "user_id").agg(F.max(F.to_date("event_time"))).first()[0]
    assert any(flagged for day, _, _, flagged, _ in watched[0] if day == days)
