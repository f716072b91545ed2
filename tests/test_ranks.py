import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spark_insights.operators import ranks


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    g = rng.integers(0, 3, 400)
    v = np.round(rng.normal(size=400) * 5).astype(float)   # many ties
    v[::37] = np.nan
    pdf = pd.DataFrame({"g": g.astype(str), "v": v})
    pdf.loc[::50, "g"] = None
    return pdf, spark.createDataFrame(pdf).selectExpr("g", "nanvl(v, null) as v")


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep small inputs spread over all shuffle partitions, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_percentiles_match_numpy(values):
    pdf, df = values
    got = ranks.exact_percentiles(df, "v", [0, 0.25, 0.5, 0.9, 1], by=["g"]).toPandas()
    for (g, p), row in got.groupby(["g", "p"], dropna=False):
        sub = pdf[(pdf.g.isna()) if pd.isna(g) else (pdf.g == g)].v.dropna()
        assert row.value.iloc[0] == pytest.approx(np.quantile(sub, p))


def test_global_percentile(values):
    pdf, df = values
    got = ranks.percentile_columns(df, "v", {"med": 0.5, "p95": 0.95}).first()
    assert got.med == pytest.approx(np.quantile(pdf.v.dropna(), 0.5))
    assert got.p95 == pytest.approx(np.quantile(pdf.v.dropna(), 0.95))


def test_average_ranks(values):
    pdf, df = values
    got = ranks.average_ranks(df, "v", by=["g"]).toPandas()
    exp = pdf.copy()
    exp["rank"] = exp.groupby(exp.g.fillna("<null>")).v.rank(method="average")
    a = got.dropna(subset=["v"]).sort_values(["g", "v"])["rank"].to_numpy()
    b = exp.dropna(subset=["v"]).sort_values(["g", "v"])["rank"].to_numpy()
    assert np.allclose(np.sort(a), np.sort(b))


def test_smallest_per_group(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 as g", "xxhash64(id) as h")
    got = ranks.smallest_per_group(df, "h", 10, by=["g"], tiebreak=["id"])
    counts = {r.g: r["count"] for r in got.groupBy("g").count().collect()}
    assert counts == {0: 10, 1: 10, 2: 10}
    pdf = df.toPandas()
    exp = set(pdf.sort_values(["h", "id"]).groupby("g").head(10).id)
    assert set(r.id for r in got.collect()) == exp


def test_materialize_keeps_rows_and_cuts_lineage(values):
    _, df = values
    reduced = df.groupBy("g", "v").count()
    written = ranks.materialize(reduced, "materialize_test")
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, reduced.collect()), key=repr)
    plan = written._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "parquet" in plan.lower()


def test_one_value_fills_most_of_the_table(spark):
    df = spark.range(2000).selectExpr("id", "IF(id % 10 = 0, id, 5) AS v")
    got = ranks.row_positions(df, "v", out="at").toPandas().sort_values("at")
    assert got["at"].tolist() == list(range(1, 2001))
    assert got["v"].is_monotonic_increasing
    positions = ranks.prefix_sums(df.withColumn("one", F.lit(1)), [], "v", ["one"], tiebreak=["id"])
    sizes = [r["count"] for r in positions.filter("v = 5").groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1


def test_global_percentile_needs_no_cartesian_product(spark, values):
    _, df = values
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = ranks.exact_percentiles(df, "v", [0.5])
        got.collect()
        assert "CartesianProduct" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
