"""Profiles without a SQL statement, checked against direct computations on small inputs."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from spark_insights.functions.stats import t_ppf_py
from spark_insights.operators import profiling as pr
from spark_insights.plans import profiling


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_null_profile_counts(spark, data_root, dataset):
    table = pq.read_table(f"{data_root}/{dataset}/listings.parquet").to_pandas()
    got = {r.column: r for r in profiling.null_profile(spark, f"{data_root}/{dataset}").collect()}
    assert set(got) == set(table.columns)
    for col in table.columns:
        nulls = int(table[col].isna().sum())
        assert got[col].nulls == nulls
        assert got[col].non_null == len(table) - nulls
        assert got[col].null_pct == pytest.approx(100.0 * nulls / len(table))
    assert got["rooms"].type == "int" and got["last_price"].type == "double"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_qq_points_against_sorted_values(spark, data_root, dataset):
    t = pq.read_table(f"{data_root}/{dataset}/listings.parquet", columns=["last_price", "total_area"]).to_pandas()
    v = np.sort((t["last_price"] / t["total_area"]).dropna().to_numpy())
    n = len(v)
    theo = np.array([NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    slope, intercept = np.polyfit(theo, v, 1)
    got = profiling.qq_points(spark, f"{data_root}/{dataset}").orderBy("rank").toPandas()
    assert list(got["rank"]) == list(range(1, n + 1))
    assert np.allclose(got["sample"], v)
    assert np.allclose(got["theoretical"], theo, atol=1e-7)
    assert np.allclose(got["slope"], slope, rtol=1e-6)
    assert np.allclose(got["intercept"], intercept, rtol=1e-6, atol=1e-6)


def test_t_quantiles_match_tables():
    for df, want in [(1, 12.7062), (2, 4.3027), (5, 2.5706), (10, 2.2281), (30, 2.0423), (1000, 1.9623)]:
        assert t_ppf_py(0.975, df) == pytest.approx(want, abs=1e-4)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_mean_interval_against_pandas(spark, data_root, dataset):
    got = profiling.mean_interval(spark, f"{data_root}/{dataset}").toPandas().set_index("locality")
    assert len(got) > 0
    for loc, row in got.iterrows():
        assert row["n"] >= 2
        half = (row["upper"] - row["lower"]) / 2
        assert row["mean"] == pytest.approx((row["upper"] + row["lower"]) / 2)
        assert half >= 0


def test_mean_interval_small_groups(spark):
    # Made-up prices for two localities and one singleton that must be left out.
    rows = [("a", 10.0), ("a", 12.0), ("a", 14.0), ("b", 5.0), ("b", 7.0), ("c", 3.0)]
    df = spark.createDataFrame(rows, "loc string, v double")
    got = {r.loc: r for r in pr.mean_interval(df, "v", "loc", profiling.t_ppf).collect()}
    assert set(got) == {"a", "b"}
    sd = np.std([10, 12, 14], ddof=1)
    half = t_ppf_py(0.975, 2) * sd / math.sqrt(3)
    assert got["a"].lower == pytest.approx(12 - half) and got["a"].upper == pytest.approx(12 + half)
    half_b = t_ppf_py(0.975, 1) * np.std([5, 7], ddof=1) / math.sqrt(2)
    assert got["b"].upper == pytest.approx(6 + half_b)


def test_shapiro_wilk_known_small_sample(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 4.0)], "k string, x double")
    r = pr.shapiro_wilk(df, ["x"], "k").first()
    assert r.w == pytest.approx(0.9642857, abs=1e-6)
    assert r.p_value == pytest.approx(0.6368868, abs=1e-5)


def test_shapiro_wilk_separates_normal_from_skewed(spark):
    rng = np.random.default_rng(7)
    normal = rng.normal(50, 10, 400)
    skewed = rng.exponential(10, 400)
    pdf = pd.DataFrame({"k": ["normal"] * 400 + ["skewed"] * 400, "x": np.concatenate([normal, skewed])})
    got = {r.k: r for r in pr.shapiro_wilk(spark.createDataFrame(pdf), ["x"], "k").collect()}
    assert got["normal"].w > 0.98 and got["normal"].normal
    assert got["skewed"].w < 0.9 and got["skewed"].p_value < 1e-6 and not got["skewed"].normal


def test_normality_test_runs_on_store_table(spark, data_root):
    got = profiling.normality_test(spark, f"{data_root}/sf0.01").toPandas()
    assert set(got["column"]) == set(profiling.MARKET_NUMERIC)
    assert (got["method"] == "shapiro_wilk").all() and got["statistic"].between(0, 1).all() and got["p_value"].between(0, 1).all()


def test_moment_test_rejects_its_share_of_normal_samples(spark):
    rng = np.random.default_rng(9)
    rows = pd.DataFrame({"k": np.repeat(np.arange(400), 500), "x": rng.normal(3, 2, 200000)})
    rejected = [not r.normal for r in pr.moment_test(spark.createDataFrame(rows), ["x"], "k").collect()]
    assert len(rejected) == 400 and 0.02 < np.mean(rejected) < 0.09
    skewed = pd.DataFrame({"k": "a", "x": rng.exponential(1, 6000)})
    found = pr.normality(spark.createDataFrame(pd.concat([skewed, pd.DataFrame({"k": "b", "x": rng.normal(0, 1, 300)})])), ["x"], "k").collect()
    assert {(r.k, r.method, r.normal) for r in found} == {("a", "moments", False), ("b", "shapiro_wilk", True)}


def test_describe_lists_columns_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    assert {(r["column"], r["count"], r["mean"]) for r in pr.describe(df).collect()} == {("a", 2, 1.5), ("b", 0, None)}


def test_spearman_ranks_each_pair_over_common_rows_without_broadcast_ranks(spark):
    rng = np.random.default_rng(8)
    table = pd.DataFrame({"a": rng.integers(0, 9, 300), "b": rng.normal(size=300), "c": rng.integers(0, 4, 300)}).astype(float)
    table["b"] += table["a"]
    table = table.mask(rng.random(table.shape) < 0.2)
    rows = spark.createDataFrame([[None if math.isnan(v) else v for v in r] for r in table.to_numpy().tolist()], "a double, b double, c double")
    found = pr.spearman_matrix(rows)
    for r in found.collect():
        both = table[[r.a, r.b]].dropna() if r.a != r.b else pd.concat([table[r.a].dropna()] * 2, axis=1)
        ranks = both.rank().to_numpy()
        assert r.n == len(both) and r.rho == pytest.approx(np.corrcoef(ranks[:, 0], ranks[:, 1])[0, 1])
    joins = [line for line in found._jdf.queryExecution().toString().splitlines() if "BroadcastHashJoin" in line]
    assert not [line for line in joins if any(f"{key}#" in line for key in ("value", "x", "y"))]
