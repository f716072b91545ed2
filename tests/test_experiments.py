"""Resampling tests of a two-arm experiment against direct draws."""

import numpy as np
import pytest

from spark_insights.operators import experiments as ex
from spark_insights.plans import experiment


def test_poisson_weights_have_the_right_moments_for_any_count(spark):
    from pyspark.sql import functions as F
    counts = spark.createDataFrame([(1, 1), (2, 59), (3, 61), (4, 100_000)], "k long, c long")
    for _, c, draws in counts.select("k", "c", ex.poisson_weights(F.col("c"), F.col("k"), 7, 1, 4000)).collect():
        assert np.mean(draws) == pytest.approx(c, abs=5 * (c / 4000) ** 0.5)
        assert np.var(draws) == pytest.approx(c, rel=0.15)


def test_bootstrap_matches_direct_resampling(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/ab_results.parquet").toPandas()
    rng, means = np.random.default_rng(3), {}
    for arm in ("gate_a", "gate_b"):
        rounds = rows.loc[rows["version"] == arm, "sum_gamerounds"].dropna().to_numpy(dtype=float)
        means[arm] = rng.choice(rounds, (4000, len(rounds))).mean(axis=1)
    difference = means["gate_b"] - means["gate_a"]
    found = {r.metric: r for r in experiment.bootstrap_test(spark, sf001).collect()}
    assert set(found) == set(ex.METRICS)
    spread = difference.std()
    assert found["mean"].control_mean == pytest.approx(means["gate_a"].mean(), abs=0.2 * spread)
    assert found["mean"].mean_difference == pytest.approx(difference.mean(), abs=0.2 * spread)
    for bound, share in ((found["mean"].ci_lower, 2.5), (found["mean"].ci_upper, 97.5)):
        assert bound == pytest.approx(np.percentile(difference, share), abs=0.4 * spread)


def test_samples_have_the_wanted_size_per_arm(spark, sf001):
    sizes = {r["version"]: r["count"] for r in spark.read.parquet(f"{sf001}/ab_results.parquet").groupBy("version").count().collect()}
    found = {r["version"]: r["count"] for r in experiment.sample_per_group(spark, sf001).groupBy("version").count().collect()}
    assert found == {arm: min(n, experiment.SAMPLE_N) for arm, n in sizes.items()}
