"""Feature preparation and the linear model against a closed-form solution."""

import threading

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from spark_insights.functions.stats import t_ppf_py
from spark_insights.operators import learners
from spark_insights.operators.attributions import shapley_values


@pytest.fixture(scope="module")
def prices(spark):
    rng = np.random.default_rng(5)
    rows = [(str(rng.choice(["a", "b", "c"])), str(rng.choice(["x", "y"])), float(rng.normal())) for _ in range(200)]
    return spark.createDataFrame(
        [(k, m, x, 3.0 + {"a": 0, "b": 2, "c": -1}[k] + 4 * (m == "y") + 1.5 * x + float(rng.normal()) / 10) for k, m, x in rows],
        "kind string, make string, size double, price double")


def test_linear_fit_equals_least_squares(prices):
    model = learners.regression_pipeline("linear", ["kind", "make"], ["size"], "price", 200, 32, scale=False).fit(prices)
    rows = prices.toPandas()
    design = np.c_[np.ones(len(rows)), rows["kind"] == "b", rows["kind"] == "c", rows["make"] == "y", rows["size"]].astype(float)
    best = np.linalg.lstsq(design, rows["price"], rcond=None)[0]
    assert [model.stages[-1].intercept, *model.stages[-1].coefficients] == pytest.approx(best.tolist(), abs=1e-6)


def test_unseen_and_null_levels_count_as_the_first(spark, prices):
    model = learners.regression_pipeline("linear", ["kind", "make"], ["size"], "price", 200, 32).fit(prices)
    rows = spark.createDataFrame([("a", "x", 1.0), ("new", "x", 1.0), (None, None, 1.0)], "kind string, make string, size double")
    first, *others = [r["prediction"] for r in model.transform(rows).collect()]
    assert others == pytest.approx([first] * 2)


def test_a_single_level_gets_no_weight(prices):
    same = prices.filter("kind = 'a'")
    model = learners.regression_pipeline("linear", ["kind", "make"], ["size"], "price", 60, 32).fit(same)
    kind, make, _ = model.stages[-1].coefficients
    assert kind == 0 and make != 0


def test_t_quantiles():
    known = {(0.975, 1): 12.706205, (0.975, 2): 4.302653, (0.975, 10): 2.228139, (0.95, 30): 1.697261, (0.975, 1e6): 1.959966}
    for (p, df), t in known.items():
        assert t_ppf_py(p, df) == pytest.approx(t, abs=1e-5) and t_ppf_py(1 - p, df) == pytest.approx(-t, abs=1e-5)


def test_shapley_values_of_a_linear_model_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = spark.createDataFrame([(i, *map(float, rng.normal(size=3)), str(rng.choice(["u", "v"]))) for i in range(60)], "id int, a double, b double, c double, k string")
    predict = lambda df: df.withColumn("prediction", F.expr("2 * a - 3 * b + IF(k = 'u', 5, 0) + 7"))
    found = shapley_values(rows, rows, predict, "id", ["a", "b", "c", "k"], orders=60)
    got = {(r.id, r.feature): r.value for r in found.collect()}
    t = rows.toPandas()
    for feature, values in {"a": 2 * t.a, "b": -3 * t.b, "c": 0 * t.c, "k": 5 * (t.k == "u")}.items():
        assert [got[i, feature] for i in t.id] == pytest.approx((values - values.mean()).tolist())


def test_shapley_values_add_up_for_a_tree(spark):
    rows = spark.createDataFrame([(i, float(i % 7), float(i % 5), float((i % 7 > 3) and (i % 5 > 2))) for i in range(140)], "id int, a double, b double, y double")
    model = learners.regression_pipeline("tree", [], ["a", "b"], "y", 140, 32, depth=4).fit(rows)
    total = shapley_values(rows, rows, model.transform, "id", ["a", "b"], orders=140).groupBy("id").agg(F.sum("value").alias("v"))
    pairs = model.transform(rows).join(total, "id").select("prediction", "v").toPandas()
    assert pairs["v"].to_numpy() == pytest.approx((pairs["prediction"] - pairs["prediction"].mean()).to_numpy(), abs=1e-9)


def test_support_vector_classifier_is_calibrated(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 2))
    y = rng.random(1500) < 1 / (1 + np.exp(-2 * x[:, 0] - 1))
    rows = spark.createDataFrame([(Vectors.dense(p), float(v), i % 3) for i, (p, v) in enumerate(zip(x, y))], ["features", "y", "fold"])
    scored = learners.positive_probability(learners.fit_calibrated_svc(rows, "y").transform(rows)).select("y", "probability_pos").toPandas()
    for band in np.array_split(scored.sort_values("probability_pos"), 5):
        assert band["probability_pos"].mean() == pytest.approx(band["y"].mean(), abs=0.07)


def test_trees_of_all_sizes_are_scored_from_one_fit(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(i % 3, str(rng.choice(["a", "b", "c"])), *map(float, rng.normal(size=3))) for i in range(600)], "fold int, k string, a double, b double, y double")
    rows = rows.withColumn("y", F.expr("a * b + IF(k = 'b', 2, 0) + y / 5")).persist()
    error = lambda p: learners.rmse(p, "y")
    sizes = [("tree", {"depth": d}) for d in (2, 5, 9)] + [("forest", {"trees": t, "depth": d}) for t, d in ((8, 3), (12, 6))]
    pipes = [learners.regression_pipeline(family, ["k"], ["a", "b"], "y", 400, 32, **params) for family, params in sizes]
    alone = [learners.cv_score(p, rows, 3, error) for p in pipes]
    fits = []
    for kind in (learners.DecisionTreeRegressor, learners.RandomForestRegressor):
        monkeypatch.setattr(kind, "_fit", lambda self, df, fit=kind._fit: fits.append(self) or fit(self, df))
    found = learners.cv_scores(pipes, rows, 3, error)
    assert len(fits) == 2 * 3
    assert np.array(found[:3]) == pytest.approx(np.array(alone[:3]), rel=0.01)
    assert np.array(found[3:]) == pytest.approx(np.array(alone[3:]), rel=0.2)  # other random trees of the same kind


def test_classification_trees_of_all_depths_are_scored_from_one_fit(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(i % 3, str(rng.choice(["a", "b", "c"])), *map(float, rng.normal(size=3))) for i in range(900)], "fold int, k string, a double, b double, y double")
    rows = rows.withColumn("y", F.expr("DOUBLE(a * b + IF(k = 'b', 1, 0) + y / 2 > 0.3)")).persist()
    score = lambda p: learners.auc(p, "y")
    pipes = [learners.classifier_pipeline("tree", ["k"], ["a", "b"], "y", 600, depth=d) for d in (1, 2, 4, 7, 10)]
    alone = [learners.cv_score(p, rows, 3, score) for p in pipes]
    fits, fit = [], learners.DecisionTreeClassifier._fit
    monkeypatch.setattr(learners.DecisionTreeClassifier, "_fit", lambda self, df: fits.append(self) or fit(self, df))
    found = learners.cv_scores(pipes, rows, 3, score)
    assert len(fits) == 3
    assert np.array(found) == pytest.approx(np.array(alone), abs=1e-6)


def test_training_rows_have_one_partition_per_core(spark):
    for rows in (spark.range(1000, numPartitions=1), spark.range(1000, numPartitions=60)):
        written = learners.training_rows(rows)
        assert written.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and written.distinct().count() == 1000


def test_small_tables_are_fitted_by_few_tasks(spark):
    for n, tasks in ((1000, 1), (3 * learners.ROWS_PER_TASK, 3)):
        rows = learners.fitting_rows(spark.range(n), "rows")
        assert rows.rdd.getNumPartitions() == tasks and rows.distinct().count() == n


def test_deep_forests_are_grown_a_few_trees_at_a_time(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(Vectors.dense(x), float(x[0] * x[1])) for x in rng.normal(size=(600, 3))], ["features", "y"]).persist()
    forest = learners.regressor("forest", "y", 600, 32, trees=8, depth=5)
    whole = learners.rmse(forest.fit(rows).transform(rows), "y")
    fits, fit = [], learners.RandomForestRegressor._fit
    monkeypatch.setattr(learners.RandomForestRegressor, "_fit", lambda self, df: fits.append(self.getNumTrees()) or fit(self, df))
    monkeypatch.setattr(learners, "LEAVES_AT_ONCE", 3 * 2 ** 5)
    found = learners.forest_predictions(forest, rows, rows, [(2, 5), (8, 5), (8, 2)])
    few, all_trees, shallow = [learners.rmse(found.withColumn("prediction", F.col("predictions")[i]), "y") for i in range(3)]
    assert fits == [3, 3, 2]
    assert all_trees == pytest.approx(whole, rel=0.2) and all_trees < min(few, shallow)


def test_a_forest_of_one_size_predicts_by_itself(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(Vectors.dense(x), float(x[0] * x[1])) for x in rng.normal(size=(300, 3))], ["features", "y"]).persist()
    forest = learners.regressor("forest", "y", 300, 32, trees=6, depth=4)
    monkeypatch.setattr(learners, "smaller_predictions", lambda *_: pytest.fail("the trees were taken apart"))
    found = learners.forest_predictions(forest, rows, rows, [(6, 4)])
    assert found.columns == ["features", "y", "predictions"]
    assert learners.rmse(found.withColumn("prediction", F.col("predictions")[0]), "y") == pytest.approx(learners.rmse(forest.fit(rows).transform(rows), "y"))


def test_forests_are_grown_beside_other_fits(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 2, float(i % 7), float(i % 5)) for i in range(200)], "fold int, a double, y double").persist()
    pipes = [learners.regression_pipeline(family, [], ["a"], "y", 100, 32, **params) for family, params in (("linear", {}), ("forest", {"trees": 2, "depth": 2}))]
    growing, met, predict, fit = threading.Event(), [], learners.forest_predictions, learners.LinearRegression._fit
    monkeypatch.setattr(learners, "forest_predictions", lambda *a: growing.set() or predict(*a))
    monkeypatch.setattr(learners.LinearRegression, "_fit", lambda self, df: met.append(growing.wait(20)) or fit(self, df))
    assert np.isfinite(learners.cv_scores(pipes, rows, 2, lambda p: learners.rmse(p, "y"))).all()
    assert met == [True, True]
