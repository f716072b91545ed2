"""Quality bars of the model queries on held-out rows, and accuracy of the approximate ones."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from spark_insights.plans import experiment, model_jobs, player_events


@pytest.fixture(scope="module")
def price_spread(spark, sf001):
    return model_jobs.car_split(spark, sf001)[1].toPandas()["price"].std()


@pytest.mark.parametrize("fit", [model_jobs.fit_ridge, model_jobs.fit_tree_regressor, model_jobs.fit_forest, model_jobs.fit_boosted])
def test_price_models_beat_the_mean(spark, sf001, price_spread, fit):
    found = fit(spark, sf001).first()
    assert found.test_rmse < price_spread and found.train_rows > found.test_rows > 0


def test_boosted_categories_keep_the_holdout_rows(spark, sf001, price_spread):
    found = model_jobs.fit_boosted_categorical(spark, sf001, rounds=30).toPandas()
    assert np.sqrt(((found["price"] - found["prediction"]) ** 2).mean()) < price_spread
    assert len(found) == model_jobs.car_split(spark, sf001)[1].count()


@pytest.mark.parametrize("fit,least", [(model_jobs.fit_logistic, 0.85), (model_jobs.fit_tree_classifier, 0.5), (model_jobs.fit_kernel_classifier, 0.8)])
def test_churn_models_rank_the_holdout(spark, sf001, fit, least):
    assert fit(spark, sf001).first().test_auc >= least


def test_cross_validation_covers_every_row_once(spark, sf001):
    found = model_jobs.cross_validate(spark, sf001).toPandas()
    folds, whole = found[found["fold"].notna()], found[found["fold"].isna()].iloc[0]
    assert len(folds) == 5 and folds["rows"].sum() == whole["rows"] and whole["auc"] == pytest.approx(folds["auc"].mean()) and whole["auc"] > 0.85


def test_search_refits_the_best_model(spark, sf001, price_spread):
    found = model_jobs.search_models(spark, sf001).toPandas()
    chosen = found[found["chosen"]]
    assert len(found) == len(model_jobs.SEARCH_GRID) and len(chosen) == 1
    assert chosen["cv_rmse"].iloc[0] == found["cv_rmse"].min() and chosen["test_rmse"].iloc[0] < price_spread


def test_leaderboard_and_candidates(spark, sf001, price_spread):
    board = model_jobs.model_leaderboard(spark, sf001).toPandas()
    assert set(board["model"]) == {*model_jobs.CAR_FAMILIES, "ridge"} and (board["test_rmse"] < price_spread).all()
    found = model_jobs.select_candidates(spark, sf001).toPandas()
    assert (found["predicted_price"] >= 1.1 * found["price"]).all() and found["p_never_repaired"].between(0.8, 1).all()


def test_attributions_and_score_bands(spark, sf001):
    found = model_jobs.feature_attribution(spark, sf001).toPandas()
    assert len(found) == 2 * len(model_jobs.STORE_CATS + model_jobs.STORE_NUMS) and (found.groupby("model")["mean_abs_shap"].max() > 0.02).all()
    bands = model_jobs.score_profile(spark, sf001).toPandas()
    assert bands.groupby("feature")["rows"].sum().nunique() == 1 and bands["band"].between(0, 4).all()


def test_approximate_players_and_percentiles(spark, sf001):
    events = pq.read_table(f"{sf001}/all_events.parquet", columns=["user_id", "event_time"]).to_pandas()
    exact = events.groupby(events["event_time"].dt.date)["user_id"].nunique()
    got = player_events.approx_daily_players(spark, sf001).toPandas().set_index("day")["players"]
    assert ((got - exact).abs() <= 0.05 * exact).all() and len(got) == len(exact)
    rounds = pq.read_table(f"{sf001}/ab_results.parquet").to_pandas().groupby("version")["sum_gamerounds"]
    for arm, p, value in experiment.approx_round_percentiles(spark, sf001).collect():
        values = rounds.get_group(arm)
        assert (values < value).mean() - 0.01 <= p <= (values <= value).mean() + 0.01


def test_experiment_report_replaces_its_tables(spark, sf001, tmp_path):
    first, again = (experiment.ab_test_report(spark, sf001, str(tmp_path)).toPandas().sort_values("metric", ignore_index=True) for _ in range(2))
    pd.testing.assert_frame_equal(first, again)
    assert spark.read.parquet(f"{tmp_path}/replicates").select("replicate").distinct().count() == experiment.ITERATIONS
    assert first["p_value"].between(0, 1).all() and (first["ci_lower"] <= first["ci_upper"]).all()
