"""Quality bars of the whole model jobs on the small data set."""

import pytest
from pyspark.sql import functions as F

from spark_insights.operators import modeling as md
from spark_insights.plans import model_jobs


def test_churn_job_ranks_holdout_well(spark, data_root, tmp_path):
    probs = model_jobs.churn_model_job(spark, f"{data_root}/sf0.01", str(tmp_path / "churn"))
    _, test = model_jobs.store_split(spark, f"{data_root}/sf0.01")
    assert probs.count() == test.count()
    auc = md.roc_auc(probs, "probability", F.col("activity") == "decreased").first().auc
    assert auc >= 0.85


def test_car_price_job_beats_price_spread(spark, data_root, tmp_path):
    out = tmp_path / "cars"
    res = model_jobs.car_price_model_job(spark, f"{data_root}/sf0.01", str(out)).toPandas()
    assert set(res["model"]) == {"linear", "tree", "forest", "boosted"}
    chosen = res[res["chosen"]].iloc[0]
    assert chosen["cv_rmse"] == res["cv_rmse"].min()
    assert res[~res["chosen"]]["test_rmse"].isna().all()
    _, test = model_jobs.car_split(spark, f"{data_root}/sf0.01")
    sd = test.agg(F.stddev_samp("price")).first()[0]
    assert chosen["test_rmse"] < sd and chosen["test_rmse"] < 1900
    assert (out / "best_pipeline").exists()
