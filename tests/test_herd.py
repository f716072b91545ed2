"""Cleaning of the herd table, the taste threshold, and the choice of cows to buy."""

import pandas as pd
import pytest

from spark_insights.plans import herd
from spark_insights.sources.schemas import SCHEMAS


def test_clean_herd_mends_names_and_drops_wrong_yields(spark):
    # made-up cows: one twice, one with a yield several times too high, one on offer with unknown sire
    rows = [(1, 6000, "14,0", 2000, "0,95", "ReflexCrown", "Plains", "Aydinn", "BARRIN", "3,5", "3,07", "tasty", "over_2_years")] * 2 + [
        (2, 45000, "14,0", 2000, "0,95", "Ember Vale", "Hilly", "sorrel", "Stormy", "3,5", "3,07", "tasty", "over_2_years"),
        (3, None, None, None, None, "Ember Vale", "Hilly", "sorrel", None, "3,6", "3,08", None, "under_2_years")]
    found = {r.cow_id: r for r in herd.clean_herd(spark.createDataFrame(rows, SCHEMAS["herd"])).collect()}
    assert set(found) == {1, 3} and found[3].sire_name == "unknown" and found[3].milk_yield is None
    assert found[1][5:9] == ("reflex crown", "plain", "aydin", "barrin") and found[1].feed_units_squared == 196 and found[1].high_sugar_protein == "true"


@pytest.mark.parametrize("wanted", [0.7, 0.9, 1.0])
def test_threshold_is_the_lowest_with_the_wanted_precision(spark, wanted):
    rows = [(i / 97 % 1, float((i * 7 % 10) < 10 * (i / 97 % 1))) for i in range(1, 400)]
    got = herd.safe_threshold(spark.createDataFrame(rows, "p_tasty double, tasty double"), wanted).first()
    precision = {}
    for t in herd.THRESHOLDS:
        over = [y for p, y in rows if p >= t]
        if over:
            precision[t] = sum(over) / len(over)
    enough = min(wanted, max(precision.values()))
    assert got.threshold == min(t for t, p in precision.items() if p >= enough) and got.precision == pytest.approx(precision[got.threshold])


def test_offers_are_chosen_by_yield_and_taste(spark, sf001, tmp_path):
    found = herd.milk_yield_model_job(spark, sf001, str(tmp_path)).toPandas()
    cows = spark.read.parquet(f"{sf001}/herd.parquet")
    assert sorted(found["cow_id"]) == sorted(r.cow_id for r in cows.where("milk_yield IS NULL").select("cow_id").distinct().collect())
    models, taste = (pd.read_parquet(f"{tmp_path}/{name}") for name in ("yield_models", "taste_model"))
    chosen = models[models["chosen"]].iloc[0]
    assert chosen["cv_rmse"] == models["cv_rmse"].min() and chosen["r2"] > 0.8 and taste["precision"].iloc[0] >= 0.9
    assert (found["selected"] == (found["predicted_yield"] > 6090) & (found["p_tasty"] >= taste["threshold"].iloc[0])).all() and 0 < found["selected"].sum() < len(found)
