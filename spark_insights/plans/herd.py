"""Models of a dairy herd: how much a cow on offer will give, and whether its milk will taste good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_decimal_comma
from ..operators import learners as ln
from ..operators import modeling as md
from ..operators.ranks import materialize
from ..session import job_dir
from ..sources.sinks import write_and_read, write_table
from ..sources.tables import read_table
from .catalogues import TOP_YIELD, offer_feed_scenario

SEED = 42
#: Misspelt names in lower case, and what they stand for.
SPELLINGS = {"plains": "plain", "aydinn": "aydin", "reflexcrown": "reflex crown"}
TRAITS = ["breed", "pasture", "sire_breed", "age"]
FEED = ["feed_units", "raw_protein", "sugar_protein"]
#: Categories and numbers of each yield model. Yield grows faster than feed and jumps with the sugar-protein ratio.
YIELD_MODELS = {
    "linear": (TRAITS, FEED),
    "curved": ([*TRAITS, "high_sugar_protein"], ["feed_units_squared", "raw_protein"]),
    "curved with sire": ([*TRAITS, "high_sugar_protein", "sire_name"], ["feed_units_squared", "raw_protein"]),
}
TASTE_NUMS = [*FEED, "fat", "protein"]
THRESHOLDS = [i / 100 for i in range(50, 100)]


def clean_herd(herd: DataFrame) -> DataFrame:
    """One row per cow with names in lower case and one spelling, numbers parsed, and unknown sires named as such.

    Yields of 8000 or more are errors, so cows with them are left out; cows on offer, which have no yield, stay.
    """
    names = ["breed", "pasture", "sire_breed", "sire_name"]
    cows = parse_decimal_comma(herd.dropDuplicates(["cow_id"]), ["feed_units", "sugar_protein", "fat", "protein"])
    cows = cows.withColumns({c: F.lower(c) for c in [*names, "taste"]}).replace(SPELLINGS, subset=names).fillna("unknown", [*TRAITS, "sire_name"])
    return cows.where(F.col("milk_yield").isNull() | (F.col("milk_yield") < TOP_YIELD)).withColumns({
        "raw_protein": F.col("raw_protein").cast("double"), "feed_units_squared": F.col("feed_units") * F.col("feed_units"),
        "high_sugar_protein": (F.col("sugar_protein") > 0.92).cast("string")})


def safe_threshold(scored: DataFrame, wanted_precision: float) -> DataFrame:
    """The lowest threshold on ``p_tasty`` with the wanted precision, or that of the highest precision if none has it."""
    table = md.threshold_table(scored, "p_tasty", F.col("tasty") == 1, THRESHOLDS).select(
        "threshold", F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"), F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))
    return table.orderBy(F.least("precision", F.when(F.col("precision").isNotNull(), wanted_precision)).desc_nulls_last(), "threshold").limit(1)


def milk_yield_model_job(spark: SparkSession, base_dir: str, output_dir: str | None = None, least_yield: float = 6090,
                         wanted_precision: float = 0.9, folds: int = 3) -> DataFrame:
    """Cows on offer with their predicted yield, the probability that their milk tastes good, and whether to buy them.

    Three linear yield models are compared by cross-validation on three quarters of the herd, and the best one predicts the yield of each cow on offer
    under its planned feed. A logistic model predicts taste. Since bad milk costs more than a missed cow, a cow counts as tasty only above the
    threshold that gives the wanted precision on the last quarter. Cows with enough milk that count as tasty are selected.

    Writes the offers, the quality of the yield models and that of the taste model.
    """
    out = job_dir(spark, "milk_yield_model_job", output_dir)
    cows = materialize(clean_herd(read_table(spark, base_dir, "herd")), "herd")
    herd = cows.where("milk_yield IS NOT NULL").dropna(subset=[*TASTE_NUMS, "taste"]).withColumns({
        "yield": F.col("milk_yield").cast("double"), "tasty": (F.col("taste") == "tasty").cast("double")})
    split = materialize(md.seeded_split(herd, "cow_id", 0.25, SEED), "herd-split")
    train, test = split.where("NOT is_test"), split.where("is_test")
    n = train.count()

    pipes = {name: ln.regression_pipeline("linear", cats, nums, "yield", n, 32) for name, (cats, nums) in YIELD_MODELS.items()}
    errors = ln.cv_scores(list(pipes.values()), ln.kfold(train, folds, SEED, "cow_id"), folds, lambda p: ln.rmse(p, "yield"))
    cv = {name: (sum(e * e for e in found) / folds) ** 0.5 for name, found in zip(pipes, errors)}
    best = min(cv, key=cv.get)
    yield_model = pipes[best].fit(train)
    quality = md.regression_metrics(yield_model.transform(test), "yield", "prediction").withColumn("model", F.lit(best))
    compared = spark.createDataFrame([(name, error, name == best) for name, error in cv.items()], "model string, cv_rmse double, chosen boolean")
    write_table(compared.join(quality, "model", "left").coalesce(1), f"{out}/yield_models")

    taste_model = ln.classifier_pipeline("logistic", TRAITS, TASTE_NUMS, "tasty", n).fit(train)
    threshold = write_and_read(spark, safe_threshold(ln.positive_probability(taste_model.transform(test), "p_tasty"), wanted_precision), f"{out}/taste_model")

    means = herd.agg(*(F.avg(c).alias(c) for c in ("fat", "protein"))).first().asDict()
    planned = offer_feed_scenario(spark, base_dir).withColumn("high_sugar_protein", F.col("high_sugar_protein").cast("string"))
    offers = cows.where("milk_yield IS NULL").drop(*FEED, "feed_units_squared", "high_sugar_protein").join(planned, "cow_id").fillna(means)
    yields = yield_model.transform(offers).select(*offers.columns, F.round("prediction").alias("predicted_yield"))
    scored = ln.positive_probability(taste_model.transform(yields), "p_tasty").crossJoin(F.broadcast(threshold.select("threshold")))
    return write_and_read(spark, scored.select(
        "cow_id", *TRAITS, "sire_name", "predicted_yield", "p_tasty",
        ((F.col("predicted_yield") > least_yield) & (F.col("p_tasty") >= F.col("threshold"))).alias("selected")), f"{out}/offers")
