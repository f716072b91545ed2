"""Price models for used-car adverts and churn models for store customers.

Each ``fit_*`` query trains one model family on the seeded 75/25 split and
returns a one-row summary (holdout error or AUC, timings, chosen
parameters). The ``*_job`` queries are the whole workflows: clean, split,
search, refit, score the holdout and write predictions and the model.
"""

from __future__ import annotations

import json
from copy import copy

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import learners as ln
from ..operators import modeling as md
from ..operators.attributions import shapley_values
from ..operators.profiling import numeric_columns_of
from ..operators.ranks import materialize
from ..session import job_dir
from ..sources.schemas import SCHEMAS
from ..sources.sinks import write_table
from ..sources.tables import read_table
from .cleaning import AUTO_COLUMNS, clean_autos

SEED = 42
CAR_CATS = ["vehicle_type", "gearbox", "model", "fuel_type", "brand", "repaired"]
CAR_NUMS = ["registration_year", "power", "kilometer", "crawl_day"]
CAR_LABEL = "price"
STORE_CATS = ["service", "allow_messages", "category"]
STORE_NUMS = numeric_columns_of(SCHEMAS["market"], exclude=("id",))
STORE_LABEL = "label"


# --- data ---------------------------------------------------------------------------------------

def car_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean adverts split 75/25 by a seeded hash of the row; written once for repeated fits.

    ``crawl_day`` counts the days since the first crawl among the training rows.
    """
    clean = materialize(clean_autos(read_table(spark, base_dir, "autos")), "clean-adverts")
    keyed = clean.withColumn("row_id", F.xxhash64(*[F.col(c) for c in clean.columns]))
    keyed = keyed.withColumn(CAR_LABEL, F.col(CAR_LABEL).cast("double"))
    split = md.seeded_split(keyed, "row_id", 0.25, SEED)
    first_crawl = F.lit(split.where(~F.col("is_test")).agg(F.min("date_crawled")).first()[0])
    split = ln.training_rows(split.withColumn("crawl_day", F.coalesce(F.date_diff("date_crawled", first_crawl), F.lit(0))), "car-split")
    return split.where(~F.col("is_test")), split.where(F.col("is_test"))


def store_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer id (copies collapse), 'standart' read as 'standard', numeric label."""
    df = materialize(read_table(spark, base_dir, "market").dropDuplicates(["id"]), "customers")
    return df.withColumns({
        "service": F.when(F.col("service") == "standart", "standard").otherwise(F.col("service")),
        STORE_LABEL: (F.col("activity") == "decreased").cast("double"),
    })


def store_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Customers split 75/25 within each activity; written once for repeated fits."""
    split = ln.training_rows(md.seeded_split(store_rows(spark, base_dir), "id", 0.25, SEED, by="activity", half_down=True), "store-split")
    return split.where(~F.col("is_test")), split.where(F.col("is_test"))


# --- regressors ---------------------------------------------------------------------------------

def _summary(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, "model string, params string, train_rows bigint, test_rows bigint, "
                                       "test_rmse double, fit_seconds double, predict_seconds double")


def _label_std(train: DataFrame) -> float:
    return train.agg(F.stddev_pop(CAR_LABEL)).first()[0] or 1.0


def _fit_regressor(spark, base_dir, family, grid=None, folds: int = 3, **params) -> DataFrame:
    train, test = car_split(spark, base_dir)
    n_train, n_test = train.count(), test.count()
    if family == "ridge":
        params = {**params, "y_std": _label_std(train)}
    bins = ln.max_categories(train, CAR_CATS)
    pipe = ln.regression_pipeline(family, CAR_CATS, CAR_NUMS, CAR_LABEL, n_train, bins, **params)
    chosen = dict(params)
    if grid:
        maps = ln.grid_for(pipe.getStages()[-1], **grid)
        pipe, best = ln.best_of_grid(pipe, maps, ln.kfold(train, folds, SEED, "row_id"), folds, lambda p: ln.rmse(p, CAR_LABEL), largest=False)
        chosen.update(best)
    model, fit_s = ln.timed_fit(pipe, train)
    pred, pred_s = ln.timed_predict(model, test, CAR_LABEL)
    return _summary(spark, [(family, json.dumps(chosen, sort_keys=True), n_train, n_test,
                             ln.rmse(pred, CAR_LABEL), fit_s, pred_s)])


def fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares price regression with intercept on one-hot categories and scaled numbers."""
    return _fit_regressor(spark, base_dir, "linear")


def fit_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge price regression with penalty alpha = 1 on the summed squared error."""
    return _fit_regressor(spark, base_dir, "ridge", alpha=1.0)


def fit_tree_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression tree with depth chosen from 2..30 by 3-fold cross-validated RMSE."""
    return _fit_regressor(spark, base_dir, "tree", grid={"maxDepth": [2, 4, 6, 8, 10, 12, 15, 20, 25, 30]})


def fit_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest with 25..45 trees and depth 14..18 chosen by cross-validated RMSE."""
    return _fit_regressor(spark, base_dir, "forest", grid={"numTrees": [25, 35, 45], "maxDepth": [14, 16, 18]})


def fit_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees for price."""
    return _fit_regressor(spark, base_dir, "boosted", **CAR_FAMILIES["boosted"])


def fit_boosted_categorical(spark: SparkSession, base_dir: str, rounds: int = 200) -> DataFrame:
    """Holdout adverts with the price predicted by boosted trees that split on sets of categories.

    Categories stay one feature each; a value unseen in training has a category of its own.
    """
    train, test = car_split(spark, base_dir)
    pipe = ln.regression_pipeline("boosted", CAR_CATS, CAR_NUMS, CAR_LABEL, train.count(),
                                  ln.max_categories(train, CAR_CATS), iters=rounds, depth=4, step=0.5)
    return pipe.fit(train).transform(test).withColumn(CAR_LABEL, F.col(CAR_LABEL).cast("int")).select(
        *AUTO_COLUMNS, "prediction")


CAR_FAMILIES = {
    "linear": {},
    "tree": {"depth": 12},
    "forest": {"trees": 35, "depth": 14},
    "boosted": {"iters": 40, "depth": 5, "step": 0.3},
}


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout RMSE, fit time and predict time of each price-model family."""
    train, test = car_split(spark, base_dir)
    n_train, n_test = train.count(), test.count()
    bins = ln.max_categories(train, CAR_CATS)
    rows = []
    for family, params in {**CAR_FAMILIES, "ridge": {"alpha": 1.0, "y_std": _label_std(train)}}.items():
        pipe = ln.regression_pipeline(family, CAR_CATS, CAR_NUMS, CAR_LABEL, n_train, bins, **params)
        model, fit_s = ln.timed_fit(pipe, train)
        pred, pred_s = ln.timed_predict(model, test, CAR_LABEL)
        rows.append((family, json.dumps(params, sort_keys=True), n_train, n_test, ln.rmse(pred, CAR_LABEL),
                     fit_s, pred_s))
    return _summary(spark, rows)


SEARCH_GRID = [
    ("linear", False, {}), ("linear", True, {}),
    ("ridge", True, {"alpha": 0.1}), ("ridge", True, {"alpha": 1.0}), ("ridge", True, {"alpha": 10.0}),
    ("tree", False, {"depth": 6}), ("tree", False, {"depth": 10}), ("tree", False, {"depth": 14}),
    ("forest", False, {"trees": 25, "depth": 14}), ("forest", False, {"trees": 45, "depth": 18}),
    ("boosted", False, {"iters": 40, "depth": 5, "step": 0.3}),
]


def search_models(spark: SparkSession, base_dir: str, folds: int = 3) -> DataFrame:
    """Grid over families, parameters and scaling by cross-validated RMSE; the best is refitted.

    Returns one row per grid point with its CV RMSE; the chosen one also
    carries its holdout RMSE after the refit on all training rows.
    """
    train, test = car_split(spark, base_dir)
    n_train = train.count()
    bins = ln.max_categories(train, CAR_CATS)
    data = ln.training_rows(ln.kfold(train, folds, SEED, "row_id"), "folds")
    y_std = _label_std(train)
    pipes = [ln.regression_pipeline(family, CAR_CATS, CAR_NUMS, CAR_LABEL, n_train, bins, scale=scale, **params,
                                    **({"y_std": y_std} if family == "ridge" else {})) for family, scale, params in SEARCH_GRID]
    errors = ln.cv_scores(pipes, data, folds, lambda p: ln.rmse(p, CAR_LABEL))
    scored = [(*point, (sum(e * e for e in errs) / folds) ** 0.5) for point, errs in zip(SEARCH_GRID, errors)]
    best = min(range(len(scored)), key=lambda i: (scored[i][3], i))
    test_rmse = ln.holdout_rmse(pipes[best], train, test)
    rows = [(f, "standard" if s else "none", json.dumps(p, sort_keys=True), cv, test_rmse if i == best else None,
             i == best) for i, (f, s, p, cv) in enumerate(scored)]
    return spark.createDataFrame(rows, "model string, scaler string, params string, cv_rmse double, "
                                       "test_rmse double, chosen boolean")


def car_price_model_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole price-model job.

    Cleans the adverts, splits 75/25 with a seed, compares linear, tree,
    forest and boosted pipelines (encoders inside, fitted on training rows)
    by 5-fold RMSE, refits the best on all training rows, writes holdout
    predictions and saves the fitted pipeline.
    """
    out = job_dir(spark, "car_price_model_job", output_dir)
    train, test = car_split(spark, base_dir)
    n_train = train.count()
    bins = ln.max_categories(train, CAR_CATS)
    data = ln.training_rows(ln.kfold(train, 5, SEED, "row_id"), "folds")
    pipes = [ln.regression_pipeline(family, CAR_CATS, CAR_NUMS, CAR_LABEL, n_train, bins, **params) for family, params in CAR_FAMILIES.items()]
    errors = ln.cv_scores(pipes, data, 5, lambda p: ln.rmse(p, CAR_LABEL))
    cv = {family: (sum(e * e for e in errs) / 5) ** 0.5 for family, errs in zip(CAR_FAMILIES, errors)}
    best = min(cv, key=lambda f: (cv[f], f))
    model = ln.regression_pipeline(best, CAR_CATS, CAR_NUMS, CAR_LABEL, n_train, bins,
                                   **CAR_FAMILIES[best]).fit(train)
    model.write().overwrite().save(f"{out}/best_pipeline")
    pred = model.transform(test).select("row_id", *CAR_CATS, *CAR_NUMS, CAR_LABEL, "prediction")
    write_table(pred, f"{out}/holdout_predictions")
    test_rmse = ln.rmse(spark.read.parquet(f"{out}/holdout_predictions"), CAR_LABEL)
    rows = [(f, cv[f], test_rmse if f == best else None, f == best) for f in CAR_FAMILIES]
    result = spark.createDataFrame(rows, "model string, cv_rmse double, test_rmse double, chosen boolean")
    write_table(result.coalesce(1), f"{out}/model_selection")
    return spark.read.parquet(f"{out}/model_selection")


def select_candidates(spark: SparkSession, base_dir: str, value_floor: float = 1.1,
                      threshold: float = 0.8) -> DataFrame:
    """Holdout adverts worth buying: fair-price estimate at least 10% above the asking price and a
    predicted probability of at least 0.8 that the car was never repaired.

    The fair price comes from the boosted price model and the probability
    from a logistic model on the same features (without the repair flag),
    both fitted on training rows.
    """
    train, test = car_split(spark, base_dir)
    n_train = train.count()
    bins = ln.max_categories(train, CAR_CATS)
    price_model = ln.regression_pipeline("boosted", CAR_CATS, CAR_NUMS, CAR_LABEL, n_train, bins,
                                         **CAR_FAMILIES["boosted"]).fit(train)
    cats = [c for c in CAR_CATS if c != "repaired"]
    clean_label = (F.col("repaired") == "no").cast("double")
    known = train.where(F.col("repaired").isin("yes", "no")).withColumn("_clean", clean_label)
    clf = ln.classifier_pipeline("logistic", cats, CAR_NUMS + [CAR_LABEL], "_clean", known.count())
    clf_model = clf.fit(known)
    priced = price_model.transform(test).withColumnRenamed("prediction", "predicted_price")
    scored = ln.positive_probability(
        clf_model.transform(priced.drop("features", "raw_features", *[c for c in priced.columns
                                                                       if c.endswith("__idx") or c.endswith("__hot")])),
        "p_never_repaired")
    return (scored.where((F.col("predicted_price") >= value_floor * F.col(CAR_LABEL))
                         & (F.col("p_never_repaired") >= threshold))
                  .select("row_id", "brand", "model", "registration_year", "power", "kilometer", CAR_LABEL,
                          "predicted_price", "p_never_repaired"))


# --- classifiers --------------------------------------------------------------------------------

class _KernelEstimator:
    """Support-vector classifier with an RBF kernel, with the ``fit`` and ``transform`` of a pipeline."""

    def __init__(self, components: int = 300, c: float = 1.0, seed: int = SEED):
        self.components, self.c, self.seed = components, c, seed

    def fit(self, train: DataFrame):
        prep = Pipeline(stages=ln.prep_stages(STORE_CATS, STORE_NUMS, one_hot=True, scale=True)).fit(train)
        dims = len(prep.transform(train.limit(1)).first()["features"])
        mapped = ln.rff_map(F.col("features"), dims, self.components, 1.0 / dims, self.seed)
        fitted = copy(self)
        fitted.mapped = lambda df: prep.transform(df).withColumn("features", mapped)
        rows = ln.fitting_rows(ln.kfold(fitted.mapped(train).select("id", STORE_LABEL, "features"), 3, self.seed, "id", by=STORE_LABEL), "kernel-features")
        fitted.model = ln.fit_calibrated_svc(rows, STORE_LABEL, self.c)
        return fitted

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.mapped(df))


def _fit_classifier(spark, base_dir, family, grid=None, folds: int = 5, **params) -> DataFrame:
    train, test = store_split(spark, base_dir)
    n_train, n_test = train.count(), test.count()
    chosen = dict(params)
    if family == "kernel":
        model, fit_s = ln.timed_fit(_KernelEstimator(**params), train)
    else:
        pipe = ln.classifier_pipeline(family, STORE_CATS, STORE_NUMS, STORE_LABEL, n_train, **params)
        if grid:
            maps = ln.grid_for(pipe.getStages()[-1], **grid)
            pipe, best = ln.best_of_grid(pipe, maps, ln.kfold(train, folds, SEED, "id", by="activity"), folds, lambda p: ln.auc(p, STORE_LABEL), largest=True)
            chosen.update(best)
        model, fit_s = ln.timed_fit(pipe, train)
    pred, pred_s = ln.timed_predict(model, test, STORE_LABEL)
    return spark.createDataFrame(
        [(family, json.dumps(chosen, sort_keys=True), n_train, n_test, ln.auc(pred, STORE_LABEL), fit_s, pred_s)],
        "model string, params string, train_rows bigint, test_rows bigint, test_auc double, "
        "fit_seconds double, predict_seconds double")


def fit_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on prepared store features; holdout ROC AUC."""
    return _fit_classifier(spark, base_dir, "logistic", C=1.0)


def fit_tree_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification tree with depth chosen from 2..10 by 3-fold AUC."""
    return _fit_classifier(spark, base_dir, "tree", grid={"maxDepth": list(range(2, 11))}, folds=3)


def fit_kernel_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-vector classifier on random Fourier features of an RBF kernel, with calibrated probabilities."""
    return _fit_classifier(spark, base_dir, "kernel", c=1.0)


def cross_validate(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Stratified 5-fold ROC AUC of the logistic churn pipeline, per fold and overall (fold null)."""
    train, _ = store_split(spark, base_dir)
    data = ln.training_rows(ln.kfold(train, folds, SEED, "id", by="activity"), "folds")
    n = data.count()
    pipe = ln.classifier_pipeline("logistic", STORE_CATS, STORE_NUMS, STORE_LABEL, int(n * (folds - 1) / folds))
    scores = ln.cv_score(pipe, data, folds, lambda p: ln.auc(p, STORE_LABEL))
    sizes = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}
    mean = sum(scores) / len(scores)
    sd = (sum((s - mean) ** 2 for s in scores) / max(len(scores) - 1, 1)) ** 0.5
    rows = [(f + 1, sizes.get(f, 0), s, None) for f, s in enumerate(scores)] + [(None, n, mean, sd)]
    return spark.createDataFrame(rows, "fold int, rows bigint, auc double, auc_sd double")


def _fitted_logistic(spark, base_dir):
    train, test = store_split(spark, base_dir)
    model = ln.classifier_pipeline("logistic", STORE_CATS, STORE_NUMS, STORE_LABEL, train.count()).fit(train)
    return model, train, test


def feature_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute Shapley value of each feature over the holdout, for a logistic and a tree churn model.

    Values are log-odds for the logistic model and probabilities for the tree.
    """
    train, test = store_split(spark, base_dir)
    found = []
    for family, params in (("logistic", {"C": 1.0}), ("tree", {"depth": 6})):
        model = ln.classifier_pipeline(family, STORE_CATS, STORE_NUMS, STORE_LABEL, train.count(), **params).fit(train)
        score = vector_to_array("rawPrediction" if family == "logistic" else "probability")[1]
        values = shapley_values(test, train, lambda df: model.transform(df).withColumn("prediction", score), "id", STORE_CATS + STORE_NUMS)
        found.append(materialize(values.groupBy("feature").agg(F.avg(F.abs("value")).alias("mean_abs_shap")).select(
            F.lit(family).alias("model"), "feature", "mean_abs_shap"), "attributions"))
    return found[0].unionByName(found[1])


def score_profile(spark: SparkSession, base_dir: str, bands: int = 5) -> DataFrame:
    """Mean of each numeric feature per band of predicted churn probability (holdout rows)."""
    model, _, test = _fitted_logistic(spark, base_dir)
    scored = ln.positive_probability(model.transform(test), "p")
    banded = scored.withColumn("band", F.least(F.floor(F.col("p") * bands), F.lit(bands - 1)).cast("int"))
    long = banded.select("band", *[F.col(c).cast("double").alias(c) for c in STORE_NUMS]).unpivot(
        ["band"], STORE_NUMS, "feature", "value")
    stats = long.groupBy("band", "feature").agg(F.count("value").alias("rows"), F.avg("value").alias("mean"),
                                                F.stddev_samp("value").alias("sd"))
    return stats.select(F.col("band"), (F.col("band") / bands).alias("p_low"), ((F.col("band") + 1) / bands)
                        .alias("p_high"), "feature", "rows", "mean", "sd")


CHURN_SEARCH = [("logistic", {"C": 0.1}), ("logistic", {"C": 1.0}), ("tree", {"depth": 3}), ("tree", {"depth": 6}),
                ("tree", {"depth": 9}), ("kernel", {"c": 1.0})]


def _churn_estimator(family, n_train, params):
    if family == "kernel":
        return _KernelEstimator(**params)
    return ln.classifier_pipeline(family, STORE_CATS, STORE_NUMS, STORE_LABEL, n_train, **params)


def churn_model_job(spark: SparkSession, base_dir: str, output_dir: str | None = None, folds: int = 5) -> DataFrame:
    """Whole churn job.

    Collapses copies by id, reads 'standart' as 'standard', holds out a
    stratified seeded 25%, searches logistic, tree and kernel classifiers by
    stratified 5-fold AUC (preparation fitted inside each fold), refits the
    best on all training rows, writes holdout probabilities and the chosen
    parameters, and returns (id, activity, probability of 'decreased').
    """
    out = job_dir(spark, "churn_model_job", output_dir)
    train, test = store_split(spark, base_dir)
    data = ln.training_rows(ln.kfold(train, folds, SEED, "id", by="activity"), "folds")
    n_fold_train = int(data.count() * (folds - 1) / folds)
    plain = [i for i, (family, _) in enumerate(CHURN_SEARCH) if family != "kernel"]
    scores = dict(zip(plain, ln.cv_scores([_churn_estimator(CHURN_SEARCH[i][0], n_fold_train, CHURN_SEARCH[i][1]) for i in plain], data, folds,
                                          lambda p: ln.auc(p, STORE_LABEL))))
    for i, (family, params) in enumerate(CHURN_SEARCH):
        if i not in scores:
            scores[i] = ln.cv_score(_churn_estimator(family, n_fold_train, params), data, folds, lambda p: ln.auc(p, STORE_LABEL))
    results = [(*point, sum(scores[i]) / folds) for i, point in enumerate(CHURN_SEARCH)]
    best = max(range(len(results)), key=lambda i: (results[i][2], -i))
    family, params, _ = results[best]
    model = _churn_estimator(family, train.count(), params).fit(train)
    probs = ln.positive_probability(model.transform(test), "probability_pos").select(
        "id", "activity", F.col("probability_pos").alias("probability"))
    write_table(probs, f"{out}/holdout_probabilities")
    chosen = spark.createDataFrame([(f, json.dumps(p, sort_keys=True), s, i == best)
                                    for i, (f, p, s) in enumerate(results)],
                                   "model string, params string, cv_auc double, chosen boolean")
    write_table(chosen.coalesce(1), f"{out}/search_results")
    return spark.read.parquet(f"{out}/holdout_probabilities")
