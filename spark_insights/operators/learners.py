"""Model families, pipelines, cross-validation and search on ``pyspark.ml``.

Preparation (indexers, encoders, scalers) lives inside each pipeline, so it
is fitted on training rows only and travels with the saved model. Training
and scoring are distributed ``pyspark.ml`` jobs; only per-fold scores and
fitted parameters reach the driver.
"""

from __future__ import annotations

import math
import time
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_scratch
from .ranks import materialize, row_positions


def _idx(c):
    return f"{c}__idx"


def _hot(c):
    return f"{c}__hot"


class BaseLevelIndexer(StringIndexer):
    """Indexer whose last index stands for the first level and for unseen and null values.

    An encoder that drops the last index makes all of these zeros, so that the indicators of a
    category never add up to the intercept. The encoder needs two indices, so a column with one level keeps
    it, as a constant that gets no weight.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        levels = super()._fit(dataset).labelsArray
        return PipelineModel([StringIndexerModel.from_labels(list(x)[1:] or [*x, ""][:1], before, after, "keep")
                              for x, before, after in zip(levels, self.getInputCols(), self.getOutputCols())])


def prep_stages(cats, nums, one_hot: bool, scale: bool):
    """Indexer (+ one-hot without the first level) for categories, assembler, optional standard scaler; output ``features``."""
    indexer = BaseLevelIndexer if one_hot else StringIndexer
    stages = [indexer(inputCols=list(cats), outputCols=[_idx(c) for c in cats], handleInvalid="keep",
                      stringOrderType="alphabetAsc")] if cats else []
    if cats and one_hot:
        stages.append(OneHotEncoder(inputCols=[_idx(c) for c in cats], outputCols=[_hot(c) for c in cats], dropLast=True))
    cat_cols = [(_hot(c) if one_hot else _idx(c)) for c in cats]
    out = "raw_features" if scale else "features"
    stages.append(VectorAssembler(inputCols=cat_cols + list(nums), outputCol=out, handleInvalid="keep"))
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    return stages


def max_categories(df: DataFrame, cats) -> int:
    """Largest category count (plus the unseen slot), for tree bin sizing."""
    if not cats:
        return 32
    row = df.agg(*[F.countDistinct(c).alias(c) for c in cats]).first()
    return max(32, max(row[c] for c in cats) + 2)


def regressor(family: str, label: str, n_train: int, max_bins: int, seed: int = 42, y_std: float = 1.0, **params):
    """A regressor of one family.

    ``ridge`` minimises the summed squared error plus alpha |w|^2. Spark
    scales the label by its deviation before applying ``regParam`` and
    averages the loss over rows, hence ``regParam = alpha * y_std / n``
    (with ``standardization=False``; features are scaled in the pipeline).
    """
    common = {"featuresCol": "features", "labelCol": label, "predictionCol": "prediction"}
    if family == "linear":
        return LinearRegression(regParam=0.0, **common)
    if family == "ridge":
        alpha = params.get("alpha", 1.0)
        return LinearRegression(regParam=alpha * y_std / max(n_train, 1), elasticNetParam=0.0, standardization=False,
                                **common)
    if family == "tree":
        return DecisionTreeRegressor(maxDepth=params.get("depth", 12), maxBins=max_bins, seed=seed, cacheNodeIds=True,
                                     **common)
    if family == "forest":
        return RandomForestRegressor(numTrees=params.get("trees", 35), maxDepth=params.get("depth", 14),
                                     maxBins=max_bins, seed=seed, subsamplingRate=1.0, cacheNodeIds=True, **common)
    if family == "boosted":
        return GBTRegressor(maxIter=params.get("iters", 80), maxDepth=params.get("depth", 6),
                            stepSize=params.get("step", 0.2), maxBins=max_bins, seed=seed, **common)
    raise ValueError(family)


LINEAR_FAMILIES = {"linear", "ridge"}


def regression_pipeline(family: str, cats, nums, label: str, n_train: int, max_bins: int,
                        scale: bool | None = None, **params) -> Pipeline:
    linear = family in LINEAR_FAMILIES
    scale = linear if scale is None else scale
    return Pipeline(stages=prep_stages(cats, nums, one_hot=linear, scale=scale)
                    + [regressor(family, label, n_train, max_bins, **params)])


def rmse(pred: DataFrame, label: str) -> float:
    return RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse").evaluate(pred)


def kfold(df: DataFrame, folds: int, seed: int, row_id: str, by: str | None = None) -> DataFrame:
    """``fold`` 0..folds-1 from a seeded hash order (within ``by`` for stratified folds)."""
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(row_id)))
    pos = row_positions(keyed, "_h", [by] if by else [], tiebreak=[row_id], out="_pos")
    return pos.withColumn("fold", ((F.col("_pos") - 1) % folds).cast("int")).drop("_h", "_pos")


def training_rows(df: DataFrame, name: str = "training-rows") -> DataFrame:
    """Write ``df`` once, in a file per core, so that each of the many short jobs of a fit has one task per core."""
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism), name)


ROWS_PER_TASK = 20_000


def fitting_rows(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`training_rows`, but a small table is read by fewer tasks, which leaves cores to other fits at the same time."""
    written = training_rows(df, name)
    return written.coalesce(max(1, min(df.sparkSession.sparkContext.defaultParallelism, written.count() // ROWS_PER_TASK)))


def at_once(spark, work, items, threads: int = 4) -> list:
    """Results of ``work`` for each item, several at a time, so that short jobs don't leave executors idle."""
    with ThreadPool(threads) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items, chunksize=1)


def cv_score(pipeline: Pipeline, data: DataFrame, folds: int, score) -> list[float]:
    """Fit on all folds but one and score the held-out fold, for each fold."""
    def one(f: int) -> float:
        model = pipeline.fit(data.where(F.col("fold") != f))
        return float(score(model.transform(data.where(F.col("fold") == f))))

    return at_once(data.sparkSession, one, range(folds))


def cut_predictions(nodes: pd.DataFrame, depths) -> np.ndarray:
    """For each leaf of a tree, from left to right, the ``value`` that the tree gives there when cut off at each of ``depths``.

    Leaves side by side that make the same prediction count as one, as in a tree grown to that depth only.
    """
    nodes = nodes.sort_values("id")
    left, right, prediction = (nodes[c].to_numpy() for c in ("leftChild", "rightChild", "prediction"))
    found = np.repeat(nodes["value"].to_numpy()[:, None], len(depths), axis=1)
    levels, level = [], np.array([0])
    while len(level := level[left[level] >= 0]):
        levels.append(level)
        level = np.concatenate([left[level], right[level]])
    ends = np.ones(found.shape, dtype=bool)
    for depth, level in reversed(list(enumerate(levels))):
        below = ends[left[level]] & ends[right[level]] & (prediction[left[level]] == prediction[right[level]])[:, None]
        ends[level] = below | (np.asarray(depths) <= depth)
    for level in levels:
        for child in (left[level], right[level]):
            found[child] = np.where(ends[level], found[level], found[child])
            ends[child] |= ends[level]
    return found[left < 0]


def smaller_predictions(model, rows: DataFrame, sizes: list[tuple[int, int]]) -> DataFrame:
    """Add ``predictions``: what the tree or regression forest predicts with only its first trees, cut off at a depth, for each (trees, depth).

    Trees grow level by level, so a tree cut off at a depth is the tree grown to that depth. No trees predict 0.
    A classification tree gives the raw prediction of class 1.
    """
    path = run_scratch(rows.sparkSession, "grown-trees")
    model.write().save(path)
    nodes = rows.sparkSession.read.parquet(f"{path}/data")
    forest = "treeID" in nodes.columns
    fields = ("id", "prediction", "leftChild", "rightChild")
    value = F.col("impurityStats")[1] if isinstance(model, DecisionTreeClassificationModel) else F.col("nodeData.prediction" if forest else "prediction")
    nodes = nodes.select(F.col("treeID") if forest else F.lit(0).alias("treeID"), *[F.col(f"nodeData.{c}" if forest else c) for c in fields],
                         value.alias("value")).toPandas()
    depths = sorted({depth for _, depth in sizes})
    trees = [cut_predictions(tree, depths) for _, tree in nodes.groupby("treeID")]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def predict(leaves: pd.Series) -> pd.Series:
        at = np.array(leaves.tolist(), dtype=int).reshape(len(leaves), len(trees))
        sums = np.zeros((len(leaves), len(depths)))
        after = {(0, depth): sums[:, 0].copy() for depth in depths}
        for i, tree in enumerate(trees):
            sums += tree[at[:, i]]
            after |= {(i + 1, depth): sums[:, j] / (i + 1) for j, depth in enumerate(depths) if (i + 1, depth) in sizes}
        return pd.Series(list(np.stack([after[size] for size in sizes], axis=1)))

    leaves = vector_to_array("leaves") if forest else F.array("leaves")
    return model.copy().setLeafCol("leaves").transform(rows).withColumn("predictions", predict(leaves))


LEAVES_AT_ONCE = 2 ** 20


def forest_predictions(forest: RandomForestRegressor, train: DataFrame, rows: DataFrame, sizes: list[tuple[int, int]]) -> DataFrame:
    """``rows`` with ``predictions`` of a forest for each (trees, depth) of ``sizes``.

    A few trees are grown at a time and let go once they have predicted, so the memory that a forest needs doesn't depend on its number of trees.
    A forest of one size that is small enough to be grown at once predicts by itself.
    """
    columns = rows.columns
    leaves = max(1, min(2 ** max(depth for _, depth in sizes), train.count()))
    step = max(1, LEAVES_AT_ONCE // leaves)
    found = rows.withColumn("sums", F.array(*[F.lit(0.0)] * len(sizes)))
    most = max(trees for trees, _ in sizes)
    strategy = forest.getFeatureSubsetStrategy()
    part = forest.copy().setMaxDepth(max(depth for _, depth in sizes)).setFeatureSubsetStrategy("onethird" if strategy == "auto" and most > 1 else strategy)
    if len(sizes) == 1 and most <= step:
        return part.setNumTrees(most).fit(train).transform(rows).select(*columns, F.array("prediction").alias("predictions"))
    for start in range(0, most, step):
        n = min(step, most - start)
        used = [(min(max(trees - start, 0), n), depth) for trees, depth in sizes]
        model = part.setNumTrees(n).setSeed(forest.getSeed() + start).fit(train)
        added = F.transform(F.arrays_zip("sums", "predictions", F.array(*[F.lit(float(k)) for k, _ in used]).alias("n")),
                            lambda x: x["sums"] + x["predictions"] * x["n"])
        found = materialize(smaller_predictions(model, found, used).select(*columns, added.alias("sums")), "forest-predictions")
    return found.select(*columns, F.array(*[F.col("sums")[i] / trees for i, (trees, _) in enumerate(sizes)]).alias("predictions"))


def _size(stage) -> tuple[int, int]:
    return (stage.getNumTrees() if isinstance(stage, RandomForestRegressor) else 1), stage.getMaxDepth()


def _nested(stages: dict) -> list[list]:
    """Keys of ``stages`` in groups: trees, and regression forests, that differ only in depth and number of trees are together."""
    groups: dict = {}
    for key, stage in stages.items():
        alike = key
        if isinstance(stage, (DecisionTreeClassifier, DecisionTreeRegressor, RandomForestRegressor)):
            rest = {p.name: v for p, v in stage.extractParamMap().items() if p.name not in ("maxDepth", "numTrees")}
            alike = (type(stage).__name__, isinstance(stage, RandomForestRegressor) and stage.getNumTrees() == 1, str(sorted(rest.items())))
        groups.setdefault(alike, []).append(key)
    return list(groups.values())


def cv_scores(pipelines: list[Pipeline], data: DataFrame, folds: int, score) -> list[list[float]]:
    """Scores of each pipeline on each held-out fold.

    Preparation is fitted on a fold's training rows and its features are written once for all pipelines that prepare alike; only their last
    stages are fitted, several at a time and for all folds. Trees and forests that differ in size only are grown once, to the largest size, and scored at every size.
    """
    def preparation(pipeline: Pipeline) -> tuple:
        return tuple((type(s).__name__, *s.getOrDefault("inputCols" if s.hasParam("inputCols") and s.isDefined("inputCols") else "inputCol"))
                     for s in pipeline.getStages()[:-1])

    kinds: dict[tuple, list[int]] = {}
    for i, pipeline in enumerate(pipelines):
        kinds.setdefault(preparation(pipeline), []).append(i)
    scores = [[0.0] * folds for _ in pipelines]
    last = [pipeline.getStages()[-1] for pipeline in pipelines]
    spark = data.sparkSession

    def prepare(kind_and_fold: tuple) -> DataFrame:
        members, f = kind_and_fold
        ready = Pipeline(stages=pipelines[members[0]].getStages()[:-1]).fit(data.where(F.col("fold") != f)).transform(data)
        return fitting_rows(ready.select(last[members[0]].getLabelCol(), "fold", "features"), "fold-features")

    def fit_group(task: tuple) -> None:
        ready, f, group = task
        label = last[group[0]].getLabelCol()
        train, held_out = ready.where(F.col("fold") != f), ready.where(F.col("fold") == f)
        if is_forest(group):
            found = forest_predictions(last[group[0]], train, held_out, [_size(last[i]) for i in group])
        elif len(group) > 1:
            sizes = [_size(last[i]) for i in group]
            largest = last[group[0]].copy().setMaxDepth(max(depth for _, depth in sizes))
            found = materialize(smaller_predictions(largest.fit(train), held_out, sizes).select(label, "predictions"), "fold-predictions")
        else:
            scores[group[0]][f] = float(score(last[group[0]].fit(train).transform(held_out)))
            return
        scored = "rawPrediction" if isinstance(last[group[0]], DecisionTreeClassifier) else "prediction"
        for k, i in enumerate(group):
            scores[i][f] = float(score(found.select(label, F.col("predictions")[k].alias(scored))))

    def is_forest(group: list[int]) -> bool:
        return isinstance(last[group[0]], RandomForestRegressor)

    parts = [(members, f) for members in kinds.values() for f in range(folds)]
    tasks = [(ready, f, group) for (members, f), ready in zip(parts, at_once(spark, prepare, parts)) for group in _nested({i: last[i] for i in members})]
    tasks_per_fit = max(ready.rdd.getNumPartitions() for ready, _, _ in tasks)
    forests = [t for t in tasks if is_forest(t[2])]  # one after another, as the driver holds the trees being grown, but beside the other fits
    queues = [forests, *[[t] for t in tasks if not is_forest(t[2])]]
    at_once(spark, lambda queue: [fit_group(t) for t in queue], queues, max(4, spark.sparkContext.defaultParallelism // tasks_per_fit))
    return scores


def holdout_rmse(pipeline: Pipeline, train: DataFrame, test: DataFrame) -> float:
    """Error on ``test`` after a fit on ``train``; a forest isn't kept whole."""
    *stages, last = pipeline.getStages()
    label = last.getLabelCol()
    prepared = Pipeline(stages=stages).fit(train)
    known, unseen = (training_rows(prepared.transform(rows).select(label, "features"), "features") for rows in (train, test))
    if isinstance(last, RandomForestRegressor):
        found = forest_predictions(last, known, unseen, [_size(last)]).withColumn("prediction", F.col("predictions")[0])
    else:
        found = last.fit(known).transform(unseen)
    return rmse(found, label)


def best_of_grid(pipeline: Pipeline, grid: list[dict], data: DataFrame, folds: int, score, largest: bool) -> tuple[Pipeline, dict]:
    """The pipeline with the parameters of its last stage that have the best mean score over the folds, and these parameters."""
    *stages, last = pipeline.getStages()
    pipelines = [Pipeline(stages=[*stages, last.copy(params)]) for params in grid]
    means = [sum(s) / folds for s in cv_scores(pipelines, data, folds, score)]
    best = (max if largest else min)(range(len(grid)), key=lambda i: means[i])
    return pipelines[best], {p.name: v for p, v in grid[best].items()}


def timed_fit(pipeline: Pipeline, train: DataFrame):
    start = time.perf_counter()
    model = pipeline.fit(train)
    return model, time.perf_counter() - start


def timed_predict(model: PipelineModel, data: DataFrame, label: str):
    """Predictions materialised once (no-op sink) to time scoring, then scored."""
    pred = model.transform(data)
    start = time.perf_counter()
    pred.select("prediction").write.format("noop").mode("overwrite").save()
    return pred, time.perf_counter() - start


# --- classifiers -------------------------------------------------------------------------------

def rff_map(features: Column, dims: int, components: int, gamma: float, seed: int) -> Column:
    """Random Fourier features of an RBF kernel exp(-gamma |x - y|^2), as a vector column.

    z = sqrt(2 / D) cos(W x + b) with W ~ N(0, 2 gamma I), b ~ U(0, 2 pi);
    the weights are fixed by the seed, so every task applies the same map.
    Batches are mapped with one numpy matrix product each.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(dims, components))
    b = rng.uniform(0, 2 * math.pi, size=components)
    scale = math.sqrt(2.0 / components)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _map(x: pd.Series) -> pd.Series:
        m = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, dims))
        z = scale * np.cos(m @ w + b)
        return pd.Series(list(z))

    return array_to_vector(_map(vector_to_array(features)))


def classifier_pipeline(family: str, cats, nums, label: str, n_train: int, seed: int = 42, **params) -> Pipeline:
    """Prepared classifier: one-hot + scaled features for logistic, indices for trees."""
    common = {"featuresCol": "features", "labelCol": label}
    if family == "logistic":
        c = params.get("C", 1.0)
        est = LogisticRegression(regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0, standardization=False,
                                 maxIter=200, **common)
        return Pipeline(stages=prep_stages(cats, nums, one_hot=True, scale=True) + [est])
    if family == "tree":
        est = DecisionTreeClassifier(maxDepth=params.get("depth", 5), seed=seed, maxBins=params.get("bins", 64),
                                     **common)
        return Pipeline(stages=prep_stages(cats, nums, one_hot=False, scale=False) + [est])
    raise ValueError(family)


def fit_calibrated_svc(rows: DataFrame, label: str, c: float = 1.0) -> PipelineModel:
    """A linear support-vector classifier whose margins a logistic curve turns into probabilities.

    ``rows`` has ``features``, the label and ``fold``. The curve is fitted on margins of rows that the classifier behind them hasn't seen, so
    it doesn't mistake memory for certainty. The classifier itself is then fitted on all rows.
    """
    def svc(part: DataFrame):
        return LinearSVC(featuresCol="features", labelCol=label, rawPredictionCol="margin", predictionCol="side", regParam=1.0 / (c * max(part.count(), 1)),
                         standardization=False, maxIter=50, tol=1e-4).fit(part)

    folds = [r.fold for r in rows.select("fold").distinct().collect()]
    *models, whole = at_once(rows.sparkSession, svc, [*[rows.where(F.col("fold") != f) for f in folds], rows])
    unseen = reduce(DataFrame.unionByName, [model.transform(rows.where(F.col("fold") == f)).select(label, "margin") for f, model in zip(folds, models)])
    curve = LogisticRegression(featuresCol="margin_1", labelCol=label, standardization=False)
    one = VectorSlicer(inputCol="margin", outputCol="margin_1", indices=[1])
    return PipelineModel([whole, one, curve.fit(one.transform(unseen))])


def positive_probability(pred: DataFrame, out: str = "probability_pos") -> DataFrame:
    return pred.withColumn(out, vector_to_array("probability")[1])


def auc(pred: DataFrame, label: str) -> float:
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(pred)


def grid_for(stage, **values):
    b = ParamGridBuilder()
    for name, vals in values.items():
        b = b.addGrid(getattr(stage, name), list(vals))
    return b.build()
