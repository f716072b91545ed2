"""Shapley values of any fitted model, from sampled orders of its features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shapley_values(rows: DataFrame, background: DataFrame, predict: Callable[[DataFrame], DataFrame], row_id: str, features: list[str],
                   orders: int = 16, seed: int = 42) -> DataFrame:
    """(row id, feature, value): how much each feature moves the row's prediction away from that of typical rows.

    For each of ``orders`` random orders and one background row with it, the features of a row replace those of the background row one by one, and each is
    credited with the change of the prediction. Every second order is the reverse of the one before, which evens out effects that features share. The values
    of a row add up to its prediction less the mean one of the background rows used. ``predict`` adds a number ``prediction`` to rows with the features.
    """
    typical = background.select(*features).orderBy(F.xxhash64(F.lit(seed), *features), *features).limit(orders).collect()
    rng, steps = np.random.default_rng(seed), []
    for i in range(len(typical)):
        steps.append(steps[-1][::-1] if i % 2 else rng.permutation(len(features)).tolist())
    # one plan row per order: the place of each feature in it, and the background row
    plans = rows.sparkSession.createDataFrame(
        [(order, [order.index(j) for j in range(len(features))], tuple(row)) for order, row in zip(steps, typical)],
        f"`order` array<int>, at array<int>, typical struct<{','.join(f'`{f}`:{background.schema[f].dataType.simpleString()}' for f in features)}>")
    mixed = (rows.select(row_id, F.struct(*features).alias("own")).crossJoin(F.broadcast(plans))
             .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(len(features)))))
             .select(row_id, "order", "step", *(F.when(F.col("at")[j] < F.col("step"), F.col("own")[f]).otherwise(F.col("typical")[f]).alias(f)
                                                for j, f in enumerate(features))))
    # a prediction counts for the feature that came last, and against the one that comes next
    credit = F.array(F.struct(F.get("order", F.col("step") - 1).alias("feature"), F.lit(1).alias("sign")),
                     F.struct(F.get("order", F.col("step")).alias("feature"), F.lit(-1).alias("sign")))
    names = F.array(*map(F.lit, features))
    return (predict(mixed).select(row_id, "prediction", F.explode(credit).alias("c")).where("c.feature IS NOT NULL")
            .groupBy(row_id, names[F.col("c.feature")].alias("feature"))
            .agg((F.sum(F.col("c.sign") * F.col("prediction")) / len(typical)).alias("value")))
