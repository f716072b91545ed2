"""Splits, encoders and baselines checked against direct pandas computations."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_roc_auc_example(spark):
    from spark_insights.operators import modeling as md
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(0.9, 1), (0.7, 0), (0.6, 1), (0.2, 0)], "s double, y int")
    r = md.roc_auc(df, "s", F.col("y") == 1).first()
    assert (r.positives, r.negatives, r.auc) == (2, 2, 0.75)
