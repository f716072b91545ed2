"""Similar vectors against a comparison of all pairs."""

import numpy as np
import pytest

from spark_insights.llm import vectors


def all_pairs(found):
    """Links and smallest reachable id of each row, from all cosines."""
    usable = [v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and np.any(v) for v in found]
    unit = np.array([np.asarray(v, float) / max(np.abs(v)) / np.linalg.norm(np.asarray(v) / max(np.abs(v))) if ok else np.zeros(16) for v, ok in zip(found, usable)])
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root = np.arange(len(found))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        if (least == root).all():
            return linked.sum(axis=1), root
        root = least


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    center = rng.standard_normal((4, 16))
    # made-up vectors: scattered ones, a crowd larger than one window, a looser one, pairs, copies and unusable values
    made = [rng.standard_normal((2000, 16)), center[0] + 0.15 * rng.standard_normal((1500, 16)), center[1] + 0.3 * rng.standard_normal((300, 16)),
            np.repeat(center[2:3], 40, axis=0), 1e-200 * np.repeat(center[3:], 2, axis=0)]
    found = [v.tolist() for v in np.concatenate(made)[rng.permutation(3842)]]
    found += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3, [float("inf")] + [1.0] * 15]
    rows = spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(found)], "vec_id long, embedding array<double>, row string, key int")
    got = vectors.link_similar_vectors(rows.repartition(5)).select("row.vec_id", "n_links", "component_id", "first_of_component").toPandas().sort_values("vec_id")
    links, root = all_pairs(found)
    assert len(got) == len(found) and (got["n_links"].to_numpy() <= links).all()
    assert got["n_links"].sum() >= 0.995 * links.sum()
    assert (got["component_id"].to_numpy() == root).mean() > 0.995
    assert (got["first_of_component"] == (got["vec_id"] == got["component_id"])).all()


def test_few_vectors_are_compared_exactly(spark):
    rng = np.random.default_rng(4)
    found = [v.tolist() for v in rng.standard_normal((30, 16))[rng.integers(0, 30, 300)] + 0.17 * rng.standard_normal((300, 16))]
    rows = spark.createDataFrame(list(enumerate(found)), "vec_id long, embedding array<double>")
    got = vectors.link_similar_vectors(rows).select("row.vec_id", "n_links", "component_id").toPandas().sort_values("vec_id")
    links, root = all_pairs(found)
    assert (got["n_links"].to_numpy() == links).all() and (got["component_id"].to_numpy() == root).all()


def test_vectors_without_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (None, [1.0, 0.0]), (7, [0.0, 1.0]), (7, [0.0, 1.0]), (3, None)], "vec_id long, embedding array<float>")
    got = vectors.link_similar_vectors(rows).select("row.vec_id", "n_links", "component_id", "first_of_component").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(None, 1, None, True), (None, 1, None, False), (7, 1, 7, True), (7, 1, 7, False), (3, 0, 3, True)], key=repr)
    assert vectors.link_similar_vectors(rows.limit(0)).count() == 0


@pytest.mark.parametrize("items", [10, 5000, 10 ** 9])
def test_passes_reach_the_recall(items):
    passes = vectors.passes_needed(items, 0.9, 0.99)
    assert passes == 1 if items <= vectors.WINDOW else passes > 1
