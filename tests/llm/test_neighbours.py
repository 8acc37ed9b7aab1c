"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np

from vaultline.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def all_scores(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit @ unit.T
    np.fill_diagonal(scores, -2)
    return scores


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(40, size=4000)] + 0.6 * rng.normal(size=(4000, 24))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_neighbours(rows, "vec_id % 50 = 0", leaf_size=64, visited=64).toPandas()
    scores = all_scores(vectors.astype(float))
    assert found.groupby("query_id")["rank"].apply(list).map(lambda r: sorted(r) == [1, 2, 3, 4, 5]).all()
    hits = sum(len(set(part["vec_id"]) & set(np.argsort(-scores[query])[:5])) for query, part in found.groupby("query_id"))
    assert hits >= 0.9 * 5 * 80
    assert np.allclose(found["score"], scores[found["query_id"], found["vec_id"]], atol=1e-12)


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (7, [0.5, 0.5]), (3, [1.0, 1.0]), (5, [-1.0, 0.0]), (9, None), (10, [0.0, 0.0]), (11, [float("nan"), 1.0])]
    rows += [(12, [None, 1.0]), (13, [float("inf"), 1.0]), (14, []), (15, [1.0, 2.0, 3.0]), (50, [0.0, 1.0]), (100, None)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as leaf", "'a' as id")
    found = {}
    for r in nearest_neighbours(vectors, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {0: [3, 7, 50, 5], 50: [3, 7, 0, 5]}


def test_many_equal_vectors_give_the_smallest_keys(spark):
    vectors = spark.range(3000).selectExpr("id as vec_id", "array(float(0.3), float(0.1), float(0.7)) as embedding")
    found = nearest_neighbours(vectors, "vec_id = 2", block=500).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 3, 4, 5]


def test_no_usable_vector_gives_no_rows(spark):
    assert nearest_neighbours(spark.createDataFrame([(0, None)], SCHEMA), "true").count() == 0
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), "true").count() == 0
