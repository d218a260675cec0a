"""Nearest vectors against a comparison with all rows."""

from __future__ import annotations

import numpy as np
import pytest

from casework.llm.graph_index import build_graph, directions, lifted
from casework.llm.nearest import build_index, nearest_vectors, usable_vectors


def found(spark, rows, k=20, kind="array<float>"):
    vectors = usable_vectors(spark.createDataFrame(rows, f"vec_id long, embedding {kind}, rank int, row_id string"))
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), build_index(vectors), k).orderBy("query_id", "rank").collect()


def test_recall_with_a_large_group_of_similar_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 24)) * rng.uniform(0.5, 2, size=(6000, 1))
    x[:2000] = x[0] + rng.normal(size=(2000, 24)) * 0.02
    x = x.astype(np.float32)
    rows = [(i, v.tolist(), 1, "extra columns are ignored") for i, v in enumerate(x)]
    got = found(spark, rows)
    exact = x.astype(np.float64)
    hits = 0
    for q in range(0, 6000, 20):
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = set(np.argsort(-scores)[:20].tolist())
        own = [r for r in got if r.query_id == q]
        assert [r.rank for r in own] == list(range(1, 21)) and q not in {r.vec_id for r in own}
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        hits += len(best & {r.vec_id for r in own})
    assert hits / (300 * 20) >= 0.95


def test_odd_rows_and_ties(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (3, [1.0, -0.0]), (4, [0.5]), (40, [-1.0, 2.0]), (None, [9.0, 9.0]),
            (5, None), (60, []), (80, [0.0, 0.0]), (100, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0])]
    got = found(spark, [(*row, 0, "") for row in rows], kind="array<double>")
    per_20 = [(1, 3, 1.0), (2, 20, 1.0), (3, 4, 0.5), (4, 40, -1.0)]
    assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == 20) == sorted(per_20 * 2)
    assert [(r.vec_id, r.score) for r in got if r.query_id == 40] == [(4, -0.5), (3, -1.0), (20, -1.0), (20, -1.0)]
    assert {r.query_id for r in got} == {20, 40}


def test_many_copies_of_one_vector(spark):
    rows = [(i, [1.0, 1.0], 0, "") for i in range(400)] + [(1000, [0.9, 1.0], 0, "")]
    got = found(spark, rows, k=5)
    assert [r.vec_id for r in got if r.query_id == 0] == [1, 2, 3, 4, 5]
    assert [r.vec_id for r in got if r.query_id == 380] == [0, 1, 2, 3, 4]
    assert [r.vec_id for r in got if r.query_id == 1000] == [0, 1, 2, 3, 4]


def test_no_rows(spark):
    assert found(spark, []) == []


@pytest.mark.parametrize("n", [1, 2, 33, 700])
def test_graph_reaches_the_nearest_node(n):
    points = np.random.default_rng(n).normal(size=(n, 8))
    nearest = build_graph(lifted(points)).search(directions(points), 48)
    best = (points @ points.T).argmax(axis=1)
    assert np.mean([b in row for b, row in zip(best, nearest)]) > 0.99
