"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from retention.llm import negatives


def plain(rows, anchors, percent=80):
    usable = {(i, tuple(v), y) for i, v, y in rows if i is not None and y is not None and v and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for i, v, y in sorted(x for x in usable if x[0] in anchors):
        scored = sorted((-float(np.dot(v, w)), j, z) for j, w, z in usable if j != i)
        for p, j, _ in [x for x in scored if x[2] == y][:5]:
            near = [x for x in scored if x[2] != y and percent * -p <= 100 * -x[0] <= 100 * -p][:5]
            found += [(i, j, rank + 1, n, -p, -s) for rank, (s, n, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("clusters", [0, 5])
def test_negatives_equal_brute_force(spark, monkeypatch, clusters):
    monkeypatch.setattr(negatives, "SAMPLE", 50)
    rng = np.random.default_rng(clusters)
    values = rng.integers(-20, 20, (700, 6)).astype(float)
    if clusters:
        values = np.floor(values[rng.integers(0, clusters, 700)] * 5 + rng.normal(size=(700, 6)) * 2)
    values[100:300] = values[7]  # many copies
    rows = [(i, v, int(y)) for i, (v, y) in enumerate(zip(values.tolist(), rng.integers(0, 3, 700)))]
    rows += [(900, None, 1), (910, [], 1), (920, [1.0], 1), (930, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (940, [float("nan")] * 6, 1), (950, [float("inf")] * 6, 1), (960, [9.0] * 6, None), (None, [9.0] * 6, 1), (970, [0.0] * 6, 1)]
    rows += rows[:20]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, rank string")
    got = negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == plain(rows, set(range(0, 1000, 10)))


def test_tree_skips_nodes_but_loses_nothing():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 8))[rng.integers(0, 40, 6000)] * 10 + rng.normal(size=(6000, 8)) * 0.3
    tree = negatives.CoverTree(vectors)
    assert sorted(tree.order) == list(range(6000)) and len(tree.begins) > 20
    queries = vectors[:50]
    low, high = np.full(50, 300.0), np.full(50, 500.0)
    query, leaf, _ = tree.leaves(queries, low, high)
    assert len(query) < 0.7 * 50 * len(tree.begins)
    reached = {(q, i) for q, n in zip(query, leaf) for i in tree.order[tree.begins[n] : tree.ends[n]]}
    scores = queries @ vectors.T
    assert {(q, i) for q, i in zip(*np.nonzero((scores >= 300) & (scores <= 500)))} <= reached


def test_nothing_to_search(spark):
    vectors = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<double>, label int")
    assert negatives.hard_negatives(vectors, vectors).count() == negatives.hard_negatives(vectors.limit(0), vectors).count() == 0
