import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendsight.llm import cover_tree


def _plain(rows, k, is_query):
    whole = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, q in whole:
        if is_query(i):
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)[:k]
            out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scored)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 16, 90])
def test_matches_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    points = (centres[rng.integers(0, 6, 700)] + rng.normal(0, 0.1, (700, 8))).tolist()
    rows = list(enumerate(points)) + [(700 + i, points[0]) for i in range(150)]  # many equal vectors
    rows += [(1000, None), (1001, [1.0, None] + [0.0] * 6), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, points[1]), (1004, [2.0, 1.0]), (5, points[5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "vec_id AS id", "1 AS q")
    got = cover_tree.top_products(df, F.col("vec_id") % 10 == 0, k=5, block=block).collect()
    assert sorted(map(tuple, got)) == _plain(rows, 5, lambda i: i % 10 == 0)


def test_children_cover_and_keep_apart():
    points = np.random.default_rng(1).normal(size=(2000, 3))

    def check(node):
        assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-9
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
            apart = min(np.linalg.norm(a.centre - b.centre) for a in node.children for b in node.children if a is not b)
            assert max(c.radius for c in node.children) <= apart + 1e-9
        for c in node.children:
            check(c)
    check(cover_tree.build(points))


def test_deep_trees_find_the_same(monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF", 4)
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(0, 30, (5, 6))[rng.integers(0, 5, 900)] + rng.normal(0, 3, (900, 6)))
    ids = rng.permutation(900)
    found, scores = cover_tree.dual_search(ids[:120], points[:120], ids, points, 5)
    for q in range(120):
        want = sorted((-float(points[q] @ p), i) for i, p in zip(ids, points) if i != ids[q])[:5]
        assert [(-s, i) for s, i in zip(scores[q], found[q])] == want


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in cover_tree.top_products(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 131072)]
    assert cover_tree.top_products(df.limit(0), F.lit(True)).count() == 0
