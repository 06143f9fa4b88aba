"""Neighbour search against brute force, with the vectors that take no part."""

import numpy as np

from tenderlake.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, rank int"


def _true(rows, queries, k):
    """Nearest others of each query: (query, id, cosine) by cosine, then id."""
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = vectors @ vectors[list(ids).index(q)]
        order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + 0.3 * rng.normal(size=16)).astype(np.float32).tolist(), 0) for i in range(6000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = neighbours.nearest(df, df.filter("vec_id % 50 = 0")).cache()
    found, true = _found(result), _true(rows, range(0, 6000, 50), 5)
    assert set(found) == set(true) and all(len(x) == 5 for x in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
    assert hits >= 0.9 * 5 * len(true)
    scores = {(q, i): s for q in true for i, s in true[q]}
    assert all(abs(s - scores.get((q, i), s)) < 1e-12 for q in found for i, s in found[q])
    first = result.first()
    leaves = neighbours.fit(np.array([r[1] for r in rows])).leaves
    assert first.recall >= 0.95 and first.visited < leaves / 2


def test_copies_ties_and_odd_vectors(spark):
    """Most vectors are equal; ties go to the smaller ids, and odd vectors take no part."""
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 2.0, 2.0], 0) for i in range(400)]
    others = [(1000 + i, [1.0, float(i), 0.5], 0) for i in range(20)]
    odd = [(50, None, 0), (2000, [0.0, 0.0, 0.0], 0), (2001, [nan, 1.0, 1.0], 0), (2002, [inf, 1.0, 1.0], 0),
           (2003, [1.0, None, 1.0], 0), (2004, [1.0], 0), (2005, [], 0), (None, [1.0, 2.0, 2.0], 0)]
    rows = [r for r in same if r[0] != 50] + others
    df = spark.createDataFrame(rows + odd + same[:1], SCHEMA)
    found, true = _found(neighbours.nearest(df, df.filter("vec_id % 50 = 0 OR vec_id > 1990"))), _true(rows, [*range(0, 50, 50), *range(100, 400, 50), 1000], 5)
    assert {q: [i for i, _ in x] for q, x in found.items()} == {q: [i for i, _ in x] for q, x in true.items()}


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [-1.0, 0.0], 0), (2, [0.0, 1.0], 0)], SCHEMA)
    assert _found(neighbours.nearest(df, df)) == {0: [(2, 0.0), (1, -1.0)], 1: [(2, 0.0), (0, -1.0)], 2: [(0, 0.0), (1, 0.0)]}
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0
    assert neighbours.nearest(df.limit(1), df.limit(1)).count() == 0


def test_routed_queries_are_not_broadcast(spark):
    """They outgrow the table: one copy for every few leaves that a query visits."""
    df = spark.range(500).selectExpr("id AS vec_id", "array(float(id % 7 + 1), float(id), 1f) AS embedding")
    plan = neighbours.nearest(df, df.filter("vec_id % 50 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
