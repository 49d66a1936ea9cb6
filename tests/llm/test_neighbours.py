import os

import numpy as np

from fleetpulse.llm import neighbours
from fleetpulse.llm.common import corpus_table
from fleetpulse.llm.neighbours import embedding_neighbours, nearest_neighbours


def brute(vectors, query, k):
    own, q = query
    scores = sorted((-float(np.dot(np.float64(v), np.float64(q))), i) for i, v in vectors if i != own)
    return [i for _, i in scores[:k]]


def test_recall_on_embeddings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    vectors = [(r.vec_id, np.float64(r.embedding)) for r in corpus_table(spark, root, "embeddings").collect()]
    by_id = dict(vectors)
    got = {}
    for r in embedding_neighbours(spark, root).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
        assert abs(r.score - by_id[r.query_id] @ by_id[r.vec_id]) < 1e-12
    assert set(got) == {i for i in by_id if i % 20 == 0}
    hits = sum(len(set(found.values()) & set(brute(vectors, (i, by_id[i]), 20))) for i, found in got.items())
    assert all(sorted(found) == list(range(1, 21)) for found in got.values())
    assert hits / (20 * len(got)) > 0.9


def test_small_tables_are_searched_in_full(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 7)
    rng = np.random.default_rng(1)
    good = [(i, rng.normal(size=5).tolist()) for i in range(30)]
    good += [(100 + i, good[3][1]) for i in range(40)]  # copies: ties go to the smaller id
    odd = [(200, None), (201, []), (202, [0.0] * 5), (203, [1.0, None, 0.0, 0.0, 0.0]), (204, [float("nan")] * 5), (None, [1.0] * 5), (205, [float("inf")] * 5), (300, [1.0, 2.0]), (3, good[3][1])]
    table = spark.createDataFrame([(*r, "x") for r in good + odd], "vec_id long, embedding array<double>, node string")
    queries = table.selectExpr("vec_id AS query_id", "embedding", "1 AS score")
    got = {}
    for r in nearest_neighbours(table, queries, 6).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert set(got) == {i for i, _ in good}
    for i, v in good:
        assert [got[i][n + 1] for n in range(6)] == brute(good, (i, v), 6)
    assert nearest_neighbours(table.limit(0), queries, 6).count() == 0
    assert nearest_neighbours(table, queries.limit(0), 6).count() == 0


def test_ties_between_different_vectors(spark):
    # The second component differs, but not the product with the query.
    rows = [(i, [1.0, i / 1000, 0.0]) for i in reversed(range(300))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(-1, [1.0, 0.0, 0.0])], "query_id long, embedding array<double>")
    got = nearest_neighbours(vectors, queries, 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 1.0) for i in range(5)]
