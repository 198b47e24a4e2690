"""Neighbours: recall against brute force, exact scores, odd vectors."""

import numpy as np
import pytest

from rillet.llm.neighbours import embedding_neighbours, nearest_neighbours
from rillet.sources.tables import read_table


def test_recall_and_scores(spark, sf_mid):
    rows = read_table(spark, sf_mid, "embeddings").collect()
    ids, data = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=np.float64)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    got, hits, total = {}, 0, 0
    for r in embedding_neighbours(spark, sf_mid).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    for query in ids[ids % 50 == 0]:
        scores = data @ data[ids == query][0]
        scores[ids == query] = -9
        best = set(ids[np.argsort(-scores)[:5]].tolist())
        hits, total = hits + len(best & set(got[query])), total + 5
        assert all(s == pytest.approx(scores[ids == v][0]) for v, s in got[query].items())
    assert hits >= 0.9 * total


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, nan]),
            (6, [None, 1.0]), (7, []), (8, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (9, [5.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    got = [(r.rank, r.vec_id) for r in nearest_neighbours(table, table.filter("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 9), (3, 2)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).collect() == []
