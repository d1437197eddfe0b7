"""Neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from babelstream.llm.neighbours import embedding_neighbours, nearest
from babelstream.sources.tables import read_table


def brute(ids, vectors, queries, k):
    out = {}
    for q in queries:
        scores = vectors @ vectors[ids.index(q)]
        out[q] = [i for _, i in sorted((-round(float(s), 9), i) for s, i in zip(scores, ids, strict=True) if i != q)[:k]]
    return out


def test_exact_search(spark, sf001):
    rows = read_table(spark, sf001, "embeddings").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    got = {}
    for r in sorted(embedding_neighbours(spark, sf001).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == brute(ids, vectors, [i for i in ids if i % 20 == 0], 20)


def test_shards_ties_and_factor(spark, monkeypatch):
    monkeypatch.setattr("babelstream.llm.neighbours.SHARD", 700)
    monkeypatch.setattr("babelstream.llm.neighbours.BLOCK", 30)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = np.round(centres[rng.integers(0, 12, 2000)] + rng.normal(size=(2000, 8)) / 4, 2) * rng.choice([1, 2], (2000, 1))
    vectors[500:1100] = vectors[7]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    want = brute(list(range(2000)), vectors, range(0, 2000, 20), 10)
    for factor, recall in ((1.0, 1.0), (1.5, 0.9)):
        got = {}
        for r in sorted(nearest(df, F.col("vec_id") % 20 == 0, 10, factor).collect(), key=lambda r: r["rank"]):
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= recall


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1), (1, [0.5, None], 1), (2, [0.0, 0.0], 1), (3, None, 1), (4, [nan, 1.0], 1), (5, [2.0, 1.0], 1), (None, [9.0, 9.0], 1), (6, [1.0], 1), (7, [], 1), (8, [-1.0, 0.0], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = nearest(df, F.col("vec_id") % 2 == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 5, 2.0), (0, 2, 8, -1.0), (8, 1, 0, -1.0), (8, 2, 5, -2.0)]
    assert nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
