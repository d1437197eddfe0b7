"""The hidden Markov model against sums over all paths, and scores against plain counting."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from babelstream.llm import hmm
from babelstream.llm.documents import held_out
from babelstream.llm.language_model import document_likelihoods, frequent, score_texts
from babelstream.sources.tables import read_table


def paths(model, sequence):
    """Probability of every state path together with the sequence."""
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        p = model.start[path[0]]
        for i, (state, symbol) in enumerate(zip(path, sequence, strict=True)):
            p *= model.emits[symbol, state] * (model.moves[path[i - 1], state] if i else 1)
        yield path, p


def test_counts_and_likelihoods(monkeypatch):
    rng = np.random.default_rng(3)
    model = hmm.Hmm.guess(np.full(5, 0.2), 3, 1)
    model = hmm.Hmm(np.array([0.5, 0.3, 0.2]), rng.dirichlet(np.ones(3), 3), model.emits)
    sequences = [rng.integers(0, 5, n) for n in (7, 1, 4, 6)]
    start, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for s in sequences:
        whole = sum(p for _, p in paths(model, s))
        for path, p in paths(model, s):
            start[path[0]] += p / whole
            for i, state in enumerate(path):
                emits[s[i], state] += p / whole
                if i:
                    moves[path[i - 1], state] += p / whole
    for got, want in zip(hmm.expected_counts(model, sequences), (start, moves, emits), strict=True):
        assert np.allclose(got, want)
    want = [math.log10(sum(p for _, p in paths(model, s))) for s in sequences]
    assert np.allclose(hmm.log10_likelihoods(model, sequences), want)
    monkeypatch.setattr(hmm, "SEGMENT", 2)
    assert np.allclose(hmm.log10_likelihoods(model, sequences), want)
    for got, whole in zip(hmm.expected_counts(model, sequences), (start, moves, emits), strict=True):
        assert np.allclose(got, whole)


def test_frequent_words_stay_within_their_number(spark):
    counts = spark.createDataFrame([(i, 1 + 1000 // (i + 1)) for i in range(500)], "word long, n long").repartition(7)
    for most, least in ((0, 0), (1, 1), (40, 30), (400, 330), (500, 500)):
        got = [r.word for r in frequent(counts, most).orderBy("word").collect()]
        assert got == list(range(len(got))) and least <= len(got) <= most
    assert frequent(counts.limit(0), 5).count() == 0


def test_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr("babelstream.llm.language_model.KNOWN", 3000)
    docs = read_table(spark, sf001, "documents")
    rows = docs.select("doc_id", "text", held_out("doc_id", 7, 2).alias("out")).collect()
    cut = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = Counter(w for r in rows if not r.out for w in cut(r.text))
    counts[None] = sum(not r.out for r in rows)
    total = sum(counts.values())
    got = {r.doc_id: r for r in document_likelihoods(spark, sf001).collect()}
    for r in rows:
        words = [*cut(r.text), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words if w in counts)
        base += sum(math.log10(1 / (total + len(counts) + 1)) for w in words if w not in counts)
        g = got[r.doc_id]
        assert (g.held_out, g.n_tokens, g.n_known, g.train_tokens) == (r.out, len(words), sum(w in counts for w in words), total)
        assert g.base_score == pytest.approx(base)
    held = [got[r.doc_id] for r in rows if r.out]
    assert sum(g.score for g in held) > sum(g.base_score for g in held)


def test_odd_rows(spark):
    rows = [(1, None, 0.1), (1, "", None), (None, "a b", 0.1), (2, "a " * 3000, 0.1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = score_texts(df, df.doc_id == 2).collect()
    assert sorted(g.n_tokens for g in got) == [1, 1, 3, 3001]
    assert all(math.isfinite(g.score) and g.score < 0 for g in got)
    assert score_texts(df.limit(0), df.doc_id == 2).count() == 0
