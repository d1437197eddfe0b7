"""Language identification: held-out accuracy, many languages, and the filter against exact sets. Words of the small rows are made up."""

from __future__ import annotations

import random

import numpy as np

from babelstream.llm.language_id import Filter, document_languages, fit, identify, letter_runs
from babelstream.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, score int"


def test_held_out_accuracy(spark, sf01):
    truth = read_table(spark, sf01, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sf01).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 3000 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.99


def test_letter_runs_of_a_text():
    runs, owner = letter_runs(["Aé 1", None, "ß-b"])

    def packed(text):
        return sum(ord(c) << 21 * i for i, c in enumerate(text))

    first = ["a", "é", " a", "aé", "é ", " aé", "aé "]
    last = ["ß", "b", " ß", "ß ", " b", "b ", " ß ", " b "]
    assert sorted(runs[owner == 0]) == sorted(map(packed, first))
    assert sorted(runs[owner == 2]) == sorted(map(packed, last)) and not (owner == 1).any()


def test_filter_counts_like_exact_sets():
    rng = random.Random(4)
    names = [f"l{i:03}" for i in range(150)]
    words = {n: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzäöü", k=5)) for _ in range(20)] for n in names}
    sets = {n: set(letter_runs([" ".join(w)])[0].tolist()) for n, w in words.items()}
    model = Filter.of(names, np.array([r for n in names for r in sets[n]]), np.array([i for i, n in enumerate(names) for _ in sets[n]]))
    texts = [" ".join(rng.choices(words[n], k=12)) for n in names]
    shares, _ = model.shares(texts)
    for i, text in enumerate(texts):
        runs = letter_runs([text])[0].tolist()
        exact = [sum(r in sets[n] for r in runs) / len(runs) for n in names]
        assert np.allclose(shares[i], exact, atol=0.02)
    assert model.decide(texts)[0] == names


def test_odd_rows(spark):
    rng = random.Random(2)
    words = {"xa": ["dorin", "pelka", "mund"], "xb": ["quiso", "tarve", "olix"]}
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words[n], k=9)), n, i) for i in range(60) for n in words], DOCS)
    model = fit(docs.union(spark.createDataFrame([(1, None, "xa", 1), (2, "dorin", None, 1)], DOCS)))
    odd = spark.createDataFrame([(1, None, "xa", 1), (None, "", "xb", 1), (2, "12 !?", None, None), (3, "PELKA mund", None, 1), (3, "olix " * 9000, None, 1)], DOCS)
    assert [r.lang_pred for r in identify(odd, model).collect()] == ["und", "und", "und", "xa", "xb"]
    assert identify(odd.limit(0), model).count() == 0
    assert {r.lang_pred for r in identify(odd, fit(docs.limit(0))).collect()} == {"und"}
