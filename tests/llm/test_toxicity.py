"""Toxicity scores: held-out accuracy, and odd rows. The rude words of the small rows are made up for the test."""

from __future__ import annotations

import random

from babelstream.llm.toxicity import document_toxicity, fit, labelled_model, score, without_toxic
from babelstream.sources.tables import read_table


def test_held_out_accuracy(spark, sf01):
    labels = read_table(spark, sf01, "labels")
    rows = document_toxicity(spark, sf01).join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()
    right = sum(r.toxic == r.predicted for r in rows) / len(rows)
    caught = [r.predicted for r in rows if r.toxic]
    assert right > 0.95 and sum(caught) / len(caught) > 0.7


def test_small_rows(spark):
    rng = random.Random(6)
    plain = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=rng.randrange(20, 80))
        if i % 4 == 0:
            words[3:3] = rng.choices(["grumblefrog", "snotgoblin"], k=2)
        rows.append((i, " ".join(words), i % 4 == 0, 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean, score double")
    model = fit(docs, docs.select("doc_id", docs.toxic.cast("int").alias("toxic")))
    odd = spark.createDataFrame(
        [(1, None, 1.0), (None, "", 1.0), (2, "You SNOTGOBLIN, go", 1.0), (2, "worda wordb", None)], "doc_id long, text string, score double"
    )
    assert [r.score > 0.5 for r in score(odd, model).collect()] == [False, False, True, False]
    assert without_toxic(odd, model).count() == 3 and without_toxic(odd, model).columns == odd.columns
    named = odd.withColumnsRenamed({"score": "_score"})
    assert sorted(map(str, without_toxic(named, model).collect())) == sorted(str(r) for r in named.collect() if r.text != "You SNOTGOBLIN, go")
    empty = fit(docs.limit(0), docs.select("doc_id", docs.toxic.cast("int").alias("toxic")))
    assert all(r.score < 0.5 for r in score(odd, empty).collect())
    assert score(odd.limit(0), model).count() == 0
