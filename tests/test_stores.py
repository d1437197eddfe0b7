"""Model stores in the word2vec folder layout, embeddings of several sizes, and the counts that jobs store beside their result."""

from __future__ import annotations

import json
import logging
import os
import tempfile

from pyspark.sql import functions as F

from babelstream.plans import models
from babelstream.sources import tables as tb
from babelstream.sources.vectors import import_store, store_contents


def _write_model(spark, root, name, words, size, metadata=True):
    if words:
        rows = [(w, [float(i)] * size) for i, w in enumerate(words)]
        spark.createDataFrame(rows, "word string, vector array<float>").write.parquet(os.path.join(root, name, "data"))
    if metadata:
        os.makedirs(os.path.join(root, name, "metadata"))
        with open(os.path.join(root, name, "metadata", "part-00000"), "w") as f:
            f.write(json.dumps({"class": "Word2VecModel", "version": "1.0", "vectorSize": size, "numWords": len(words)}) + "\n")


def test_import_of_a_model_store(spark, caplog):
    root = tempfile.mkdtemp(prefix="model store+")
    _write_model(spark, root, "", ["", "root"], 2)
    _write_model(spark, root, "100_3", ["ciao", "", "a+b"], 3)
    _write_model(spark, root, "no meta+data", ["x"], 1, metadata=False)
    _write_model(spark, root, "empty_5", [], 5)
    with caplog.at_level(logging.WARNING):
        got = sorted(tuple(r) for r in import_store(spark, root).select("model_id", "vector_size", "num_words", "word", F.size("vector")).collect())
    assert "'empty_5'" in caplog.text and "'100_3'" not in caplog.text
    assert got == [
        ("", 2, 2, "", 2), ("", 2, 2, "root", 2), ("100_3", 3, 3, "", 3), ("100_3", 3, 3, "a+b", 3), ("100_3", 3, 3, "ciao", 3), ("no meta+data", None, None, "x", 1)
    ]
    found = {r.model_id: (r.has_metadata, r.has_vectors) for r in store_contents(spark, root).collect()}
    assert found == {"": (True, True), "100_3": (True, True), "no meta+data": (False, True), "empty_5": (True, False)}
    assert import_store(spark, tempfile.mkdtemp(prefix="nothing-")).count() == 0


def test_embeddings_of_several_sizes(spark, sf0001):
    rows = models.embedding_study(spark, sf0001).collect()
    n = tb.lines(spark, sf0001).count()
    prefix = 2 * n // 5
    assert {(r.corpus_rows, r.vector_size) for r in rows} == {(prefix // 10, 5), (prefix // 10, 100), (prefix // 5, 100), (prefix, 5), (prefix, 10), (prefix, 100)}
    words = {}
    for r in rows:
        assert words.setdefault(r.corpus_rows, r.num_words) == r.num_words
        assert r.tot_test == r.true_it + r.true_en + r.false_it + r.false_en
        assert (r.accuracy is None) == (r.tot_test == 0) == (r.majority_share is None)
    assert [words[k] for k in sorted(words)] == sorted(words.values())


def test_a_corpus_without_frequent_words(spark):
    root = tempfile.mkdtemp(prefix="rare-")
    spark.createDataFrame([(i, f"w{i} v{i},1") for i in range(40)], "line_no long, value string").write.parquet(f"{root}/tweet_lines.parquet")
    rows = models.embedding_study(spark, root).collect()
    assert len(rows) == 6 and {(r.num_words, r.tot_test, r.accuracy, r.majority_share) for r in rows} == {(0, 0, None, None)}
