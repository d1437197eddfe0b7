"""Streaming jobs equal their batch forms, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from babelstream import config
from babelstream.plans import messages
from babelstream.sources import tables as tb
from babelstream.sources.vectors import load_model


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


WIN = ["tick", "label", "prediction", "n"]


def test_package_is_shipped_once_for_all_sessions(spark, monkeypatch):
    config.ship_package(spark)
    sent = []
    monkeypatch.setattr(SparkContext, "addPyFile", lambda self, path: sent.append(path))
    # every streaming query has a session of its own, and a cluster takes no second file of a name
    for _ in range(2):
        config.ship_package(spark.newSession())
    assert sent == []


def _split_by_time(spark, folder, out, cut_second):
    """Write the dump as two Parquet files, before and from a cut second."""
    msgs = tb.messages(spark, folder)
    cut = F.unix_seconds("ts") < F.lit(cut_second)
    msgs.where(cut).coalesce(1).write.parquet(f"{out}/a")
    msgs.where(~cut).coalesce(1).write.parquet(f"{out}/b")
    return [os.path.join(f"{out}/{p}", f) for p in "ab" for f in os.listdir(f"{out}/{p}") if f.endswith(".parquet")]


def test_corpus_text_round_trip(spark, sf001):
    from babelstream.plans import models
    from babelstream.sources.corpus import read_corpus_text

    work = tempfile.mkdtemp(prefix="corpus-")
    exported = models.corpus_prefix_export(spark, sf001, out_root=work)
    n = tb.lines(spark, sf001).count()
    back = read_corpus_text(spark, f"{work}/dataset_{n}")
    want = exported.where(F.col("prefix_rows") == n).select(F.col("position").alias("line_no"), "value")
    assert _rows(back, ["line_no", "value"]) == _rows(want, ["line_no", "value"])


def test_online_train_resumes_from_committed_weights(spark, sf0001):
    from babelstream.plans.runs import _examples_table, train_examples

    model = load_model(tb.word_vectors(spark, sf0001), "600000_100")
    work = tempfile.mkdtemp(prefix="resume-")
    ex = _examples_table(spark, sf0001, model, work)
    full = train_examples(ex, f"{work}/full").orderBy("tick").collect()
    assert len(full) > 3
    cut = full[len(full) // 2].tick
    # a weights table as a crash would leave it: only the first half committed
    spark.read.parquet(f"{work}/full").where(F.col("tick") <= cut).write.parquet(f"{work}/partial")
    resumed = train_examples(ex, f"{work}/partial").orderBy("tick").collect()
    assert [(r.tick, r.rows, r.iterations) for r in resumed] == [(r.tick, r.rows, r.iterations) for r in full]
    for a, b in zip(resumed, full):
        assert a.weights == pytest.approx(b.weights, abs=1e-15)
    again = train_examples(ex, f"{work}/partial").orderBy("tick").collect()
    assert len(again) == len(full)  # a rerun with everything committed adds nothing
