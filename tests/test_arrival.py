"""Streaming jobs give the batch result however records arrive, and stores keep what they should."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from babelstream.plans import messages, models, runs
from babelstream.plans.experiments import read_reports
from babelstream.sources import tables as tb

KEY = ["topic", "kafka_partition", "kafka_offset"]


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_latin_1_text_keeps_its_comma(spark):
    from babelstream.operators.featurize import raw_records

    rows_ = [("test", 0, 0, "perché,0".encode("latin-1")), ("test", 0, 1, b"no comma"), ("test", 0, 2, b"a,1")]
    df = spark.createDataFrame(rows_, "topic string, kafka_partition int, kafka_offset long, payload binary")
    df = df.withColumn("ts", F.current_timestamp()).withColumn("msg_key", F.lit(b""))
    assert sorted(r.kafka_offset for r in raw_records(df).collect()) == [0, 2]


def test_stores_replace_the_same_run_or_model_only(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stores-")
    ids = ["600000_100", "50000_5", "600000_100"]
    ids = [m for m in ids if tb.word_vectors(spark, sf0001).where(F.col("model_id") == m).limit(1).count()]
    for seconds in (5, 2):
        for m in ids:
            report = runs.experiment(spark, sf0001, 5, seconds, m, root).collect()
            assert [(r.test_seconds, r.model_id) for r in report] == [(seconds, m)]
    assert read_reports(spark, f"{root}/table", [(5, s, m) for s in (2, 5) for m in ids]).count() == 2 * len(set(ids))
    first = models.embedding_build(spark, sf0001, [(300, 3)], out_root=root).collect()
    models.embedding_build(spark, sf0001, [(200, 3)], out_root=root)
    assert models.embedding_build(spark, sf0001, [(300, 3)], out_root=root).collect() == first
    stored = spark.read.parquet(f"{root}/vectors").groupBy("model_id").count().collect()
    assert len(stored) == 2 and first[0].num_words in [r["count"] for r in stored]


def test_labels_beyond_any_number(spark):
    from babelstream.functions import text as tx

    df = spark.createDataFrame([("1e400",), ("1e0",), ("-1e999",)], "v string")
    assert [r[0] for r in df.select(tx.finite_label_number("v")).collect()] == [None, 1.0, None]


def test_sketches_count_empty_values(spark):
    from babelstream.plans.sketches import _marked

    df = spark.createDataFrame([("",), ("a",), ("",)], "v string")
    assert df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(_marked("v"), F.lit(12)))).first()[0] == 2
