"""Small hand-built inputs with known answers, including odd rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from babelstream.config import BROADCAST_LIMIT_CONF
from babelstream.functions import text as tx
from babelstream.operators import learn, windows
from babelstream.operators.featurize import featurize, message_examples
from babelstream.plans import runs, tokens
from babelstream.sources.tables import MESSAGE_SCHEMA
from babelstream.sources.vectors import VectorModel, load_model

VECTORS = [
    ("m", "ciao", [-1.0, 0.0, 0.5, 0.0]),
    ("m", "mondo", [-1.0, 1.0, 0.0, 0.0]),
    ("m", "hello", [1.0, 0.0, 0.0, 0.5]),
    ("m", "world", [1.0, -1.0, 0.0, 0.0]),
    ("m", "world", [1.0, -1.0, 0.0, 0.0]),  # a copy of a stored row
]

# id, line, expected features (None when the record is dropped), label
LINES = [
    (1, "ciao mondo,0", [-0.5, 0.25, 0.125, 0.0], 0.0),
    (2, "hello world,1", [0.5, -0.25, 0.0, 0.125], 1.0),
    (3, "hello #tag @bob https://x.example,1", [0.25, 0.0, 0.0, 0.125], 1.0),
    (4, "Hello world.,1", None, None),
    (5, "perché ciao,0", [-0.25, 0.0, 0.125, 0.0], 0.0),
    (6, "ciao  ciao zzz,0", [-0.5, 0.0, 0.25, 0.0], 0.0),
    (7, "no delimiter", None, None),
    (8, "hello, world,1", None, None),
    (9, "(https://x.example) world,0", [0.25, -0.25, 0.0, 0.0], 0.0),
    (10, "mondo world,1", [0.0, 0.0, 0.0, 0.0], 1.0),
    (11, "", None, None),
    (12, "ciao 3,50,0", None, None),
]


@pytest.fixture(scope="module")
def model(spark):
    wv = spark.createDataFrame(VECTORS, "model_id string, word string, vector array<float>")
    return load_model(wv, "m")


def _messages(spark, rows, copies=()):
    base = dt.datetime(2026, 1, 1, 0, 0, 0)
    data = [
        (None, payload, topic, 0, off, base + dt.timedelta(seconds=off), 0)
        for off, payload, topic in rows
    ]
    data += [d for d in data if d[4] in copies]
    return spark.createDataFrame(
        data,
        "msg_key binary, payload binary, topic string, kafka_partition int, kafka_offset long, ts timestamp, ts_type int",
    )


def test_featurize_worked_lines(spark, model):
    msgs = _messages(spark, [(i, line.encode(), "test") for i, line, _, _ in LINES], copies={1, 2})
    got = {r.kafka_offset: r for r in message_examples(msgs, model).collect()}
    for i, _line, feats, label in LINES:
        if feats is None:
            assert i not in got, i
        else:
            assert got[i].label == label
            assert got[i].features == pytest.approx(feats), i


def test_pooling_variants(spark, model):
    msgs = _messages(spark, [(1, b"ciao mondo,0", "test"), (2, b"ciao mondo ciao mondo,0", "test")])
    mean = {r.kafka_offset: r.features for r in message_examples(msgs, model, pooling="known").collect()}
    assert mean[1] == pytest.approx([-1.0, 0.5, 0.25, 0.0])
    assert mean[2] == pytest.approx(mean[1])
    total = {r.kafka_offset: r.features for r in message_examples(msgs, model, pooling="sum").collect()}
    assert total[1] == pytest.approx([-2.0, 1.0, 0.5, 0.0])


def test_last_comma_and_normalize(spark, model):
    msgs = _messages(spark, [(8, b"hello, world,1", "test"), (12, b"ciao 3,50,0", "test"), (4, b"Hello world.,1", "test")])
    last = {r.kafka_offset: r for r in message_examples(msgs, model, split="last").collect()}
    assert last[8].features == pytest.approx([0.25, -0.25, 0.0, 0.0]) and last[8].label == 1.0
    assert last[12].features == pytest.approx([-0.25, 0.0, 0.125, 0.0]) and last[12].label == 0.0
    norm = {r.kafka_offset: r for r in message_examples(msgs, model, normalize=True).collect()}
    assert norm[4].features == pytest.approx([0.5, -0.25, 0.0, 0.125])


def test_report_of_worked_lines(spark, model):
    msgs = _messages(spark, [(i, line.encode(), "test") for i, line, _, _ in LINES])
    ex = message_examples(msgs, model)
    w = spark.createDataFrame([(-1, [1.0, 0.0, 0.0, 0.0])], "tick long, weights array<double>")
    scored = learn.predict(learn.weights_as_of(spark, ex, w, 4)).withColumn("run", F.lit(1))
    cells = {(r.label, r.prediction): r["count"] for r in scored.groupBy("label", "prediction").count().collect()}
    assert cells == {(0.0, 0): 3, (1.0, 1): 2, (0.0, 1): 1, (1.0, 0): 1}


def test_payload_decoding_modes(spark):
    line = 'perché "no",0'
    payload = json.dumps(line)  # what the producer sends
    df = spark.createDataFrame([(payload.encode(),), (b"a\xffb,0 \t",), (b'"x" "y"',)], "payload binary")
    rows = df.select(
        tx.strip_quotes(tx.lenient_utf8("payload")).alias("strip"),
        tx.json_string_value(F.col("payload").cast("string")).alias("json"),
    ).collect()
    assert rows[0].strip == "perch\\u00e9 \\no\\,0"
    assert rows[0].json == line
    assert rows[1].strip == "a�b,0 \t" and rows[1].json is None
    assert rows[2].json is None  # two literals are not one


def test_json_encoding_matches_python(spark):
    samples = ["plain", 'quote " and \\ back', "tab\there\r", "é ü 😀  ", "ctl \x01\x1f", "", "a "]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r[0] for r in df.select(tx.json_string_literal("v")).collect()]
    assert got == [json.dumps(s) for s in samples]


@pytest.mark.parametrize(
    "token, stream_drops, corpus_drops",
    [("https://a", True, True), ("(https://a)", True, False), ("https://a/https", True, False), ("http://a", False, False)],
)
def test_url_rules(spark, token, stream_drops, corpus_drops):
    r = spark.createDataFrame([(token,)], "t string").select(
        tx.is_https_stream(F.col("t")).alias("s"), tx.is_https_corpus(F.col("t")).alias("c")
    ).first()
    assert (r.s, r.c) == (stream_drops, corpus_drops)


def test_label_parsing(spark):
    vals = ["1", " 1", "1 ", "1.0", "+1", "1e0", "0.0", "2", "-1", "NaN", "it", "", "1d", "O"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(tx.binary_label("v")).collect()]
    assert got == [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, None, None, None, None, None, None, None]


def test_learner_matches_known_weights(spark):
    x = np.array([[1.0, 0.0], [0.0, 1.0]])
    y = np.array([1.0, 0.0])
    for iters, expected in [(1, 0.025), (2, 0.042456710169), (50, 0.295383461996)]:
        w, _ = learn.descend(x, y, np.zeros(2), learn.SGDParams(max_iter=iters, tol=0.0))
        assert w == pytest.approx([expected, -expected], abs=1e-12)


FEW = learn.SGDParams(max_iter=4)


def _random_examples(spark):
    rng = np.random.default_rng(7)
    rows = [(r, t, i, i % 3, float(rng.integers(0, 2)), rng.normal(size=3).tolist()) for r in "ab" for t in range(4) for i in range(20 * (t + 1))]
    return spark.createDataFrame(rows, "run string, tick long, id int, fold int, label double, features array<double>")


def test_weights_do_not_depend_on_partitions(spark):
    ex = _random_examples(spark)
    # a block holds 40 examples, so some ticks fill several
    blocks = [learn.example_blocks(ex.repartition(n), ["run"], ["id"], block_values=120) for n in (1, 7)]
    assert blocks[0].where("blocks > 1").count() > 2
    one, many = (sorted(learn.train_blocks(b.repartition(n), ["run"], FEW).collect()) for b, n in zip(blocks, (5, 2)))
    assert one == many and len(one) == 8
    # one block per tick gives the same but for rounding
    whole = sorted(learn.train_runs(ex, ["run"], FEW, order=["id"]).collect())
    assert [r[:4] for r in whole] == [r[:4] for r in one]
    for a, b in zip(whole, one):
        assert a.weights == pytest.approx(b.weights, abs=1e-12)


@pytest.mark.parametrize("block_values", [120, 1 << 22])
def test_training_without_each_part(spark, block_values):
    ex = _random_examples(spark).where("run = 'a'")
    blocks = learn.example_blocks(ex, [], ["id"], "fold", block_values)
    got = {(r.without, r.tick): r for r in learn.train_blocks(blocks, [], FEW, parts=3).collect()}
    for fold in range(3):
        for r in learn.train_runs(ex.where(F.col("fold") != fold), [], FEW, order=["id"]).collect():
            assert got[fold, r.tick].rows == r.rows and got[fold, r.tick].weights == pytest.approx(r.weights, abs=1e-12)
    assert len(got) == 12


@pytest.mark.parametrize("parts", [0, 3])
def test_one_task_trains_on_seconds_of_several_blocks(spark, monkeypatch, parts):
    ex = _random_examples(spark).where("run = 'a'")
    blocks = learn.example_blocks(ex, [], ["id"], "fold" if parts else None, block_values=120)

    def train():
        return sorted(learn.train_blocks(blocks, [], FEW, parts=parts).collect())

    together, spread = learn._together, []
    monkeypatch.setattr(learn, "_together", lambda *args: spread.append(1) or together(*args))
    whole = train()
    assert not spread
    # seconds that no task can hold give the same, with a job per iteration
    monkeypatch.setattr(learn, "HELD_BLOCKS", 1)
    assert train() == whole and spread


def test_records_are_pooled_across_batches_and_after_a_shuffled_lookup(spark):
    words = spark.createDataFrame([(w, [float(i), 1.0]) for i, w in enumerate("abc")], "word string, vector array<float>")
    model = VectorModel("m", words, 2, 3, 100)
    # made-up texts; the second is longer than a batch, the third has no known word
    texts = [(1, "a b b x"), (2, "c " * 25_000), (3, "x y"), (4, "c"), (None, "b a")]
    records = spark.createDataFrame(texts, "id int, text string").coalesce(1)
    want = {1: (3, [1.0, 1.5]), 2: (25_000, [25_000.0, 12_500.0]), 4: (1, [1.0, 0.5]), None: (2, [0.5, 1.0])}
    for size in (100, 1 << 40):
        got = {r.id: (r.n_known, r.features) for r in featurize(records, replace(model, size_bytes=size), ["id"]).collect()}
        assert got == want


def test_untrained_model_predicts_zero(spark):
    ex = spark.createDataFrame([(5, 1.0, [0.3, 0.1])], "tick long, label double, features array<double>")
    none = spark.createDataFrame([], "tick long, weights array<double>")
    r = learn.predict(learn.weights_as_of(spark, ex, none, 2)).first()
    assert r.prediction == 0 and r.margin == 0.0


WINDOW_TICKS = {0: [(1, 1)] * 2 + [(0, 0)] + [(0, 1)] * 2, 1: [(1, 1)] + [(0, 0)] * 2, 2: [(1, 1)],
                3: [(1, 1)] * 3 + [(0, 0)]}


def _window_fixture(spark):
    preds = [(t, float(lab), p) for t, cells in WINDOW_TICKS.items() for lab, p in cells]
    df = spark.createDataFrame(preds, "tick long, label double, prediction int").withColumn("run", F.lit(1))
    return windows.sliding_counts(windows.tick_counts(df, ["run"]), 3, ["run"])


def test_sliding_window_counts(spark):
    win = {(r.tick, r.label, r.prediction): r.n for r in _window_fixture(spark).collect()}
    assert [win.get((t, 1.0, 1)) for t in range(6)] == [2, 3, 4, 5, 4, 3]
    assert [win.get((t, 0.0, 0)) for t in range(6)] == [1, 3, 3, 3, 1, 1]
    assert [win.get((t, 0.0, 1)) for t in range(6)] == [2, 2, 2, None, None, None]
    assert all((t, 1.0, 0) not in win for t in range(6))


@pytest.mark.parametrize(
    "mode, cells, accuracy",
    [("latest", (3, 5, 2, 0, 10), 0.8), ("snapshot", (3, 5, 0, 0, 8), 1.0)],
)
def test_stop_and_matrix(spark, mode, cells, accuracy):
    runs = spark.createDataFrame([(1,)], "run int")
    rep = windows.evaluate_runs(runs, _window_fixture(spark), ["run"], mode=mode).first()
    assert rep.stop_tick == 4
    assert (rep.true_it, rep.true_en, rep.false_it, rep.false_en, rep.tot_test) == cells
    assert rep.accuracy == pytest.approx(accuracy)


def test_run_without_windows_reports_zero(spark):
    runs = spark.createDataFrame([(1,)], "run int")
    empty = _window_fixture(spark).where("false")
    rep = windows.evaluate_runs(runs, empty, ["run"]).first()
    assert (rep.tot_test, rep.accuracy, rep.stop_tick) == (0, None, None)


def test_positions_of_sparse_keys(spark, monkeypatch):
    from babelstream.operators import ordering

    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 7)
    keys = [k * k + 3 for k in range(200)]  # made-up sparse keys, uneven gaps
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, want long").repartition(5)
    got = ordering.with_positions(df, "k").collect()
    assert sorted((r.position, r.want) for r in got) == [(i, i) for i in range(200)]


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_model_coverage_of_odd_rows(spark, tmp_path, limit):
    # made up: a record that comes twice, one without a comma, one without a payload, and one without a topic
    lines = [("a", 1, b"a b a #c,0"), ("a", 1, b"a b a #c,0"), ("a", 2, b"no comma"), ("a", 3, None), (None, 3, b"b  x,1"), ("a", 4, b"\xff @y,?"), ("a", 5, b",1")]
    messages = spark.createDataFrame(
        [(None, payload, topic, 0, offset, None, 0) for topic, offset, payload in lines], MESSAGE_SCHEMA
    )
    messages.write.parquet(f"{tmp_path}/topic_messages.parquet")
    words = [("m", "a"), ("m", "a"), ("m", "#c"), ("n", "b"), ("n", ""), ("o", "z"), ("o", None), (None, "a")]
    vectors = spark.createDataFrame([(m, w, [1.0]) for m, w in words], "model_id string, word string, vector array<float>")
    vectors.write.parquet(f"{tmp_path}/word_vectors.parquet")
    spark.conf.set(BROADCAST_LIMIT_CONF, limit)
    try:
        found = sorted(tuple(r) for r in tokens.model_coverage(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset(BROADCAST_LIMIT_CONF)
    assert found == [("m", 7, 2, 4, 1, 4, 1, 2 / 7), ("n", 7, 4, 4, 2, 4, 3, 4 / 7), ("o", 7, 0, 4, 0, 4, 0, 0.0)]


def test_model_coverage_without_models(spark, tmp_path):
    spark.createDataFrame([(None, b"a,0", "test", 0, 1, None, 0)], MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/topic_messages.parquet")
    spark.createDataFrame([], "model_id string, word string, vector array<float>").write.parquet(f"{tmp_path}/word_vectors.parquet")
    assert tokens.model_coverage(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "lines, expected",
    [
        # made up: a record that comes twice, one without a label, one without a payload and one without known words
        (
            [(1, 0, b"hello,1"), (1, 0, b"hello,1"), (2, 0, b"hello,?"), (3, 0, None), (4, 1, b"nothing,1"), (5, 1, b"ciao,0"), (6, 1, b"ciao,1")],
            (30, 1, 0, 0, 1, 0, 0, 1, 1, 1.0),
        ),
        ([(1, 0, b"nothing,1")], (30, None, None, 0, 0, 0, 0, 0, 0, None)),
    ],
)
def test_snapshot_of_odd_rows(spark, tmp_path, lines, expected):
    rows = [(None, payload, "test", 0, offset, dt.datetime.fromtimestamp(tick, dt.timezone.utc), 0) for offset, tick, payload in lines]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/topic_messages.parquet")
    spark.createDataFrame(VECTORS, "model_id string, word string, vector array<float>").write.parquet(f"{tmp_path}/word_vectors.parquet")
    assert [tuple(r) for r in runs.confusion_snapshot(spark, str(tmp_path), model_id="m").collect()] == [expected]
