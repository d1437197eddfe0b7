"""Jobs without reference SQL, checked against plain-Python recomputations."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from babelstream.plans import examples, runs
from babelstream.operators import learn

WS = re.compile(r"\s+\Z")


def _lines(folder):
    return pd.read_parquet(f"{folder}/tweet_lines.parquet").sort_values("line_no").reset_index(drop=True)


def _model(folder, model_id="600000_100"):
    wv = pd.read_parquet(f"{folder}/word_vectors.parquet")
    wv = wv[wv.model_id == model_id].drop_duplicates("word")
    return {w: np.asarray(v, dtype=float) for w, v in zip(wv.word, wv.vector)}


def _label(field):
    t = field.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if v in (0.0, 1.0) else None


def _featurize_payload(payload, vectors, d):
    line = payload.replace('"', "")
    if "," not in line:
        return None
    parts = line.split(",")
    label = _label(parts[1])
    toks = [
        t for t in parts[0].split(" ")
        if not re.search(r"[^\x00-\x7f]", t) and "#" not in t and "@" not in t and "https" not in t
    ]
    hits = [vectors[t] for t in toks if t in vectors]
    if label is None or not hits:
        return None
    return label, np.sum(hits, axis=0) / d, len(hits)


def _descend(batches, d):
    w = np.zeros(d)
    out = []
    for tick in sorted(batches):
        x = np.array([f for f, _ in batches[tick]])
        y = np.array([lab for _, lab in batches[tick]])
        w, iters = learn.descend(x, y, w, learn.SGDParams())
        out.append((tick, len(y), iters, w.copy()))
    return out


def _windows(preds, width):
    per_tick = Counter((t, lab, p) for t, lab, p in preds)
    win = Counter()
    for (t, lab, p), n in per_tick.items():
        for k in range(t, t + width):
            win[(k, lab, p)] += n
    return win


def _phase_start(folder, topic):
    msgs = pd.read_parquet(f"{folder}/topic_messages.parquet", columns=["topic", "kafka_partition", "kafka_offset", "ts"])
    first = msgs[msgs.topic == topic].sort_values("kafka_offset").groupby("kafka_partition").first()
    return int(first.ts.max().timestamp())


def _report(win, since=0):
    cell = sorted((k, n) for (k, lab, p), n in win.items() if (lab, p) == (1.0, 1) and k >= since)
    stop = next((k for (k, n), (_, prev) in zip(cell[1:], cell[:-1]) if n <= prev), None)
    latest = {}
    for (k, lab, p), n in sorted(win.items()):
        if stop is None or k < stop:
            latest[(lab, p)] = n
    cells = [latest.get(c, 0) for c in [(0.0, 0), (1.0, 1), (0.0, 1), (1.0, 0)]]
    tot = sum(cells)
    return stop, cells, tot, (cells[0] + cells[1]) / tot if tot else None


def test_replay_payloads_match_python(spark, sf001):
    got = {r.line_no: (r.topic, r.tick, r.line, r.payload) for r in runs.topic_replay(spark, sf001).collect()}
    lines = _lines(sf001)
    n = len(lines)
    s, r = int(0.4 * n), max(1, n // 100)
    want = {}
    for p in range(s, min(n, s + 60 * r)):
        line = WS.sub("", lines.value[p])
        tick = (p - s) // r
        want[int(lines.line_no[p])] = ("training" if tick < 30 else "test", tick, line, json.dumps(line))
    assert got == want


def test_online_train_and_score_match_numpy(spark, sf001):
    ex = examples.stream_featurize(spark, sf001).toPandas()
    train = ex[ex.topic == "training"]
    batches = defaultdict(list)
    for t, lab, f in zip(train.tick, train.label, train.features):
        batches[int(t)].append((np.asarray(f), lab))
    want = _descend(batches, 100)
    got = sorted(runs.online_train(spark, sf001).collect(), key=lambda r: r.tick)
    assert [(r.tick, r.rows, r.iterations) for r in got] == [(t, n, i) for t, n, i, _ in want]
    for r, (_, _, _, w) in zip(got, want):
        assert r.weights == pytest.approx(w.tolist(), abs=1e-10)

    commits = [(t, w) for t, _, _, w in want]
    test = ex[ex.topic == "test"]
    expected = {}
    for part, off, t, lab, f in zip(test.kafka_partition, test.kafka_offset, test.tick, test.label, test.features):
        before = [w for ct, w in commits if ct < t]
        w = before[-1] if before else np.zeros(100)
        m = float(np.dot(w, f))
        expected[(part, off)] = (int(t), lab, m, int(m > 0))
    scored = {(r.kafka_partition, r.kafka_offset): r for r in runs.online_score(spark, sf001).collect()}
    assert scored.keys() == expected.keys()
    for key, (t, lab, m, p) in expected.items():
        r = scored[key]
        assert (r.tick, r.label, r.prediction) == (t, lab, p)
        assert r.margin == pytest.approx(m, abs=1e-12)

    win = _windows([(r.tick, r.label, r.prediction) for r in scored.values()], 30)
    got_win = {(r.tick, r.label, r.prediction): r.n for r in runs.sliding_confusion(spark, sf001).collect()}
    assert got_win == dict(win)


def test_run_evaluation_matches_python(spark, sf001):
    ex = examples.stream_featurize(spark, sf001).where("topic = 'test'").toPandas()
    preds = [(int(t), lab, int(f[0] > 0)) for t, lab, f in zip(ex.tick, ex.label, ex.features)]
    stop, cells, tot, acc = _report(_windows(preds, 30), _phase_start(sf001, "test"))
    r = runs.run_evaluation(spark, sf001).first()
    assert r.stop_tick == stop
    assert [r.true_it, r.true_en, r.false_it, r.false_en] == cells
    assert r.tot_test == tot
    assert (r.accuracy is None and acc is None) or r.accuracy == pytest.approx(acc)


@pytest.mark.parametrize("training_seconds, test_seconds", [(30, 30), (5, 2)])
def test_experiment_matches_python(spark, sf001, training_seconds, test_seconds):
    lines = _lines(sf001)
    vectors = _model(sf001)
    n = len(lines)
    s, r = int(0.4 * n), max(1, n // 100)
    batches, tests = defaultdict(list), []
    for p in range(s, min(n, s + (training_seconds + test_seconds) * r)):
        tick = (p - s) // r
        got = _featurize_payload(json.dumps(WS.sub("", lines.value[p])), vectors, 100)
        if got is None:
            continue
        label, feats, _ = got
        if tick < training_seconds:
            batches[tick].append((feats, label))
        else:
            tests.append((tick, label, feats))
    commits = _descend(batches, 100)
    w = commits[-1][3] if commits else np.zeros(100)
    preds = [(t, lab, int(float(np.dot(w, f)) > 0)) for t, lab, f in tests]
    stop, cells, tot, acc = _report(_windows(preds, test_seconds))
    rep = runs.experiment(spark, sf001, training_seconds, test_seconds).first()
    assert rep.stop_tick == stop
    assert [rep.true_it, rep.true_en, rep.false_it, rep.false_en] == cells
    assert rep.tot_test == tot
    assert rep.accuracy == pytest.approx(acc) if acc is not None else rep.accuracy is None
    assert not math.isnan(rep.accuracy or 0.0)


def test_cross_validation_matches_python(spark, sf0001):
    lines, vectors = _lines(sf0001), _model(sf0001)
    n = len(lines)
    s, r = (2 * n) // 5, max(1, n // 100)
    found = []
    for p in range(s, n):
        got = _featurize_payload(json.dumps(WS.sub("", lines.value[p])), vectors, 100)
        if got:
            found.append((5 * (p - s) // (n - s), (p - s) // r, *got[:2]))
    for row in runs.cross_validation(spark, sf0001).collect():
        batches = defaultdict(list)
        for fold, tick, label, feats in found:
            if fold != row.fold:
                batches[tick].append((feats, label))
        w = _descend(batches, 100)[-1][3]
        cells = Counter((label, int(float(np.dot(w, feats)) > 0)) for fold, _, label, feats in found if fold == row.fold)
        assert (row.true_it, row.false_it, row.false_en, row.true_en) == tuple(cells[c] for c in [(0.0, 0), (0.0, 1), (1.0, 0), (1.0, 1)])
        assert row.scored == sum(cells.values()) and row.trained + row.scored == len(found)


def test_grid_cells_equal_single_experiments(spark, sf0001):
    grid = {(r.training_seconds, r.test_seconds): r for r in runs.experiment_grid(spark, sf0001).collect()}
    assert len(grid) == 24
    for t, e in [(5, 2), (15, 30), (30, 10)]:
        one = runs.experiment(spark, sf0001, t, e).first()
        g = grid[(t, e)]
        assert (g.stop_tick, g.true_it, g.true_en, g.false_it, g.false_en, g.tot_test) == (
            one.stop_tick, one.true_it, one.true_en, one.false_it, one.false_en, one.tot_test)


def test_tick_accuracy_and_weight_drift(spark, sf0001):
    scored = runs.online_score(spark, sf0001).collect()
    per_tick = defaultdict(lambda: [0, 0])
    for r in scored:
        per_tick[r.tick][0] += 1
        per_tick[r.tick][1] += int(r.prediction == r.label)
    got = {r.tick: (r.rows, r.correct, r.accuracy) for r in runs.tick_accuracy(spark, sf0001).collect()}
    assert got == {t: (n, c, c / n) for t, (n, c) in per_tick.items()}

    commits = sorted(runs.online_train(spark, sf0001).collect(), key=lambda r: r.tick)
    drift = {r.tick: r for r in runs.weight_drift(spark, sf0001).collect()}
    prev = np.zeros(len(commits[0].weights))
    for c in commits:
        w = np.asarray(c.weights)
        assert drift[c.tick].step == pytest.approx(float(np.linalg.norm(w - prev)), abs=1e-12)
        assert drift[c.tick].norm == pytest.approx(float(np.linalg.norm(w)), abs=1e-12)
        prev = w


def _ingest_python(payload):
    if payload is None:
        return "null_payload", None, None, None
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None, None, None
    try:
        line = json.loads(text)
    except ValueError:
        line = None
    if not isinstance(line, str):
        return "not_json", None, None, None
    if line == "":
        return "empty", line, None, None
    if "," not in line:
        return "no_comma", line, None, None
    parts = line.split(",")
    label = _label(parts[1])
    if label is None:
        return "bad_label", line, None, None
    return "ok", line, parts[0], label


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_message_ingest_statuses_match_python(spark, request, tables):
    from babelstream.streaming import ingest

    folder = request.getfixturevalue(tables)
    msgs = pd.read_parquet(f"{folder}/topic_messages.parquet").drop_duplicates(
        ["topic", "kafka_partition", "kafka_offset"]
    )
    want = {
        (t, p, o): _ingest_python(None if b is None else bytes(b))
        for t, p, o, b in zip(msgs.topic, msgs.kafka_partition, msgs.kafka_offset, msgs.payload)
    }
    got = {
        (r.topic, r.kafka_partition, r.kafka_offset): (r.status, r.line, r.text, r.label)
        for r in ingest.message_ingest(spark, folder).collect()
    }
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]
