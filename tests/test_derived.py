"""Jobs derived from verified ones, checked by recomputation, error bounds or held-out accuracy."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from babelstream.plans import examples, messages, models, runs, sketches, tokens
from tests.test_bruteforce import WS, _label, _model, _phase_start, _report, _windows


def _records(folder):
    msgs = pd.read_parquet(f"{folder}/topic_messages.parquet")
    return msgs.drop_duplicates(["topic", "kafka_partition", "kafka_offset"])


def _kept_tokens(folder):
    out = []
    for topic, payload in zip(*[_records(folder)[c] for c in ("topic", "payload")]):
        if payload is None:
            continue
        line = bytes(payload).decode("utf-8", "replace").replace('"', "")
        if "," not in line:
            continue
        for t in line.split(",")[0].split(" "):
            if not re.search(r"[^\x00-\x7f]", t) and "#" not in t and "@" not in t and "https" not in t:
                out.append((topic, t))
    return out


def test_approx_distinct_keys_within_bounds(spark, sf001):
    recs = _records(sf001)
    recs = recs[recs.msg_key.notna()]
    exact = defaultdict(set)
    for topic, ts, key in zip(recs.topic, recs.ts, recs.msg_key):
        exact[(topic, int(ts.timestamp() // 1))].add(bytes(key))
    got = {(r.topic, r.tick): r.keys for r in sketches.approx_distinct_keys(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, keys in exact.items():
        n = len(keys)
        assert got[k] == n if n <= 10 else abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_vocabulary_and_heavy_hitters_within_bounds(spark, sf001):
    toks = _kept_tokens(sf001)
    exact = {"all": len({t for _, t in toks})}
    for topic in ("training", "test"):
        exact[topic] = len({t for tp, t in toks if tp == topic})
    got = {r.scope: r.distinct_tokens for r in sketches.approx_vocabulary_size(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for scope, n in exact.items():
        assert abs(got[scope] - n) <= 0.03 * n

    counts = Counter(t for _, t in toks)
    total = sum(counts.values())
    hh = {r.token: r.share for r in sketches.approx_token_heavy_hitters(spark, sf001).collect()}
    for tok, c in counts.items():
        if c / total >= 0.005:
            assert tok in hh
    for tok, share in hh.items():
        assert counts[tok] / total >= 0.004
        assert abs(share - counts[tok] / total) <= 0.0005


def test_approx_quantiles_within_rank_error(spark, sf001):
    recs = _records(sf001)
    recs = recs[recs.payload.notna()]
    got = {(r.topic, r.q): r.bytes for r in sketches.approx_text_length_quantiles(spark, sf001).collect()}
    for topic in ("training", "test"):
        sizes = sorted(len(bytes(p)) for p in recs[recs.topic == topic].payload)
        n = len(sizes)
        for q in (0.5, 0.9, 0.99):
            lo = sizes[max(0, int(np.ceil((q - 0.01) * n)) - 1)]
            hi = sizes[min(n - 1, int(np.ceil((q + 0.01) * n)) - 1)]
            assert lo <= got[(topic, q)] <= hi


def test_embedding_build_words_and_held_out_accuracy(spark, sf001):
    import tempfile

    root = tempfile.mkdtemp(prefix="models-")
    built = models.embedding_build(spark, sf001, pairs=[(4500, 10)], out_root=root).collect()
    vocab = {r.word for r in tokens.corpus_vocabulary(spark, sf001).collect()}
    assert [(r.model_id, r.corpus_rows, r.vector_size, r.num_words) for r in built] == [("4500_10", 4500, 10, len(vocab))]
    vectors = spark.read.parquet(f"{root}/vectors").collect()
    assert {r.word for r in vectors} == vocab
    assert all(len(r.vector) == 10 and np.all(np.isfinite(r.vector)) for r in vectors)

    # held-out accuracy of an experiment that uses the fitted model
    from babelstream.plans.experiments import run_experiments
    from babelstream.sources import tables as tb

    wv = spark.read.parquet(f"{root}/vectors").select("model_id", "word", "vector")
    rep = run_experiments(spark, tb.lines(spark, sf001), wv, [(30, 30, "4500_10")]).first()
    assert rep.tot_test > 0
    majority = max(rep.true_it + rep.false_it, rep.true_en + rep.false_en) / rep.tot_test
    assert rep.accuracy > majority


def test_line_quarantine_matches_python(spark, sf001):
    lines = pd.read_parquet(f"{sf001}/tweet_lines.parquet")
    vectors = _model(sf001)
    want = {}
    for no, value in zip(lines.line_no, lines.value):
        line = json.dumps(WS.sub("", value)).replace('"', "")
        if "," not in line:
            want[no] = "no_comma"
            continue
        parts = line.split(",")
        toks = [t for t in parts[0].split(" ")
                if not re.search(r"[^\x00-\x7f]", t) and "#" not in t and "@" not in t and "https" not in t]
        if not any(t in vectors for t in toks):
            want[no] = "no_known_token"
        elif _label(parts[1]) is None:
            want[no] = "bad_label"
        else:
            want[no] = "ok"
    got = {r.line_no: r.status for r in runs.line_quarantine(spark, sf001).collect()}
    assert got == want


def test_scored_views_match_python(spark, sf001):
    scored = runs.online_score(spark, sf001).collect()
    ex = {(r.kafka_partition, r.kafka_offset): r.n_known
          for r in examples.stream_featurize(spark, sf001).where("topic = 'test'").collect()}

    series = {r.tick: r for r in runs.window_accuracy_series(spark, sf001).collect()}
    win = _windows([(r.tick, r.label, r.prediction) for r in scored], 30)
    for k in {k for k, _, _ in win}:
        cells = [win.get((k, 0.0, 0), 0), win.get((k, 1.0, 1), 0), win.get((k, 0.0, 1), 0), win.get((k, 1.0, 0), 0)]
        r = series[k]
        assert [r.true_it, r.true_en, r.false_it, r.false_en, r.total] == cells + [sum(cells)]
        assert r.accuracy == pytest.approx((cells[0] + cells[1]) / sum(cells))

    wrong = {(r.kafka_partition, r.kafka_offset) for r in scored if r.prediction != r.label}
    mis = runs.misclassified_messages(spark, sf001).collect()
    assert {(r.kafka_partition, r.kafka_offset) for r in mis} == wrong
    recs = _records(sf001)
    recs = recs[recs.topic == "test"].set_index(["kafka_partition", "kafka_offset"])
    for r in mis[:50]:
        payload = bytes(recs.loc[(r.kafka_partition, r.kafka_offset)].payload)
        assert r.text == payload.decode("utf-8", "replace").replace('"', "").split(",")[0]

    def bucket(n):
        return "1" if n == 1 else "2-3" if n <= 3 else "4-7" if n <= 7 else "8-15" if n <= 15 else "16+"

    agg = defaultdict(lambda: [0, 0, 0.0])
    for r in scored:
        a = agg[bucket(ex[(r.kafka_partition, r.kafka_offset)])]
        a[0] += 1
        a[1] += int(r.prediction == r.label)
        a[2] += abs(r.margin)
    got = {r.bucket: r for r in runs.accuracy_by_text_length(spark, sf001).collect()}
    assert got.keys() == agg.keys()
    for b, (n, c, m) in agg.items():
        assert (got[b].rows, got[b].correct) == (n, c)
        assert got[b].accuracy == pytest.approx(c / n)
        assert got[b].mean_abs_margin == pytest.approx(m / n)


def test_confusion_snapshot_matches_python(spark, sf001):
    ex = examples.stream_featurize(spark, sf001).where("topic = 'test'").toPandas()
    win = _windows([(int(t), lab, int(f[0] > 0)) for t, lab, f in zip(ex.tick, ex.label, ex.features)], 30)
    stop, _, _, _ = _report(win, _phase_start(sf001, "test"))
    snap = stop - 1 if stop is not None else max(k for k, _, _ in win)
    cells = [win.get((snap, 0.0, 0), 0), win.get((snap, 1.0, 1), 0), win.get((snap, 0.0, 1), 0), win.get((snap, 1.0, 0), 0)]
    r = runs.confusion_snapshot(spark, sf001).first()
    assert (r.stop_tick, r.snapshot_tick) == (stop, snap)
    assert [r.true_it, r.true_en, r.false_it, r.false_en, r.tot_test] == cells + [sum(cells)]


def test_model_comparison_rows_equal_experiments(spark, sf0001):
    rows = {r.model_id: r for r in runs.model_comparison(spark, sf0001).collect()}
    wv = pd.read_parquet(f"{sf0001}/word_vectors.parquet")
    assert set(rows) == set(wv.model_id)
    for m in ["600000_10", ""]:
        one = runs.experiment(spark, sf0001, 30, 30, model_id=m).first()
        r = rows[m]
        assert (r.stop_tick, r.true_it, r.true_en, r.false_it, r.false_en) == (
            one.stop_tick, one.true_it, one.true_en, one.false_it, one.false_en)
        assert r.num_words == wv[wv.model_id == m].word.nunique()


def test_web_experiment_validation(spark, sf0001):
    req = pd.read_parquet(f"{sf0001}/run_requests.parquet")
    stored = set(pd.read_parquet(f"{sf0001}/word_vectors.parquet").model_id)
    got = {r.request_id: r for r in runs.web_experiment(spark, sf0001).collect()}
    assert got.keys() == set(req.request_id)
    for rid, t, e, m in zip(req.request_id, req.training_seconds, req.test_seconds, req.model_id):
        model = "600000_100" if m is None or m.strip() == "" else m.strip()
        reason = ("training_seconds" if pd.isna(t) or not 2 <= t <= 30 else
                  "test_seconds" if pd.isna(e) or not 2 <= e <= 30 else
                  "model" if model not in stored else None)
        r = got[rid]
        assert (r.valid, r.reason, r.model) == (reason is None, reason, model)
        assert (r.tot_test is None) == (reason is not None)
    sample = next(r for r in got.values() if r.valid)
    t, e = [(x, y) for rid, x, y in zip(req.request_id, req.training_seconds, req.test_seconds) if rid == sample.request_id][0]
    one = runs.experiment(spark, sf0001, int(t), int(e), model_id=sample.model).first()
    assert (sample.stop_tick, sample.tot_test, sample.true_pos) == (one.stop_tick, one.tot_test, one.true_pos)


def test_reject_counts_sum_to_records(spark, sf001):
    per_topic = Counter()
    for r in messages.reject_reason_counts(spark, sf001).collect():
        per_topic[r.topic] += r.records
    recs = _records(sf001)
    assert dict(per_topic) == dict(Counter(recs.topic))


def test_every_tick_over_days(spark):
    bounds = spark.createDataFrame([("a", -90_000, 100_000), ("b", 86_399, 86_400), ("c", 7, 7)], "topic string, lo long, hi long")
    got = sorted((r.topic, r.tick) for r in messages.every_tick(bounds).collect())
    assert got == [(t, i) for t, lo, hi in map(tuple, bounds.collect()) for i in range(lo, hi + 1)]


def test_message_quarantine_holds_the_rejected_records(spark, sf001, tmp_path):
    out = messages.message_quarantine(spark, sf001, quarantine_path=str(tmp_path / "rejected"))
    held = spark.read.parquet(str(tmp_path / "rejected"))
    assert sorted(map(tuple, held.collect())) == sorted(map(tuple, out.where("status != 'ok'").collect()))
    assert held.count() > 0
