"""Word scores, tagged lines, the learning curve and the archive comparison, recomputed from other jobs."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from babelstream.plans import examples, insight, runs
from babelstream.sources import tables as tb
from tests.test_derived import _kept_tokens


def test_word_scores_add_up_to_margins(spark, sf0001):
    scores = {r.word: r.score for r in insight.word_language_scores(spark, sf0001).collect()}
    last = max(runs.online_train(spark, sf0001).collect(), key=lambda r: r.tick).weights
    totals, known = defaultdict(float), defaultdict(int)
    for topic, token in _kept_tokens(sf0001):
        if token in scores:
            known[topic] += 1
    rows = examples.stream_featurize(spark, sf0001).collect()
    for topic in known:
        assert sum(r.n_known for r in rows if r.topic == topic) <= known[topic]
    vectors = {r.word: r.vector for r in tb.word_vectors(spark, sf0001).where("model_id = '600000_100'").collect()}
    assert scores.keys() == vectors.keys()
    for word, vector in vectors.items():
        totals[word] = sum(w * x for w, x in zip(last, vector, strict=True)) / len(vector)
        assert scores[word] == pytest.approx(totals[word], abs=1e-12)


def test_tags_cover_every_line(spark, sf0001):
    tags = {r.line_no: r for r in insight.corpus_language_tags(spark, sf0001).collect()}
    lines = {r.line_no: r.value for r in tb.lines(spark, sf0001).collect()}
    assert tags.keys() == lines.keys()
    scores = {r.word: r.score for r in insight.word_language_scores(spark, sf0001).collect()}
    plain = [n for n, v in lines.items() if v.isascii() and not set(v) & set('"\\\t\r#@') and "https" not in v]
    assert plain
    for n in plain:
        found = [scores[t] for t in lines[n].rstrip().split(",")[0].split(" ") if t in scores]
        assert tags[n].n_known == len(found)
        if found:
            assert tags[n].probability == pytest.approx(1 / (1 + math.exp(-sum(found))))
            assert tags[n].prediction == int(tags[n].probability > 0.5)
        else:
            assert tags[n].probability is None and tags[n].prediction is None
    right = [t.prediction == t.label for t in tags.values() if t.label is not None and t.n_known]
    assert sum(right) > 0.6 * len(right)


def test_learning_curve_starts_at_chance_and_improves(spark, sf0001):
    rows = sorted(insight.learning_curve(spark, sf0001).collect())
    assert [r.training_seconds for r in rows] == list(range(31))
    assert rows[0].trained == 0 and rows[0].log_loss == pytest.approx(math.log(2))
    assert len({r.scored for r in rows}) == 1 and rows[0].scored > 0
    assert all(a.trained <= b.trained for a, b in zip(rows, rows[1:]))
    assert all(r.accuracy == pytest.approx(r.correct / r.scored) for r in rows)
    assert rows[-1].log_loss < rows[0].log_loss
