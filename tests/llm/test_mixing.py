"""Targets and selections of the source mix."""

from __future__ import annotations

import random

import pytest

from babelstream.llm.mixing import mix, plan_mix


def targets(sizes, total, most=3.0):
    """Share ``total`` by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    stopped = {s: 0.0 for s in names if not sizes[s]}
    while True:
        level = (total - sum(stopped.values())) / max(1, sum(w for s, w in weight.items() if s not in stopped))
        above = {s: most * sizes[s] for s in names if s not in stopped and weight[s] * level > most * sizes[s]}
        if not above:
            return {s: stopped.get(s, weight[s] * level) for s in names}
        stopped |= above


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr("babelstream.llm.mixing.GROUP_ROWS", 50)
    rng = random.Random(3)
    rows = []
    for source, n in (("a", 5), ("b", 900), ("é", 300), ("z", 30), ("Ω", 3), (None, 100), ("zero", 2)):
        rows += [(len(rows) + i, source, " ".join("w" * rng.randrange(1, 40)) if source != "zero" else None, 1) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(3)
    quality = df.select("doc_id", (1 / (1 + df.doc_id % 3)).alias("weight"))
    plan = plan_mix(df, quality)
    got = plan.collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = targets(sizes, sum(sizes.values()))
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert all(r.source_size == size and r.target == pytest.approx(want[source]) and r.copies <= 3 for r in own)
        assert abs(sum(r.size * r.copies for r in own) - want[source]) <= 20
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1
    assert sorted(map(tuple, plan_mix(df.repartition(5), quality).collect()), key=str) == sorted(map(tuple, got), key=str)
    assert mix(df, plan).count() == sum(r.copies for r in got)
    assert mix(df, plan).columns == df.columns
    assert plan_mix(df.limit(0)).count() == 0


def test_columns_named_like_those_of_the_plan(spark):
    df = spark.createDataFrame([(i, "a", f"text {i}", -i, i, 0, "k") for i in range(9)], "doc_id long, source string, text string, id long, copy int, copies int, text_key string")
    plan = plan_mix(df)
    got = mix(df, plan)
    assert got.columns == df.columns
    assert got.count() == plan.groupBy().sum("copies").first()[0] > 0
    assert set(map(tuple, got.collect())) <= set(map(tuple, df.collect()))


def test_rows_without_an_id_are_taken_as_planned(spark):
    rows = [(i if i % 3 else None, "ab"[i % 2], f"text number {i} " + "word " * (i % 7)) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = plan_mix(df)
    planned = {True: 0, False: 0}
    for r in plan.collect():
        planned[r.doc_id is None] += r.copies
    got = [r.doc_id is None for r in mix(df, plan).collect()]
    assert planned[True] > 0
    assert {kind: got.count(kind) for kind in planned} == planned
    assert len({r.copies for r in plan.where("doc_id IS NULL").collect()}) > 1
