"""Fingerprints, links and groups against plain restatements."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from babelstream.llm import simhash
from babelstream.llm.groups import connected


def fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprints():
    texts = [None, "", " \n", "One", "A b", "É a\tB  c d\ne", "x y " * 40_000, "the quick brown fox jumps over the lazy dog"]
    assert simhash.fingerprints(texts, 3).tolist() == [fingerprint(t) for t in texts]


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_links_connect_what_is_near(spark, crowd):
    rng = random.Random(4)
    prints = set()
    for _ in range(12):
        seed = rng.getrandbits(64)
        for _ in range(rng.randrange(60)):
            prints.add(seed)
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(rows, "id long, fingerprint long"), 2, crowd=crowd)
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    found = {r.node: r.root for r in connected(links).collect()}
    want = groups(near, range(len(prints)))
    assert {n: found.get(n, n) for n in want} == want


def test_chains_need_several_groups(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 300), (300, 400), (7, None), (8, 8)]
    got = connected(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 0 for i in range(201)} | {300: 300, 400: 300, 500: 300}
    assert len(got) == 204


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, 1), (3, text, 2), (None, text, 3), (9, None, 4), (8, "", 5), (7, text + " more", 6), (1, "alone here now", 7), (1, "alone here now", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_groups(df).collect())
    assert [g for g in got if g[0] != 7] == [(-1, 3), (1, 1), (1, 1), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert sorted(r.doc_id or -1 for r in simhash.keep_one_of_each(df).collect())[:3] == [-1, 1, 1]
    assert simhash.near_groups(df.limit(0)).count() == 0
