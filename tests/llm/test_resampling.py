"""Importance resampling against a plain calculation, and checksums against zlib."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np

from babelstream.llm.crc import BLOCK, crc32s
from babelstream.llm.resampling import resample

DOCS = "doc_id long, text string, weight string, rank int"


def test_checksums():
    data = np.random.default_rng(3).integers(0, 256, 40_000, dtype=np.uint8)
    starts = np.array([0, 5, 5, 100, 7, 0, 31, 9_000])
    ends = starts + [1, 4, BLOCK, BLOCK + 1, 3 * BLOCK, 40_000, 17_001, 2]
    ends = np.minimum(ends, len(data))
    assert crc32s(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


def plain(docs, target, percent, least_words, longest, buckets, seed):
    def runs(text):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        spans = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(s.encode()) % buckets for s in spans]

    source, wanted = (Counter(b for t in texts for b in runs(t)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    rows = []
    for i, text in docs:
        n, found = runs(text)
        gains = [floor(1000 * log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))))
    usable = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(usable[: len(usable) * percent // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_equals_a_plain_calculation(spark):
    rng = np.random.default_rng(5)
    words = ["Tea", "coffee", "ÉTÉ", "n0", "milk", "x" * 200, "日本語の文", "rye", "a-b", "c_d"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 30)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "!? --"), (403, "tea " * 5000), (404, docs[7][1]), (405, "\x00 tea\x7fmilk")]
    target = ["tea and milk", None, "TEA, milk; tea", ""]
    frame = spark.createDataFrame([(*d, "w", 1) for d in docs], DOCS)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, longest in ((10, 1), (35, 3), (100, 2), (0, 1)):
        got = resample(frame, bench, percent, 5, longest, 97, 8).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_features, r.weight, r.score, r.rank) for r in got), key=lambda r: r[0]) == plain(
            docs, target, percent, 5, longest, 97, 8
        )


def test_odd_rows(spark):
    rows = [(None, "a b c", "w", 1), (None, "a b c", "w", 1), (None, None, None, None), (7, "b c d", "w", 1), (7, "b c d", "w", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = resample(docs, docs.limit(0), 50, 1).collect()
    assert len(got) == 5 and sorted(r.rank for r in got if r.rank) == [1, 2]
    assert resample(docs.limit(0), docs).count() == 0
