"""Quality measures against plain restatements."""

from __future__ import annotations

import random
import re

from babelstream.llm.quality import Limits, judge, measures


def longest_repeats(words):
    n = len(words)
    out = [0] * n
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            out[i] = max(out[i], k)
    return out


def expected(text, limits):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lengths = longest_repeats(words)
    cover = lambda least: len({j for i, k in enumerate(lengths) if k >= least for j in range(i, i + k)})
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines, seen, copies = text.split("\n"), set(), 0
    for line in lines:
        copies += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in seen
        seen.add(line)
    failed = len(words) < limits.least_words or 100 * len(twice) > limits.window_percent * len(words)
    longest = max(lengths, default=0)
    good = cover(limits.repeat_words) <= limits.repeat_fraction * len(words) and longest <= limits.longest_repeat
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(twice), cover(limits.repeat_words), longest, failed, good and not failed)


def test_measures():
    rng = random.Random(8)
    texts = [None, "", "\n \n", "a", "a a", "a " * 60, "ab cd\nab cd\n\n\nab cd", "é# 日本 <b>|\n" * 3]
    for size in (2, 5, 200):
        for _ in range(15):
            words = [f"w{rng.randrange(size)}" for _ in range(rng.randrange(80))]
            texts.append(rng.choice([" ", "\n"]).join(words + words[: rng.randrange(20)]))
    limits = Limits(longest_repeat=15)
    found = measures(texts, limits)
    assert list(zip(*(v.tolist() for v in found.values()), strict=True)) == [expected(t, limits) for t in texts]


def test_rows(spark):
    df = spark.createDataFrame([(1, None, 5), (None, "x", 5), (2, " ".join(map(str, range(50))), None), (2, "", 1)], "doc_id long, text string, n_words int")
    assert sorted((r.doc_id or 0, r.n_words, r.kept) for r in judge(df).collect()) == [(0, 1, False), (1, 0, False), (2, 0, False), (2, 50, True)]
    assert judge(df.limit(0)).count() == 0


def test_repeats_that_pass_the_first_limits():
    some = lambda name, n: [f"{name}{i}" for i in range(n)]
    phrases = [w for i in range(25) for w in some(f"p{i}-", 4) + some(f"x{i}-", 4) + some(f"p{i}-", 4) + some(f"y{i}-", 4)]
    passage = some("p", 60) + some("x", 700) + some("p", 60)
    clean = some("p", 20) + some("x", 300) + some("p", 20)
    found = measures([" ".join(t) for t in (phrases, passage, clean)], Limits())
    assert not found["base_failed"].any()
    assert found["kept"].tolist() == [False, False, True]
