"""Passage removal against a direct statement of the rule."""

from __future__ import annotations

import random
import re

from babelstream.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "ß,", " x", "日本"]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [draw(n) for n in (14, 19, 20, 21, 26, 33, 60)]
    rows = []
    for i in range(150):
        words = draw(rng.randrange(60))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200, None), (201, ""), (202, "\n \t"), (203, "a " * 70), (204, rows[3][1]), (205, rows[3][1])]
    return rows


def test_equals_the_rule_for_every_alignment(spark):
    rows = made_up_rows()
    for window in (14, 20):
        got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=window)
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got.collect()} == expected(rows, window)


def test_odd_rows(spark):
    same = " ".join(f"v{i}" for i in range(30))
    rows = [(1, same, 1, "x"), (1, same, 2, "y"), (None, same, 3, None), (2, same, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id int, single string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeats(df).collect())
    assert got == [(0, 30, 0), (1, 30, 0), (2, 30, 30)]
    assert remove_repeats(df.limit(0)).count() == 0
