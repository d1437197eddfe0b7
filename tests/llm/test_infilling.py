"""Fill-in-the-middle texts against a plain calculation, and restored exactly."""

from __future__ import annotations

import hashlib
import random
import re

from babelstream.llm import infilling
from babelstream.llm.infilling import Tokens, fill_in_middle, infilled_documents, restored
from babelstream.sources.tables import read_table

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id, text, percent=50, suffix_first=80, seed=42):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < suffix_first:
        return doc_id, len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def odd_text(rng, n):
    return "".join(rng.choice(["a", "ß", "日", "\U0001f600", " ", "\n", "\t\x0b", " ", "<", ">", "M", "word "]) for _ in range(n))


def test_tokens_by_chunks():
    rng = random.Random(8)
    infilling.summaries().clear()
    shared = odd_text(rng, 6000)
    for n in [0, 1, 2, 31, 32, 33, *range(500, 9000, 700)]:
        text = odd_text(rng, n) + shared * (n % 3) + odd_text(rng, n % 7)
        tokens, want = Tokens(text.encode()), TOKEN.findall(text)
        assert len(tokens) == len(want)
        for k in {0, len(want), *(rng.randrange(len(want) + 1) for _ in range(40))}:
            assert tokens.characters_until(k) == len("".join(want[:k]))
    assert len(infilling.summaries()) > 20


def test_equals_a_plain_calculation(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "word", "a <M> b", "\n\n", "x" * 70_000, " y" * 40_000, *(odd_text(rng, rng.randrange(1, 900)) for _ in range(200))]
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    for percent in (50, 100):
        made = fill_in_middle(docs, percent)
        assert sorted(tuple(r) for r in made.collect()) == [plain(i, t, percent) for i, t, *_ in rows]
    same = made.select("doc_id", restored(made.output, made.form).alias("text")).collect()
    assert {r.doc_id: r.text for r in same} == {i: t or "" for i, t, *_ in rows}
    none = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    assert fill_in_middle(none).count() == 3 and fill_in_middle(none.limit(0)).count() == 0


def test_documents_are_restored(spark, sf0001):
    digests = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in read_table(spark, sf0001, "documents").collect()}
    rows = infilled_documents(spark, sf0001).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == digests
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
