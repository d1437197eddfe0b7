"""Tokens, pieces and packing."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from babelstream.llm.packing import Encoder, OpenBins, best_fit, cuts, pack, packed, pieces

TEXTS = ["", None, "a", "It's  the end. \n\n x<|endoftext|>y 12,5 　é 日本語", "word " * 5000, "  \n", "ab" * 4000, "Don't we'll 's", "a" * 1023]
# white space of all kinds beside words, punctuation and the special token
TEXTS += ["".join(random.Random(i).choices([" ", "  ", "\n", "\t", "\xa0", "\x1c", "\u3000", "it's", "é1", "!?", "<|endoftext|>", "\U0001f600", "Wort"], k=60)) for i in range(300)]


def test_pieces_hold_the_tokenizer_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = pieces(df, path, 100, with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 100 for r in own[1:]) and all(r.ids_crc32 == zlib.crc32(r.ids) for r in own)


def test_words_are_held_once():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode("one two three, four")
    assert "two" in encoder.words and " two" not in encoder.parts


def test_cuts():
    assert [cuts(n, 4) for n in (1, 4, 5, 8, 9)] == [[0, 1], [0, 4], [0, 1, 5], [0, 4, 8], [0, 1, 5, 9]]


def test_tightest_bin():
    rng = np.random.default_rng(1)
    free, held = OpenBins(50), []
    for n in range(3000):
        need = int(rng.integers(1, 51))
        if rng.random() < 0.5:
            free.add(n, need)
            held.append(need)
        else:
            fits = [x for x in held if x >= need]
            found = free.take(need)
            assert (found and found[1]) == (min(fits) if fits else None)
            if fits:
                held.remove(min(fits))


def test_packing_is_gapless_and_tight(spark):
    lengths = np.random.default_rng(2).integers(1, 1025, 20_000)
    number, offset = best_fit(lengths, 1024)
    assert number.max() + 1 <= 1.01 * lengths.sum() / 1024
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS) for _ in range(2)], "doc_id long, text string")
    for frame in (packed(df, length=64).toPandas(), packed(df.limit(0)).toPandas()):
        for _, own in frame.sort_values("offset").groupby("sequence_id"):
            assert own["offset"].tolist() == np.cumsum([0, *own["length"]])[:-1].tolist() and own["length"].sum() <= 64
    again = pack(spark.createDataFrame([(1, 0, 5), (2, 0, 5), (3, 0, 6)], "doc_id long, piece int, length int"), 10)
    assert again.select("sequence_id").distinct().count() == 2
