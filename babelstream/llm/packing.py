"""Packing tokenised documents into training sequences of fixed length.

Pieces are dealt evenly into groups that one task packs by best-fit decreasing.
A group is large enough that its last, partly filled sequences hardly count,
and small enough for any task.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.config import ship_package
from babelstream.llm.documents import documents
from babelstream.llm.groups import stored

# How a byte-level BPE tokenizer cuts a text before merging; each part is encoded by itself.
PARTS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Byte-level vocabularies write these bytes as the character of the same number and all others as the characters from 256 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_WRITTEN = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}

# Entries that a Python worker keeps of words and of parts.
HELD = 400_000

# Pieces that one task packs.
GROUP_PIECES = 100_000


class Held(dict):
    """Token ids, as little-endian unsigned 32-bit integers, kept by their text for the next time."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(self) >= HELD:
            self.clear()
        self[text] = ids
        return ids


class Encoder:
    """The tokenizer of a file, quick for words that it has met before.

    No part reaches over a space between two other characters, so texts are cut
    there first, which is quicker than cutting them into parts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.merge = tokenizer.model.tokenize
        # special tokens are taken out of a text before it is cut
        self.special = {t.content: np.array([i], "<u4").tobytes() for i, t in tokenizer.get_added_tokens_decoder().items()}
        names = sorted(self.special, key=len, reverse=True)
        self.around = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.parts = Held(self._part)
        self.words = Held(self._word)

    def _part(self, part: str) -> bytes:
        written = part.encode().decode("latin-1").translate(_WRITTEN)
        return np.array([t.id for t in self.merge(written)], "<u4").tobytes()

    def _cut(self, text: str) -> bytes:
        """The ids of a text by its parts."""
        parts = self.parts
        if self.around is None or not self.around.search(text):
            return b"".join([parts[p] for p in PARTS.findall(text)])
        return b"".join([self.special[piece] if i % 2 else self._cut(piece) for i, piece in enumerate(self.around.split(text))])

    def _word(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("white space beside a space")
        text = " " + word
        if PARTS.fullmatch(text) and not (self.around and self.around.search(text)):
            return self._part(text)  # held as a word, so not as a part too
        return self._cut(text)

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not words or first[-1:].isspace():
            return self._cut(text)
        last = words.pop()
        try:
            return b"".join([self._cut(first), *[self.words[w] for w in words], self._cut(" " + last)])
        except ValueError:  # white space belongs together there
            return self._cut(text)


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a Python worker, which serves many tasks."""
    return Encoder(path)


def cuts(n: int, length: int) -> list[int]:
    """Where the pieces of ``n`` tokens begin and end: whole pieces of ``length``, a shorter one first."""
    return [0, *range((n - 1) % length + 1, n + 1, length)]


def pieces(
    docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 2, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """The token pieces of every document.

    A document is the ids of its text by the byte-level BPE file ``tokenizer``
    and then ``end``; a null text is empty. Only documents over ``length`` ids
    are cut. Columns: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``
    and, on request, ``ids`` (little-endian unsigned 32-bit integers).
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            owner, number, start, size, crc, data = [], array("i"), array("q"), array("q"), array("q"), []
            for i, text in enumerate(batch["text"]):
                ids = memoryview(encode(text.as_py()) + last)
                at = cuts(len(ids) // 4, length)
                for k, (a, b) in enumerate(zip(at, at[1:], strict=False)):
                    owner.append(i)
                    number.append(k)
                    start.append(a)
                    size.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a : 4 * b]))
                    if with_ids:
                        data.append(bytes(ids[4 * a : 4 * b]))
            columns = [batch["id"].take(pa.array(owner, pa.int64())), *(pa.array(np.asarray(x)) for x in (number, start, size, crc))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(data, pa.binary())] * with_ids, names + ["ids"] * with_ids)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that knows which ranges hold any."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, number: int, room: int) -> None:
        self.bins[room].append(number)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The bin with the least room that is at least ``need``, and that room."""
        node = self.leaves + need
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.open[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return self.bins[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length by best-fit decreasing."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, bins = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = free.take(need)
        if found is None:
            found = bins, capacity
            bins += 1
        number[i], offset[i] = found[0], capacity - found[1]
        if found[1] > need:
            free.add(found[0], found[1] - need)
    return number, offset


def pack(items: DataFrame, capacity: int = 1024, key: tuple[str, ...] = ("doc_id", "piece"), length_col: str = "length") -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``, the place of each in a sequence of at most ``capacity``.

    Sequences are filled without gaps from 0. Lengths are from 1 to
    ``capacity``; others (null too) raise an error. ``key`` deals the items into
    groups and orders equal lengths. ``items`` should be a stored table, as it
    is read twice.
    """
    ship_package(items.sparkSession)
    groups = -(-items.count() // GROUP_PIECES) or 1

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame[length_col].to_numpy()
        if not ((lengths >= 1) & (lengths <= capacity)).all():
            raise ValueError(f"lengths must be from 1 to {capacity}")
        frame = frame.sort_values(list(key), kind="stable")
        number, frame["offset"] = best_fit(frame[length_col].to_numpy(), capacity)
        frame["sequence_id"] = number * groups + frame.pop("_group")
        return frame

    dealt = items.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    out = items.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return dealt.groupBy("_group").applyInPandas(run, out)


def packed(docs: DataFrame, tokenizer: str | None = None, length: int = 1024) -> DataFrame:
    """Every piece of every document with its place in a sequence of ``length`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stored(pieces(docs, path, length), "pieces"), length)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 tokens."""
    return packed(documents(spark, folder))
