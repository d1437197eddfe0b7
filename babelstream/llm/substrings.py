"""Removing passages that repeat across or within documents.

Two places that share ``window`` words also share a shorter run of words that
starts, at both places, at a position whose remainder modulo ``PERIOD`` lies in
a difference cover. So only runs at cover positions ("anchors") are compared
first; windows are then built only around anchors that occur more than once.

Every comparison across documents is an aggregation that Spark combines before
the shuffle, so a passage copied into a third of all documents costs no more in
one task than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from babelstream.config import ship_package
from babelstream.llm.documents import documents, one_per_id
from babelstream.llm.words import Words, slices, window_hashes

# Every remainder modulo 13 is a difference of two of these.
PERIOD = 13
COVER = (0, 1, 3, 9)

_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _lists(column: pa.Array, rows: slice) -> list[np.ndarray]:
    """The non-null values of a list column; a null list is empty."""
    return [np.asarray(x.values if x.is_valid else [], np.int64) for x in column[rows]]


def _anchors(window: int):
    """Batches of (id, text) to one row per anchor: hash, id, position."""
    size = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices(texts):
                words = Words(texts[part])
                place = words.place()
                left = np.repeat(words.counts, words.counts) - place
                at = np.flatnonzero(_IN_COVER[place % PERIOD] & (left >= size))
                owner = pa.array(words.text_of_word()[at] + part.start)
                yield pa.RecordBatch.from_arrays(
                    [_longs(window_hashes(words.hashes(), at, size)), batch["id"].take(owner), _longs(place[at])],
                    ["anchor", "id", "place"],
                )

    return run


def _repeatable(words: Words, single: list[np.ndarray], window: int) -> np.ndarray:
    """First words of the windows around an anchor that occurs more than once."""
    size = window - PERIOD + 1
    place = words.place()
    left = np.repeat(words.counts, words.counts) - place
    shared = _IN_COVER[place % PERIOD] & (left >= size)
    for first, places in zip(words.first, single, strict=False):
        shared[first + places] = False
    # a window starts at most PERIOD - 1 words before its anchor
    reach = np.concatenate(([0], np.cumsum(shared)))
    end = np.minimum(np.arange(len(words)) + PERIOD, len(words))
    return np.flatnonzero((reach[end] > reach[:-1]) & (left >= window))


def _windows(window: int):
    """Batches of (id, text, single) to one row per distinct candidate window of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices(texts):
                words = Words(texts[part])
                starts = _repeatable(words, _lists(batch["single"], part), window)
                keys = window_hashes(words.hashes(), starts, window)
                owner = words.text_of_word()[starts]
                _, once = np.unique(np.stack([owner.astype(np.uint64), keys]), axis=1, return_index=True) if len(keys) else (None, starts)
                yield pa.RecordBatch.from_arrays(
                    [_longs(keys[once]), batch["id"].take(pa.array(owner[once] + part.start))], ["hash", "id"]
                )

    return run


def _kept(window: int):
    """Batches of (id, text, single, own) to the text that is left of each document.

    ``own`` holds the windows whose first document this is; of those the first
    place stays, every other candidate window repeats an earlier one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices(texts):
                words = Words(texts[part])
                starts = _repeatable(words, _lists(batch["single"], part), window)
                keys = window_hashes(words.hashes(), starts, window).view(np.int64)
                marks = np.zeros(len(words) + 1, np.int64)
                bounds = np.searchsorted(starts, words.first)
                for i, own in enumerate(_lists(batch["own"], part)):
                    if not batch["id"][part.start + i].is_valid:
                        continue
                    here, mine = starts[bounds[i] : bounds[i + 1]], keys[bounds[i] : bounds[i + 1]]
                    first = np.zeros(len(here), bool)
                    first[np.unique(mine, return_index=True)[1]] = True
                    repeated = here[~(first & np.isin(mine, own))]
                    np.add.at(marks, repeated, 1)
                    np.add.at(marks, repeated + window, -1)
                removed = np.cumsum(marks[:-1]) > 0
                sums = np.concatenate(([0], np.cumsum(removed)))
                kept = []
                for i in range(len(words.counts)):
                    stay = np.flatnonzero(~removed[words.first[i] : words.first[i + 1]]) + words.first[i]
                    kept.append(b" ".join([words.raw[a:b] for a, b in zip(words.starts[stay], words.ends[stay], strict=True)]).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(part.start, part.stop - part.start),
                        _longs(words.counts),
                        _longs(sums[words.first[1:]] - sums[words.first[:-1]]),
                        pa.array(kept, pa.string()),
                    ],
                    ["id", "n_words", "n_removed", "kept_text"],
                )

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Windows are judged on the input. Returns per document: ``id_col``,
    ``n_words``, ``n_removed`` and ``kept_text`` (the words that stay, joined by
    one space). Other columns are not read.

    Null and empty texts have no words. Rows that share an id are one document
    (see ``one_per_id``); rows without an id are one that is compared with no
    other and stays whole. ``window`` is at least 14. Windows are compared by 64-bit hashes.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    ship_package(docs.sparkSession)
    texts = one_per_id(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()

    anchors = texts.mapInArrow(_anchors(window), f"anchor long, id {kind}, place long")
    # an anchor that occurs once rules out the windows that have no other
    single = (
        anchors.where("id IS NOT NULL")
        .groupBy("anchor")
        # place stands beside the hash: what differs between rows is then in one piece, which compresses better
        .agg(F.max("place").alias("place"), F.count("*").alias("n"), F.max("id").alias("id"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.collect_list(F.col("place").cast("int")).alias("single"))
    )
    around = texts.join(single, "id", "left")
    own = (
        around.mapInArrow(_windows(window), f"hash long, id {kind}")
        .where("id IS NOT NULL")
        .groupBy("hash")
        .agg(F.min("id").alias("id"))
        .groupBy("id")
        .agg(F.collect_list("hash").alias("own"))
    )
    out = T.StructType([texts.schema["id"]]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return around.join(own, "id", "left").mapInArrow(_kept(window), out).withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 20-word passages that an earlier one has, as counts and a digest of what stays."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
