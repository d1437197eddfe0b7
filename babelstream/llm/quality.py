"""Quality rules: word and line counts, and repetition within a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.config import ship_package
from babelstream.llm.documents import documents
from babelstream.llm.words import Words, slices

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_COUNTED = (np.arange(256) & 0xC0) != 0x80  # one byte of every character


@dataclass(frozen=True)
class Limits:
    """What a text may have at most, or at least, to be kept.

    Repeats of ``repeat_words`` or more words may cover ``repeat_fraction`` of
    the words, and none may be longer than ``longest_repeat`` words. Of ordinary
    texts that pass the first two limits, 999 in 1000 have at most 0.2 of their
    words in repeats, and repetitive ones 0.35 or more.
    """

    least_words: int = 10
    window_percent: int = 20
    repeat_words: int = 3
    repeat_fraction: float = 0.3
    longest_repeat: int = 50


def repeat_lengths(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every position the length of the longest run that starts there and also elsewhere in its text.

    ``symbols`` are the texts one after another, ``owner`` their ascending
    numbers. The suffixes are sorted by their first 1, 2, 4, ... symbols until
    each stands alone (a suffix array); a suffix shares its longest prefix with
    a neighbour there. Every repeat is a common prefix of an interval of
    neighbours, so these lengths hold all maximal repeats.
    """
    n = len(symbols)
    order = np.lexsort((symbols, owner))
    first = np.ones(n, bool)
    first[1:] = (symbols[order[1:]] != symbols[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, reach = [rank], 1
    while True:
        alone = first & np.append(first[1:], True)
        at = np.flatnonzero(~alone)
        if not len(at):
            break
        old = levels[-1]
        here = order[at]
        then = np.minimum(here + reach, n)
        key = np.where((then < n) & (owner[np.minimum(then, n - 1)] == owner[here]), old[then], -1)
        place = np.lexsort((key, old[here]))
        here, key = here[place], key[place]
        order[at] = here
        new = np.ones(len(at), bool)
        new[1:] = (old[here[1:]] != old[here[:-1]]) | (key[1:] != key[:-1])
        first[at] = new
        rank = old.copy()
        rank[here] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        levels.append(rank)
        reach *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(max(0, n - 1), np.int64)
    pairs = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[pairs], b[pairs]
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][a] == levels[k][b]
        step = same.astype(np.int64) << k
        shared[pairs] += step
        a, b = np.minimum(a + step, n), np.minimum(b + step, n)
    out = np.zeros(n, np.int64)
    out[order[:-1]] = shared
    out[order[1:]] = np.maximum(out[order[1:]], shared)
    return out


def _covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a run of at least ``least``."""
    starts = np.flatnonzero(lengths >= least)
    marks = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + lengths[starts], -1)
    return np.cumsum(marks[:-1]) > 0


def _sum_by(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def measures(texts: list[str | None], limits: Limits) -> dict[str, np.ndarray]:
    words = Words(texts)
    lengths = repeat_lengths(words.hashes(), words.text_of_word())
    repeats = _covered(lengths, limits.repeat_words)
    longest = np.zeros(len(texts), np.int64)
    some = np.flatnonzero(words.counts)
    if len(some):
        longest[some] = np.maximum.reduceat(lengths, words.first[some])
    n = words.counts.astype(np.int64)
    out = {
        "n_words": n,
        "word_chars": _sum_by((_COUNTED & ~_BLANK)[words.buffer], words.offsets),
        "n_symbols": _sum_by(_SYMBOL[words.buffer], words.offsets),
        "n_dup_lines": np.array([repeated_lines(t or "") for t in texts], np.int64),
        "n_repeat_words": _sum_by(_covered(lengths, 5), words.first),
        "n_covered_words": _sum_by(repeats, words.first),
        "longest_repeat": longest,
    }
    out["base_failed"] = (n < limits.least_words) | (100 * out["n_repeat_words"] > limits.window_percent * n)
    out["kept"] = ~out["base_failed"] & (out["n_covered_words"] <= limits.repeat_fraction * n) & (longest <= limits.longest_repeat)
    return out


def judge(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every row.

    ``n_words`` words with ``word_chars`` characters; ``n_symbols`` characters
    of ``#*$%&|<>``; ``n_dup_lines`` lines equal to an earlier one;
    ``n_repeat_words`` words in 5-word windows that occur more than once;
    ``n_covered_words`` words in repeats of ``limits.repeat_words`` or more, and
    ``longest_repeat``, the longest. ``base_failed`` applies the first two
    limits, ``kept`` all of them. Null and empty texts have no words and fail.
    Rows are judged one by one, so repeated ids don't matter; other columns are
    not read.
    """
    ship_package(docs.sparkSession)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices(texts):
                found = measures(texts[part], limits)
                columns = [pa.array(found[name]) for name in (*names, "base_failed", "kept")]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.start, part.stop - part.start), *columns], ["id", *names, "base_failed", "kept"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{name} long' for name in names)}, base_failed boolean, kept boolean"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(documents(spark, folder))
