"""Scoring texts by a hidden Markov language model learnt from the corpus.

The model's symbols are the most frequent words, one class per ending for all
other words, and the end of a text. A word of a class then has its own share of
the class by its count. So the model stays small however large the vocabulary
is, and still gives every word a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log10, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.config import ship_package
from babelstream.llm.documents import documents, held_out
from babelstream.llm.groups import stored
from babelstream.llm.hmm import Hmm, expected_counts, log10_likelihoods
from babelstream.llm.words import Words, slices

OWN = 6  # times the square root of the number of different words: how many words are symbols of their own
KNOWN = 100_000  # words whose counts every task holds, or all with an own symbol; others are looked up by a join
ENDINGS = 256
STATES = 6
ROUNDS = 4
SEED = 11


def tokens(texts: list[str | None]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of lower-case ASCII texts, their hashes and the classes of their last two bytes."""
    words = Words(texts, lower_ascii=True)
    last = words.buffer[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.buffer[words.ends - 2], 0)
    return words, words.hashes().view(np.int64), (31 * last + before) % ENDINGS


def vocabulary(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), ``ending`` and ``n`` of all words in ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["text"].to_pylist()
            for part in slices(column):
                _, hashes, endings = tokens(column[part])
                distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(endings[first]), pa.array(n)], ["word", "ending", "n"])

    counted = texts.select("text").mapInArrow(run, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.max("ending").alias("ending"))


@dataclass(frozen=True)
class Lexicon:
    """What every task knows about words: no more of them than ``KNOWN`` or ``own``."""

    words: np.ndarray  # hashes, ascending
    counts: np.ndarray
    symbols: np.ndarray  # own symbol, or -1
    masses: np.ndarray  # log10 of the total of count + 1 by ending, with one unknown word
    texts: int  # texts learnt from, which is how often a text ended
    total: int
    distinct: int
    own: int  # words with a symbol of their own

    @property
    def size(self) -> int:
        """All symbols: own ones, endings and the end of a text."""
        return self.own + ENDINGS + 1

    def encode(self, text: list[str | None]) -> dict[str, list | np.ndarray]:
        """Per text: symbols, words to look up, and what the known counts add to both scores."""
        words, hashes, endings = tokens(text)
        at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        own = np.where(known, self.symbols[at], -1) if len(self.words) else np.full(len(hashes), -1)
        symbols = np.where(own >= 0, own, self.own + endings)
        logs = np.where(known, np.log10(self.counts[at] + 1), 0.0) if len(self.words) else np.zeros(len(hashes))
        share = np.where(own < 0, logs - self.masses[endings], 0.0)
        text_of = words.text_of_word()
        ends = log10(self.texts + 1)
        return {
            "symbols": [np.append(s, self.size - 1).astype("<u4").tobytes() for s in np.split(symbols, words.first[1:-1])],
            "rare": np.split(hashes[~known], np.cumsum(np.bincount(text_of[~known], minlength=len(text)))[:-1]),
            "n_tokens": words.counts + 1,
            "n_known": np.bincount(text_of, known, len(text)).astype(np.int64) + (self.texts > 0),
            "base": np.bincount(text_of, logs, len(text)) + ends,
            "share": np.bincount(text_of, share, len(text)),
        }


def frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``n``: all above a bound that at most ``most`` rows reach.

    The bound comes from the number of rows by order of magnitude, sixteen steps
    to each doubling, so only rows of the result ever leave the executors.
    """
    level = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).toPandas()
    within = sizes[sizes["count"].cumsum() <= most]
    return counts.where(level >= int(within["level"].min())) if len(within) else counts.limit(0)


def lexicon(counts: DataFrame, texts: int) -> Lexicon:
    """``counts`` is a stored vocabulary, ``texts`` the number of texts behind it."""
    by_ending = counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("mass"), F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    distinct = int(by_ending["words"].sum())
    own = ceil(OWN * sqrt(distinct))
    top = frequent(counts, max(KNOWN, own)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = min(own, len(top))
    rank = np.arange(len(top))
    symbols = np.where(rank < own, rank, -1)
    masses = np.ones(ENDINGS)
    masses[by_ending["ending"].astype(int)] += by_ending["mass"].to_numpy(float)
    masses -= np.bincount(top["ending"][:own].astype(int), top["n"][:own] + 1.0, ENDINGS)
    order = np.argsort(top["word"].to_numpy(np.int64))
    return Lexicon(
        top["word"].to_numpy(np.int64)[order],
        top["n"].to_numpy(np.int64)[order],
        symbols[order],
        np.log10(masses),
        texts,
        int(by_ending["n"].sum()) + texts,
        distinct + (texts > 0),
        own,
    )


def _encoded(docs: DataFrame, words: Lexicon) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(words)
    kinds = {"symbols": pa.binary(), "rare": pa.list_(pa.int64()), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "share": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices(texts):
                found = shared.value.encode(texts[part])
                rows = part.stop - part.start
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.start, rows), batch["learn"].slice(part.start, rows), *(pa.array(found[k], t) for k, t in kinds.items())],
                    ["id", "learn", *kinds],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        run, f"id {kind}, learn boolean, symbols binary, rare array<long>, n_tokens long, n_known long, base double, share double"
    )


def _sequences(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The symbol sequences of a column, a few hundred thousand symbols at a time."""
    held, size = [], 0
    for value in column:
        held.append(np.frombuffer(value.as_buffer(), "<u4"))
        size += len(held[-1])
        if size > 300_000:
            yield held
            held, size = [], 0
    if held:
        yield held


def baum_welch(symbols: DataFrame, size: int, states: int = STATES, rounds: int = ROUNDS, seed: int = SEED) -> Hmm:
    """Train on the column ``symbols`` (numbers below ``size``) of a stored table; every round adds up expected counts of all rows."""
    spark = symbols.sparkSession
    model, frequencies = None, np.full(size, 1 / size)

    def counted(current: Hmm | None) -> np.ndarray:
        """One row of starts, one of moves and one of emissions per state, added up over all tasks."""
        shared = spark.sparkContext.broadcast(current)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + states + size) * states if shared.value else size)
            for batch in batches:
                for part in _sequences(batch["symbols"]):
                    if shared.value:
                        total += np.concatenate([x.ravel() for x in expected_counts(shared.value, part)])
                    else:
                        total += np.bincount(np.concatenate(part), minlength=size)
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "n"])

        rows = symbols.select("symbols").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        out = np.zeros((1 + states + size) * states if current else size)
        out[rows["cell"].to_numpy(np.int64)] = rows["n"]
        return out

    frequencies = counted(None) + 1
    frequencies /= frequencies.sum()
    model = Hmm.guess(frequencies, states, seed)
    for _ in range(rounds):
        start, moves, emits = np.split(counted(model), [states, states + states**2])
        model = model.learn(start, moves.reshape(states, states), emits.reshape(size, states), frequencies)
    return model


def score_texts(docs: DataFrame, learn: F.Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of every row's text, learnt from the rows where ``learn`` holds.

    Columns: ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in learning), ``train_tokens``, ``base_score`` (single words, one added
    to every count) and ``score`` (the hidden Markov model). A null text is
    empty and has its end only. Rows are scored one by one, so repeated and null
    ids don't matter. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = stored(vocabulary(rows.where("learn")), "vocabulary")
    words = lexicon(counts, rows.where("learn").count())
    # the row number is fixed once the table is stored
    texts = stored(_encoded(rows, words).withColumn("row", F.monotonically_increasing_id()), "symbols")
    model = spark.sparkContext.broadcast(baum_welch(texts.where("learn"), words.size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [log10_likelihoods(model.value, part) for part in _sequences(batch["symbols"])]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate(found) if found else [], pa.float64())], [*batch.schema.names[1:], "sequence"])

    columns = texts.select("symbols", "row", "id", "n_tokens", "n_known", "base", "share")
    scored = columns.mapInArrow(run, columns.drop("symbols").withColumn("sequence", F.lit(0.0)).schema)
    rare = (
        texts.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_base"), F.count("*").alias("rare_known"))
    )
    more = F.coalesce("rare_base", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.lit(log10(words.total + words.distinct + 1))).alias("base_score"),
        (F.col("sequence") + F.col("share") + more).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document; a seventh of them is held out from learning."""
    out = held_out("doc_id", 7, 2)
    scores = score_texts(documents(spark, folder), ~out)
    return scores.select("doc_id", out.alias("held_out"), *scores.columns[1:])
