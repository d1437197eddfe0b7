"""Language identification by one filter that holds the letter runs of all languages.

The filter is a Bloom filter in slices: each of its places holds one bit per
language. The places of a letter run, combined with AND, give all languages
that have the run, whatever their number. A text goes to the language that has
most of its runs, after taking off those that a language would show by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.config import ship_package
from babelstream.llm.documents import documents, held_out
from babelstream.llm.words import mix, slices

# Letters in a run. Three code points fit into 63 bits, so runs are compared exactly.
LONGEST = 3

PLACES = 1 << 18
HASHES = 3

# A language has a run if it makes up this share of its runs, and this part of the share in any other language.
LEAST_SHARE = 1e-4
LEAST_PART = 0.2

# Documents per language that a model is fitted on, about.
SAMPLE = 5000

UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of 1 to ``LONGEST`` characters within words, and the text each belongs to.

    Words are letters in lower case with a space on both sides; a run has at
    least one letter and no space inside.
    """
    low = [(t or "").lower() for t in texts]
    codes = np.frombuffer(" ".join(["", *low, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.int64)
    text_of = np.repeat(np.arange(len(low)), [len(t) + 1 for t in low])
    one = np.flatnonzero(letter)
    two = np.flatnonzero(letter[:-1] | letter[1:])
    three = np.flatnonzero(letter[1:-1])
    runs = [codes[one], codes[two] | codes[two + 1] << 21, codes[three] | codes[three + 1] << 21 | codes[three + 2] << 42]
    # a run belongs to the text of its first letter
    at = [one, np.where(letter[two], two, two + 1), three + 1]
    return np.concatenate(runs), text_of[np.concatenate(at) - 1]


def places(runs: np.ndarray) -> list[np.ndarray]:
    """The places of each run in the filter."""
    hashed, bits = mix(runs.view(np.uint64)), PLACES.bit_length() - 1
    return [(hashed >> np.uint64(i * bits) & np.uint64(PLACES - 1)).astype(np.int64) for i in range(HASHES)]


@dataclass(frozen=True)
class Filter:
    languages: list[str]
    bits: np.ndarray  # places x 64 languages each

    @classmethod
    def of(cls, languages: list[str], runs: np.ndarray, language: np.ndarray) -> Filter:
        """The filter that holds ``runs``, each in the language whose number stands beside it."""
        bits = np.zeros((PLACES, -(-len(languages) // 64)), np.uint64)
        for at in places(runs):
            np.bitwise_or.at(bits, (at, language // 64), np.uint64(1) << (language % 64).astype(np.uint64))
        return cls(languages, bits)

    def shares(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the share of runs that the language has, corrected for chance; and the runs per text."""
        runs, owner = letter_runs(texts)
        held = np.bitwise_and.reduce([self.bits[at] for at in places(runs)])
        n = np.bincount(owner, minlength=len(texts))
        out = np.zeros((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            word, bit = i // 64, np.uint64(i % 64)
            by_chance = float((self.bits[:, word] >> bit & np.uint64(1)).mean()) ** HASHES
            hits = np.bincount(owner, held[:, word] >> bit & np.uint64(1), len(texts))
            out[:, i] = (hits - n * by_chance) / (np.maximum(n, 1) * max(1 - by_chance, 1e-9))
        return out, n

    def decide(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of every text and the share of its runs that the language has."""
        shares, n = self.shares(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = shares.argmax(axis=1)
        names = [self.languages[b] if some else UNKNOWN for b, some in zip(best.tolist(), n.tolist(), strict=True)]
        return names, np.clip(shares.max(axis=1), 0, 1)


def fit(docs: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> Filter:
    """Learn the letter runs of every language in ``language_col``.

    About ``sample`` documents of each language are used, chosen by a hash of
    their id and text. Rows without a text or a language are passed over.
    """
    ship_package(docs.sparkSession)
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("name")).where("text IS NOT NULL AND name IS NOT NULL")
    # one row per language
    sizes = {r["name"]: r["count"] for r in known.groupBy("name").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Filter.of([], np.zeros(0, np.int64), np.zeros(0, np.int64))
    rates = docs.sparkSession.createDataFrame([(n, i, min(1.0, sample / sizes[n])) for i, n in enumerate(languages)], "name string, language long, rate double")
    chosen = known.join(F.broadcast(rates), "name").where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < F.col("rate") * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, language = batch["text"].to_pylist(), batch["language"].to_numpy()
            for part in slices(texts):
                runs, owner = letter_runs(texts[part])
                spoken = language[part][owner]
                for i in np.unique(spoken):
                    distinct, n = np.unique(runs[spoken == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), i)), pa.array(distinct), pa.array(n)], ["language", "run", "n"])

    counts = chosen.select("text", "language").mapInArrow(run, "language long, run long, n long").groupBy("language", "run").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "language").select("run", F.struct("language", (F.col("n") / F.col("total")).alias("share")).alias("one"))
    by_run = shares.groupBy("run").agg(F.collect_list("one").alias("all"), F.max("one.share").alias("most"))
    held = by_run.select("run", "most", F.inline("all")).where((F.col("share") >= LEAST_SHARE) & (F.col("share") >= LEAST_PART * F.col("most")))
    # 1 / LEAST_SHARE runs per language at most
    rows = held.select("run", "language").toPandas()
    return Filter.of(languages, rows["run"].to_numpy(np.int64), rows["language"].to_numpy(np.int64))


def identify(docs: DataFrame, model: Filter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    ``score`` is the share of the text's letter runs that its language has. Null
    texts and texts without a letter are ``und`` with score 0, and so is every
    text if nothing was learnt. Of equally good languages the first by name
    wins. Rows are judged one by one; other columns are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def found(texts: pa.Array) -> pa.Array:
        column, names, scores = texts.to_pylist(), [], [np.zeros(0)]
        for part in slices(column):
            some, share = shared.value.decide(column[part])
            names += some
            scores.append(share)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return docs.select(F.col(id_col).alias("id"), found(text_col).alias("found")).select(F.col("id").alias(id_col), "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them are held out from learning."""
    docs, out = documents(spark, folder), held_out("doc_id", 3, 1)
    return identify(docs, fit(docs.where(~out))).select("doc_id", out.alias("held_out"), "lang_pred", "score")
