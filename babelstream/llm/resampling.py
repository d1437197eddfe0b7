"""Choosing the documents that look most like a target corpus.

Runs of words fall into buckets by their CRC-32. A bucket's gain is the log of
how much more often the target has it than the documents do, and a document
weighs the mean gain of its runs. Adding Gumbel noise to the weights and taking
the highest sums draws documents without replacement in proportion to their
importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babelstream.config import ship_package
from babelstream.llm.crc import crc32s
from babelstream.llm.documents import documents
from babelstream.llm.groups import stored
from babelstream.llm.words import slices
from babelstream.sources.tables import read_table

# Words consist of ASCII digits and letters and of everything beyond ASCII.
_IN_WORD = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])


def word_buckets(texts: list[str | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text each belongs to, and the words per text."""
    raw = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    edges = np.diff(_IN_WORD[data].astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    # the words again, with exactly one space after each
    after = np.cumsum(ends - starts + 1)
    begin = after - (ends - starts + 1)
    line = data[np.repeat(starts - begin, ends - starts + 1) + np.arange(after[-1] if len(after) else 0)].copy()
    line[after - 1] = 32
    bounds = np.searchsorted(starts, np.cumsum([1] + [len(r) + 1 for r in raw]))
    owner = np.repeat(np.arange(len(raw)), np.diff(bounds))
    found, owners = [], []
    for size in range(1, longest + 1):
        first = np.flatnonzero(owner[size - 1 :] == owner[: len(owner) - size + 1])
        found.append(crc32s(line, begin[first], after[first + size - 1] - 1) % np.uint32(buckets))
        owners.append(owner[first])
    return np.concatenate(found), np.concatenate(owners), np.diff(bounds)


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all ``texts`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            column = batch[0].to_pylist()
            for part in slices(column):
                total += np.bincount(word_buckets(column[part], longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    # one row per bucket at most
    rows = texts.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the source, with one added to every count."""
    s, t = source + 1.0, target + 1.0
    return np.array([floor(1000 * log(x)) for x in t * s.sum() / (s * t.sum())], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, longest: int, text_col: str) -> DataFrame:
    """``docs`` with ``found``: ``n_words``, ``n_features`` (runs of words) and ``weight``, their mean gain rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def found(texts: pa.Array) -> pa.Array:
        column, out = texts.to_pylist(), [np.zeros((0, 3), np.int64)]
        for part in slices(column):
            bucket, owner, words = word_buckets(column[part], longest, len(shared.value))
            n = np.bincount(owner, minlength=len(words))
            total = np.zeros(len(words), np.int64)
            np.add.at(total, owner, shared.value[bucket])
            out.append(np.stack([words, n, total // np.maximum(n, 1)], axis=1))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(out).T], ["n_words", "n_features", "weight"])

    return docs.withColumn("found", found(text_col))


def ranked(rows: DataFrame, order: list[F.Column]) -> DataFrame:
    """``rows`` with ``rank``, from 1 in ``order``, without sorting all of them in one task."""
    # rows are numbered within their range once the table is stored
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = stored(placed, "ranges").withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range
    ranges = placed.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(ranges), "_range").withColumn("rank", rank).drop("_at", "_range", "_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more by how much they look like ``target``.

    Returns ``id_col``, ``n_words``, ``n_features``, ``weight``, ``score`` (the
    weight with noise) and ``rank`` (from 1; null for documents not drawn) of
    every row. Null and empty texts weigh 0 and are never drawn. The noise
    follows from ``seed`` and the id, or the text where there is no id. Equal
    scores go by id, null last; repeated rows count one by one. Other columns
    are not read.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    name = F.coalesce(F.col(id_col).cast("string"), F.xxhash64(text_col).cast("string"))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    rows = weighed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), noise.alias("noise")), gains, longest, "text")
    scores = stored(rows.select("id", "found.*", (F.col("found.weight") + F.col("noise")).alias("score")), "scores")

    usable = F.col("n_words") >= least_words
    # scores are whole numbers within a narrow range, so there are few of them
    by_score = scores.where(usable).groupBy("score").agg(F.count("*").alias("n"))
    wanted = (by_score.agg(F.sum("n")).first()[0] or 0) * percent // 100
    reached = by_score.withColumn("reached", F.sum("n").over(Window.orderBy(F.desc("score"))))
    lowest = reached.where(F.col("reached") >= wanted).agg(F.max("score")).first()[0] if wanted else None
    near = usable & (F.col("score") >= F.lit(lowest)) if wanted else F.lit(False)
    top = ranked(scores.where(near), [F.desc("score"), F.asc_nulls_last("id")]).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return top.unionByName(scores.where(~near).withColumn("rank", F.lit(None).cast("long"))).withColumnRenamed("id", id_col)


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight by single words against the benchmark texts; a tenth are drawn."""
    drawn = resample(documents(spark, folder), read_table(spark, folder, "benchmark"), longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
