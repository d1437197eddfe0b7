"""Toxicity by two Kneser-Ney word models that share their backoff.

Each class counts in how many contexts (distinct preceding words) it has a
word, so copies of a document don't make its words look typical. A discount is
taken from every count and given to a backoff that counts both classes
together. A rare expression is thus as likely in both, unless one class has
really used it. Toxic texts are mostly made of ordinary words, so the toxic
model expects a toxic word only now and then and an ordinary one otherwise.
A text is scored by how much likelier it is, per word, under that model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.config import ship_package
from babelstream.llm.documents import documents, held_out
from babelstream.sources.tables import read_table

LETTERS = r"\p{L}+"
_LETTERS = regex.compile(LETTERS)

DISCOUNT = 2  # a class has used a word only from the third context on
TOXIC_SHARE = 0.003  # of the words of a toxic text that come from the toxic class
SMALLEST = 1e-4

# Documents per class that a model is fitted on at most.
SAMPLE = 6000


def log_ratios(counts: dict[str, tuple[int, int]], contexts: tuple[int, int], discounted: tuple[int, int]) -> tuple[dict[str, float], float]:
    """Per word the log-likelihood of the toxic model over the ordinary one, and the same for other words.

    ``counts`` has the contexts of each word in the ordinary and the toxic
    class; ``contexts`` their sums over all words and ``discounted`` the part of
    them that the discount sets free.
    """
    left = [d / max(1, n) for d, n in zip(discounted, contexts, strict=True)]
    both = max(1, sum(contexts))

    def mixed(plain: float, toxic: float) -> float:
        return log(1 - TOXIC_SHARE + TOXIC_SHARE * toxic / plain) if plain else 0.0

    ratios = {}
    for word, own in counts.items():
        backoff = sum(own) / both
        plain, toxic = (max(n - DISCOUNT, 0) / max(1, all_) + free * backoff for n, all_, free in zip(own, contexts, left, strict=True))
        ratios[word] = mixed(plain, toxic)
    return ratios, mixed(*left)


@dataclass(frozen=True)
class Model:
    """Word evidence and the logistic curve that turns its mean into a score."""

    ratios: dict[str, float]
    other: float = 0.0
    slope: float = 1.0
    level: float = 0.0

    def evidence(self, text: str | None) -> float:
        """log of the mean log-ratio of the words, from ``SMALLEST`` up."""
        words = _LETTERS.findall((text or "").lower())
        ratios, other = self.ratios, self.other
        return log(max(0.0, sum([ratios.get(w, other) for w in words]) / max(1, len(words))) + SMALLEST)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self.evidence(text) + self.level))))


def curve(x: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve that crosses one half where the fewest rows are on the wrong side.

    Of several such places it takes the middle one. The slope follows the
    spread of the evidence. Without both classes everything scores low.
    """
    order = np.argsort(x)
    x, signed = x[order], np.where(truth[order] == 1, weight[order], -weight[order])
    if len(np.unique(truth)) < 2:
        return 1.0, -6.0
    # weight on the wrong side with the cut before the first row, after it, and so on
    wrong = np.concatenate(([0.0], np.cumsum(signed)))
    cuts = np.concatenate(([x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]))
    usable = np.concatenate(([True], x[1:] > x[:-1], [True]))
    best = cuts[usable & (wrong <= wrong[usable].min() + 1e-9)]
    slope = 2 / max(float(x.std()), 1e-3)
    return slope, -slope * float(best[len(best) // 2])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit on ``labels`` (id and ``toxic``, 0 or 1) and the texts of ``docs``.

    At most ``sample`` documents of each class are used, chosen by a hash of
    their id: three quarters for the word counts, the rest for the curve, where
    classes weigh as they do in ``labels``. Null labels and ids without a text
    are passed over. Without any toxic label every text scores low.
    """
    known = labels.where("toxic IN (0, 1)").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(sample) for c in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # 2 * sample ids at most
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").where("text IS NOT NULL")
    rows = rows.withColumn("curve", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0)

    words = F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))
    pairs = (
        rows.where("NOT curve")
        .select("toxic", F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))).alias("pair"))
        .select("toxic", "pair.word", "pair.before")
        .where("word IS NOT NULL")
        .distinct()
    )
    counts = pairs.groupBy("word").agg(*(F.count_if(F.col("toxic") == c).alias(name) for c, name in enumerate(("plain", "toxic"))))
    often = F.greatest("plain", "toxic") > DISCOUNT
    free = [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"free_{c}") for c in ("plain", "toxic")]
    counts = counts.groupBy(often.alias("often"), F.when(often, F.col("word")).alias("word")).agg(
        *free, F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic")
    )
    # words that a class has used, and the sums of all others in one row
    table = counts.toPandas()
    totals = table[["plain", "toxic", "free_plain", "free_toxic"]].sum().astype(int)
    often = table[table["often"]]
    ratios, other = log_ratios(
        dict(zip(often["word"], zip(often["plain"], often["toxic"], strict=True), strict=True)),
        (totals["plain"], totals["toxic"]),
        (totals["free_plain"], totals["free_toxic"]),
    )
    model = Model(ratios, other)
    held = measure(rows.where("curve"), model, "evidence", "text", ["toxic"]).toPandas()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    truth = held["toxic"].to_numpy(float)
    weight = np.where(truth == 1, sizes.get(1, 0) / max(1, truth.sum()), sizes.get(0, 0) / max(1, (1 - truth).sum()))
    slope, level = curve(held["evidence"].to_numpy(float), truth, weight / weight.mean() if len(weight) else weight)
    return Model(ratios, other, slope, level)


def measure(docs: DataFrame, model: Model, name: str, text_col: str, keep: list[str], out: str | None = None) -> DataFrame:
    """The columns ``keep`` and the model's ``score`` or ``evidence`` of every row, named ``out``."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = getattr(shared.value, name)
        for batch in batches:
            found = pa.array([of(text.as_py()) for text in batch[0]], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*keep, out or name])

    return docs.select(text_col, *keep).mapInArrow(run, docs.select(*keep, F.lit(0.0).alias(out or name)).schema)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher for toxic texts) of every row; texts without words score low."""
    return measure(docs, model, "score", text_col, [id_col])


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    name = "_".join(["score", *docs.columns])  # longer than any column's name, so none has it
    return measure(docs, model, "score", text_col, docs.columns, name).where(F.col(f"`{name}`") < threshold).drop(name)


def labelled_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> Model:
    """The model of the labelled documents, without the fifth that is held out for measuring it."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    return fit(documents(spark, folder) if docs is None else docs, labels.where(~held_out("doc_id", 5, 0)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    scored = score(documents(spark, folder), labelled_model(spark, folder))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
