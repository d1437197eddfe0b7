"""Stored word-vector models: loading one for lookups, saving fitted ones.

A model is a relation ``word string, vector array<float>`` plus metadata
(class, version, vector size, number of words). Loading measures the model
once, so joins can decide between a broadcast and a shuffled lookup from a
proven size instead of a guess.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MODEL_CLASS = "org.apache.spark.mllib.feature.Word2VecModel"
MODEL_VERSION = "1.0"


class ModelNotFound(ValueError):
    """Raised when a model id has no stored vectors."""


@dataclass(frozen=True)
class VectorModel:
    """One stored model, ready for lookups."""

    model_id: str
    vectors: DataFrame  # word, vector
    dim: int
    num_words: int
    size_bytes: int  # estimated in-memory size of the word/vector relation


def load_model(word_vectors: DataFrame, model_id: str, cache: bool = True) -> VectorModel:
    """Select one model's vectors and measure them with a single small job.

    Copies of a (model_id, word) row are dropped. Raises ``ModelNotFound`` if
    the model has no rows.
    """
    # copies of a (model_id, word) row are identical rows
    vectors = word_vectors.where(F.col("model_id") == F.lit(model_id)).select("word", "vector").distinct()
    if cache:
        vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    stats = vectors.agg(
        F.count("*").alias("n"),
        F.max(F.size("vector")).alias("d"),
        F.sum(F.length("word")).alias("chars"),
    ).first()
    if not stats or not stats["n"]:
        if cache:
            vectors.unpersist()
        raise ModelNotFound(f"model {model_id!r} has no stored vectors")
    d = int(stats["d"])
    n = int(stats["n"])
    size = n * (4 * d + 64) + int(stats["chars"] or 0)
    return VectorModel(model_id, vectors, d, n, size)


def models_with_vectors(word_vectors: DataFrame) -> DataFrame:
    """model_id, vector_size (vector length) and num_words (distinct words)."""
    return word_vectors.groupBy("model_id").agg(
        F.max(F.size("vector")).cast("int").alias("vector_size"),
        F.count_distinct("word").alias("num_words"),
    )


def save_vectors(vectors: DataFrame, root: str) -> None:
    """Write vectors as rows of word and vector under their model, replacing the models in ``vectors`` only."""
    (
        vectors.select("model_id", "word", F.col("vector").cast("array<float>").alias("vector"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model_id")
        .parquet(f"{root.rstrip('/')}/vectors")
    )


def save_metadata(meta: DataFrame, root: str) -> None:
    """Write one JSON metadata row per model, replacing that of the models in ``meta`` only: class, version, vectorSize, numWords.

    ``meta`` has model_id, vector_size, num_words and corpus_rows.
    """
    (
        meta.select(
            "model_id",
            F.lit(MODEL_CLASS).alias("class"),
            F.lit(MODEL_VERSION).alias("version"),
            F.col("vector_size").cast("int").alias("vectorSize"),
            F.col("num_words").cast("int").alias("numWords"),
            F.col("corpus_rows").cast("long").alias("corpusRows"),
        )
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model_id")
        .json(f"{root.rstrip('/')}/metadata")
    )


METADATA_SCHEMA = "model_id string, class string, version string, vectorSize int, numWords int, corpusRows long"


def list_models(spark: SparkSession, root: str) -> DataFrame:
    """The stored models, read back from their metadata."""
    return spark.read.schema(METADATA_SCHEMA).json(f"{root.rstrip('/')}/metadata")


def read_vectors(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/vectors")


def _owner(path: str, root: str) -> tuple[Column, Column]:
    """Model id and kind (``data`` or ``metadata``) of a file of a store; kind is empty for other files."""
    below = re.escape(urlsplit(root).path.rstrip("/"))
    # a plus stands for itself in paths
    plain = F.try_url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    pattern = rf"^.*{below}/(?:([^/]+)/)?(data|metadata)/[^/]+$"
    return F.regexp_extract(plain, pattern, 1), F.regexp_extract(plain, pattern, 2)


def store_contents(spark: SparkSession, root: str) -> DataFrame:
    """model_id, has_metadata, has_vectors for every model in a store of word2vec model folders.

    A model is a folder with a ``metadata`` and a ``data`` folder inside; the
    store's own folder can be one too, with the empty id.
    """
    # only names are read
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select(F.col("path"))
    model_id, kind = _owner("path", root)
    found = files.select(model_id.alias("model_id"), kind.alias("kind")).where("kind != ''")
    return found.groupBy("model_id").agg(
        F.bool_or(F.col("kind") == "metadata").alias("has_metadata"), F.bool_or(F.col("kind") == "data").alias("has_vectors")
    )


def import_store(spark: SparkSession, root: str) -> DataFrame:
    """model_id, vector_size, num_words, word, vector of all models in a store of word2vec model folders.

    ``root`` is any Hadoop path. Size and number of words come from the
    metadata and are null without it. Models that have metadata but no vectors
    have no rows; their ids are logged as a warning.
    """
    models = store_contents(spark, root).collect()  # one row per model
    empty = sorted(m["model_id"] for m in models if not m["has_vectors"])
    if empty:
        log.warning("models without vectors in %s: %s", root, ", ".join(map(repr, empty)))

    def folders(kind: str, flag: str) -> list[str]:
        return ["/".join(filter(None, [root.rstrip("/"), m["model_id"], kind])) for m in models if m[flag]]

    def owned(df: DataFrame) -> DataFrame:
        named = df.withColumn("_path", F.col("_metadata.file_path"))
        return named.withColumn("model_id", _owner("_path", root)[0]).drop("_path")

    vectors, metadata = folders("data", "has_vectors"), folders("metadata", "has_metadata")
    if not vectors:
        return spark.createDataFrame([], "model_id string, vector_size int, num_words int, word string, vector array<float>")
    rows = owned(spark.read.schema("word string, vector array<float>").option("recursiveFileLookup", True).parquet(*vectors))
    if metadata:
        sizes = owned(spark.read.schema("vectorSize int, numWords int").option("recursiveFileLookup", True).json(metadata))
        # one line per model
        sizes = sizes.groupBy("model_id").agg(F.max("vectorSize").alias("vector_size"), F.max("numWords").alias("num_words"))
    else:
        sizes = spark.createDataFrame([], "model_id string, vector_size int, num_words int")
    return rows.join(sizes, "model_id", "left").select("model_id", "vector_size", "num_words", "word", "vector")
