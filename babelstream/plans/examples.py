"""Labelled examples of the topic records and summaries over them.

``stream_featurize`` is the streaming job's featurisation over the whole dump;
the variants change one step each (JSON decoding, last-comma split, token
normalisation, sum or true-mean pooling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.operators.featurize import message_examples
from babelstream.sources import tables as tb
from babelstream.sources.tables import DEFAULT_MODEL
from babelstream.sources.vectors import load_model


def _examples(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL, **opts) -> DataFrame:
    model = load_model(tb.word_vectors(spark, folder), model_id)
    return message_examples(tb.messages(spark, folder), model, **opts)


def stream_featurize(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Every usable record of both topics as (tick, label, n_known, features)."""
    return _examples(spark, folder, model_id)


def json_featurize(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """As stream_featurize, decoding each payload as one JSON string literal."""
    return _examples(spark, folder, model_id, decode="json")


def last_comma_featurize(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """As stream_featurize, splitting text and label at the last comma."""
    return _examples(spark, folder, model_id, split="last")


def normalized_featurize(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """As stream_featurize, with kept tokens stripped of , . : ; " and lower-cased."""
    return _examples(spark, folder, model_id, normalize=True)


def pooled_vector_sum(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """As stream_featurize, pooling by plain element-wise sum."""
    return _examples(spark, folder, model_id, pooling="sum")


def pooled_vector_mean(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """As stream_featurize, pooling by the mean over matched tokens."""
    return _examples(spark, folder, model_id, pooling="known")


def label_balance(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per topic: examples, Italian (0) and English (1) counts, and the majority-class share."""
    topics = tb.messages(spark, folder).select("topic").distinct()
    ex = topics.join(_examples(spark, folder, model_id), "topic", "left")
    out = ex.groupBy("topic").agg(
        F.count("label").alias("examples"),
        F.count(F.when(F.col("label") == 0.0, 1)).alias("italian"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("english"),
    )
    return out.withColumn(
        "majority_share",
        F.try_divide(F.greatest("italian", "english").cast("double"), F.col("examples").cast("double")),
    )


def class_centroids(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per topic and label: examples, the mean feature vector and its Euclidean length."""
    model = load_model(tb.word_vectors(spark, folder), model_id)
    ex = message_examples(tb.messages(spark, folder), model)
    means = [F.expr(f"avg(features[{i}]) AS _m{i}") for i in range(model.dim)]
    agg = ex.groupBy("topic", "label").agg(F.count("*").alias("examples"), *means)
    centroid = F.expr("array(" + ", ".join(f"_m{i}" for i in range(model.dim)) + ")")
    norm = F.expr("sqrt(" + " + ".join(f"_m{i} * _m{i}" for i in range(model.dim)) + ")")
    return agg.select("topic", "label", "examples", centroid.alias("centroid"), norm.alias("norm"))

