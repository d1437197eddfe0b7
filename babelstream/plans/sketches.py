"""Approximate profiles of the topic dump with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.functions import text as tx
from babelstream.operators.featurize import kept_message_tokens
from babelstream.operators.sketches import heavy_hitters
from babelstream.sources import tables as tb
from babelstream.sources.tables import RECORD_KEY

# HLL sketch sizes (log2 of the register count). DataSketches HLL counts
# small sets exactly in its coupon modes; in HLL mode the relative standard
# error is about 1.04 / sqrt(2^lgK): 0.8% at 14, 0.4% at 16.
KEYS_LG_K = 14
VOCABULARY_LG_K = 16
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def _marked(value: F.Column | str) -> F.Column:
    """The value behind a constant: sketches pass over empty strings."""
    return F.concat(F.lit("="), value)


def approx_distinct_keys(spark: SparkSession, folder: str, lg_k: int = KEYS_LG_K) -> DataFrame:
    """Estimated distinct sending accounts per topic and second."""
    recs = tb.distinct_records(
        tb.messages(spark, folder).where(F.col("msg_key").isNotNull()).select(*RECORD_KEY, "ts", "msg_key")
    )
    per_tick = recs.groupBy("topic", tx.tick_of("ts").alias("tick")).agg(
        F.hll_sketch_agg(_marked(F.hex("msg_key")), lg_k).alias("_sk")
    )
    return per_tick.select("topic", "tick", F.hll_sketch_estimate("_sk").cast("long").alias("keys"))


def approx_vocabulary_size(spark: SparkSession, folder: str, lg_k: int = VOCABULARY_LG_K) -> DataFrame:
    """Estimated distinct kept tokens per topic and over both topics."""
    toks = kept_message_tokens(tb.messages(spark, folder))
    per_topic = toks.groupBy(F.col("topic").alias("scope")).agg(F.hll_sketch_agg(_marked("token"), lg_k).alias("_sk"))
    both = per_topic.agg(F.hll_union_agg("_sk").alias("_sk")).select(F.lit("all").alias("scope"), "_sk")
    scopes = tb.messages(spark, folder).select(F.col("topic").alias("scope")).distinct()
    scopes = scopes.union(spark.createDataFrame([("all",)], "scope string"))
    return scopes.join(per_topic.unionByName(both), "scope", "left").select(
        "scope", F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0)).cast("long").alias("distinct_tokens")
    )


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 0.5, 0.9 and 0.99 quantiles of payload size per topic (rank error 1e-4)."""
    recs = tb.distinct_records(
        tb.messages(spark, folder).where(F.col("payload").isNotNull()).select(*RECORD_KEY, "payload")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = recs.groupBy("topic").agg(
        F.percentile_approx(F.length("payload"), qs, QUANTILE_ACCURACY).alias("_v")
    )
    pairs = F.arrays_zip(qs.alias("q"), F.col("_v").alias("bytes"))
    return est.select("topic", F.explode(pairs).alias("p")).select(
        "topic", F.col("p.q").alias("q"), F.col("p.bytes").cast("long").alias("bytes")
    )


def approx_token_heavy_hitters(spark: SparkSession, folder: str, support: float = 0.005,
                               error: float = 0.0005) -> DataFrame:
    """Kept tokens making up at least ``support`` of all kept tokens, with estimated shares."""
    toks = kept_message_tokens(tb.messages(spark, folder)).select("token")
    return heavy_hitters(toks, support, error)
