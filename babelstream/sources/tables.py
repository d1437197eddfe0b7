"""Reading the project's tables and the record-level views over them.

Tables live as ``<folder>/<name>.parquet``. Every reader selects only the
columns a job needs before any shuffle, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from babelstream.functions import text as tx

# (topic, kafka_partition, kafka_offset) identifies one delivered record.
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ts_type", T.IntegerType()),
    ]
)

DEFAULT_MODEL = "600000_100"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic dump: one row per delivered copy."""
    return read_table(spark, folder, "topic_messages")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, kafka_partition, kafka_offset).

    Copies of a record are identical, so any survivor is the record. The
    aggregation is partial on the map side, so even a record redelivered a
    huge number of times is collapsed before the shuffle, and the shuffle is
    hash-partitioned on the record key (even when one sending account
    dominates the traffic); later groupings by the record key reuse that
    partitioning without another shuffle.
    """
    return df.dropDuplicates(RECORD_KEY)


def record_lines(df: DataFrame, decode: str = "strip") -> DataFrame:
    """Add ``line``: the payload decoded as the streaming job decodes it.

    ``strip`` decodes UTF-8 leniently and deletes every double quote, leaving
    escapes as they are; ``json`` requires valid UTF-8 holding exactly one JSON
    string literal and resolves its escapes (null otherwise).
    """
    if decode == "strip":
        line = tx.strip_quotes(tx.lenient_utf8("payload"))
    elif decode == "json":
        raw = F.col("payload").cast("string")
        line = F.when(tx.is_valid_utf8("payload"), tx.json_string_value(raw))
    else:
        raise ValueError(f"unknown decode mode {decode!r}")
    return df.withColumn("line", line)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than the cluster has cores.

    A large table arrives in many splits and is returned as it is; a table
    stored as one or two row groups would otherwise put all per-row work
    before the first shuffle into one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: ``line_no``, ``value``."""
    return spread(read_table(spark, folder, "tweet_lines"))


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_vectors")


def vector_models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vector_models")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_requests")


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_files")


def utf8_text(col) -> F.Column:
    """Bytes as UTF-8 text with invalid bytes as U+FFFD; null stays null."""
    return tx.lenient_utf8(col)
