"""Jobs over the raw topic dump: delivery checks, traffic profiles and quarantine.

Each job takes the SparkSession and the folder holding the tables and returns
a DataFrame. A record is a distinct (topic, kafka_partition, kafka_offset);
copies of a record are identical, so de-duplication keeps any one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babelstream import config
from babelstream.functions import text as tx
from babelstream.operators.quality import record_status
from babelstream.sources import tables as tb
from babelstream.sources.tables import DEFAULT_MODEL, RECORD_KEY
from babelstream.sources.vectors import load_model

EMPTY_PAYLOAD = b'""'


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record with all its columns; redelivered copies removed.

    Producer retries carry new offsets, so they are distinct records and stay.
    """
    return tb.distinct_records(tb.messages(spark, folder)).select(
        "msg_key", "payload", "topic", "kafka_partition", "kafka_offset", "ts", "ts_type"
    )


def partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: rows, records, offset range, missing offsets, time range, keyed records."""
    msgs = tb.messages(spark, folder).select(*RECORD_KEY, "ts", "msg_key")
    per_record = msgs.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("copies"), F.min("ts").alias("ts"), F.max(F.col("msg_key").isNotNull()).alias("keyed")
    )
    out = per_record.groupBy("topic", "kafka_partition").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.when(F.col("keyed"), 1)).alias("keyed"),
    )
    return out.select(
        "topic",
        "kafka_partition",
        F.col("rows").cast("long"),
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "first_ts",
        "last_ts",
        "keyed",
    )


def every_tick(bounds: DataFrame) -> DataFrame:
    """``topic`` and every ``tick`` from ``lo`` to ``hi``.

    Days are expanded first and spread over the tasks, so that one record with a
    far-off timestamp makes neither a huge array nor a huge task.
    """
    day = 86_400
    days = bounds.select("topic", "lo", "hi", F.explode(F.expr(f"sequence(floor(lo / {day}), floor(hi / {day}))")).alias("day"))
    first, last = F.greatest("lo", F.col("day") * day), F.least("hi", F.col("day") * day + day - 1)
    return days.repartition("topic", "day").select("topic", F.explode(F.sequence(first, last)).alias("tick"))


def tick_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and second from its first to its last: records, keyed, payload bytes.

    Idle seconds appear with zeros: the per-topic tick range is expanded from
    the per-topic bounds and left-joined with the per-second counts.
    """
    recs = tb.distinct_records(tb.messages(spark, folder).select(*RECORD_KEY, "ts", "msg_key", "payload"))
    per_tick = recs.groupBy("topic", tx.tick_of("ts").alias("tick")).agg(
        F.count("*").alias("records"),
        F.count("msg_key").alias("keyed"),
        F.coalesce(F.sum(F.length("payload")), F.lit(0)).cast("long").alias("payload_bytes"),
    )
    bounds = per_tick.groupBy("topic").agg(F.min("tick").alias("lo"), F.max("tick").alias("hi"))
    out = every_tick(bounds).join(per_tick, ["topic", "tick"], "left")
    return out.select(
        "topic",
        "tick",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("keyed", F.lit(0)).cast("long").alias("keyed"),
        F.coalesce("payload_bytes", F.lit(0)).cast("long").alias("payload_bytes"),
    )


def key_skew(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The busiest message keys: rank, key text, records, share and partitions used.

    Counting by (key, partition) first and then by key keeps the hot key's
    work in map-side partial aggregates.
    """
    recs = tb.distinct_records(tb.messages(spark, folder).select(*RECORD_KEY, "msg_key"))
    per_part = recs.groupBy("msg_key", "topic", "kafka_partition").agg(F.count("*").alias("n"))
    per_key = per_part.groupBy("msg_key").agg(F.sum("n").alias("records"), F.count("*").alias("partitions"))
    total = recs.agg(F.count("*")).scalar()
    topk = per_key.orderBy(F.desc("records"), F.asc_nulls_last("msg_key")).limit(top)
    ranked = topk.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("records"), F.asc_nulls_last("msg_key"))).cast("int")
    )
    return ranked.select(
        "rank",
        tb.utf8_text("msg_key").alias("msg_key"),
        F.col("records").cast("long"),
        (F.col("records") / total).alias("share"),
        F.col("partitions").cast("long"),
    )


def late_messages(spark: SparkSession, folder: str, bucket_offsets: int = 100_000) -> DataFrame:
    """Records created before some record sent earlier in the same partition.

    The running maximum of ``ts`` over offsets is computed without putting a
    whole Kafka partition in one task: offsets are cut into buckets, each
    bucket takes the maximum of all earlier buckets (a window over one row per
    bucket) and a running maximum inside the bucket (a window over at most
    ``bucket_offsets`` rows).
    """
    part = ["topic", "kafka_partition"]
    recs = tb.distinct_records(tb.messages(spark, folder).select(*RECORD_KEY, "ts"))
    recs = recs.withColumn("_bucket", F.floor(F.col("kafka_offset") / bucket_offsets).cast("long"))
    bucket_max = recs.groupBy(*part, "_bucket").agg(F.max("ts").alias("_bmax"))
    before = bucket_max.withColumn(
        "_prior",
        F.max("_bmax").over(Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*part, "_bucket", "_prior")
    inside = Window.partitionBy(*part, "_bucket").orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, -1)
    run = recs.withColumn("_within", F.max("ts").over(inside)).join(before, [*part, "_bucket"], "left")
    prev_max = F.greatest(F.col("_within"), F.col("_prior"))
    late = run.withColumn("_prev", prev_max).where(F.col("ts") < F.col("_prev"))
    return late.select(
        *RECORD_KEY,
        "ts",
        ((F.unix_micros("_prev") - F.unix_micros("ts")) / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


def retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of two or more records with equal topic, partition, key and payload."""
    recs = tb.distinct_records(
        tb.messages(spark, folder).where(F.col("payload").isNotNull()).select(*RECORD_KEY, "ts", "msg_key", "payload")
    )
    groups = recs.groupBy("topic", "kafka_partition", "msg_key", "payload").agg(
        F.count("*").alias("records"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return groups.where(F.col("records") >= 2).select(
        "topic", "kafka_partition", "msg_key", "records", "first_offset", "last_offset", "first_ts", "last_ts"
    )


def topic_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Test records whose exact payload bytes also went to the training topic.

    Training payloads are counted first (one row per distinct payload), so a
    payload repeated many times joins as one row; skewed test payloads are
    split by adaptive skew-join handling.
    """
    recs = tb.distinct_records(
        tb.messages(spark, folder)
        .where(F.col("payload").isNotNull() & (F.col("payload") != F.lit(EMPTY_PAYLOAD)))
        .select(*RECORD_KEY, "payload")
    )
    train = recs.where(F.col("topic") == "training").groupBy("payload").agg(F.count("*").alias("matches"))
    test = recs.where(F.col("topic") == "test").select("kafka_partition", "kafka_offset", "payload")
    return test.join(train, "payload").select("kafka_partition", "kafka_offset", "matches")


def message_statuses(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Every record with the first check it fails, in the streaming job's order."""
    recs = tb.distinct_records(tb.messages(spark, folder).select(*RECORD_KEY, "payload"))
    return record_status(recs, RECORD_KEY, load_model(tb.word_vectors(spark, folder), model_id))


def message_quarantine(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL,
                       quarantine_path: str | None = None) -> DataFrame:
    """Every record with its status; the rejected ones are also written to ``quarantine_path``.

    That is by default a new folder under the checkpoint folder. The statuses are
    worked out once and stored there too.
    """
    statuses = message_statuses(spark, folder, model_id)
    path = config.work_dir(spark, "statuses")
    statuses.write.parquet(path)
    out = spark.read.schema(statuses.schema).parquet(path)
    out.where(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine_path or config.work_dir(spark, "quarantine"))
    return out


def reject_reason_counts(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Records per topic and status; per topic they sum to its distinct records."""
    return message_statuses(spark, folder, model_id).groupBy("topic", "status").agg(F.count("*").alias("records"))
