"""Landing the raw topic stream as a de-duplicated, decoded and checked records table.

Each micro-batch is classified with column expressions only; usable records
go to ``records`` and the rest to ``quarantine``, each under a folder named
for the batch and written with overwrite, so a replayed batch replaces its own
output. Redelivered copies are dropped by comparing record keys with those of
earlier batches, so neither a restart nor a late arrival loses or repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream import config
from babelstream.operators.quality import ingest_status
from babelstream.streaming.landing import unseen
from babelstream.streaming.source import topic_stream

COLUMNS = ["topic", "kafka_partition", "kafka_offset", "ts", "msg_key", "line", "text", "label", "status"]
RECORDS_DDL = (
    "topic string, kafka_partition int, kafka_offset long, ts timestamp, msg_key string, line string, "
    "text string, label double, status string"
)


class IngestBatch:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = ingest_status(unseen(batch, batch_id, self.root)).select(*COLUMNS).persist()
        try:
            ok = checked.where(F.col("status") == "ok")
            ok.write.mode("overwrite").parquet(f"{self.root}/records/batch_id={batch_id}")
            bad = checked.where(F.col("status") != "ok")
            bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}")
        finally:
            checked.unpersist()


def start_ingest(stream: DataFrame, root: str, available_now: bool = True):
    writer = (
        stream.writeStream.foreachBatch(IngestBatch(root))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def landed(spark: SparkSession, root: str) -> DataFrame:
    """Everything landed so far: usable records and quarantined ones."""
    read = spark.read.schema(f"{RECORDS_DDL}, batch_id long")
    return read.parquet(f"{root}/records").unionByName(read.parquet(f"{root}/quarantine")).select(*COLUMNS)


def message_ingest(spark: SparkSession, folder: str, out_root: str | None = None,
                   servers: str | None = None) -> DataFrame:
    """Run the ingest stream until no input is left and return the landed rows."""
    root = out_root or config.work_dir(spark, "ingest")
    query = start_ingest(topic_stream(spark, folder, servers=servers), root)
    query.awaitTermination()
    return landed(spark, root)
