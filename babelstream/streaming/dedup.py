"""Redelivered topic records removed from a stream, whatever the arrival order.

Every batch lands the records that no earlier batch has taken, in a folder of
its own that is replaced if the batch runs again. A record is never too old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from babelstream.streaming.landing import unseen

COLUMNS = ["msg_key", "payload", "topic", "kafka_partition", "kafka_offset", "ts", "ts_type"]


def start_dedup(stream: DataFrame, root: str, available_now: bool = True):
    """Start landing distinct records under ``root/records``; returns the StreamingQuery."""

    def land(batch: DataFrame, batch_id: int) -> None:
        unseen(batch, batch_id, root).select(*COLUMNS).write.mode("overwrite").parquet(f"{root}/records/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/records").select(*COLUMNS)
