"""Which records of a micro-batch have not been seen before.

The keys of all records that a streaming job has taken lie in a table under its
folder, by topic, partition and block of offsets. A batch is compared only with
the blocks that it touches, so the work follows the batch, and a record counts
as new however old it is. Each batch's keys are replaced if it runs again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babelstream.sources.tables import RECORD_KEY, distinct_records

# Offsets per block; a block is the least that a comparison reads.
BLOCK = 1_000_000
KEYS_DDL = "kafka_offset long, topic string, kafka_partition int, offset_block long, batch_id long"


def unseen(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """One row per record of ``batch`` that no earlier batch has taken.

    Registers the records as taken by ``batch_id``. A batch that runs again
    after a failure gets the same records again.
    """
    spark = batch.sparkSession
    path = f"{root}/taken"
    records = distinct_records(batch).withColumn("offset_block", F.floor(F.col("kafka_offset") / BLOCK))
    # one row per topic and partition
    touched = records.groupBy("topic", "kafka_partition").agg(F.min("offset_block").alias("low"), F.max("offset_block").alias("high")).collect()
    if not touched:
        return records.drop("offset_block")
    try:
        taken = spark.read.schema(KEYS_DDL).parquet(path)
    except AnalysisException:  # nothing taken yet
        taken = spark.createDataFrame([], KEYS_DDL)
    near = F.lit(False)
    for r in touched:
        blocks = F.col("offset_block").between(r["low"], r["high"])
        near |= (F.col("topic") == r["topic"]) & (F.col("kafka_partition") == r["kafka_partition"]) & blocks
    before = taken.where(near & (F.col("batch_id") < batch_id)).select(*RECORD_KEY)
    fresh = records.join(before, RECORD_KEY, "left_anti")
    (
        fresh.select(*RECORD_KEY, "offset_block", F.lit(batch_id).cast("long").alias("batch_id"))
        .repartition("topic", "kafka_partition", "offset_block")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "kafka_partition", "offset_block", "batch_id")
        .parquet(path)
    )
    return fresh.drop("offset_block")
