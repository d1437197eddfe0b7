"""Corpus text files: one line per row, in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.operators.ordering import positions_in_buckets


def read_corpus_text(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """``line_no``, ``value`` for every line of a text file or folder of part files.

    Line order is (file path, start offset of the split, row order within the
    split); ``monotonically_increasing_id`` gives the last one because a task
    reads its split front to back. Each split is one bucket of the dense
    ranking, so no task sees more than one split's lines. Lines end at
    ``line_sep`` only, so a carriage return before it stays in the value.
    """
    raw = spark.read.option("lineSep", line_sep).text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    ranked = positions_in_buckets(raw, ["_file", "_start"], ["_id"], out="line_no")
    return ranked.select("line_no", "value")
