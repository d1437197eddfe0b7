"""What the corpus operators share for reading documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.sources.tables import read_table

# Words are separated by space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def one_per_id(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``text`` of every document.

    A null text counts as empty. Rows that share an id (null included) are one
    document; if their texts differ, the one that sorts last counts. The result
    is hash-partitioned by ``id``, so joins on it move no text again.
    """
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .groupBy("id")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    )


def held_out(id_col: str, folds: int, fold: int) -> F.Column:
    """Whether crc32 of the id, written as text, leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
