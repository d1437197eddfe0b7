"""Replaying the corpus onto the training and test topics.

Lines are taken in ``line_no`` order: a prefix of ``skip`` lines is left out
(it is what the embeddings were fitted on), then ``training_seconds`` ticks of
``rows_per_tick`` lines go to ``training`` and the next ``test_seconds`` ticks
to ``test``. Each sent line loses its trailing white space and travels as an
ASCII JSON string literal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babelstream.functions import text as tx
from babelstream.operators.ordering import key_stats, with_positions


@dataclass(frozen=True)
class Slicing:
    """Where the phases start and how many lines make one tick."""

    n: int
    skip: int
    rows_per_tick: int

    @staticmethod
    def default(n: int, skip: int | None = None, rows_per_tick: int | None = None) -> "Slicing":
        return Slicing(
            n,
            (2 * n) // 5 if skip is None else int(skip),
            max(1, n // 100) if rows_per_tick is None else max(1, int(rows_per_tick)),
        )


def positioned_lines(lines: DataFrame) -> tuple[DataFrame, int]:
    """Lines with their 0-based position, and the number of lines."""
    stats = key_stats(lines, "line_no")
    return with_positions(lines.select("line_no", "value"), "line_no", stats=stats), stats[2]


def sent_lines(positioned: DataFrame, sl: Slicing, ticks: int) -> DataFrame:
    """Lines in the first ``ticks`` ticks after the prefix, with tick and payload.

    The tick of a sent line is ``(position - skip) div rows_per_tick`` in both
    phases, so runs with different training lengths share their lines' ticks.
    """
    lo, hi = sl.skip, sl.skip + ticks * sl.rows_per_tick
    df = positioned.where((F.col("position") >= lo) & (F.col("position") < hi))
    line = tx.rstrip_whitespace("value")
    return df.select(
        "line_no",
        "position",
        F.floor((F.col("position") - lo) / sl.rows_per_tick).cast("long").alias("tick"),
        line.alias("line"),
    ).withColumn("payload", tx.json_string_literal("line"))


def replay(lines: DataFrame, training_seconds: int = 30, test_seconds: int = 30,
           skip: int | None = None, rows_per_tick: int | None = None) -> DataFrame:
    """line_no, topic, tick, line, payload for every sent line."""
    positioned, n = positioned_lines(lines)
    sl = Slicing.default(n, skip, rows_per_tick)
    sent = sent_lines(positioned, sl, training_seconds + test_seconds)
    topic = F.when(F.col("tick") < training_seconds, F.lit("training")).otherwise(F.lit("test"))
    return sent.select("line_no", topic.alias("topic"), "tick", "line", "payload")


def publish(sent: DataFrame, root: str | None = None, servers: str | None = None) -> None:
    """Send each payload without a key to its topic.

    With ``servers`` it writes to the broker; otherwise each topic becomes a
    folder ``<root>/topic=<name>`` of text files, one payload per line.
    """
    if servers:
        (
            sent.select(F.col("topic"), F.col("payload").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .save()
        )
        return
    if root is None:
        raise ValueError("publish needs a broker or a folder")
    sent.select("topic", F.col("payload").alias("value")).write.mode("overwrite").partitionBy("topic").text(root)


def phase_counts(sent: DataFrame) -> DataFrame:
    """topic, lines: the number of lines sent per phase."""
    return sent.groupBy("topic").agg(F.count("*").alias("lines"))
