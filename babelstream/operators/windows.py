"""Sliding confusion counts, the plateau stop rule, the confusion matrix and reports.

Predictions are first counted per tick and cell (four rows a tick at most),
and only those counts are expanded into the ``W`` windows each tick belongs
to, so the window fan-out never touches individual predictions. Every
function takes optional ``keys`` (run parameters) so many runs evaluate in
one plan, partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from babelstream.functions.text import tick_of

CELLS = {"true_it": (0.0, 0), "false_it": (0.0, 1), "false_en": (1.0, 0), "true_en": (1.0, 1)}
REPORT_COLUMNS = ["stop_tick", "true_it", "true_en", "false_it", "false_en", "tot_test", "true_pos", "accuracy"]
# The seven lines of a text report, in order, with the column each shows.
REPORT_LINES = [
    ("true it", "true_it"),
    ("true en", "true_en"),
    ("false it", "false_it"),
    ("false en", "false_en"),
    ("accuracy", "accuracy"),
    ("tot test", "tot_test"),
    ("true_pos", "true_pos"),
]


def _w(width: int | str | Column) -> Column:
    if isinstance(width, Column):
        return width
    if isinstance(width, str):
        return F.col(width)
    return F.lit(int(width))


def tick_counts(predictions: DataFrame, keys: list[str] = ()) -> DataFrame:
    """keys, tick, label, prediction, n: predictions per tick and cell."""
    return predictions.groupBy(*keys, "tick", "label", "prediction").agg(F.count("*").alias("n"))


def sliding_counts(counts: DataFrame, width: int | str | Column, keys: list[str] = ()) -> DataFrame:
    """Window counts: the window ending at tick k covers ticks k-W+1..k.

    ``counts`` comes from :func:`tick_counts` (``n`` per tick and cell);
    ``width`` is a number or a column (per-run widths). Output: keys, tick,
    window_start, window_end, label, prediction, n; only cells with n >= 1.
    """
    w = _w(width)
    expanded = counts.select(
        *keys,
        F.explode(F.sequence(F.col("tick"), F.col("tick") + w.cast("long") - 1)).alias("k"),
        w.cast("long").alias("_w"),
        "label",
        "prediction",
        "n",
    )
    out = expanded.groupBy(*keys, "k", "_w", "label", "prediction").agg(F.sum("n").alias("n"))
    return out.select(
        *keys,
        F.col("k").alias("tick"),
        F.timestamp_seconds(F.col("k") - F.col("_w") + 1).alias("window_start"),
        F.timestamp_seconds(F.col("k") + 1).alias("window_end"),
        "label",
        "prediction",
        F.col("n").cast("long").alias("n"),
    )


def phase_start(messages: DataFrame, topic: str) -> int | None:
    """The second in which every partition of ``topic`` has begun: the latest of their first records' seconds.

    Stray records with older times don't count, as they come later in their
    partition. None if the topic has no records.
    """
    first = messages.where(F.col("topic") == topic).groupBy("kafka_partition").agg(F.min_by(tick_of("ts"), "kafka_offset").alias("tick"))
    return first.agg(F.max("tick")).first()[0]


def stop_ticks(windows: DataFrame, keys: list[str] = (), since: int | None = None) -> DataFrame:
    """keys, stop_tick: the first tick where the true-English count fails to grow.

    Only ticks where cell (1, 1) has a row take part, from ``since`` on, compared
    in tick order with the previous such tick. Runs without such a tick get no row.
    """
    cell = windows.where((F.col("label") == 1.0) & (F.col("prediction") == 1)).select(*keys, "tick", "n")
    if since is not None:
        cell = cell.where(F.col("tick") >= since)
    order = Window.partitionBy(*keys).orderBy("tick") if keys else Window.orderBy("tick")
    flagged = cell.withColumn("_prev", F.lag("n").over(order)).where(F.col("n") <= F.col("_prev"))
    return flagged.groupBy(*keys).agg(F.min("tick").alias("stop_tick"))


def cell_counts(cells: DataFrame, keys: list[str]) -> DataFrame:
    """keys and one column per cell, from rows of label, prediction and ``n``; a missing cell counts 0."""
    sums = [
        F.coalesce(
            F.sum(F.when((F.col("label") == lab) & (F.col("prediction") == pred), F.col("n"))), F.lit(0)
        ).cast("long").alias(name)
        for name, (lab, pred) in CELLS.items()
    ]
    return cells.groupBy(*keys).agg(*sums)


def with_report(matrix: DataFrame) -> DataFrame:
    """Add tot_test, true_pos and accuracy (null when nothing was scored)."""
    tot = F.col("true_it") + F.col("true_en") + F.col("false_it") + F.col("false_en")
    pos = F.col("true_it") + F.col("true_en")
    return (
        matrix.withColumn("tot_test", tot)
        .withColumn("true_pos", pos)
        .withColumn("accuracy", F.try_divide(F.col("true_pos").cast("double"), F.col("tot_test").cast("double")))
    )


def latest_matrix(windows: DataFrame, stops: DataFrame, keys: list[str]) -> DataFrame:
    """Each cell's n at its latest tick before the stop (any tick without one)."""
    w = windows.join(stops, list(keys), "left")
    before = w.where(F.col("stop_tick").isNull() | (F.col("tick") < F.col("stop_tick")))
    per_cell = before.groupBy(*keys, "label", "prediction").agg(F.max_by("n", "tick").alias("n"))
    return cell_counts(per_cell, list(keys))


def snapshot_matrix(windows: DataFrame, stops: DataFrame, keys: list[str]) -> DataFrame:
    """Cells of one window: the one ending just before the stop, else the last.

    Adds snapshot_tick next to the cells.
    """
    last = windows.groupBy(*keys).agg(F.max("tick").alias("_last"))
    pick = last.join(stops, list(keys), "left").select(
        *keys,
        F.when(F.col("stop_tick").isNotNull(), F.col("stop_tick") - 1).otherwise(F.col("_last")).alias(
            "snapshot_tick"
        ),
    )
    cells = windows.join(pick, list(keys), "inner").where(F.col("tick") == F.col("snapshot_tick"))
    return cell_counts(cells.select(*keys, "label", "prediction", "n"), list(keys)).join(pick, list(keys), "right")


def evaluate_runs(runs: DataFrame, windows: DataFrame, keys: list[str], mode: str = "latest", since: int | None = None) -> DataFrame:
    """One report row per run in ``runs`` (which holds the run keys).

    ``since`` is the first tick of the test phase, where older ones occur too.
    Runs without windows get zero cells and a null accuracy.
    """
    stops = stop_ticks(windows, keys, since)
    if mode == "latest":
        matrix = latest_matrix(windows, stops, keys)
    elif mode == "snapshot":
        matrix = snapshot_matrix(windows, stops, keys)
    else:
        raise ValueError(f"unknown matrix mode {mode!r}")
    out = runs.join(stops, list(keys), "left").join(matrix, list(keys), "left")
    for name in CELLS:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long")))
    return with_report(out)


def report_text() -> Column:
    """The seven ``name: value`` lines of a report, joined by line feeds.

    A report with nothing scored shows its accuracy as ``nan``.
    """
    parts = [
        F.concat(F.lit(f"{label}: "), F.coalesce(F.col(col).cast("string"), F.lit("nan")))
        for label, col in REPORT_LINES
    ]
    return F.concat_ws("\n", *parts)
