"""Dense 0-based positions in a key order, without a single-task global sort.

When the key is already dense from 0 (checked with one small aggregate) the
position is the key itself. Otherwise rows are grouped into buckets of
consecutive keys, numbered inside their bucket by a window partitioned by the
bucket, and shifted by the row count of all earlier buckets (a running sum
over one row per bucket). Every step is a pure function of the data, so a
retried or re-planned stage numbers rows identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of rows per bucket when keys are spread evenly.
ROWS_PER_BUCKET = 1 << 20


def positions_in_buckets(df: DataFrame, buckets: list[Column | str], order: list[Column | str],
                         out: str = "position") -> DataFrame:
    """Add ``out``: rank from 0 in the order (buckets..., order...).

    ``buckets`` must be ordered consistently with ``order`` (every row of an
    earlier bucket comes first) and each bucket must fit one task.
    """
    bcols = [F.col(b) if isinstance(b, str) else b for b in buckets]
    names = [f"_b{i}" for i in range(len(bcols))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(bcols, names)])
    counts = keyed.groupBy(*names).agg(F.count("*").alias("_n"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*names).orderBy(*order)
    numbered = keyed.withColumn("_rn", F.row_number().over(inside))
    return (
        numbered.join(offsets, names)
        .withColumn(out, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop(*names, "_rn", "_offset")
    )


def key_stats(df: DataFrame, key: str) -> tuple[int, int, int]:
    """(min, max, count) of a key column, in one small aggregate."""
    r = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count("*").alias("n")).first()
    return int(r["lo"] or 0), int(r["hi"] or 0), int(r["n"] or 0)


def with_positions(df: DataFrame, key: str, out: str = "position",
                   stats: tuple[int, int, int] | None = None) -> DataFrame:
    """Add ``out`` = rank of the unique, non-null integer ``key`` from 0.

    ``stats`` is the key's (min, max, count) when the caller has it already.
    """
    lo, hi, n = stats or key_stats(df, key)
    if n == 0 or (lo == 0 and hi == n - 1):
        return df.withColumn(out, F.col(key).cast("long"))
    width = max(1, ((hi - lo + 1) * ROWS_PER_BUCKET) // n)
    bucket = F.floor((F.col(key) - F.lit(lo)) / F.lit(width)).cast("long")
    return positions_in_buckets(df, [bucket], [key], out)
