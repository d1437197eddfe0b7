"""Bounded-memory summaries that Spark does not ship as built-ins.

``heavy_hitters`` keeps one Misra-Gries summary of at most ``k`` counters per
partition (mapInPandas over Arrow batches), merges the partition summaries by
a distributed sum per token, and divides by the exact token total. Each
counter under-counts by at most N_p/(k+1) in its partition, so the merged
estimate under-counts by at most N/(k+1) overall (Agarwal et al., "Mergeable
Summaries", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babelstream import config

_SUMMARY_SCHEMA = "token string, n long, is_total boolean"


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        total = 0
        for pdf in batches:
            col = pdf["token"]
            total += len(col)
            for tok, c in col.value_counts(sort=False, dropna=False).items():
                counts[tok] = counts.get(tok, 0) + int(c)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {t: c - cut for t, c in counts.items() if c > cut}
        rows = pd.DataFrame({"token": list(counts.keys()), "n": list(counts.values()), "is_total": False})
        yield pd.concat([rows, pd.DataFrame({"token": [None], "n": [total], "is_total": [True]})], ignore_index=True)

    return summarize


def heavy_hitters(tokens: DataFrame, support: float = 0.005, error: float = 0.0005) -> DataFrame:
    """token, share: every token whose share of all rows is at least ``support``.

    No returned token has a share below ``support - error``, and every share
    is within ``error / 2`` below the exact share. ``tokens`` has a ``token``
    column, one row per occurrence.
    """
    config.ship_package(tokens.sparkSession)
    k = math.ceil(2.0 / error)
    bound = 1.0 / (k + 1)
    summaries = tokens.select("token").mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("is_total", "token").agg(F.sum("n").alias("n"))
    total = merged.where("is_total").agg(F.sum("n")).scalar()
    est = merged.where(~F.col("is_total")).select("token", (F.col("n") / total).alias("share"))
    return est.where(F.col("share") >= F.lit(support - bound))
