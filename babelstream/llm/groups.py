"""Connected groups of linked rows, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babelstream.config import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: computed once, safe from lost executors."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every linked node.

    ``links`` has two columns of one type, in any direction; nulls and links of
    a node to itself are ignored. Each round first ties all larger neighbours of
    a node to its smallest one, then all smaller neighbours. The number of rounds
    grows with the logarithm of the number of nodes; it ends when a round changes
    nothing. Neighbours are only ever reduced to their smallest, so a node with
    very many links costs no task more than its share of the join.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(),
        "links",
    )
    before = None
    while True:
        # larger neighbours of a node go to the smallest node around it
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        # smaller neighbours and the node itself go to the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        edges = stored(
            small.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least).distinct(), "links"
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
