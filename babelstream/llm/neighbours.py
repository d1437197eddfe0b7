"""Nearest neighbours by largest inner product, with one vantage-point tree per shard.

One more coordinate gives all vectors of a shard the same length; then the
largest inner product is the smallest distance, and the triangle inequality can
rule out parts of a tree.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from babelstream.config import ship_package
from babelstream.llm.groups import stored
from babelstream.sources.tables import read_table

LEAF = 256
SHARD = 8192  # vectors of one tree
BLOCK = 8192  # queries that one task takes to it


class Tree:
    """A vantage-point tree over the rows of ``vectors``.

    Every inner node splits its rows at the median distance from one of them
    and knows the range of distances on either side.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.square = squares.max()
        self.points = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        centre = self.points[rows[len(rows) // 2]]
        far = np.linalg.norm(self.points[rows] - centre, axis=1)
        order = np.argsort(far, kind="stable")
        sides = np.split(order, [len(rows) // 2])
        return centre, [(far[s[0]], far[s[-1]], self._grow(rows[s])) for s in sides]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows for every query; missing ones score -inf.

        A side is passed over if ``factor`` times the least distance it can hold
        is above the k-th best so far: 1 loses nothing, more is faster.
        """
        best = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)
        squares = np.einsum("ij,ij->i", queries, queries)
        points = np.column_stack([queries, np.zeros(len(ids))])

        def leaf(rows: np.ndarray, at: np.ndarray) -> None:
            # einsum adds in one order, so equal vectors get equal scores
            scores = np.einsum("ij,kj->ik", queries[at], self.vectors[rows])
            scores[self.ids[rows] == ids[at][:, None]] = -np.inf
            better = scores.max(axis=1) >= best[at, -1]
            at, scores = at[better], scores[better]
            scores = np.concatenate([best[at], scores], axis=1)
            names = np.concatenate([found[at], np.broadcast_to(self.ids[rows], (len(at), len(rows)))], axis=1)
            order = np.lexsort((names, -scores), axis=1)[:, :k]
            best[at], found[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)

        def visit(node: tuple, at: np.ndarray) -> None:
            if not len(at):
                return
            if len(node) == 1:
                return leaf(node[0], at)
            centre, sides = node
            away = np.linalg.norm(points[at] - centre, axis=1)
            gaps = [np.maximum(0, np.maximum(low - away, away - high)) for low, high, _ in sides]
            near = gaps[0] <= gaps[1]
            for side, first in ((0, near), (1, ~near)):
                visit(sides[side][2], at[first])
            for side, second in ((0, ~near), (1, near)):
                rest, gap = at[second], gaps[side][second]
                kth = np.sqrt(np.maximum(0, squares[rest] + self.square - 2 * best[rest, -1]))
                visit(sides[side][2], rest[gap * factor <= kth * (1 + 1e-9) + 1e-9])

        visit(self.root, np.arange(len(ids)))
        return found, best


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, itself left out.

    Columns: ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id``
    and ``score``. ``factor`` is the one of ``Tree.search``. Rows take no part
    without an id, or with a vector that is null, zero, or holds null or
    non-finite values. Vectors are compared with those of their length. Rows
    that share an id are candidates of their own, but never for each other.

    Each shard of the rows meets each block of the queries in one task.
    """
    ship_package(vectors.sparkSession)
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = stored(
        vectors.select(F.col(id_col).alias("id"), numbers.alias("vector"), is_query.alias("query")).where(F.col("id").isNotNull() & usable), "vectors"
    )
    shards, blocks = (max(1, ceil(df.count() / size)) for df, size in ((rows, SHARD), (rows.where("query"), BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = [F.size("vector").alias("size"), "shard", "block"]
    data = rows.withColumn("shard", part(shards)).withColumn("block", every(blocks)).select(*keys, "id", "vector")
    asked = rows.where("query").withColumn("block", part(blocks)).withColumn("shard", every(shards)).select(*keys, "id", "vector")

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = queries["id"].to_numpy()
        tree = Tree(own["id"].to_numpy(), np.stack(own["vector"]))
        found, best = tree.search(ids, np.stack(queries["vector"]), k, factor)
        some = best > -np.inf
        return pd.DataFrame({"query_id": np.repeat(ids, some.sum(axis=1)), "vec_id": found[some], "score": best[some]})

    names = ["size", "shard", "block"]
    kind = T.StructType([T.StructField(c, rows.schema["id"].dataType) for c in ("query_id", "vec_id")]).add("score", "double")
    found = data.groupBy(names).cogroup(asked.groupBy(names)).applyInPandas(search, kind)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one, by id."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
