"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight; taking
the smallest keys first is a weighted sample (Efraimidis and Spirakis). A
source whose target exceeds its size is taken whole as often as it fits, and
the rest of the target is filled in key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babelstream.llm.documents import WORD, documents
from babelstream.llm.groups import stored
from babelstream.sources.tables import read_table

# Documents summed up in key order by one group; a source has as many groups as it needs.
GROUP_ROWS = 4096


def source_targets(sizes: DataFrame, weights: list[int], most: float) -> DataFrame:
    """The target of every source, from one row per document.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size. A target stops at ``most`` times its source's size; what is
    left over goes to the others by weight. With sources ordered by the level
    at which they stop, the final level is the largest that any prefix of
    stopped sources leaves to the rest.
    """
    total = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    by_stop = Window.orderBy(F.col("cap") / F.col("share"), F.col("source").asc_nulls_last())
    before, after = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(total) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"), F.min("weight").alias("least_weight"))
        .withColumn("share", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", left / F.sum("share").over(after))
        .withColumn("target", F.least("cap", F.col("share") * F.max("level").over(total)))
        .select("source", "source_size", "rows", "least_weight", "target")
    )


def _text_key(id_col: str, text_col: str) -> Column:
    """What tells rows without an id apart: a hash of their text. Null where there is an id."""
    return F.when(F.col(id_col).isNull(), F.xxhash64(text_col))


def plan_mix(
    docs: DataFrame,
    quality: DataFrame | None = None,
    weights: list[int] | None = None,
    most: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes every row: ``id_col``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``text_key``.

    ``size`` counts words; a null or empty text has none. ``quality`` has a
    positive ``weight`` per id (1 where null or missing); a higher one tends to
    be taken earlier. The last document that a source takes is the one that leaves it
    nearest to its target. A null source is a source of its own. Rows that
    share an id draw one key but count one by one; rows without an id draw theirs
    by ``text_key``, a hash of the text. Runs with one ``seed`` agree.
    """
    text_key = _text_key(id_col, text_col)
    # a null leaves the hash as it is, so rows with an id draw by that alone
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), text_key, F.lit(seed)), 11) + 0.5) / 2.0**53
    sizes = docs.select(
        F.col(id_col).alias("id"),
        text_key.alias("text_key"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform)).alias("key"),
    )
    if quality is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        own = quality.groupBy(F.col(id_col).alias("id")).agg(F.max("weight").alias("weight"))
        sizes = sizes.join(own, "id", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    sizes = stored(sizes.withColumn("key", F.col("key") / F.col("weight")), "sizes")
    targets = stored(source_targets(sizes, weights or [1, 2, 3], most), "targets")

    # Sources are split into groups of adjacent keys, so that a large one is summed by many tasks. A group
    # has at most GROUP_ROWS rows, times the ratio of the largest to the smallest quality, on average.
    group = F.floor((1 - F.exp(-F.col("key") * F.col("least_weight"))) * F.ceil(F.col("rows") / GROUP_ROWS))
    grouped = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "id", "text_key", sizes["source"], "size", "key", "source_size", "target", group.alias("group")
    )
    in_order = Window.partitionBy("source").orderBy("group")
    earlier = (
        grouped.groupBy("source", "group")
        .agg(F.sum("size").alias("sum"))
        .select("source", "group", (F.sum("sum").over(in_order) - F.col("sum")).alias("before"))
    )
    within = Window.partitionBy("source", "group").orderBy("key", "id", "text_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    g, e = grouped.alias("g"), earlier.alias("e")
    return (
        g.join(e, F.col("g.source").eqNullSafe(F.col("e.source")) & (F.col("g.group") == F.col("e.group")))
        .select("g.*", "before")
        .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        .withColumn("epochs", epochs)
        .select(
            F.col("id").alias(id_col),
            "source",
            "size",
            "source_size",
            "target",
            (F.col("epochs") + F.when(F.col("middle") < rest, 1).otherwise(0)).alias("copies"),
            "text_key",
        )
    )


def mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as ``plan`` takes it.

    Rows that share an id are each taken as often as the most taken of them, and
    so are rows without an id that share their text.
    """
    copies = plan.groupBy(F.col(id_col).alias("id"), "text_key").agg(F.max("copies").alias("copies")).where("copies > 0")
    repeats = copies.select("id", "text_key", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).alias("plan")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), _text_key(id_col, text_col).alias("text_key")).alias("docs")
    same = F.col("docs.id").eqNullSafe(F.col("plan.id")) & F.col("docs.text_key").eqNullSafe(F.col("plan.text_key"))
    return rows.join(repeats, same).select("row.*")


def label_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``weight``: documents labelled poor are half as likely to be taken early."""
    labels = read_table(spark, folder, "labels")
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0.5).otherwise(1.0).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix takes from it, and its source's target."""
    return plan_mix(documents(spark, folder), label_weights(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
