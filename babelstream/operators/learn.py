"""Online logistic regression: one warm-started gradient-descent run per tick.

Each tick's examples form one batch. Per iteration ``t`` (restarting at 1 in
every batch) the step is ``eta = step / sqrt(t)`` and the gradient is the mean
of ``(sigmoid(w . x) - y) * x`` over the batch; there is no intercept,
regularisation or sampling. A batch stops after ``max_iter`` iterations or
once ``||w_new - w|| < tol * max(||w_new||, 1)`` from the second iteration on.
Ticks without examples commit nothing.

Examples are first stored in blocks of bounded size, dealt and ordered by their
keys alone. A gradient is the sum over a tick's blocks, in block order, so
weights are equal to the last digit however Spark splits the work. One task goes
through the ticks in order and has the blocks of one tick in memory; where a tick
has more blocks than a task can hold, their tasks send one partial gradient each
per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from babelstream import config
from babelstream.functions.arrays import margins

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("tick", T.LongType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("iterations", T.IntegerType(), False),
        T.StructField("weights", T.ArrayType(T.DoubleType(), False), False),
    ]
)

# Feature values per block, about 32 MB.
BLOCK_VALUES = 1 << 22
# Blocks of one tick that a task holds, about 512 MB. A job per iteration takes longer than adding these up.
HELD_BLOCKS = 16


@dataclass(frozen=True)
class SGDParams:
    max_iter: int = 50
    step: float = 0.1
    tol: float = 1e-3


def gradient_of(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The sum of (sigmoid(w . x) - y) * x over one block."""
    return (1.0 / (1.0 + np.exp(-(x @ w))) - y) @ x


def follow(gradient: Callable[[np.ndarray], np.ndarray], rows: int, w: np.ndarray, p: SGDParams) -> tuple[np.ndarray, int]:
    """Descend over one batch of ``rows`` examples, whose summed gradient ``gradient`` gives; returns (weights, iterations)."""
    iterations = 0
    for t in range(1, p.max_iter + 1):
        w_new = w - (p.step / math.sqrt(t)) * (gradient(w) / rows)
        iterations = t
        done = t >= 2 and np.linalg.norm(w_new - w) < p.tol * max(np.linalg.norm(w_new), 1.0)
        w = w_new
        if done:
            break
    return w, iterations


def descend(x: np.ndarray, y: np.ndarray, w: np.ndarray, p: SGDParams) -> tuple[np.ndarray, int]:
    """The descent over a batch in memory."""
    return follow(lambda now: gradient_of(x, y, now), len(y), w, p)


def example_blocks(examples: DataFrame, run_keys: list[str], order: list[str] = (), part: str | None = None,
                   block_values: int = BLOCK_VALUES) -> DataFrame:
    """The examples in stored blocks: run keys, tick, ``part``, ``blocks`` (of the tick), ``block``, ``examples``.

    ``order`` names columns that tell the examples of a tick apart; they fix
    the block of each example and its place there. ``part`` is a column whose
    values never share a block.
    """
    second = [*run_keys, "tick"]
    data = examples.select(*second, (F.col(part) if part else F.lit(0)).cast("int").alias("part"), "label", "features", *(c for c in order if c not in second))
    sizes = data.groupBy(*second).agg(F.ceil(F.sum(F.size("features")) / block_values).alias("blocks"))
    names = order or ["label", "features"]
    dealt = data.join(sizes, second).withColumn("block", F.pmod(F.xxhash64(*names), "blocks"))
    row = F.struct(*(F.col(c).alias(f"_{i}") for i, c in enumerate(order)), "label", "features")
    path = config.work_dir(examples.sparkSession, "blocks")
    blocks = dealt.groupBy(*second, "part", "blocks", "block").agg(F.array_sort(F.collect_list(row)).alias("examples"))
    # by tick, so that training on one reads no other
    blocks.write.partitionBy("tick").parquet(path)
    return examples.sparkSession.read.schema(blocks.schema).parquet(path)


def _arrays(examples: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of one block."""
    y = examples.values.field("label").to_numpy(zero_copy_only=False)
    return examples.values.field("features").flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1), y


def _advance(second: list[tuple[int, np.ndarray, np.ndarray]], w: np.ndarray | None, without: int | None, p: SGDParams):
    """Weights, rows and iterations after one tick, whose blocks come as (part, features, labels)."""
    used = [(x, y) for part, x, y in second if part != without]
    if not used:
        return None
    w = np.zeros(used[0][0].shape[1]) if w is None else w
    rows = sum(len(y) for _, y in used)
    w, iterations = follow(lambda now: reduce(np.add, [gradient_of(x, y, now) for x, y in used]), rows, w, p)
    return w, rows, iterations


def _in_order(blocks: DataFrame, run_keys: list[str], schema: T.StructType, p: SGDParams, start: dict, parts: int) -> DataFrame:
    """Train over ticks that fit in a task: one task per run goes through them in order."""
    keys, arrow = list(run_keys), to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield tuple(batch[k][i].as_py() for k in keys), batch["tick"][i].as_py(), batch["part"][i].as_py(), batch["examples"][i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, of_run in groupby(rows(batches), key=lambda r: r[0]):
            states = {i: start.get((*key, i)) for i in (range(parts) if parts else [None])}
            for tick, of_tick in groupby(of_run, key=lambda r: r[1]):
                second, out = [(part, *_arrays(block)) for _, _, part, block in of_tick], []
                for without, w in states.items():
                    found = _advance(second, w, without, p)
                    if found:
                        states[without] = found[0]
                        out.append((*key, *([without] if parts else []), tick, found[1], found[2], found[0].tolist()))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], f.type) for i, f in enumerate(arrow)], schema=arrow)

    ordered = blocks.repartition(*keys).sortWithinPartitions(*keys, "tick", "part", "block") if keys else blocks.coalesce(1).sortWithinPartitions("tick", "part", "block")
    return ordered.select(*keys, "tick", "part", "examples").mapInArrow(run, schema)


def _together(blocks: DataFrame, w: np.ndarray | None, p: SGDParams) -> tuple[np.ndarray, int, int]:
    """Weights, rows and iterations after one tick whose blocks lie in many tasks; every iteration adds up their gradients."""
    held = blocks.select("part", "block", "examples").persist(StorageLevel.MEMORY_AND_DISK)
    size = held.agg(F.sum(F.size("examples")).alias("rows"), F.max(F.size(F.col("examples")[0]["features"])).alias("dim")).first()

    def gradient(now: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [gradient_of(*_arrays(block), now).tolist() for block in batch["examples"]]
                yield pa.RecordBatch.from_arrays([batch["part"], batch["block"], pa.array(found, pa.list_(pa.float64()))], ["part", "block", "gradient"])

        # as many numbers per block as a vector has
        rows = held.mapInArrow(run, "part int, block long, gradient array<double>").collect()
        return reduce(np.add, [np.array(r["gradient"]) for r in sorted(rows, key=lambda r: (r["part"], r["block"]))])

    try:
        w, iterations = follow(gradient, size["rows"], np.zeros(size["dim"]) if w is None else w, p)
    finally:
        held.unpersist()
    return w, size["rows"], iterations


def train_blocks(blocks: DataFrame, run_keys: list[str], params: SGDParams = SGDParams(), start: dict | None = None, parts: int = 0, small: bool = False) -> DataFrame:
    """Train on stored blocks (see :func:`example_blocks`); arguments and result as in :func:`train_runs`.

    ``small`` says that every tick is known to fit in a task.
    """
    spark = blocks.sparkSession
    config.ship_package(spark)
    keys = [blocks.schema[k] for k in run_keys] + [T.StructField("without", T.IntegerType())] * bool(parts)
    schema = T.StructType(keys + list(WEIGHTS_SCHEMA.fields))
    start = {(*k, None) if not parts else k: np.asarray(w, float) for k, w in (start or {}).items()}
    # one row per tick that is too large for one task
    large = [] if small else blocks.where(F.col("blocks") > HELD_BLOCKS).select(*run_keys, "tick").distinct().collect()
    if not large:
        return _in_order(blocks, run_keys, schema, params, start, parts)
    done = []
    for run in blocks.select(*run_keys).distinct().collect() if run_keys else [()]:
        mine = blocks
        for k, v in zip(run_keys, run, strict=True):
            mine = mine.where(F.col(k).eqNullSafe(F.lit(v)))
        after = F.lit(True)
        for tick in [*sorted(r["tick"] for r in large if tuple(r)[:-1] == tuple(run)), None]:
            before = F.col("tick") < tick if tick is not None else F.lit(True)
            for r in _in_order(mine.where(after & before), run_keys, schema, params, start, parts).orderBy("tick").collect():
                done.append(tuple(r))
                start[(*run, r["without"] if parts else None)] = np.array(r["weights"])
            if tick is None:
                break
            for without in range(parts) if parts else [None]:
                used = mine.where((F.col("tick") == tick) & (F.col("part") != without if parts else F.lit(True)))
                if used.isEmpty():
                    continue
                w, rows, iterations = _together(used, start.get((*run, without)), params)
                start[(*run, without)] = w
                done.append((*run, *([without] if parts else []), tick, rows, iterations, w.tolist()))
            after = F.col("tick") > tick
    return spark.createDataFrame(done, schema)


def train_runs(examples: DataFrame, run_keys: list[str], params: SGDParams = SGDParams(),
               start: dict | None = None, order: list[str] = (), part: str | None = None, parts: int = 0) -> DataFrame:
    """Train one independent online run per value of ``run_keys``.

    ``examples`` has the run keys, tick, label and features (whose length is
    the run's dimension). Every run starts from zeros unless ``start`` maps a
    run-key tuple to starting weights; ``order`` names columns that tell the
    examples of a tick apart. Returns run keys, tick, rows, iterations,
    weights: one row per tick with examples.

    With ``part``, a column of numbers from 0 to ``parts`` - 1, each run is
    trained once without each of them, all over the same stored examples; the
    column ``without`` says which one was left out.
    """
    return train_blocks(example_blocks(examples, run_keys, order, part), run_keys, params, start, parts)


def read_committed(spark: SparkSession, weights_table: str) -> DataFrame | None:
    """The weights table written by an earlier run of the same job, if any."""
    try:
        return spark.read.schema(WEIGHTS_SCHEMA).parquet(weights_table)
    except AnalysisException:  # nothing committed yet
        return None


def margin_of(spark: SparkSession, features: Column | str, weights: Column | str) -> Column:
    """sum_i weights[i] * features[i] for two array columns of doubles."""
    config.ship_package(spark)
    return F.arrow_udf(margins, "double")(features, weights)


def weights_as_of(spark: SparkSession, examples: DataFrame, commits: DataFrame, dim: int) -> DataFrame:
    """Attach to each example the weights of the greatest committed tick below its tick.

    ``commits`` has one row per training tick. The as-of match is computed
    over distinct ticks only (a window over one row per second), which then
    carry their weights; that table is counted and broadcast only under the
    limit, salted by the example key above it.
    """
    from babelstream.operators.featurize import join_small

    ex_ticks = examples.select("tick").distinct().withColumn("is_commit", F.lit(0))
    cm_ticks = commits.select("tick").withColumn("is_commit", F.lit(1))
    w = Window.orderBy("tick", "is_commit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = (
        ex_ticks.unionByName(cm_ticks)
        .withColumn("weights_tick", F.max(F.when(F.col("is_commit") == 1, F.col("tick"))).over(w))
        .where(F.col("is_commit") == 0)
        .select("tick", "weights_tick")
        .join(commits.select(F.col("tick").alias("weights_tick"), "weights"), "weights_tick")
        .select("tick", "weights")
    )
    zeros = F.array_repeat(F.lit(0.0), dim)
    salt = [c for c in ("topic", "kafka_partition", "kafka_offset", "line_no") if c in examples.columns] or ["tick"]
    size = (8 * dim + 32) * ex_ticks.count() + 64
    return join_small(examples, seconds, size, "tick", salt, "left").withColumn("weights", F.coalesce(F.col("weights"), zeros))


def predict(df: DataFrame) -> DataFrame:
    """Add margin and prediction (1 if the margin is above 0, else 0)."""
    return df.withColumn("margin", margin_of(df.sparkSession, "features", "weights")).withColumn("prediction", (F.col("margin") > 0).cast("int"))
