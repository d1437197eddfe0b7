"""Train-then-test experiments on the corpus, one run or many in one plan.

A run is (training_seconds T, test_seconds E, model_id). With the default
slicing every run starts at the same line and a line's tick does not depend on
T, so runs share work:

* each model featurises the lines of its longest run once;
* each model trains once over its largest T, and a run with a shorter T takes
  the weights committed after its own last training tick (a prefix of the
  same sequence, from the same zero start);
* each test example is scored once per training length of its model and counted
  by second; runs are cut from those counts, and the windows, stop rule and
  matrix are evaluated partitioned by run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from babelstream import config
from babelstream.operators import learn, windows
from babelstream.operators.featurize import featurize, parse_lines
from babelstream.operators.replay import Slicing, positioned_lines, sent_lines
from babelstream.sources.vectors import VectorModel, load_model

RUN_KEYS = ["training_seconds", "test_seconds", "model_id"]
RUN_SCHEMA = T.StructType(
    [
        T.StructField("training_seconds", T.IntegerType()),
        T.StructField("test_seconds", T.IntegerType()),
        T.StructField("model_id", T.StringType()),
    ]
)
REPORT_SCHEMA_COLUMNS = [*RUN_KEYS, *windows.REPORT_COLUMNS]


def line_examples(sent: DataFrame, model: VectorModel, more: list[str] = ()) -> DataFrame:
    """Featurise sent lines from their payloads exactly as topic records are.

    Columns: line_no, tick, those named in ``more``, label, n_known, features.
    """
    recs = parse_lines(sent.withColumn("payload", F.col("payload").cast("binary")), "strip")
    recs = recs.select("line_no", "tick", *more, "text", "label")
    return featurize(recs, model, ["line_no", "tick", *more, "label"], usable=F.col("label").isNotNull())


def run_experiments(
    spark: SparkSession,
    lines: DataFrame,
    word_vectors: DataFrame,
    runs: list[tuple[int, int, str]],
    *,
    skip: int | None = None,
    rows_per_tick: int | None = None,
    max_iter: int = 50,
) -> DataFrame:
    """One report row per distinct run: RUN_KEYS and the report columns."""
    runs = sorted(set((int(t), int(e), str(m)) for t, e, m in runs))
    if not runs:
        return _empty_reports(spark)
    positioned, n = positioned_lines(lines)
    sl = Slicing.default(n, skip, rows_per_tick)
    work = config.work_dir(spark, "experiments")

    models = sorted({m for _, _, m in runs})
    loaded = {m: load_model(word_vectors, m) for m in models}
    span = {m: max(t + e for t, e, mm in runs if mm == m) for m in models}
    sent = sent_lines(positioned, sl, max(span.values())).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for m in models:
        ex = line_examples(sent.where(F.col("tick") < span[m]), loaded[m])
        parts.append(ex.withColumn("model_id", F.lit(m)))
    examples = parts[0]
    for p in parts[1:]:
        examples = examples.unionByName(p)
    examples.write.mode("overwrite").parquet(f"{work}/examples")
    sent.unpersist()
    for model in loaded.values():
        model.vectors.unpersist()
    examples = spark.read.parquet(f"{work}/examples")

    # train once per model over its longest training slice
    max_t = spark.createDataFrame(
        [(m, max(t for t, _, mm in runs if mm == m)) for m in models], "model_id string, max_t int"
    )
    train = examples.join(F.broadcast(max_t), "model_id").where(F.col("tick") < F.col("max_t"))
    commits = learn.train_runs(train, ["model_id"], learn.SGDParams(max_iter=max_iter), order=["line_no"])
    commits.write.mode("overwrite").parquet(f"{work}/weights")
    commits = spark.read.parquet(f"{work}/weights")

    # Trained states are scored in chunks whose weight table is small enough to
    # broadcast: model_id has few values, so a shuffled join on it would send a
    # whole model's examples to one task.
    trained = sorted({(t, m) for t, _, m in runs})
    chunk = max(1, config.broadcast_limit(spark) // (8 * max(m.dim for m in loaded.values()) + 256))
    zeros = None
    for m, model in loaded.items():
        cond = F.col("model_id") == F.lit(m)
        zeros = F.when(cond, F.array_repeat(F.lit(0.0), model.dim)) if zeros is None else zeros.when(
            cond, F.array_repeat(F.lit(0.0), model.dim)
        )
    reports = []
    for i in range(0, len(trained), chunk):
        longest = [(t, m, max(e for tt, e, mm in runs if (tt, mm) == (t, m))) for t, m in trained[i : i + chunk]]
        part = spark.createDataFrame([r for r in runs if (r[0], r[2]) in trained[i : i + chunk]], RUN_SCHEMA)
        states = (
            spark.createDataFrame(longest, "training_seconds int, model_id string, longest int")
            .join(commits, "model_id", "left")
            .groupBy("training_seconds", "model_id", "longest")
            .agg(F.max_by("weights", F.when(F.col("tick") < F.col("training_seconds"), F.col("tick"))).alias("weights"))
        )
        test = examples.join(F.broadcast(states), "model_id").where(
            (F.col("tick") >= F.col("training_seconds")) & (F.col("tick") < F.col("training_seconds") + F.col("longest"))
        )
        scored = learn.predict(test.withColumn("weights", F.coalesce(F.col("weights"), zeros)))
        by_second = windows.tick_counts(scored, ["training_seconds", "model_id"])
        counts = by_second.join(part, ["training_seconds", "model_id"]).where(F.col("tick") < F.col("training_seconds") + F.col("test_seconds"))
        win = windows.sliding_counts(counts, F.col("test_seconds"), RUN_KEYS)
        reports.append(windows.evaluate_runs(part, win, RUN_KEYS).select(*REPORT_SCHEMA_COLUMNS))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _empty_reports(spark: SparkSession) -> DataFrame:
    schema = (
        "training_seconds int, test_seconds int, model_id string, stop_tick bigint, true_it bigint, "
        "true_en bigint, false_it bigint, false_en bigint, tot_test bigint, true_pos bigint, accuracy double"
    )
    return spark.createDataFrame([], schema)


REPORT_KEY = ["training_seconds", "test_seconds", "model_folder"]


def _model_folder(model_id: Column) -> Column:
    """A folder name for every model id, the empty one too."""
    return F.concat(F.lit("model-"), model_id)


def store_reports(reports: DataFrame, root: str) -> None:
    """Store reports by their two durations and model, replacing older ones of the same run.

    Dynamic partition overwrite replaces exactly the runs present in
    ``reports``; other stored reports stay.
    """
    (
        reports.withColumn("model_folder", _model_folder(F.col("model_id")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*REPORT_KEY)
        .parquet(root)
    )


def store_report_texts(reports: DataFrame, root: str) -> None:
    """The seven-line text form, one folder per run."""
    (
        reports.select("training_seconds", "test_seconds", _model_folder(F.col("model_id")).alias("model_folder"), windows.report_text().alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*REPORT_KEY)
        .text(root)
    )


def read_reports(spark: SparkSession, root: str, runs: list[tuple[int, int, str]]) -> DataFrame:
    """The stored reports of the given (training seconds, test seconds, model) runs; only their folders are read."""
    wanted = spark.createDataFrame(runs, "training_seconds int, test_seconds int, model_id string").distinct()
    wanted = wanted.select("training_seconds", "test_seconds", _model_folder(F.col("model_id")).alias("model_folder"))
    return spark.read.parquet(root).join(F.broadcast(wanted), REPORT_KEY).drop("model_folder")
