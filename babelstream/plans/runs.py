"""Training, scoring and evaluating runs over the topic dump and the corpus.

Over the topic dump, the training topic updates the model once per second of
traffic and every test record is scored with the weights committed before its
second. Over the corpus, an experiment replays a slice of lines and reports
the confusion matrix before the plateau stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babelstream import config
from babelstream.functions import text as tx
from babelstream.operators import learn, windows
from babelstream.operators.featurize import message_examples, parse_lines, raw_records
from babelstream.operators.quality import record_status
from babelstream.operators.replay import Slicing, phase_counts, positioned_lines, publish, replay, sent_lines
from babelstream.plans.experiments import (
    REPORT_SCHEMA_COLUMNS,
    line_examples,
    read_reports,
    run_experiments,
    store_report_texts,
    store_reports,
)
from babelstream.sources import tables as tb
from babelstream.sources.tables import DEFAULT_MODEL
from babelstream.sources.vectors import VectorModel, load_model, models_with_vectors

GRID_TRAINING = (5, 15, 20, 30)
GRID_TEST = (2, 5, 10, 15, 20, 30)
FORM_RANGE = (2, 30)
# What tells the examples of one topic apart.
MESSAGE_ORDER = ["kafka_partition", "kafka_offset"]
# Buckets of matched-token counts: label, lowest and highest count (None: no upper end).
LENGTH_BUCKETS = [("1", 1, 1), ("2-3", 2, 3), ("4-7", 4, 7), ("8-15", 8, 15), ("16+", 16, None)]


# --------------------------------------------------------------------------
# the topic dump: train, score, window
# --------------------------------------------------------------------------


def _examples_table(spark: SparkSession, folder: str, model: VectorModel, work: str) -> DataFrame:
    """Featurise the dump once and keep it as a table both phases read."""
    ex = message_examples(tb.messages(spark, folder), model)
    ex.write.mode("overwrite").parquet(f"{work}/examples")
    return spark.read.parquet(f"{work}/examples")


def train_examples(examples: DataFrame, weights_table: str, max_iter: int = 50) -> DataFrame:
    """Train on the training topic, one batch per tick, and commit each tick to ``weights_table`` before the next.

    A rerun resumes after the newest committed tick from its weights, so a job
    that ends midway keeps its finished ticks, and none is trained or committed
    twice.
    """
    spark = examples.sparkSession
    committed = learn.read_committed(spark, weights_table)
    train, start = examples.where(F.col("topic") == "training"), {}
    last = committed.orderBy(F.desc("tick")).limit(1).collect() if committed is not None else []
    if last:
        train = train.where(F.col("tick") > last[0]["tick"])
        start = {(): last[0]["weights"]}
    blocks = learn.example_blocks(train, [], MESSAGE_ORDER)
    ticks = sorted(blocks.select("tick", "blocks").distinct().collect())  # one row per second
    for tick, n in ticks:
        now = blocks.where(F.col("tick") == tick)
        commit = learn.train_blocks(now, [], learn.SGDParams(max_iter=max_iter), start, small=n <= learn.HELD_BLOCKS).toArrow()  # one row
        spark.createDataFrame(commit, learn.WEIGHTS_SCHEMA).coalesce(1).write.mode("append").parquet(weights_table)
        start = {(): commit["weights"][0].as_py()}
    if not ticks and committed is None:
        spark.createDataFrame([], learn.WEIGHTS_SCHEMA).write.mode("append").parquet(weights_table)
    return spark.read.schema(learn.WEIGHTS_SCHEMA).parquet(weights_table)


def score_examples(examples: DataFrame, commits: DataFrame, dim: int) -> DataFrame:
    """Test examples with margin and prediction from the weights before their tick."""
    spark = examples.sparkSession
    test = examples.where(F.col("topic") == "test")
    return learn.predict(learn.weights_as_of(spark, test, commits, dim))


def _scored(spark: SparkSession, folder: str, model_id: str) -> DataFrame:
    model = load_model(tb.word_vectors(spark, folder), model_id)
    work = config.work_dir(spark, "online")
    ex = _examples_table(spark, folder, model, work)
    model.vectors.unpersist()
    learn.train_runs(ex.where(F.col("topic") == "training"), [], order=MESSAGE_ORDER).write.parquet(f"{work}/weights")
    return score_examples(ex, spark.read.parquet(f"{work}/weights"), model.dim)


def online_train(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL,
                 weights_table: str | None = None) -> DataFrame:
    """tick, rows, iterations, weights: one committed weight vector per training second."""
    model = load_model(tb.word_vectors(spark, folder), model_id)
    work = config.work_dir(spark, "online-train")
    ex = _examples_table(spark, folder, model, work)
    model.vectors.unpersist()
    return train_examples(ex, weights_table or f"{work}/weights").select("tick", "rows", "iterations", "weights")


def online_score(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL,
                 predictions_table: str | None = None) -> DataFrame:
    """kafka_partition, kafka_offset, tick, label, margin, prediction for every test example.

    Predictions are published to ``predictions_table`` partitioned by tick with
    dynamic overwrite, so publishing a tick again replaces it.
    """
    scored = _scored(spark, folder, model_id).select(
        "kafka_partition", "kafka_offset", "tick", "label", "margin", "prediction"
    )
    table = predictions_table or config.work_dir(spark, "predictions")
    scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("tick").parquet(table)
    published = spark.read.parquet(table)
    return published.select(
        "kafka_partition", "kafka_offset", F.col("tick").cast("long"), "label", "margin", "prediction"
    )


def sliding_confusion(spark: SparkSession, folder: str, test_seconds: int = 30,
                      model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Prediction counts per cell over windows of ``test_seconds`` sliding by one second."""
    _check_positive(test_seconds=test_seconds)
    scored = online_score(spark, folder, model_id)
    return windows.sliding_counts(windows.tick_counts(scored), test_seconds)


def window_accuracy_series(spark: SparkSession, folder: str, test_seconds: int = 30,
                           model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per window end tick: the four cells of that window, their total and accuracy."""
    win = sliding_confusion(spark, folder, test_seconds, model_id)
    cells = win.groupBy("tick").agg(
        *[
            F.coalesce(F.sum(F.when((F.col("label") == lab) & (F.col("prediction") == p), F.col("n"))), F.lit(0))
            .cast("long")
            .alias(name)
            for name, (lab, p) in windows.CELLS.items()
        ]
    )
    total = F.col("true_it") + F.col("false_it") + F.col("false_en") + F.col("true_en")
    return cells.select(
        "tick",
        "true_it",
        "true_en",
        "false_it",
        "false_en",
        total.alias("total"),
        F.try_divide((F.col("true_it") + F.col("true_en")).cast("double"), total.cast("double")).alias("accuracy"),
    )


def misclassified_messages(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Test records scored wrongly, with their key and tweet text."""
    wrong = _scored(spark, folder, model_id).where(F.col("prediction") != F.col("label"))
    recs = parse_lines(raw_records(tb.messages(spark, folder).where(F.col("topic") == "test")), "strip")
    recs = recs.select("kafka_partition", "kafka_offset", tb.utf8_text("msg_key").alias("msg_key"), "text")
    return wrong.join(recs, ["kafka_partition", "kafka_offset"]).select(
        "kafka_partition", "kafka_offset", "tick", "label", "prediction", "margin", "msg_key", "text"
    )


def accuracy_by_text_length(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Test accuracy and mean |margin| per bucket of known-token count."""
    scored = _scored(spark, folder, model_id)
    bucket = None
    for name, lo, hi in LENGTH_BUCKETS:
        cond = F.col("n_known") >= lo if hi is None else F.col("n_known").between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    out = scored.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"),
        F.avg(F.abs("margin")).alias("mean_abs_margin"),
    )
    return out.select(
        "bucket", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"), "mean_abs_margin"
    )


def tick_accuracy(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per test second: scored records, correct ones and accuracy, without windowing.

    The unsmoothed companion of the sliding windows: it shows which seconds of
    test traffic the model gets wrong.
    """
    scored = online_score(spark, folder, model_id)
    out = scored.groupBy("tick").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"),
    )
    return out.withColumn("accuracy", F.col("correct") / F.col("rows"))


def weight_drift(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per training second: how far its batch moved the weights (Euclidean distance and norm).

    Large steps late in training show the step-size restart of every batch at
    work; the window runs over one row per committed second.
    """
    commits = online_train(spark, folder, model_id)
    prev = F.lag("weights").over(Window.orderBy("tick"))
    step = F.aggregate(
        F.zip_with("weights", F.coalesce(prev, F.array_repeat(F.lit(0.0), F.size("weights"))), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    norm = F.aggregate(F.transform("weights", lambda a: a * a), F.lit(0.0), lambda acc, x: acc + x)
    return commits.select("tick", "rows", "iterations", F.sqrt(step).alias("step"), F.sqrt(norm).alias("norm"))


# --------------------------------------------------------------------------
# evaluation of window counts
# --------------------------------------------------------------------------


def _check_positive(**values: int) -> None:
    for name, v in values.items():
        if v is None or int(v) < 1:
            raise ValueError(f"{name} must be a positive integer, got {v!r}")


def stand_in_windows(spark: SparkSession, folder: str, test_seconds: int, model_id: str) -> DataFrame:
    """Window counts of a fixed rule (predict 1 when the first feature is positive) on test examples."""
    model = load_model(tb.word_vectors(spark, folder), model_id)
    ex = message_examples(tb.messages(spark, folder).where(F.col("topic") == "test"), model)
    preds = ex.select("tick", "label", (F.col("features")[0] > 0).cast("int").alias("prediction"))
    return windows.sliding_counts(windows.tick_counts(preds), test_seconds)


def run_evaluation(spark: SparkSession, folder: str, training_seconds: int = 30, test_seconds: int = 30,
                   model_id: str = DEFAULT_MODEL, report_root: str | None = None) -> DataFrame:
    """Stop tick, confusion matrix before it and accuracy for one run's window counts.

    The report is stored under its two durations and model (replacing an older
    one), together with its seven-line text form.
    """
    _check_positive(training_seconds=training_seconds, test_seconds=test_seconds)
    keys = ["training_seconds", "test_seconds"]
    win = stand_in_windows(spark, folder, test_seconds, model_id)
    win = win.withColumn("training_seconds", F.lit(training_seconds)).withColumn("test_seconds", F.lit(test_seconds))
    runs = spark.createDataFrame([(training_seconds, test_seconds)], "training_seconds int, test_seconds int")
    start = windows.phase_start(tb.messages(spark, folder), "test")
    report = windows.evaluate_runs(runs, win, keys, since=start).select(*keys, *windows.REPORT_COLUMNS)
    root = report_root or config.work_dir(spark, "reports")
    store_reports(report.withColumn("model_id", F.lit(model_id)), f"{root}/table")
    stored = read_reports(spark, f"{root}/table", [(training_seconds, test_seconds, model_id)])
    store_report_texts(stored, f"{root}/text")
    return stored.select(*keys, *windows.REPORT_COLUMNS)


def confusion_snapshot(spark: SparkSession, folder: str, test_seconds: int = 30,
                       model_id: str = DEFAULT_MODEL) -> DataFrame:
    """The confusion matrix of the single window just before the stop."""
    _check_positive(test_seconds=test_seconds)
    # the evaluation reads the windows several times; without a table, each would featurise the messages again
    table = f"{config.work_dir(spark, 'snapshot')}/windows"
    stand_in_windows(spark, folder, test_seconds, model_id).write.parquet(table)
    win = spark.read.parquet(table).withColumn("test_seconds", F.lit(test_seconds))
    runs = spark.createDataFrame([(test_seconds,)], "test_seconds int")
    start = windows.phase_start(tb.messages(spark, folder), "test")
    report = windows.evaluate_runs(runs, win, ["test_seconds"], mode="snapshot", since=start)
    return report.select(
        "test_seconds", "stop_tick", "snapshot_tick", "true_it", "true_en", "false_it", "false_en",
        "tot_test", "true_pos", "accuracy",
    )


# --------------------------------------------------------------------------
# experiments on the corpus
# --------------------------------------------------------------------------


def topic_replay(spark: SparkSession, folder: str, training_seconds: int = 30, test_seconds: int = 30,
                 out_root: str | None = None, servers: str | None = None) -> DataFrame:
    """The lines sent to each topic with their tick and JSON payload.

    The payloads are published (to the broker at ``servers`` or, without one,
    to per-topic folders) and the lines sent per phase are counted.
    """
    _check_positive(training_seconds=training_seconds, test_seconds=test_seconds)
    sent = replay(tb.lines(spark, folder), training_seconds, test_seconds)
    root = out_root or config.work_dir(spark, "replay")
    publish(sent, f"{root}/topics" if not servers else None, servers)
    phase_counts(sent).write.mode("overwrite").parquet(f"{root}/phase_counts")
    return sent


def experiment(spark: SparkSession, folder: str, training_seconds: int = 30, test_seconds: int = 30,
               model_id: str = DEFAULT_MODEL, report_root: str | None = None) -> DataFrame:
    """One train-then-test run on the corpus; its report is stored under its durations and model."""
    _check_positive(training_seconds=training_seconds, test_seconds=test_seconds)
    rep = run_experiments(
        spark, tb.lines(spark, folder), tb.word_vectors(spark, folder), [(training_seconds, test_seconds, model_id)]
    )
    root = report_root or config.work_dir(spark, "reports")
    store_reports(rep, f"{root}/table")
    return read_reports(spark, f"{root}/table", [(training_seconds, test_seconds, model_id)]).select(*REPORT_SCHEMA_COLUMNS)


def experiment_grid(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL,
                    trainings: tuple[int, ...] = GRID_TRAINING, tests: tuple[int, ...] = GRID_TEST,
                    report_root: str | None = None) -> DataFrame:
    """Every (training, test) cell of the grid as an independent run from zero weights."""
    runs = [(t, e, model_id) for t in trainings for e in tests]
    rep = run_experiments(spark, tb.lines(spark, folder), tb.word_vectors(spark, folder), runs)
    root = report_root or config.work_dir(spark, "reports")
    store_reports(rep, f"{root}/table")
    stored = read_reports(spark, f"{root}/table", runs)
    store_report_texts(stored, f"{root}/text")
    return stored.select("training_seconds", "test_seconds", *windows.REPORT_COLUMNS)


def cross_validation(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL, folds: int = 5) -> DataFrame:
    """Test every line behind the embedding prefix once, each with weights learnt without its own fold.

    Folds are consecutive parts of equal length. All are trained side by side
    over one stored copy of the examples.
    """
    _check_positive(folds=folds)
    model = load_model(tb.word_vectors(spark, folder), model_id)
    positioned, n = positioned_lines(tb.lines(spark, folder))
    sl = Slicing.default(n)
    left = n - sl.skip
    sent = sent_lines(positioned, sl, -(-left // sl.rows_per_tick))
    fold = F.floor(folds * (F.col("position") - sl.skip) / max(1, left)).cast("int")
    work = config.work_dir(spark, "cross-validation")
    line_examples(sent.withColumn("fold", fold), model, ["fold"]).write.parquet(f"{work}/examples")
    model.vectors.unpersist()
    examples = spark.read.parquet(f"{work}/examples")

    # two branches read them, and the folds are trained once
    learn.train_runs(examples, [], order=["line_no"], part="fold", parts=folds).write.parquet(f"{work}/weights")
    commits = spark.read.parquet(f"{work}/weights")
    # one row per fold
    last = commits.groupBy(F.col("without").alias("fold")).agg(F.max_by("weights", "tick").alias("weights"), F.sum("rows").alias("trained"))
    scored = learn.predict(
        examples.join(F.broadcast(last.select("fold", "weights")), "fold", "left").withColumn(
            "weights", F.coalesce("weights", F.array_repeat(F.lit(0.0), model.dim))
        )
    )
    report = windows.with_report(windows.cell_counts(scored.groupBy("fold", "label", "prediction").agg(F.count("*").alias("n")), ["fold"]))
    every = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    zero = F.lit(0).cast("long")
    return every.join(last.select("fold", "trained"), "fold", "left").join(report, "fold", "left").select(
        "fold",
        F.coalesce("trained", zero).alias("trained"),
        F.coalesce("tot_test", zero).alias("scored"),
        *(F.coalesce(c, zero).alias(c) for c in ("true_it", "false_it", "false_en", "true_en")),
        "accuracy",
    )


def model_comparison(spark: SparkSession, folder: str, training_seconds: int = 30,
                     test_seconds: int = 30) -> DataFrame:
    """The same experiment with every stored model that has vectors."""
    wv = tb.word_vectors(spark, folder)
    info = models_with_vectors(wv)
    models = [r["model_id"] for r in info.select("model_id").collect()]  # one row per stored model
    rep = run_experiments(spark, tb.lines(spark, folder), wv, [(training_seconds, test_seconds, m) for m in models])
    return rep.join(info, "model_id").select(
        "model_id", "vector_size", "num_words", "stop_tick", "true_it", "true_en", "false_it", "false_en",
        "tot_test", "true_pos", "accuracy",
    )


def web_experiment(spark: SparkSession, folder: str, report_root: str | None = None,
                   default_model: str = DEFAULT_MODEL) -> DataFrame:
    """Validate form and grid requests, run each distinct valid one once, report per request.

    Each newly computed report replaces the stored report of the same durations
    and model, and is returned from the store.
    """
    lo, hi = FORM_RANGE
    req = tb.run_requests(spark, folder)
    wv = tb.word_vectors(spark, folder)
    trimmed = F.regexp_replace(F.col("model_id"), r"(?U)^\s+|\s+$", "")
    model = F.when(trimmed.isNull() | (trimmed == ""), F.lit(default_model)).otherwise(trimmed)
    known = wv.select(F.col("model_id").alias("model"), F.lit(True).alias("_known")).distinct()
    checked = req.select("request_id", "training_seconds", "test_seconds", model.alias("model")).join(
        known, "model", "left"
    )
    def bad(c: str):
        return F.col(c).isNull() | (F.col(c) < lo) | (F.col(c) > hi)

    reason = (
        F.when(bad("training_seconds"), F.lit("training_seconds"))
        .when(bad("test_seconds"), F.lit("test_seconds"))
        .when(F.col("_known").isNull(), F.lit("model"))
    )
    checked = checked.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    runs = [
        (r["training_seconds"], r["test_seconds"], r["model"])
        for r in checked.where("valid").select("training_seconds", "test_seconds", "model").distinct().collect()
    ]  # distinct valid parameter sets, bounded by the form's ranges and the stored models
    rep = run_experiments(spark, tb.lines(spark, folder), wv, runs)
    if runs:
        root = report_root or config.work_dir(spark, "reports")
        store_reports(rep, f"{root}/table")
        rep = read_reports(spark, f"{root}/table", runs)
    rep = rep.withColumnRenamed("model_id", "model")
    out = checked.join(rep, ["training_seconds", "test_seconds", "model"], "left")
    valid = F.col("valid")
    return out.select(
        "request_id",
        "valid",
        "reason",
        "model",
        *[F.when(valid, F.col(c)).alias(c) for c in windows.REPORT_COLUMNS],
    )


def line_quarantine(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL,
                    quarantine_path: str | None = None) -> DataFrame:
    """Every corpus line with the first check its replayed payload fails."""
    lines = tb.lines(spark, folder)
    payload = tx.json_string_literal(tx.rstrip_whitespace("value")).cast("binary")
    recs = lines.select("line_no", payload.alias("payload"))
    model = load_model(tb.word_vectors(spark, folder), model_id)
    out = record_status(recs, ["line_no"], model)
    path = quarantine_path or config.work_dir(spark, "line-quarantine")
    out.where(F.col("status") != "ok").write.mode("overwrite").parquet(path)
    return out


def split_leakage(spark: SparkSession, folder: str, training_seconds: int = 30, test_seconds: int = 30) -> DataFrame:
    """Test-slice lines whose exact line already appeared in the prefix or training slice."""
    positioned, n = positioned_lines(tb.lines(spark, folder))
    sl = Slicing.default(n)
    train_end = sl.skip + training_seconds * sl.rows_per_tick
    test_end = train_end + test_seconds * sl.rows_per_tick
    lines = positioned.select("line_no", "position", tx.rstrip_whitespace("value").alias("line")).where(
        F.col("line") != ""
    )
    earlier = (
        lines.where(F.col("position") < train_end)
        .groupBy("line")
        .agg(F.min("position").alias("_first_pos"), F.min("line_no").alias("first_match"))
    )
    test = lines.where((F.col("position") >= train_end) & (F.col("position") < test_end))
    hit = test.join(earlier, "line")
    phase = F.when(F.col("_first_pos") < sl.skip, F.lit("prefix")).otherwise(F.lit("training"))
    tick = F.floor((F.col("position") - sl.skip) / sl.rows_per_tick).cast("long")
    return hit.select("line_no", tick.alias("tick"), "first_match", phase.alias("phase"))

