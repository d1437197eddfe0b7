"""What the trained classifier has learnt: word scores, tagged lines, its learning curve, and old reports beside new ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream import config
from babelstream.functions import text as tx
from babelstream.operators import learn
from babelstream.operators.featurize import explode_tokens, join_small, parse_lines
from babelstream.operators.replay import Slicing, positioned_lines, sent_lines
from babelstream.plans.experiments import line_examples
from babelstream.plans.reports import parse_reports
from babelstream.plans.runs import experiment_grid, online_train
from babelstream.sources import tables as tb
from babelstream.sources.tables import DEFAULT_MODEL
from babelstream.sources.vectors import load_model

CELLS = ["true_it", "true_en", "false_it", "false_en"]


def _doubles(values: list[float]) -> str:
    """SQL for an array of doubles."""
    return "array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")"


def word_language_scores(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """word, score: how far the classifier's last weights take each word as English (above 0) or Italian.

    The margin of a message is the sum of the scores of its known tokens.
    """
    model = load_model(tb.word_vectors(spark, folder), model_id)
    last = online_train(spark, folder, model_id).agg(F.max_by("weights", "tick").alias("weights")).first()
    weights = F.expr(_doubles(last["weights"] or [0.0] * model.dim))  # as many numbers as a vector has
    vector = F.transform("vector", lambda x: x.cast("double"))
    return model.vectors.select("word", (learn.margin_of(spark, vector, weights) / model.dim).alias("score"))


def corpus_language_tags(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Every corpus line with its known tokens, own label, and the classifier's probability of English and prediction.

    Lines are read as their replayed payloads would be; one without a comma is
    all text. Lines without a known token get no probability or prediction.
    """
    work = config.work_dir(spark, "language-tags")
    word_language_scores(spark, folder, model_id).write.parquet(f"{work}/scores")
    scores = spark.read.parquet(f"{work}/scores").withColumnRenamed("word", "token")
    size = scores.agg(F.coalesce(F.sum(F.length("token") + 64), F.lit(0))).first()[0]

    payload = tx.json_string_literal(tx.rstrip_whitespace("value")).cast("binary")
    lines = parse_lines(tb.lines(spark, folder).select("line_no", payload.alias("payload")), "strip")
    tokens = explode_tokens(lines.withColumn("text", F.coalesce("text", "line")), ["line_no"])
    found = (
        join_small(tokens, scores, size, "token", ["line_no", "pos"])
        .groupBy("line_no")
        .agg(F.count("*").cast("int").alias("n_known"), F.sum("score").alias("margin"))
    )
    return lines.select("line_no", "label").join(found, "line_no", "left").select(
        "line_no",
        F.coalesce("n_known", F.lit(0)).alias("n_known"),
        "label",
        (1 / (1 + F.exp(-F.col("margin")))).alias("probability"),
        (F.col("margin") > 0).cast("int").alias("prediction"),
    )


def _log_loss(margin: Column, label: Column) -> Column:
    """-ln of the probability of the label, without overflow."""
    against = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def learning_curve(spark: SparkSession, folder: str, training_seconds: int = 30, test_seconds: int = 30,
                   model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Accuracy and log loss on the whole test slice after 0, 1, 2, ... seconds of training."""
    model = load_model(tb.word_vectors(spark, folder), model_id)
    positioned, n = positioned_lines(tb.lines(spark, folder))
    sent = sent_lines(positioned, Slicing.default(n), training_seconds + test_seconds)
    path = config.work_dir(spark, "learning-curve")
    line_examples(sent, model).write.parquet(path)
    examples = spark.read.parquet(path)

    train = examples.where(F.col("tick") < training_seconds)
    commits = sorted(learn.train_runs(train, [], order=["line_no"]).collect(), key=lambda r: r["tick"])  # one row per second
    steps = []
    for k in range(training_seconds + 1):
        done = [c for c in commits if c["tick"] < k]
        steps.append((k, sum(c["rows"] for c in done), len(done)))

    # every example meets each state of the weights within its own row
    states = np.array([[0.0] * model.dim] + [c["weights"] for c in commits])

    @F.arrow_udf("array<double>")
    def margins(features: pa.Array) -> pa.Array:
        found = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, states.shape[1]) @ states.T
        return pa.ListArray.from_arrays(np.arange(len(features) + 1, dtype=np.int32) * len(states), found.ravel())

    results = (
        examples.where(F.col("tick") >= training_seconds)
        .select("label", F.posexplode(margins("features")).alias("state", "margin"))
        .groupBy("state")
        .agg(
            F.count("*").alias("scored"),
            F.count_if((F.col("margin") > 0).cast("int") == F.col("label")).alias("correct"),
            F.avg(_log_loss(F.col("margin"), F.col("label"))).alias("log_loss"),
        )
    )
    rows = spark.createDataFrame(steps, "training_seconds int, trained long, state int").join(results, "state", "left")
    scored, correct = (F.coalesce(c, F.lit(0)).cast("long") for c in ("scored", "correct"))
    return rows.select(
        "training_seconds", "trained", scored.alias("scored"), correct.alias("correct"), (F.col("correct") / F.col("scored")).alias("accuracy"), "log_loss"
    )


def grid_vs_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell of a new experiment grid beside the newest complete archived report of the same durations.

    An archived cell of -1 was never seen; it counts as 0, and total and
    accuracy are computed anew.
    """
    keys = ["training_seconds", "test_seconds"]
    known = [F.greatest(F.col(c), F.lit(0)) for c in CELLS]
    archived = (
        parse_reports(tb.report_files(spark, folder))
        .where("complete")
        .select(*keys, "path", "modified_at", sum(known[1:], known[0]).alias("total"), (known[0] + known[1]).alias("right"))
        .groupBy(*keys)
        .agg(F.max_by(F.struct("path", "total", "right"), F.struct("modified_at", "path")).alias("best"))
    )
    cells = experiment_grid(spark, folder).select(*keys, "tot_test", "accuracy")
    old = F.try_divide(F.col("best.right").cast("double"), F.col("best.total").cast("double"))
    return cells.join(archived, keys, "left").select(
        *keys,
        "tot_test",
        "accuracy",
        F.col("best.path").alias("archived_path"),
        F.col("best.total").alias("archived_total"),
        old.alias("archived_accuracy"),
        (F.col("accuracy") - old).alias("difference"),
    )
