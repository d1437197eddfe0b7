"""Usability checks of records and lines, in the streaming job's order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babelstream.functions import text as tx
from babelstream.operators.featurize import flag_known, parse_lines
from babelstream.sources.vectors import VectorModel

STATUSES = ["null_payload", "no_comma", "no_known_token", "bad_label", "ok"]


def record_status(recs: DataFrame, keys: list[str], model: VectorModel) -> DataFrame:
    """keys, status: the first check each row fails, or ``ok``.

    ``recs`` has one row per key and a ``payload`` column (binary, may be
    null). Checks in order: null_payload, no_comma (of the quote-stripped
    decoded payload), no_known_token (no kept token is a word of the model),
    bad_label (field 2, trimmed, is not 0 or 1), else ok. Known tokens are
    counted by exploding each comma-bearing row's tokens, flagging model words
    and regrouping by the key, which reuses the key's partitioning.
    """
    parsed = parse_lines(recs, "strip")
    base = parsed.select(
        *keys,
        F.col("payload").isNull().alias("_null"),
        F.col("text").isNotNull().alias("_comma"),
        "label",
        "text",
    )
    group = [*keys, "_null", "_comma", "label"]
    toks = base.select(*group, F.explode_outer(F.when(F.col("_comma"), tx.tokenize("text"))).alias("token"))
    toks = toks.withColumn("token", F.when(tx.keep_token(F.col("token")), F.col("token")))
    flagged = flag_known(toks, model, salt_cols=list(keys))
    per_row = flagged.groupBy(*group).agg(F.count(F.when(F.col("known"), 1)).alias("n_known"))
    status = (
        F.when(F.col("_null"), F.lit("null_payload"))
        .when(~F.col("_comma"), F.lit("no_comma"))
        .when(F.col("n_known") == 0, F.lit("no_known_token"))
        .when(F.col("label").isNull(), F.lit("bad_label"))
        .otherwise(F.lit("ok"))
    )
    return per_row.select(*keys, status.alias("status"))


INGEST_STATUSES = ["null_payload", "bad_encoding", "not_json", "empty", "no_comma", "bad_label", "ok"]


def ingest_status(recs: DataFrame) -> DataFrame:
    """Decode payloads as JSON string literals and classify them.

    Adds line (null unless it parsed), text and label (null unless ok),
    msg_key as text and status, the first failing check of: null_payload,
    bad_encoding, not_json, empty, no_comma, bad_label; else ok.
    """
    raw = F.col("payload").cast("string")
    valid = tx.is_valid_utf8("payload")
    line = F.when(valid, tx.json_string_value(raw))
    label = tx.binary_label(tx.field("line", 1))
    status = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(~valid, F.lit("bad_encoding"))
        .when(F.col("line").isNull(), F.lit("not_json"))
        .when(F.col("line") == "", F.lit("empty"))
        .when(~tx.has_comma("line"), F.lit("no_comma"))
        .when(label.isNull(), F.lit("bad_label"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return (
        recs.withColumn("line", line)
        .withColumn("status", status)
        .withColumn("text", F.when(ok, tx.field("line", 0)))
        .withColumn("label", F.when(ok, label))
        .withColumn("msg_key", tx.lenient_utf8("msg_key"))
    )
