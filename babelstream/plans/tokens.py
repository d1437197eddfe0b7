"""Token-level jobs: filter accounting, vocabulary coverage and corpus vocabularies.

Message tokens follow the streaming job (quote-stripped payload, text before
the first comma, split on single spaces, non-ASCII / social / any-``https``
tokens dropped). Corpus tokens follow the embedding job (stored values as they
are, a token dropped for ``https`` only when its last ``https`` starts at 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babelstream.functions import text as tx
from babelstream.operators.featurize import (
    explode_tokens,
    flag_known,
    join_small,
    kept_message_tokens,
    parse_lines,
    parsed_messages,
    raw_records,
)
from babelstream.operators.ordering import key_stats, with_positions
from babelstream.sources import tables as tb
from babelstream.sources.tables import DEFAULT_MODEL, RECORD_KEY
from babelstream.sources.vectors import load_model

MIN_COUNT = 5


def _top_ranked(df: DataFrame, order: list, top: int) -> DataFrame:
    """The first ``top`` rows in ``order``, ranked from 1.

    ``orderBy(...).limit`` plans a distributed top-k (each task keeps its best
    ``top`` rows), so only ``top`` rows per task are merged; the rank window
    then runs over those few rows.
    """
    best = df.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def explode_tokens_all(recs: DataFrame) -> DataFrame:
    """Every token (kept or not) of the comma-bearing records, with its position.

    Records without a comma explode to nothing; no filter precedes the
    explode, so the decoded line is computed once per record.
    """
    tokens = F.when(F.col("text").isNotNull(), tx.tokenize("text"))
    return recs.select(*RECORD_KEY, F.posexplode(tokens).alias("pos", "token"))


def token_drop_counts(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per topic: records, tokens, and how many each rule drops, keeps, leaves empty or finds known."""
    model = load_model(tb.word_vectors(spark, folder), model_id)
    recs = parse_lines(raw_records(tb.messages(spark, folder)), "strip")
    toks = explode_tokens_all(recs)
    toks = toks.withColumn("reason", tx.drop_reason(F.col("token")))
    kept = toks.withColumn("token", F.when(F.col("reason").isNull(), F.col("token")))
    flagged = flag_known(kept, model, salt_cols=[*RECORD_KEY, "pos"])
    is_kept = F.col("reason").isNull()
    return flagged.groupBy("topic").agg(
        F.count(F.when(F.col("pos") == 0, 1)).alias("records"),
        F.count("*").alias("tokens"),
        F.count(F.when(F.col("reason") == "non_ascii", 1)).alias("non_ascii"),
        F.count(F.when(F.col("reason") == "social", 1)).alias("social"),
        F.count(F.when(F.col("reason") == "https", 1)).alias("https"),
        F.count(F.when(is_kept, 1)).alias("kept"),
        F.count(F.when(is_kept & (F.col("token") == ""), 1)).alias("empty"),
        F.count(F.when(is_kept & F.col("known"), 1)).alias("known"),
    )


def _per_model(totals: DataFrame, models: list[str | None], counts: list[str], also: list[str]) -> DataFrame:
    """One row per model from a single row of ``totals``, where ``<count>_<i>`` belongs to the i-th model."""
    rows = [
        F.struct(F.lit(m).cast("string").alias("model_id"), *(F.col(f"{c}_{i}").alias(c) for c in counts), *also)
        for i, m in enumerate(models)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*").where(F.col("model_id").isNotNull())


def model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored model: kept tokens it knows, distinct ones, records it covers.

    A word has a flag per model that tells whether the model holds it. Tokens
    are counted per distinct token first, and only these counts meet the flags.
    Covered records are found by one row of flags per record, which stays in the
    partition of the record (unless the words exceed the broadcast limit).
    """
    wv = tb.word_vectors(spark, folder)
    recs = parse_lines(raw_records(tb.messages(spark, folder)), "strip")
    toks = explode_tokens_all(recs)
    kept = tx.keep_token(F.col("token"))
    models = sorted(r["model_id"] for r in wv.select("model_id").where("model_id IS NOT NULL").distinct().collect())  # one row per stored model
    models = models or [None]  # a plan needs one column at least
    has = {f"has_{i}": F.col("model_id") == F.lit(m).cast("string") for i, m in enumerate(models)}
    per_word = wv.groupBy(F.col("word").alias("token")).agg(*(F.bool_or(is_model).alias(c) for c, is_model in has.items()))
    stats = per_word.agg(F.count("*").alias("n"), F.sum(F.length("token")).alias("chars")).first()
    words_bytes = int(stats["n"] or 0) * (64 + 8 * len(models)) + int(stats["chars"] or 0)

    zero = F.lit(0).cast("long")
    counts = toks.where(kept).groupBy("token").agg(F.count("*").alias("n"))
    of_tokens = counts.join(per_word, "token", "left").agg(
        F.coalesce(F.sum("n"), zero).alias("tokens"),
        F.count("*").alias("distinct_tokens"),
        *(F.coalesce(F.sum(F.when(F.col(c), F.col("n"))), zero).alias(c.replace("has", "known")) for c in has),
        *(F.count_if(c).alias(c.replace("has", "distinct_known")) for c in has),
    )
    tagged = toks.withColumn("token", F.when(kept, F.col("token")))
    tagged = join_small(tagged, per_word, words_bytes, "token", salt_cols=[*RECORD_KEY, "pos"], how="left")
    of_records = tagged.groupBy(*RECORD_KEY).agg(*(F.bool_or(c).alias(c) for c in has)).agg(
        F.count("*").alias("records"), *(F.count_if(c).alias(c.replace("has", "covered")) for c in has)
    )
    known = _per_model(of_tokens, models, ["known", "distinct_known"], ["tokens", "distinct_tokens"])
    covered = _per_model(of_records, models, ["covered"], ["records"])
    return known.join(covered, "model_id").select(
        "model_id", "tokens", "known", "distinct_tokens", "distinct_known", "records", "covered",
        F.try_divide(F.col("known").cast("double"), F.col("tokens").cast("double")).alias("coverage"),
    )


def oov_top_tokens(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL, top: int = 50) -> DataFrame:
    """The most frequent non-empty kept tokens the model does not know."""
    model = load_model(tb.word_vectors(spark, folder), model_id)
    toks = kept_message_tokens(tb.messages(spark, folder)).where(F.col("token") != "")
    flagged = flag_known(toks, model, salt_cols=[*RECORD_KEY, "pos"]).where(~F.col("known"))
    counts = flagged.groupBy("token").agg(F.count("*").alias("n"))
    ranked = _top_ranked(counts, [F.desc("n"), F.asc("token")], top)
    return ranked.select("rank", "token", "n")


def token_frequency_by_label(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL,
                             top: int = 20) -> DataFrame:
    """The most frequent matched tokens per label, with their share of that label's matches."""
    model = load_model(tb.word_vectors(spark, folder), model_id)
    recs = parsed_messages(tb.messages(spark, folder))
    toks = explode_tokens(recs, [*RECORD_KEY, "label"], usable=F.col("label").isNotNull())
    matched = flag_known(toks, model, salt_cols=[*RECORD_KEY, "pos"]).where(F.col("known"))
    counts = matched.groupBy("label", "token").agg(F.count("*").alias("n"))
    totals = counts.groupBy("label").agg(F.sum("n").alias("_total"))
    # labels are only 0 and 1: one distributed top-k per label
    ranked = None
    for lab in (0.0, 1.0):
        part = _top_ranked(counts.where(F.col("label") == lab), [F.desc("n"), F.asc("token")], top)
        ranked = part if ranked is None else ranked.unionByName(part)
    return ranked.join(totals, "label").select(
        "label", "rank", "token", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def text_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and label: records and min/max/mean length in code points and tokens.

    Unusable records fall into a null-label group whose conditional counts are
    zero and which is dropped after the aggregation (a filter on a computed
    count, so nothing is pushed below it into the decoding).
    """
    recs = parse_lines(raw_records(tb.messages(spark, folder)), "strip")
    ok = F.col("label").isNotNull()
    chars = F.when(ok, F.length("text"))
    toks = F.when(ok, F.size(tx.tokenize("text")))
    sized = recs.select("topic", "label", chars.alias("chars"), toks.alias("tokens"))
    out = sized.groupBy("topic", "label").agg(
        F.count("chars").alias("records"),
        F.min("chars").cast("long").alias("min_chars"),
        F.max("chars").cast("long").alias("max_chars"),
        F.avg("chars").alias("mean_chars"),
        F.min("tokens").cast("long").alias("min_tokens"),
        F.max("tokens").cast("long").alias("max_tokens"),
        F.avg("tokens").alias("mean_tokens"),
    )
    return out.where(F.col("records") > 0)


def label_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw label field, how many records carry it and whether it is accepted."""
    recs = parse_lines(raw_records(tb.messages(spark, folder)), "strip")
    fields = recs.select(F.when(F.col("text").isNotNull(), tx.field("line", 1)).alias("label_field"))
    counts = fields.groupBy("label_field").agg(F.count("label_field").alias("records"))
    return counts.where(F.col("records") > 0).select(
        "label_field",
        "records",
        tx.binary_label("label_field").isNotNull().alias("accepted"),
        tx.finite_label_number("label_field").alias("value"),
    )


# --------------------------------------------------------------------------
# corpus vocabulary
# --------------------------------------------------------------------------


def corpus_tokens(lines: DataFrame, url_rule: str | None = "corpus", keep_cols: list[str] = ()) -> DataFrame:
    """Tokens the embedding job feeds to its fit, one row per occurrence.

    ``url_rule=None`` leaves the ``https`` rule out (both other rules apply).
    """
    df = lines.where(tx.has_comma("value")).select(*keep_cols, tx.field("value", 0).alias("text"))
    toks = df.select(*keep_cols, F.explode(tx.tokenize("text")).alias("token"))
    keep = ~tx.is_non_ascii(F.col("token")) & ~tx.is_social(F.col("token"))
    if url_rule == "corpus":
        keep = keep & ~tx.is_https_corpus(F.col("token"))
    elif url_rule == "stream":
        keep = keep & ~tx.is_https_stream(F.col("token"))
    return toks.where(keep)


def vocabulary(tokens: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """word, n: tokens seen at least ``min_count`` times."""
    return (
        tokens.groupBy(F.col("token").alias("word"))
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def corpus_vocabulary(spark: SparkSession, folder: str, min_count: int = MIN_COUNT) -> DataFrame:
    """The words an embedding fit on the whole corpus would keep, with their counts."""
    return vocabulary(corpus_tokens(tb.lines(spark, folder)), min_count)


def url_rule_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens the corpus job keeps but the stream drops for ``https``, with counts."""
    toks = corpus_tokens(tb.lines(spark, folder), url_rule=None)
    diff = toks.where(tx.is_https_stream(F.col("token")) & ~tx.is_https_corpus(F.col("token")))
    return diff.groupBy("token").agg(F.count("*").alias("n"))


def vocabulary_growth(spark: SparkSession, folder: str, fractions: tuple[float, ...] = (0.1, 0.2, 0.5, 1.0),
                      min_count: int = MIN_COUNT) -> DataFrame:
    """Vocabulary size of corpus prefixes, all prefixes counted in one pass.

    Every token occurrence carries its line's position; one aggregation by word
    counts its occurrences inside each prefix, then words reaching the minimum
    are counted per prefix.
    """
    lines = tb.lines(spark, folder)
    stats = key_stats(lines, "line_no")
    n = stats[2]
    sizes = [(f, (n * round(f * 1000)) // 1000) for f in fractions]
    pos = with_positions(lines.select("line_no", "value"), "line_no", stats=stats)
    toks = corpus_tokens(pos, keep_cols=["position"])
    per_word = toks.groupBy("token").agg(
        *[F.count(F.when(F.col("position") < size, 1)).alias(f"c{i}") for i, (_, size) in enumerate(sizes)]
    )
    counts = per_word.agg(
        *[F.count(F.when(F.col(f"c{i}") >= min_count, 1)).alias(f"w{i}") for i in range(len(sizes))]
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(float(f)).alias("fraction"), F.lit(size).cast("long").alias("prefix_rows"),
                         F.col(f"w{i}").cast("long").alias("num_words"))
                for i, (f, size) in enumerate(sizes)
            ]
        )
    )
    return counts.select(stack.alias("r")).select("r.*")
