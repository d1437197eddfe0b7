"""Stored word-vector models: validation, vocabulary overlap, building and corpus export."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream import config
from babelstream.operators.ordering import key_stats, with_positions
from babelstream.functions import text as tx
from babelstream.operators.replay import Slicing
from babelstream.plans.experiments import run_experiments
from babelstream.plans.tokens import MIN_COUNT
from babelstream.sources import tables as tb
from babelstream.sources.vectors import list_models, read_vectors, save_metadata, save_vectors

DEFAULT_DIMS = (5, 10, 100)
SEED = 42
FIT_PARTITIONS = 4


def vector_model_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per model id in metadata or vectors: counts, bad lengths, non-finite vectors and an ok flag."""
    meta = tb.vector_models(spark, folder).select("model_id", "vector_size", "num_words")
    wv = tb.word_vectors(spark, folder)
    # metadata has one row per stored model; the join lets adaptive execution
    # broadcast it after measuring it
    tagged = wv.join(meta.select("model_id", F.col("vector_size").alias("_size")), "model_id", "left")
    bad_len = F.col("_size").isNull() | (F.size("vector") != F.col("_size"))
    non_finite = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    stats = tagged.groupBy("model_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("word").alias("distinct_words"),
        F.count(F.when(bad_len, 1)).alias("bad_length"),
        F.count(F.when(non_finite, 1)).alias("non_finite"),
    )
    out = meta.withColumn("in_metadata", F.lit(True)).join(stats, "model_id", "full")
    zero = F.lit(0).cast("long")
    out = out.select(
        "model_id",
        F.coalesce("in_metadata", F.lit(False)).alias("in_metadata"),
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_words", zero).alias("distinct_words"),
        F.coalesce("bad_length", zero).alias("bad_length"),
        F.coalesce("non_finite", zero).alias("non_finite"),
        "vector_size",
        "num_words",
    )
    ok = (
        F.col("in_metadata")
        & (F.col("rows") > 0)
        & (F.col("rows") == F.col("distinct_words"))
        & (F.col("distinct_words") == F.col("num_words"))
        & (F.col("bad_length") == 0)
        & (F.col("non_finite") == 0)
    )
    return out.withColumn("ok", F.coalesce(ok, F.lit(False)))


def model_vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every pair of stored models a < b: their word counts, shared words and Jaccard index.

    Words are grouped by the set of models holding them, so pairs are formed
    per distinct model set (weighted by its word count), never per word.
    """
    words = tb.word_vectors(spark, folder).select("model_id", "word").dropDuplicates(["model_id", "word"])
    sizes = words.groupBy("model_id").agg(F.count("*").alias("words"))
    sets = words.groupBy("word").agg(F.array_sort(F.collect_set("model_id")).alias("models"))
    per_set = sets.groupBy("models").agg(F.count("*").alias("n"))
    pairs = per_set.select(
        F.explode(
            F.filter(
                F.flatten(F.transform("models", lambda a: F.transform("models", lambda b: F.struct(a.alias("a"), b.alias("b"))))),
                lambda p: p["a"] < p["b"],
            )
        ).alias("p"),
        "n",
    )
    shared = pairs.groupBy(F.col("p.a").alias("model_a"), F.col("p.b").alias("model_b")).agg(
        F.sum("n").alias("shared")
    )
    ids = sorted(r["model_id"] for r in sizes.select("model_id").collect())  # one row per stored model
    all_pairs = spark.createDataFrame(
        [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :]], "model_a string, model_b string"
    )
    out = (
        all_pairs.join(shared, ["model_a", "model_b"], "left")
        .join(sizes.select(F.col("model_id").alias("model_a"), F.col("words").alias("words_a")), "model_a")
        .join(sizes.select(F.col("model_id").alias("model_b"), F.col("words").alias("words_b")), "model_b")
    )
    shared_c = F.coalesce("shared", F.lit(0)).cast("long")
    return out.select(
        "model_a",
        "model_b",
        "words_a",
        "words_b",
        shared_c.alias("shared"),
        (shared_c / (F.col("words_a") + F.col("words_b") - shared_c)).alias("jaccard"),
    )


def corpus_prefix_export(spark: SparkSession, folder: str, sizes: tuple[int, ...] | None = None,
                         out_root: str | None = None) -> DataFrame:
    """The first N lines for each prefix size N, written as text datasets named by size.

    Each dataset is range-partitioned on position and sorted within
    partitions, so its part files concatenate in line order.
    """
    lines = tb.lines(spark, folder)
    stats = key_stats(lines, "line_no")
    n = stats[2]
    sizes = sizes or (n // 10, n)
    pos = with_positions(lines.select("line_no", "value"), "line_no", stats=stats)
    root = out_root or config.work_dir(spark, "corpus")
    parts = []
    for size in sorted(set(int(s) for s in sizes)):
        prefix = pos.where(F.col("position") < size)
        (
            prefix.repartitionByRange("position")
            .sortWithinPartitions("position")
            .select("value")
            .write.mode("overwrite")
            .text(f"{root}/dataset_{size}")
        )
        parts.append(prefix.select(F.lit(size).cast("long").alias("prefix_rows"), "position", "line_no", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def embedding_build(spark: SparkSession, folder: str, pairs: list[tuple[int, int]] | None = None,
                    seed: int = SEED, out_root: str | None = None, num_partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Fit skip-gram word2vec models on corpus prefixes and store vectors and metadata.

    Each (N, d) fits on the tokens of the first N lines (minimum count 5,
    window 5, step 0.025, one iteration). The returned rows are read back from
    the stored metadata; a model built before is replaced. A prefix without any
    word that occurs five times gives a model of no words, which has metadata only. ``num_partitions``
    sets the fit's parallelism and changes the vectors learnt, so its default
    depends on neither the corpus nor the cluster. Spark ML assembles the vocabulary and its vectors on the driver, so the
    vocabulary-by-d matrix must fit there.
    """
    lines = tb.lines(spark, folder)
    stats = key_stats(lines, "line_no")
    n = stats[2]
    pairs = pairs or [(n, d) for d in DEFAULT_DIMS]
    root = out_root or config.work_dir(spark, "models")
    pos = with_positions(lines.select("line_no", "value"), "line_no", stats=stats)
    for size in sorted({s for s, _ in pairs}):
        prefix = pos.where(F.col("position") < size)
        sentences = prefix.where(tx.has_comma("value")).select(
            tx.kept_tokens(tx.tokenize(tx.field("value", 0)), url_rule="corpus").alias("tokens")
        ).persist()
        tokens = sentences.select(F.explode("tokens").alias("token"))
        trainable = not tokens.groupBy("token").count().where(F.col("count") >= MIN_COUNT).isEmpty()
        for s, d in pairs:
            if s != size:
                continue
            if not trainable:  # a fit needs one word that is frequent enough
                none = [(f"{s}_{d}", s, d, 0)]
                save_metadata(spark.createDataFrame(none, "model_id string, corpus_rows long, vector_size int, num_words long"), root)
                continue
            w2v = Word2Vec(
                vectorSize=d, minCount=MIN_COUNT, windowSize=5, stepSize=0.025, maxIter=1, seed=seed,
                numPartitions=num_partitions, inputCol="tokens", outputCol="vec",
            )
            model = w2v.fit(sentences)
            vecs = model.getVectors().select(
                F.lit(f"{s}_{d}").alias("model_id"), "word", vector_to_array("vector", "float32").alias("vector")
            )
            save_vectors(vecs, root)
            stored = spark.read.parquet(f"{root}/vectors").where(F.col("model_id") == f"{s}_{d}")
            meta = stored.agg(F.count("*").alias("num_words")).select(
                F.lit(f"{s}_{d}").alias("model_id"),
                F.lit(s).cast("long").alias("corpus_rows"),
                F.lit(d).alias("vector_size"),
                "num_words",
            )
            save_metadata(meta, root)
        sentences.unpersist()
    built = [f"{s}_{d}" for s, d in pairs]
    listed = list_models(spark, root).where(F.col("model_id").isin(built))
    return listed.select(
        F.col("model_id").cast("string"),
        F.col("corpusRows").cast("long").alias("corpus_rows"),
        F.col("vectorSize").cast("int").alias("vector_size"),
        F.col("numWords").cast("long").alias("num_words"),
    )


def embedding_study(spark: SparkSession, folder: str, seed: int = SEED, out_root: str | None = None) -> DataFrame:
    """Accuracy of the experiment with word vectors of several corpus and vector sizes, built from the embedding prefix.

    Corpus sizes are a tenth, a fifth and all of the lines that experiments
    leave out. ``majority_share`` is what always naming the more frequent
    language would reach.
    """
    lines = tb.lines(spark, folder)
    prefix = Slicing.default(key_stats(lines, "line_no")[2]).skip
    tenth, fifth = prefix // 10, prefix // 5
    pairs = sorted({(tenth, 5), (tenth, 100), (fifth, 100), (prefix, 5), (prefix, 10), (prefix, 100)})
    root = out_root or config.work_dir(spark, "embedding-study")
    models = embedding_build(spark, folder, pairs, seed, root)
    fitted = [r["model_id"] for r in models.where("num_words > 0").collect()]  # one row per pair
    reports = run_experiments(spark, lines, read_vectors(spark, root), [(30, 30, m) for m in fitted]) if fitted else run_experiments(spark, lines, lines, [])
    out = models.join(reports, "model_id", "left")
    cells = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("true_it", "true_en", "false_it", "false_en", "tot_test", "true_pos")]
    larger = F.greatest(F.col("true_it") + F.col("false_it"), F.col("true_en") + F.col("false_en"))
    return out.select("corpus_rows", "vector_size", "num_words", *cells, "accuracy").withColumn(
        "majority_share", F.try_divide(larger.cast("double"), F.col("tot_test").cast("double"))
    )
