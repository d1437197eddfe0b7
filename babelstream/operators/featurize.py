"""From topic records and corpus lines to labelled, pooled feature vectors.

The plan is: decode and parse each record with column expressions, explode its
kept tokens, look every token up in the model's vectors (broadcast hash join
when the model's measured size allows it, a salted shuffle join otherwise),
then add up the vectors of each record. A broadcast lookup leaves the tokens of
a record side by side, so they are added up where they are, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from babelstream import config
from babelstream.functions import text as tx
from babelstream.functions.arrays import floats, run_sums
from babelstream.sources.tables import RECORD_KEY, distinct_records, record_lines
from babelstream.sources.vectors import VectorModel

# compares bytes: a string search skips what follows an invalid lead byte
HAS_COMMA = "contains(payload, X'2C')"

EXAMPLE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "tick", "label", "n_known", "features"]


def join_small(big: DataFrame, small: DataFrame, small_bytes: int, on: str, salt_cols: list[str],
               how: str = "inner") -> DataFrame:
    """Equi-join a large relation with a small one on ``on``, skew-safe either way.

    Below the broadcast limit the small side is broadcast (no shuffle, and a
    hot key costs nothing). Above it, each big-side row gets a salt from a
    hash of ``salt_cols`` (deterministic, so a retried task salts identically)
    and the small side is replicated once per salt value, so one frequent key
    cannot pile a third of all rows onto one reducer.
    """
    spark = big.sparkSession
    if small_bytes <= config.broadcast_limit(spark):
        return big.join(F.broadcast(small), on, how)
    buckets = config.salt_buckets(spark)
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    replicated = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")


def lookup(tokens: DataFrame, model: VectorModel, salt_cols: list[str], token_col: str = "token",
           how: str = "inner") -> DataFrame:
    """Join token rows with the model's vectors on the exact word."""
    vectors = model.vectors.withColumnRenamed("word", token_col)
    return join_small(tokens, vectors, model.size_bytes, token_col, salt_cols, how)


def flag_known(tokens: DataFrame, model: VectorModel, salt_cols: list[str], token_col: str = "token") -> DataFrame:
    """Add ``known``: whether the token is a word of the model."""
    words = model.vectors.select(F.col("word").alias(token_col), F.lit(True).alias("known"))
    words_bytes = model.size_bytes // max(1, model.dim)
    out = join_small(tokens, words, words_bytes, token_col, salt_cols, "left")
    return out.withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


def _record_starts(keys: pa.RecordBatch) -> np.ndarray:
    """The first row of every run of rows with equal ``keys``, where nulls are equal."""
    n = keys.num_rows
    new = np.zeros(n, bool)
    new[0] = True
    for column in keys.columns:
        now, before = column.slice(1), column.slice(0, n - 1)
        differ = pc.or_(pc.fill_null(pc.not_equal(now, before), False), pc.xor(pc.is_null(now), pc.is_null(before)))
        new[1:] |= differ.to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def packed(model: VectorModel) -> VectorModel:
    """The model with each vector as the bytes of its floats.

    A lookup copies a vector for every token; bytes are copied whole, an array
    number by number. Missing numbers count as 0.
    """
    spark = model.vectors.sparkSession
    config.ship_package(spark)

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        numbers = pc.fill_null(vectors.flatten(), 0.0).to_numpy(zero_copy_only=False).astype(np.float32)
        ends = np.append(0, np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False)))
        return pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(4 * ends.astype(np.int32)), pa.py_buffer(numbers)])

    # a cached model lies in many small partitions
    together = model.vectors.coalesce(spark.sparkContext.defaultParallelism)
    return replace(model, vectors=together.select("word", pack("vector").alias("vector")))


def pool(joined: DataFrame, keys: list[str], dim: int, pooling: str = "dim") -> DataFrame:
    """One row per record from its looked-up tokens: n_known and the pooled features.

    ``vector`` comes from a :func:`packed` model. Rows with equal ``keys`` must
    lie next to each other in their partition.
    ``dim`` divides the component sums by the vector size (the streaming job's
    pooling), ``known`` by the number of matched tokens (a true mean) and
    ``sum`` leaves them as sums.
    """
    if pooling not in ("dim", "known", "sum"):
        raise ValueError(f"unknown pooling {pooling!r}")
    config.ship_package(joined.sparkSession)
    data = joined.select(*keys, "vector")
    schema = T.StructType([*(data.schema[k] for k in keys), T.StructField("n_known", T.IntegerType()), T.StructField("features", T.ArrayType(T.DoubleType()))])
    arrow = to_arrow_schema(schema)

    def rows(records: pa.RecordBatch, counts: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        by = {"dim": float(dim), "known": counts[:, None], "sum": 1.0}[pooling]
        ends = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * dim)
        features = pa.ListArray.from_arrays(ends, pa.array((sums / by).ravel()))
        columns = [*records.columns, pa.array(counts.astype(np.int32)), features]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the newest record, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            records = batch.select(keys)
            starts = _record_starts(records)
            vectors = floats(batch["vector"]).reshape(-1, dim)
            counts = np.diff(starts, append=batch.num_rows)
            sums = run_sums(vectors, counts)
            records = records.take(pa.array(starts))
            if last and last[0].to_pylist() == records.slice(0, 1).to_pylist():
                counts[0] += last[1][0]
                sums[0] += last[2][0]
            elif last:
                yield rows(*last)
            if len(starts) > 1:
                yield rows(records.slice(0, len(starts) - 1), counts[:-1], sums[:-1])
            last = records.slice(len(starts) - 1), counts[-1:], sums[-1:]
        if last:
            yield rows(*last)

    return data.mapInArrow(run, schema)


def explode_tokens(records: DataFrame, keys: list[str], text_col: str = "text", normalize: bool = False,
                   url_rule: str = "stream", usable: Column | None = None) -> DataFrame:
    """One row per kept token of each record, with its position.

    Rows where ``usable`` is false explode to nothing. Expressing the record
    filter this way (instead of a ``where`` before the explode) keeps the
    decoded line computed once per record: a pushed-down filter would copy the
    whole decoding chain into its predicate once per reference.
    """
    tokens = tx.tokenize(text_col)
    if usable is not None:
        tokens = F.when(usable, tokens)
    exploded = records.select(*keys, F.posexplode(tokens).alias("pos", "token"))
    kept = exploded.where(tx.keep_token(F.col("token"), url_rule))
    if normalize:
        kept = kept.withColumn("token", tx.normalize_token(F.col("token")))
    return kept


def featurize(records: DataFrame, model: VectorModel, keys: list[str], *, text_col: str = "text",
              pooling: str = "dim", normalize: bool = False, url_rule: str = "stream",
              usable: Column | None = None) -> DataFrame:
    """Pooled features of the usable records that have at least one known token.

    ``records`` holds one row per record with ``keys`` and ``text_col``; the
    keys (which should include the label) are carried to the output.
    """
    toks = explode_tokens(records, keys, text_col, normalize, url_rule, usable)
    joined = lookup(toks, packed(model), salt_cols=[*keys, "pos"])
    if model.size_bytes > config.broadcast_limit(records.sparkSession):
        # a shuffled lookup scatters the tokens of a record
        joined = joined.repartition(*keys).sortWithinPartitions(*keys)
    return pool(joined, keys, model.dim, pooling)


def raw_records(msgs: DataFrame, need_comma: bool = True) -> DataFrame:
    """Distinct non-null-payload records (key, ts, payload, msg_key).

    Cheap byte-level filters run before the de-duplication shuffle: copies of a
    record are identical, so filtering first only reduces the volume. A comma
    byte survives UTF-8 repair and quote deletion unchanged, so testing the raw
    bytes is exact, also after bytes that are not valid UTF-8.
    """
    df = msgs.where(F.col("payload").isNotNull())
    if need_comma:
        df = df.where(HAS_COMMA)
    return distinct_records(df.select(*RECORD_KEY, "ts", "payload", "msg_key"))


def parse_lines(df: DataFrame, decode: str = "strip", split: str = "positional") -> DataFrame:
    """Add line, text and a 0/1 label (null when the label is unusable)."""
    df = record_lines(df, decode)
    if split == "positional":
        text, label_field = tx.field("line", 0), tx.field("line", 1)
    elif split == "last":
        text, label_field = tx.before_last_comma("line"), tx.after_last_comma("line")
    else:
        raise ValueError(f"unknown split mode {split!r}")
    return df.withColumn("text", F.when(tx.has_comma("line"), text)).withColumn(
        "label", F.when(tx.has_comma("line"), tx.binary_label(label_field))
    )


def parsed_messages(msgs: DataFrame, decode: str = "strip", split: str = "positional") -> DataFrame:
    """Distinct records, decoded: topic, kafka_partition, kafka_offset, tick, text, label.

    ``label`` is null when the record is not usable (no comma, or a label
    that is not 0 or 1); callers keep usable rows with ``label IS NOT NULL``.
    """
    df = parse_lines(raw_records(msgs, need_comma=decode == "strip"), decode, split)
    return df.select(*RECORD_KEY, tx.tick_of("ts").alias("tick"), "text", "label")


def message_examples(msgs: DataFrame, model: VectorModel, *, decode: str = "strip", split: str = "positional",
                     normalize: bool = False, pooling: str = "dim") -> DataFrame:
    """Labelled examples of both topics: the streaming job's featurisation.

    Columns: topic, kafka_partition, kafka_offset, tick, label, n_known, features.
    """
    recs = parsed_messages(msgs, decode, split)
    out = featurize(
        recs, model, [*RECORD_KEY, "tick", "label"], pooling=pooling, normalize=normalize,
        usable=F.col("label").isNotNull(),
    )
    return out.select(*EXAMPLE_COLUMNS)


def kept_message_tokens(msgs: DataFrame) -> DataFrame:
    """Kept tokens of comma-bearing distinct records (label not checked).

    Columns: topic, kafka_partition, kafka_offset, pos, token.
    """
    df = parse_lines(raw_records(msgs), "strip")
    return explode_tokens(df, RECORD_KEY, usable=F.col("text").isNotNull())
