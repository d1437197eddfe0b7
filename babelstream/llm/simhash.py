"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints within a bit distance are found by a ring of segments: if two
fingerprints differ in at most ``distance`` bits, then from some segment on,
going round the ring, the first l segments differ in at most l * distance /
segments bits, for every l. The leading segments whose budget is below one bit
must be equal and form the join key; the later budgets prune the rest before
the whole distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.config import ship_package
from babelstream.llm.documents import documents
from babelstream.llm.groups import connected, stored
from babelstream.llm.words import Words, slices

BITS = 64
SEED = 42
SEGMENTS = 7

# Keys shared by more fingerprints than this are linked without comparing pairs.
CROWD = 4000


def fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    """The 64-bit SimHash of every text.

    Shingles are ``shingle`` consecutive words in lower-case ASCII joined by one
    space, repeats included; a shorter text is one shingle, a text without words
    has fingerprint 0. A bit is set if it is set in over half of the hashes.
    """
    words = Words(texts, lower_ascii=True)
    sizes = words.ends - words.starts
    # the words again, with exactly one space after each
    at = np.concatenate(([0], np.cumsum(sizes + 1)))
    keep = np.repeat(words.starts - at[:-1], sizes + 1) + np.arange(at[-1])
    line = words.buffer[keep].copy()
    line[at[1:] - 1] = 32
    line = line.tobytes()
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    begins, ends = at[:-1].tolist(), (at[1:] - 1).tolist()
    for i, (first, count) in enumerate(zip(words.first.tolist(), words.counts.tolist(), strict=False)):
        if not count:
            continue
        size = min(shingle, count)
        n = count - size + 1
        hashes = np.fromiter(
            (digest(line[a:b], SEED) for a, b in zip(begins[first : first + n], ends[first + size - 1 : first + count], strict=True)), np.uint64, n
        )
        set_bits = np.zeros(BITS, np.int64)
        for k in range(0, n, 65_536):
            part = hashes[k : k + 65_536].view(np.uint8).reshape(-1, 8)
            set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * set_bits > n, bitorder="little").view(np.uint64)[0]
    return out


def with_fingerprint(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (a long) of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [fingerprints(texts[part], shingle) for part in slices(texts)]
            prints = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def chain_masks(start: int, segments: int) -> list[int]:
    """Masks of the first 1, 2, ... segments from ``start`` on, going round."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks, mask = [], 0
    for k in range(segments):
        at = (start + k) % segments
        mask |= (1 << edges[at + 1]) - (1 << edges[at])
        masks.append(_signed(mask))
    return masks


def near_links(prints: DataFrame, distance: int, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``prints``, best a stored table, has distinct ``fingerprint`` values and their ``id``. Pairs are
    compared within a key. Where over ``crowd`` fingerprints share a key (near
    copies of one document), each is tied to the smallest id around every value
    one bit away instead: that connects what two bits connect, without pairs.
    """
    if not 0 <= distance < segments:
        raise ValueError("distance must be below the number of segments")
    equal = max(k for k in range(1, segments + 1) if k * distance < segments)
    chains = [chain_masks(i, segments) for i in range(segments)]
    keys = [F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(c[equal - 1])).alias("key")) for i, c in enumerate(chains)]
    keyed = prints.select("id", "fingerprint", F.inline(F.array(*keys)))
    # most keys belong to one fingerprint and are dropped here
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    keyed = stored(keyed.join(sizes, ["start", "key"]), "shared")
    sparse = keyed.where(F.col("n") <= crowd) if distance == 2 else keyed
    a, b = sparse.alias("a"), sparse.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    within = F.lit(False)
    for i, masks in enumerate(chains):
        budget = F.lit(True)
        for k in range(equal, segments):
            budget &= F.bit_count(differing.bitwiseAND(F.lit(masks[k]))) * segments <= (k + 1) * distance
        within |= (F.col("a.start") == i) & budget
    links = a.join(
        b,
        (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & within & (F.bit_count(differing) <= distance),
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    if distance != 2:
        return links
    around = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << i)) for i in range(BITS)))
    near = (
        keyed.where(F.col("n") > crowd)
        .select("id", "fingerprint")
        .distinct()
        .select("id", F.explode(F.transform(around, lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("value"))
    )
    hubs = near.groupBy("value").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return links.union(near.join(hubs, "value").where("id != hub").select("id", "hub"))


def near_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links. Null and empty
    texts have fingerprint 0 and are linked like any other. Rows that share an
    id are linked only if their fingerprints are. A row without an id takes the component of its
    fingerprint, null if no other row has that one. Other columns are not read.
    """
    prints = stored(with_fingerprint(docs, shingle, id_col, text_col), "fingerprints")
    first = stored(prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    roots = connected(near_links(first, distance))
    component = first.join(roots, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(component, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest id stays.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = near_groups(docs, shingle, distance, id_col, text_col)
    return docs.join(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), id_col, "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_groups(documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
