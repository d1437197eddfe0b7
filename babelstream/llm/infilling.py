"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

The cuts fall after whole tokens, so tokens must be counted and found again.
Texts are therefore cut into chunks where a rolling hash of the last bytes says
so: passages that texts share give the same chunks, wherever they stand. What a
chunk adds to the counts is worked out once and kept by its content; the counts
of a text's chunks, joined at their boundaries, lead to the chunk of each cut.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from babelstream.config import ship_package
from babelstream.llm.documents import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# A chunk ends where so many bits of the rolling hash are zero: every 1024 bytes on average.
CHUNK_BITS = 10
_GEAR = np.random.default_rng(31).integers(0, 2**32, 256, np.uint32)

# Bytes of chunks that a Python worker keeps.
HELD_BYTES = 64_000_000

_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_COUNTED = (np.arange(256) & 0xC0) != 0x80  # one byte of every character


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end. Whether one ends at a byte depends on that byte and the 31 before it."""
    rolling = _GEAR[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        rolling[step:] += rolling[:-step] << np.uint32(step)
    ends = (np.flatnonzero(rolling[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) + 1).tolist()
    return [*ends, len(text)]


@dataclass(frozen=True, slots=True)
class Summary:
    """What a chunk tells about any text that it stands in."""

    word_ends: np.ndarray  # places inside the chunk where a word is followed by white space
    characters: int
    opens_blank: bool
    ends_blank: bool

    @classmethod
    def of(cls, chunk: bytes) -> Summary:
        data = np.frombuffer(chunk, np.uint8)
        blank = _BLANK[data]
        ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        return cls(ends.astype(np.uint32), int(_COUNTED[data].sum()), bool(blank[0]), bool(blank[-1]))


class Summaries(dict):
    """Summaries by chunk; a chunk is found by its whole content, never by its hash alone."""

    held = 0

    def __missing__(self, chunk: bytes) -> Summary:
        if self.held > HELD_BYTES:
            self.clear()
            self.held = 0
        self.held += len(chunk)
        self[chunk] = found = Summary.of(chunk)
        return found


@cache
def summaries() -> Summaries:
    """The summaries of a Python worker, which serves many tasks."""
    return Summaries()


class Tokens:
    """The tokens of a text: each is a word with the white space before it, or white space at the end."""

    def __init__(self, text: bytes):
        self.chunks = [text[a:b] for a, b in pairwise([0, *chunk_ends(text)])] if text else []
        held = summaries()
        self.found = [held[c] for c in self.chunks]
        # a chunk's last token is whole if white space or nothing comes next; at the end of a text, white space is a token too
        nexts = [s.opens_blank for s in self.found[1:]]
        whole = [not s.ends_blank and after for s, after in zip(self.found, nexts, strict=False)] + [True] * bool(text)
        self.before = [0, *accumulate(len(s.word_ends) + w for s, w in zip(self.found, whole, strict=True))]
        self.characters = [0, *accumulate(s.characters for s in self.found)]

    def __len__(self) -> int:
        return self.before[-1]

    def characters_until(self, tokens: int) -> int:
        """The characters of the first ``tokens`` tokens."""
        if not tokens:
            return 0
        i = bisect_left(self.before, tokens) - 1
        inside = tokens - self.before[i] - 1
        ends = self.found[i].word_ends
        if inside == len(ends):
            return self.characters[i + 1]
        part = np.frombuffer(self.chunks[i], np.uint8, int(ends[inside]))
        return self.characters[i] + int(_COUNTED[part].sum())


def token_cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """The number of tokens, and the characters before each of two cuts, given as any whole numbers."""
    rows = []
    for t, a, b in zip(text, one.to_pylist(), other.to_pylist(), strict=True):
        tokens = Tokens(t.as_buffer().to_pybytes() if t.is_valid else b"")
        n = len(tokens)
        rows.append((n, *(tokens.characters_until(k) for k in sorted((a % (n + 1), b % (n + 1))))))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.array(rows, np.int64).reshape(-1, 3).T], ["n", "first", "second"])


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    one, two, three = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, three, two)).when(form == "spm", F.concat(two, three, one)).otherwise(output)


def fill_in_middle(
    docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut ``percent`` of the texts in three and move their middle to the end.

    Of these, ``suffix_first`` percent begin with the suffix (form ``spm``), the
    others with the prefix (``psm``); all other texts stay as they are
    (``plain``), and so do empty ones and those that contain a marker. Returns
    ``id_col``, ``n`` (tokens), ``form``, ``prefix_chars`` and ``middle_chars``
    (null if plain) and ``output`` of every row.

    All draws follow from ``seed`` and the id, or the text where there is no id.
    A null text is empty. Rows are cut one by one, so repeated rows give equal
    results; other columns are not read.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    name = F.coalesce(F.col(id_col).cast("string"), F.xxhash64(text_col).cast("string"))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(F.concat(F.lit(f"{seed}:"), name), 256).alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | marked | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    cuts = F.arrow_udf(token_cuts, "n long, first long, second long")
    cut = rows.select("id", "text", form.alias("form"), cuts("text", draws[0], draws[1]).alias("cut"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        F.col("id").alias(id_col),
        "cut.n",
        "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with digests of the training text and of the text restored from it."""
    return fill_in_middle(documents(spark, folder)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
