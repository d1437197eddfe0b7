"""Formatting conversations for training, and reading them back.

A ``Template`` states the text around each turn and which roles may follow
which. A finite-state machine walks the turns of a conversation in order and
emits text segments, each with a flag that says whether the loss counts there.
Both directions stream over sorted rows, so a task holds a batch of rows, not
a conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from babelstream.config import ship_package

ROWS = 5_000


@dataclass(frozen=True)
class Template:
    """The format of a conversation.

    A turn is written as ``open``, role, ``middle``, text, ``close``. A
    backslash precedes every marker that occurs inside a role or text, and
    every backslash, so a marker without one always is a marker. ``follows``
    gives the roles that may follow each role; "" is the start.
    """

    open: str = "### "
    middle: str = ": "
    close: str = " </turn>\n"
    learn: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def __post_init__(self) -> None:
        marks = [self.open.strip(), self.middle.strip(), self.close.strip()]
        if not all(marks) or "\\" in "".join(marks):
            raise ValueError("markers need a visible character and no backslash")

    def quote(self, text: str, *markers: str) -> str:
        inside = "|".join(re.escape(m.strip()) for m in (self.open, self.close, *markers))
        return re.sub(rf"\\|{inside}", lambda m: "\\" + m[0], text)

    @staticmethod
    def unquote(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def turn(self) -> re.Pattern[str]:
        """One formatted turn, with its quoted role and text."""
        quoted = r"((?:[^\\]|\\.)*?)"
        return re.compile(re.escape(self.open) + quoted + re.escape(self.middle) + quoted + re.escape(self.close), re.DOTALL)


TEMPLATE = Template()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema
        )


def segments_of(turns: Iterable[tuple[str | None, str | None]], template: Template) -> Iterator[tuple[int, str, bool, bool]]:
    """(turn number, segment, loss, valid) for the turns of one conversation."""
    state, valid = "", True
    for number, (role, text) in enumerate(turns):
        role, text = role or "", text or ""
        valid = valid and role in template.follows.get(state, ())
        state = role
        yield number, template.open + template.quote(role, template.middle) + template.middle, False, valid
        yield number, template.quote(text), role in template.learn, valid
        yield number, template.close, False, valid


def format_chats(
    turns: DataFrame,
    template: Template = TEMPLATE,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per text segment of every formatted conversation.

    Columns: ``id_col``, ``turn_no`` (from 0), ``segment``, ``loss`` (whether
    training learns the segment) and ``valid`` (false from the first turn whose
    role may not stand there). Joined in row order, the segments are the
    formatted conversation.

    Turns are taken by ``turn_col`` (null first), ties by role and text, and
    repeated rows are turns of their own. A null role or text is written as
    empty. Rows without an id form one conversation. Other columns are not read.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    out = rows.select("id", F.lit(0).alias("turn_no"), F.lit("").alias("segment"), F.lit(True).alias("loss"), F.lit(True).alias("valid")).schema
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = groupby(_rows(batches), key=lambda row: row[0])
        yield from _batches(
            ((chat, *segment) for chat, own in chats for segment in segments_of(((r[2], r[3]) for r in own), template)), schema
        )

    return rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").mapInArrow(run, out).withColumnRenamed("id", id_col)


def digest(segments: Iterable[tuple[str, bool]], template: Template) -> tuple[int, str, int, str, int]:
    """Turns, their digest, learnt characters, their digest and all characters of one formatted conversation.

    The turns are parsed from the joined text; only the learnt text comes from
    the flags.
    """
    turn, rest = template.turn(), ""
    turns, learnt, chars = 0, 0, 0
    turns_sha, learnt_sha = hashlib.sha256(), hashlib.sha256()
    for text, loss in segments:
        chars += len(text)
        rest += text
        if loss:
            plain = template.unquote(text)
            learnt += len(plain)
            learnt_sha.update(plain.encode("utf-8", "surrogatepass"))
        if text == template.close:
            while found := turn.match(rest):
                role, said = map(template.unquote, found.groups())
                turns_sha.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                turns += 1
                rest = rest[found.end() :]
    if rest:
        raise ValueError("the formatted text does not end with a whole turn")
    return turns, turns_sha.hexdigest(), learnt, learnt_sha.hexdigest(), chars


def read_back(segments: DataFrame, template: Template = TEMPLATE, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: digests of the turns that its formatted text holds.

    ``segments`` comes straight from ``format_chats``, whose row order it needs.
    """
    rows = segments.select(F.col(id_col).alias("id"), "segment", "loss", "valid")
    out = rows.select(
        "id",
        F.lit(0).cast("long").alias("n_turns"),
        F.lit("").alias("turns_sha256"),
        F.lit(0).cast("long").alias("loss_chars"),
        F.lit("").alias("loss_sha256"),
        F.lit(0).cast("long").alias("formatted_chars"),
        F.lit(True).alias("valid"),
    ).schema
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chats() -> Iterator[tuple]:
            for chat, own in groupby(_rows(batches), key=lambda row: row[0]):
                valid = [True]

                def parts(own=own, valid=valid) -> Iterator[tuple[str, bool]]:
                    for _, segment, loss, fits in own:
                        valid[0] = fits
                        yield segment, loss

                yield (chat, *digest(parts(), template), valid[0])

        yield from _batches(chats(), schema)

    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)
