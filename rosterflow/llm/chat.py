"""Chat conversations as training text, with attachments and a loss mask."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

# Tokens that attachments expand to: an image one for each square of so many
# pixels a side, audio so many a second, a document so many a page.
IMAGE_SQUARE, AUDIO_RATE, PAGE_TOKENS = 28, 25, 600

PART = "STRUCT<type: STRING, text: STRING, ref: STRING, width: INT, height: INT, seconds: DOUBLE, pages: INT>"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """``text`` without any control string: each ``<|`` gets a backslash between, as do those that have some already."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class PartVisitor:
    """Flattens the typed parts of one conversation in order.

    Text is escaped, neighbouring texts together, as a control string may be
    spread over several; every other part leaves a placeholder with its number,
    and a record of what it refers to and how many tokens it expands to."""

    attachments: list[dict] = field(default_factory=list)

    def flatten(self, parts: list[dict]) -> str:
        visitors = [(getattr(self, f"visit_{part['type']}", None), part) for part in parts]
        runs = groupby(visitors, key=lambda visited: visited[0] is None)
        return "".join(
            escape("".join(part["text"] or "" for _, part in run)) if texts else "".join(visit(part) for visit, part in run) for texts, run in runs)

    def visit_image(self, part: dict) -> str:
        squares = [max(1, math.ceil((part[side] or 0) / IMAGE_SQUARE)) for side in ("width", "height")]
        return self._placeholder("image", part, squares[0] * squares[1])

    def visit_audio(self, part: dict) -> str:
        return self._placeholder("audio", part, max(1, math.ceil((part["seconds"] or 0) * AUDIO_RATE)))

    def visit_document(self, part: dict) -> str:
        return self._placeholder("document", part, max(1, part["pages"] or 0) * PAGE_TOKENS)

    def _placeholder(self, kind: str, part: dict, tokens: int) -> str:
        self.attachments.append({"type": kind, "ref": part["ref"], "tokens": tokens})
        return f"<|{kind}_{len(self.attachments)}|>"


def format_turns(turns: list[dict]) -> dict:
    """One conversation as text, with its attachments and the spans that a model learns from."""
    visitor, out, at, learned = PartVisitor(), [], 0, []
    for turn in turns:
        role = turn["role"] or ""
        head = f"{BEGIN}{_role(role)}\n"
        body = visitor.flatten(turn["parts"] or [])
        if role == LEARNED_ROLE:
            learned.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out.append(f"{head}{body}{END}\n")
        at += len(out[-1])
    return {
        "formatted": "".join(out), "loss": learned, "attachments": visitor.attachments,
        "attachment_tokens": sum(a["tokens"] for a in visitor.attachments)}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation; placeholders stay as they are."""
    turns = []
    for turn in formatted.split(f"{END}\n")[:-1]:
        role, _, text = turn.removeprefix(BEGIN).partition("\n")
        turns.append((_read_role(role), unescape(text)))
    return turns


FORMATTED = (
    "conv_id BIGINT, formatted STRING, loss ARRAY<STRUCT<start: INT, end: INT>>, "
    "attachments ARRAY<STRUCT<type: STRING, ref: STRING, tokens: BIGINT>>, attachment_tokens BIGINT")
_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("attachments", pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))),
    ("attachment_tokens", pa.int64())])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation of ``turns`` (``conv_id``, ``turn``, ``role`` and ``text`` or ``parts``) as training text.

    ``parts`` is an array of typed parts (:data:`PART`); a ``text`` is one text
    part. Turns go by number; those of the same number by role and content, and
    ones without a number come first. A null text is empty, a null role has no
    name, a part of an unknown type counts as text, rows that repeat are kept,
    and rows without ``conv_id`` form one conversation. ``loss`` holds the spans
    of what the assistant says, in characters of ``formatted``. An empty table
    gives no rows."""
    if "parts" in turns.columns:
        parts = F.col("parts").cast(f"ARRAY<{PART}>")
    else:
        fields = [F.lit("text").alias("type"), F.col("text").cast("string").alias("text")]
        parts = F.array(F.struct(*fields, *[F.lit(None).alias(k) for k in ("ref", "width", "height", "seconds", "pages")])).cast(
            f"ARRAY<{PART}>")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), parts.alias("parts")).alias("said"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": c["conv_id"], **format_turns(c["turns"])} for c in batch.slice(start, 200).to_pylist()], _ARROW)

    return whole.mapInArrow(run, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: the number of turns, a
    digest of roles and texts, and length and digest of the text a model learns from."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "formatted", "loss")), strict=True):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                values = (conv, len(turns), sha256(said.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text))
                rows.append(dict(zip(schema.names, values, strict=True)))
            yield pa.RecordBatch.from_pylist(rows, schema)

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        run, "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT")
