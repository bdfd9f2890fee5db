"""Repairs the structure of chat conversations with the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant
turns by turns, and no turn that is blank or repeats another. Its edits are the
lightest derivation of that structure: what is derived so far is an item with a
cost and an audit, the letters of its edits, and items are taken up in that
order until the whole conversation is derived (Knuth's generalisation of
Dijkstra's algorithm). Long conversations are derived in segments, whose
lightest derivations then take the place of single edits."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import run_folder

# Costs of keeping a turn, giving it another role, deleting it, inserting an
# empty one, and of a turn that stays without an end.
KEEP, REROLE, DELETE, INSERT, OPEN_END = 0, 2, 3, 2, 1

# What has been said last: nothing yet, system, user or assistant. A conversation
# may end where it began or after an assistant.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {BEGIN: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
SAID = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

SEGMENT_ROWS = 256
SPACES = " \t\n\x0b\f\r"


def _lightest(first: tuple, deduce, is_goal) -> tuple | None:
    """The (cost, rows, audit, state) of the lightest goal that can be deduced from ``first``.

    Every deduction raises (cost, rows), so an item taken from the agenda has its final cost and audit."""
    agenda, final = [first], set()
    while agenda:
        item = heapq.heappop(agenda)
        cost, rows, audit, state = item
        if (rows, state) in final:
            continue
        final.add((rows, state))
        if is_goal(rows, state):
            return item
        for more, further, letters, then in deduce(rows, state):
            heapq.heappush(agenda, (cost + more, rows + further, audit + letters, then))
    return None


@lru_cache(maxsize=100_000)
def segment_ways(turns: str) -> list[dict]:
    """The lightest edits of neighbouring turns between all pairs of states.

    ``turns`` has two characters for each turn: its role's initial, and ``!`` if it
    has to go, ``.`` if its end is missing, or a space. ``audit`` has two for each
    edit: its letter and the initial of the turn that it leaves, ``-`` for none."""
    count = len(turns) // 2

    def deduce(rows: int, state: int) -> Iterator[tuple]:
        for role in NEXT[state]:
            if role != "s":
                yield INSERT, 0, f"I{role}", SAID[role]
        if rows == count:
            return
        initial, fault = turns[2 * rows : 2 * rows + 2]
        yield DELETE, 1, "D-", state
        for role in NEXT[state] if fault != "!" else "":
            if role == initial:
                yield KEEP + OPEN_END * (fault == "."), 1, f"K{role}", SAID[role]
            elif role != "s":
                yield REROLE + OPEN_END * (fault == "."), 1, f"R{role}", SAID[role]

    found = []
    for start in range(4):
        for end in range(4):
            if way := _lightest((0, 0, "", start), deduce, lambda rows, state, end=end: rows == count and state == end):
                found.append({"from": start, "to": end, "cost": way[0], "audit": way[2]})
    return found


def conversation_edits(segments: list[list[dict]]) -> tuple[int, list[str]]:
    """Cost of the lightest edits of a whole conversation, and the edits of each of its segments."""

    def deduce(rows: int, state: int) -> Iterator[tuple]:
        for way in segments[rows] if rows < len(segments) else []:
            if way["from"] == state:
                yield way["cost"], 1, (way["audit"],), way["to"]

    cost, _, audits, _ = _lightest((0, 0, (), BEGIN), deduce, lambda rows, state: rows == len(segments) and state in (BEGIN, ASSISTANT))
    return cost, list(audits)


def order_turns(turns: DataFrame) -> DataFrame:
    """``turns`` in a stored table, with ``place``, their order within and across conversations.

    Rows are dealt out by ranges of conversation, turn, role and the first characters
    of the text, so that a very long conversation goes to many tasks."""
    keys = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    path = f"{run_folder(turns.sparkSession, 'conversations')}/turns"
    placed = rows.repartitionByRange(*keys, F.substring("text", 1, 40)).sortWithinPartitions(*keys, "text").withColumn(
        "place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    return turns.sparkSession.read.schema(placed.schema).parquet(path)


def mark_faults(placed: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``place``, ``initial`` of the role (``?`` for others) and ``fault`` of each turn.

    The first that holds counts: ``blank``; ``duplicate`` of an earlier role and text; ``truncated``, without a mark at its end."""
    said = F.trim(F.col("text"), F.lit(SPACES))
    rows = placed.select(
        "conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("digest"),
        (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("open"))
    first = rows.where("NOT blank").groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    return rows.join(first, "place", "left").select(
        "conv_id", "turn", "place", F.when(F.col("initial").isin(*SAID), F.col("initial")).otherwise("?").alias("initial"),
        F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated").alias("fault"))


_SEGMENT = (
    "conv_id BIGINT, segment BIGINT, place BIGINT, turns STRING, "
    "ways ARRAY<STRUCT<from: INT, to: INT, cost: BIGINT, audit: STRING>>")
_WAYS = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))


def derive_segments(faults: DataFrame) -> DataFrame:
    """The lightest edits of each conversation's segments, of at most :data:`SEGMENT_ROWS` turns."""
    letters = F.concat("initial", F.when(F.col("fault").isin("blank", "duplicate"), "!").when(F.col("fault") == "truncated", ".").otherwise(" "))
    segments = faults.groupBy("conv_id", F.floor(F.col("place") / SEGMENT_ROWS).alias("segment")).agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", letters.alias("letters")))).alias("rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = pa.array([segment_ways(turns) for turns in batch.column("turns").to_pylist()], _WAYS)
            yield pa.RecordBatch.from_arrays([*batch.columns, ways], [*batch.schema.names, "ways"])

    return segments.select("conv_id", "segment", "place", F.array_join("rows.letters", "").alias("turns")).mapInArrow(run, _SEGMENT)


_EDITS = "conv_id BIGINT, illegal BIGINT, cost BIGINT, audit STRING, edits ARRAY<STRUCT<place: BIGINT, audit: STRING>>"
_ARROW_EDITS = pa.schema([
    ("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("edits", pa.list_(pa.struct([("place", pa.int64()), ("audit", pa.string())])))])


def derive_conversations(segments: DataFrame) -> DataFrame:
    """For each conversation its neighbours that must not follow each other, and its lightest edits, by segment."""
    whole = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "turns", "ways"))).alias("segments"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, parts in zip(batch.column("conv_id").to_pylist(), batch.column("segments").to_pylist(), strict=True):
                initials = "".join(part["turns"][::2] for part in parts)
                illegal = sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:], strict=False))
                cost, audits = conversation_edits([part["ways"] for part in parts])
                edits = [{"place": part["place"], "audit": audit} for part, audit in zip(parts, audits, strict=True)]
                rows.append({"conv_id": conv_id, "illegal": illegal, "cost": cost, "audit": "".join(audits)[::2], "edits": edits})
            yield pa.RecordBatch.from_pylist(rows, _ARROW_EDITS)

    return whole.mapInArrow(run, _EDITS)


def apply_edits(placed: DataFrame, conversations: DataFrame) -> DataFrame:
    """The turns that the edits leave, in the order of ``place`` and ``part``; inserted ones have no text and no ``turn``."""
    # The edits of one turn: those inserted before it, its own, and after the last one those that end the segment.
    own = F.regexp_extract_all(F.col("edit.audit"), F.lit(r"((?:I.)*[KRD].(?:(?:I.)+$)?)"), F.lit(1))
    of_turn = conversations.select(F.explode("edits").alias("edit")).select("edit.place", F.posexplode(own).alias("offset", "audit")).select(
        (F.col("place") + F.col("offset")).alias("place"), "audit")
    role = F.when(F.col("edit").startswith("K"), F.col("role")).when(F.col("edit").endswith("u"), "user").otherwise("assistant")
    inserted = F.col("edit").startswith("I")
    return placed.join(of_turn, "place").select(
        "*", F.posexplode(F.regexp_extract_all("audit", F.lit("(..)"), F.lit(1))).alias("part", "edit")).where("edit != 'D-'").select(
        "conv_id", F.when(~inserted, F.col("turn")).alias("turn"), role.alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"), "place", "part")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and a report on each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't
    matter. Turns go by number, those without one first, and those of the same
    number by role and text, so that rows that repeat stand together. Nulls of role
    and text count as empty, rows without ``conv_id`` as one conversation, and an
    empty table gives empty results.

    The report counts turn numbers that are missing (``gaps``), turns by their
    first fault (``blank``, ``duplicate``, ``truncated``) and neighbours whose roles
    must not follow each other (``illegal``). ``cost`` and ``audit`` are those of the
    edits: K keeps, R gives a role, D deletes, I inserts; of equally cheap edits
    the first in ASCII order are taken."""
    placed = order_turns(turns)
    faults = mark_faults(placed)
    path = f"{run_folder(turns.sparkSession, 'conversations')}/edits"
    derived = derive_conversations(derive_segments(faults))
    derived.write.parquet(path)
    derived = turns.sparkSession.read.schema(derived.schema).parquet(path)
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    numbers = faults.groupBy("conv_id", "turn").agg(*map(count, ("blank", "duplicate", "truncated"))).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    report = numbers.join(derived.select(F.col("conv_id").alias("id"), "illegal", "cost", "audit"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    return apply_edits(placed, derived), report


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of ``role:text`` of all its turns, joined by newlines.

    Texts are hashed as they stream by, so a conversation may be of any length."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        said = ((c, t) for b in batches for c, t in zip(b.column("conv_id").to_pylist(), b.column("said").to_pylist(), strict=True))
        for conv_id, rows in groupby(said, lambda row: row[0]):
            digest = sha256(next(rows)[1].encode())
            for _, text in rows:
                digest.update(b"\n" + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], schema=schema)

    return turns.select("conv_id", "place", "part", F.concat_ws(":", "role", "text").alias("said")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "part").mapInArrow(run, "conv_id BIGINT, repaired_sha256 STRING")
