"""Removal of word passages that already occur earlier in the corpus.

Comparing every window of 20 words with every other would shuffle more than the
corpus itself. A count-min sketch, filled by all partitions and merged, first
tells which windows can possibly repeat: it may overestimate a count but never
underestimates it, so no repeated window is lost. Only those windows are then
grouped exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.rows import doc_of, located
from rosterflow.llm.words import Words, mix, read_words
from rosterflow.sources.tables import read_table

WINDOW_WORDS = 20
# Length of the word sequences that stand for windows in the sketch.
ANCHOR_WORDS = 10
# Counters of each of the sketch's two rows, as a power of two. One bit of each
# is sent to every task: 2 * 2**27 bits are 32 MB, whatever the corpus holds.
CELL_BITS = 27
BLOCK_BITS = 16
# Anchors that a task gathers before it passes their counts on.
GATHER = 4_000_000
PLACE = "STRUCT<doc: BIGINT, file: BIGINT, at: BIGINT>"


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window its start and its anchor, the least of the hashes of the
    shorter sequences in it; then the hashes at all places that are an anchor.

    Equal windows have equal anchors, at different places. So an anchor occurs
    at least as often as any of its windows, and there are far fewer of them."""
    hashes, at = words.sequences(ANCHOR_WORDS)
    span = WINDOW_WORDS - ANCHOR_WORDS + 1
    if len(hashes) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    whole = np.flatnonzero(at[span - 1 :] - at[: len(at) - span + 1] == span - 1)
    text = words.text_of_word()
    whole = whole[text[at[whole]] == text[at[whole + span - 1]]]
    least = hashes[whole].copy()
    for k in range(1, span):
        np.minimum(least, hashes[whole + k], out=least)
    chosen = np.zeros(len(hashes), bool)
    for k in range(span):
        chosen[whole[hashes[whole + k] == least] + k] = True
    return at[whole], least, hashes[chosen]


def _cells(anchors: np.ndarray, cell_bits: int) -> Iterator[np.ndarray]:
    """The counter of each anchor in either row of the sketch."""
    for row in (0, 1):
        yield (mix(anchors, 30 + row) >> np.uint64(64 - cell_bits)).astype(np.int64) + (row << cell_bits)


def _partial_counts(cell_bits: int):
    """Counters that the texts of a task raise: per block of counters the offsets
    of those raised, twice where they were raised more than once."""

    def packed(anchors: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.sort(np.concatenate([c for c in _cells(np.concatenate(anchors), cell_bits)]))
        new = np.ones(len(cells), bool)
        new[2:] = cells[2:] != cells[:-2]
        cells = cells[new]
        blocks, first = np.unique(cells >> BLOCK_BITS, return_index=True)
        offsets = (cells & ((1 << BLOCK_BITS) - 1)).astype(np.uint16)
        bounds = pa.py_buffer((np.append(first, len(cells)) * 2).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks), pa.BinaryArray.from_buffers(pa.binary(), len(blocks), [None, bounds, pa.py_buffer(offsets)])],
            ["block", "raised"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for words in read_words(batch.column("text")):
                held.append(_anchors(words)[2])
                size += len(held[-1])
                if size >= GATHER:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    return count


def _merged_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partial counts of each block; of a counter, only "two or more" matters."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, raised in zip(batch.column("block").to_pylist(), batch.column("raised").to_pylist(), strict=True):
            total = counts.setdefault(block, np.zeros(1 << BLOCK_BITS, np.uint8))
            once = np.frombuffer(raised, np.uint16)
            again = once[1:][once[1:] == once[:-1]]
            total[once] += 1
            total[again] += 1
            np.minimum(total, 2, out=total)
    if counts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int64()), pa.array([np.packbits(c >= 2).tobytes() for c in counts.values()], pa.binary())],
            ["block", "repeated"])


def repeat_sketch(texts: DataFrame, cell_bits: int = CELL_BITS) -> np.ndarray:
    """One bit for each counter of the merged sketch: whether it was raised twice or more."""
    partial = texts.select("text").mapInArrow(_partial_counts(cell_bits), "block BIGINT, raised BINARY")
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = partial.repartition(parts, "block").mapInArrow(_merged_counts, "block BIGINT, repeated BINARY")
    bits = np.zeros((2 << cell_bits) // 8, np.uint8)
    width = (1 << BLOCK_BITS) // 8
    for row in merged.toLocalIterator():
        bits[row.block * width : (row.block + 1) * width] = np.frombuffer(row.repeated, np.uint8)
    return bits


def _suspects(shared, cell_bits: int):
    """Runs of windows that the sketch calls repeated.

    A run is of successive windows with one anchor; ``keys`` has a hash of each,
    and equal windows have equal anchors. Of equal windows in the texts at hand
    only the first goes on to be compared with the rest of the corpus; the
    others are known to be repeats already (null ``keys``). A passage that is
    everywhere thus brings one row for each slice of the corpus, not one for
    each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            place = batch.column("place")
            doc, file, at = (place.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            rank = np.empty(len(batch), np.int64)
            rank[np.lexsort((at, file, doc))] = np.arange(len(batch))
            for words in read_words(batch.column("text")):
                starts, anchors, _ = _anchors(words)
                seen = np.ones(len(anchors), bool)
                for cell in _cells(anchors, cell_bits):
                    seen &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
                starts, anchors = starts[seen], anchors[seen]
                if not len(starts):
                    continue
                hashes, begin = words.sequences(WINDOW_WORDS)
                keys = hashes[np.searchsorted(begin, starts)]
                text = words.text_of_word()[starts]
                order = np.lexsort((starts, rank[words.rows][text], keys, anchors))
                known = np.zeros(len(keys), bool)
                known[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (anchors[order[1:]] == anchors[order[:-1]])
                new = np.ones(len(keys), bool)
                new[1:] = (
                    (starts[1:] != starts[:-1] + 1) | (text[1:] != text[:-1]) | (known[1:] != known[:-1])
                    | (anchors[1:] != anchors[:-1]))
                first = np.flatnonzero(new)
                text, start = text[first], starts[first]
                bounds = np.append(first, len(keys)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [place.take(pa.array(text + words.rows.start)), pa.array((start - words.first[text]).astype(np.int32)),
                     pa.array(np.diff(bounds)), pa.array(anchors[first].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.view(np.int64)), mask=pa.array(known[first]))],
                    ["place", "start", "length", "anchor", "keys"])

    return scan


def _without_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words that the windows at ``starts`` cover; join the rest by single spaces."""
    for batch in batches:
        lists = batch.column("starts")
        for words in read_words(batch.column("text")):
            rows = lists.slice(words.rows.start, len(words.counts))
            n = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            cover = np.zeros(len(words.hashes) + WINDOW_WORDS + 1, np.int64)
            begin = np.repeat(words.first[:-1], n) + rows.flatten().to_numpy()
            np.add.at(cover, begin, 1)
            np.add.at(cover, begin + WINDOW_WORDS, -1)
            kept = np.flatnonzero(np.cumsum(cover)[: len(words.hashes)] == 0)
            text = words.text_of_word()[kept]
            edge = np.zeros(len(words.data) + 1, np.int8)
            edge[words.starts[kept]] += 1
            edge[words.ends[kept]] -= 1
            use = np.cumsum(edge, dtype=np.int8)[:-1].astype(bool)
            data = words.data.copy()
            gaps = words.ends[kept[:-1][text[1:] == text[:-1]]]
            data[gaps], use[gaps] = 0x20, True
            sizes = np.bincount(text, words.ends[kept] - words.starts[kept] + 1, len(n)).astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(np.maximum(sizes - 1, 0))]).astype(np.int64)
            left = np.bincount(text, minlength=len(n))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").slice(words.rows.start, len(n)),
                 pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(offsets), pa.py_buffer(data[use])).cast(pa.string()),
                 pa.array(words.counts.astype(np.int64)), pa.array((words.counts - left).astype(np.int64))],
                ["place", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, cell_bits: int = CELL_BITS) -> DataFrame:
    """Each document without the words of passages that occur earlier.

    A word goes when any window of 20 consecutive words around it also starts
    earlier: in a document with a smaller id, or further up in the same one. Of
    rows with the same id the order in the files decides; null ids come last. A
    passage that overlaps itself counts as repeated. All windows are judged on
    the input. Words are runs of characters other than spaces and the controls
    9 to 13; null texts have none, and texts under 20 words stay whole. Columns:
    ``place`` (see ``rows.located``), ``text`` (the words left, joined by single
    spaces), ``n_words``, ``n_removed``. An empty table gives no rows.

    ``cell_bits`` sizes the sketch. A corpus that outgrows it has more windows
    compared exactly; the result is the same."""
    spark = docs.sparkSession
    docs = located(docs).select("place", "text")
    shared = spark.sparkContext.broadcast(repeat_sketch(docs, cell_bits))
    found = docs.mapInArrow(
        _suspects(shared, cell_bits), f"place {PLACE}, start INT, length INT, anchor BIGINT, keys ARRAY<BIGINT>")
    runs = found.where("keys IS NOT NULL").select("anchor", "place", "start", "keys").repartition("anchor")
    windows = runs.select("anchor", "place", "start", F.posexplode("keys").alias("nth", "key"))
    same = Window.partitionBy("anchor", "key").orderBy("place", F.col("start") + F.col("nth"))
    later = windows.withColumn("turn", F.row_number().over(same)).where("turn > 1").select(
        "place", (F.col("start") + F.col("nth")).alias("start"))
    known = found.where("keys IS NULL").select("place", F.explode(F.expr("sequence(start, start + length - 1)")).alias("start"))
    marks = later.unionByName(known).groupBy("place").agg(F.collect_list("start").alias("starts"))
    return docs.join(marks, "place", "left").select("place", "text", "starts").mapInArrow(
        _without_windows, f"place {PLACE}, text STRING, n_words BIGINT, n_removed BIGINT")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document of the table ``documents``, and a digest of what is left."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        doc_of("place").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
