"""Exact BM25 ranking of documents for a table of items, by posting lists whose blocks can be skipped.

The terms of the items are looked up in every document and stored once. A task
then takes a thousand documents at a time: the documents of each term, with alike
ones side by side, are cut into blocks, and a block's summary holds the greatest
impact of every term on any of its documents. An item's weights times a summary
bound the score of the whole block; only blocks that cannot reach the item's
ranking are skipped."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rosterflow.llm.rows import FIRST
from rosterflow.llm.words import read_words
from rosterflow.session import run_folder
from rosterflow.sources.tables import read_table

# Text of items that is looked up at once, in characters; more items take further runs.
ITEMS_CHARS = 8_000_000
# Documents and distinct terms that a task indexes at once, and documents in a block.
SHARD_DOCUMENTS, GROUP_TERMS, BLOCK_DOCUMENTS = 1024, 1500, 64


def read_terms(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct terms of some texts (runs of letters and digits without case, as sorted hashes), and those of each text by number."""
    found = [part for words in read_words(texts, lower=True, letters=True) for part in np.split(words.hashes, words.first[1:-1])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    return vocabulary, [np.searchsorted(vocabulary, terms) for terms in found]


def index_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``length`` in terms, and the terms of ``vocabulary`` in each whole text with their ``counts``, in a stored table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column("text"), lower=True, letters=True):
                number = np.searchsorted(vocabulary, words.hashes)
                known = np.append(vocabulary, 0)[number] == words.hashes
                known &= number < len(vocabulary)
                key, counts = np.unique(words.text_of_word()[known] * len(vocabulary) + number[known], return_counts=True)
                text, term = np.divmod(key, max(1, len(vocabulary)))
                offsets = pa.array(np.searchsorted(text, np.arange(len(words.first))), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (term, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[words.rows], pa.array(words.counts, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = rows.mapInArrow(run, "doc_id BIGINT, length BIGINT, terms ARRAY<INT>, counts ARRAY<INT>")
    path = f"{run_folder(docs.sparkSession, 'terms')}/documents"
    index.write.parquet(path)
    return docs.sparkSession.read.schema(index.schema).parquet(path)


def weigh_terms(index: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and a weight for each of ``size`` terms by the documents that hold it."""
    documents, total = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(size, np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))
    return documents, total, weights


class Ranking:
    """The best documents of one item so far: highest scores first, and smallest ids among equal ones."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least
        scores, ids = np.append(self.scores, scores[enough]), np.append(self.ids, ids[enough])
        best = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[best], ids[best]


class BlockedPostings:
    """The posting lists of some documents, cut into blocks of alike documents with a summary each.

    ``impacts`` has a row for each document and a column for each term."""

    def __init__(self, impacts: np.ndarray, ids: np.ndarray):
        # Documents follow each other by the leader they are most alike to.
        leaders = impacts[::BLOCK_DOCUMENTS].astype(np.float32)
        leaders /= np.maximum(np.linalg.norm(leaders, axis=1, keepdims=True), 1)
        order = np.argsort((impacts.astype(np.float32) @ leaders.T).argmax(axis=1), kind="stable")
        self.impacts, self.ids = impacts[order], ids[order]
        terms, self.documents = np.nonzero(self.impacts.T)
        first = np.searchsorted(terms, np.arange(impacts.shape[1] + 1))
        starts = np.flatnonzero((np.arange(len(terms)) - first[terms]) % BLOCK_DOCUMENTS == 0)
        self.first_block = np.searchsorted(starts, first)
        self.bounds = np.append(starts, len(terms))
        self.summaries = np.zeros((len(starts), impacts.shape[1]), impacts.dtype)
        for block in range(len(starts)):
            self.impacts[self.block(block)].max(axis=0, out=self.summaries[block])

    def block(self, number: int) -> np.ndarray:
        return self.documents[self.bounds[number] : self.bounds[number + 1]]

    def search(self, terms: np.ndarray, weights: np.ndarray, ranking: Ranking) -> None:
        """Add the documents of the blocks that may hold some for ``ranking``, the most promising block first."""
        blocks = np.concatenate([np.arange(self.first_block[t], self.first_block[t + 1]) for t in terms])
        highest = self.summaries[np.ix_(blocks, terms)] @ weights
        order = np.argsort(-highest)
        seen = np.zeros(len(self.ids), bool)
        for portion in (order[:1], order[1:]):
            needed = np.zeros(len(self.ids), bool)
            for block in blocks[portion[highest[portion] >= ranking.least]]:
                needed[self.block(block)] = True
            new = np.flatnonzero(needed & ~seen)
            seen |= needed
            ranking.add(self.impacts[np.ix_(new, terms)] @ weights, self.ids[new])


def group_items(items: list[np.ndarray]) -> list[tuple[np.ndarray, list[int]]]:
    """Items in groups of about :data:`GROUP_TERMS` distinct terms: the terms of each group and its items."""
    groups, terms, members = [], np.zeros(0, np.int64), []
    for number, item in enumerate(items):
        wider = np.union1d(terms, item)
        if members and len(wider) > GROUP_TERMS:
            groups.append((terms, members))
            wider, members = np.unique(item), []
        terms, members = wider, [*members, number]
    return [*groups, (terms, members)] if members else groups


def search(index: DataFrame, item_ids: list[int], items: list[np.ndarray], size: int, weighed: tuple[int, int, np.ndarray]) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of the best documents that each task of a stored index has for each item."""
    documents, total, weights = weighed
    groups = group_items(items)
    counted = [np.unique(item, return_counts=True) for item in items]
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(size) for _ in items]
        for batch in batches:
            for start in range(0, len(batch), SHARD_DOCUMENTS):
                part = batch.slice(start, SHARD_DOCUMENTS)
                ids, length = part.column("doc_id").to_numpy(), part.column("length").to_numpy()
                spread = 25 + 75 * length * documents // max(1, total)
                lists = part.column("terms")
                row = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                term, count = lists.flatten().to_numpy(), part.column("counts").flatten().to_numpy().astype(np.int64)
                impact = 1_000_000_000 * count // (1000 * count + 8 * spread[row])
                for terms, members in groups:
                    column = np.full(len(weights), -1)
                    column[terms] = np.arange(len(terms))
                    own = column[term] >= 0
                    impacts = np.zeros((len(part), len(terms)), np.int32)
                    impacts[row[own], column[term[own]]] = impact[own]
                    postings = BlockedPostings(impacts, ids)
                    for number in members:
                        distinct, repeats = counted[number]
                        if len(distinct):
                            postings.search(column[distinct], weights[distinct] * repeats, rankings[number])
        for item_id, ranking in zip(item_ids, rankings, strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item_id] * len(ranking.ids), pa.int64()), pa.array(ranking.ids), pa.array(ranking.scores)], schema=schema)

    return index.mapInArrow(run, "item_id BIGINT, doc_id BIGINT, score BIGINT")


def rank_documents(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``size`` best documents for each item.

    Every document counts, with its whole text; ``docs`` has ``doc_id`` and ``text``,
    ``items`` has ``item_id`` and ``text``, and other columns don't matter. Null and
    empty texts have no terms: such items get no rows, such documents are in none,
    and only scores above 0 count. Of equal scores the smaller ``doc_id`` goes first,
    a null one before all; rows that repeat are ranked each. Items are looked up in
    portions of :data:`ITEMS_CHARS` characters, so their number is not bound by memory."""
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    portions = 1 + chars // ITEMS_CHARS
    found = spark.createDataFrame([], "item_id BIGINT, doc_id BIGINT, score BIGINT")
    for portion in range(portions):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).toArrow()
        if some.num_rows:
            vocabulary, terms = read_terms(some["text"])
            index = index_documents(docs, vocabulary)
            found = found.unionByName(search(index, some["item_id"].to_pylist(), terms, size, weigh_terms(index, len(vocabulary))))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select(
        "item_id", "rank", F.when(F.col("doc_id") != FIRST, F.col("doc_id")).alias("doc_id"), "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents of the table ``documents`` that are closest to each item of the table ``benchmark``."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
