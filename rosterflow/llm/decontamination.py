"""Finds training documents that contain items of a benchmark.

The items form a BM25 inverted index. Every passage of every document is a query
against it, answered as block-max WAND does: items lie in blocks, each term
knows its highest score in each block, and only blocks whose highest scores
add up to the threshold are scored item by item. What is retrieved counts as a
leak when the document also has most of the item's question and of its answer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.rows import doc_of, located, stored
from rosterflow.llm.words import Words, read_words
from rosterflow.session import run_folder
from rosterflow.sources.tables import read_table

K1, B = 1.2, 0.75
# Length of a passage, and how far each begins after the one before.
PASSAGE_WORDS, STEP_WORDS = 64, 32
# Share of the score that an item gets from its own words, at which it is retrieved.
THRESHOLD = 0.5
# Words of the sequences compared to verify an item, and the share to be found.
OVERLAP_WORDS, OVERLAP = 5, 0.6
BLOCK_ITEMS = 16
# Items whose index is sent to the tasks at once; more take another pass.
SHARD_ITEMS = 10_000
PLACE = "STRUCT<doc: BIGINT, file: BIGINT, at: BIGINT>"
SEGMENT = "item_id BIGINT, terms ARRAY<BIGINT>, counts ARRAY<BIGINT>, question ARRAY<BIGINT>, answer ARRAY<BIGINT>"
LEAK = f"place {PLACE}, item_id BIGINT, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each item in segments no longer than a passage, and the word
    sequences of its question and of its answer; those that touch both are the answer's."""
    for batch in batches:
        question, whole = (
            next(read_words(batch.column(k), letters=True, slice_bytes=1 << 40), None) for k in ("question", "text"))
        if whole is None:
            continue
        hashes, at = whole.sequences(OVERLAP_WORDS)
        rows = []
        for i, (a, b) in enumerate(zip(whole.first[:-1], whole.first[1:], strict=True)):
            own = slice(*np.searchsorted(at, (a, b)))
            in_question = at[own] + OVERLAP_WORDS <= a + question.counts[i]
            grams = [hashes[own][part].view(np.int64).tolist() for part in (in_question, ~in_question)]
            for begin in range(a, b, PASSAGE_WORDS):
                terms, counts = np.unique(whole.hashes[begin : min(b, begin + PASSAGE_WORDS)], return_counts=True)
                rows.append((i, terms.view(np.int64).tolist(), counts.tolist(), grams[0] or grams[1], grams[1] or grams[0]))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        long = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(pa.array(columns[0], pa.int64())), *(pa.array(c, long) for c in columns[1:])],
            ["item_id", "terms", "counts", "question", "answer"])


def index_items(items: DataFrame, folder: str) -> DataFrame:
    """BM25 postings of benchmark items (``item_id``, ``text``), one row for each segment of an item.

    The answer of an item is its last line or sentence, the question what comes
    before; an item of one sentence is all question and answer. ``postings`` holds the hash of each
    word and its score, as a share of what the segment scores for its own words.
    Repeated items count once; items without words are left out."""
    spark = items.sparkSession
    answer = F.regexp_extract("text", r"(?s)(?:\n|[.?!]\s)([^\n.?!]*[^\n]?)\s*\z", 1)
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.lower(F.coalesce(
        F.col("text").cast("string"), F.lit(""))).alias("text")).distinct().withColumn("answer", answer)
    rows = rows.withColumn("answer", F.when(F.col("answer").rlike(r"[\p{L}\p{N}]"), F.col("answer")).otherwise(F.col("text")))
    rows = rows.withColumn("question", F.expr(
        "if(answer = text, text, substring(text, 1, length(rtrim(text)) - length(answer)))"))
    segments = rows.mapInArrow(_segments, SEGMENT).withColumn("key", F.monotonically_increasing_id())
    segments.write.parquet(f"{folder}/segments")
    segments = spark.read.schema(f"{SEGMENT}, key BIGINT").parquet(f"{folder}/segments")
    words = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    size = segments.agg(F.count("*").alias("n"), F.avg(words).alias("words")).first()
    posting = segments.select("key", words.alias("words"), F.explode(F.arrays_zip("terms", "counts")).alias("p")).select(
        "key", "words", F.col("p.terms").alias("term"), F.col("p.counts").alias("n"))
    having = posting.groupBy("term").agg(F.count("*").alias("having"))
    rarity = F.log(1 + (size.n - F.col("having") + 0.5) / (F.col("having") + 0.5))
    score = rarity * F.col("n") * (K1 + 1) / (F.col("n") + K1 * (1 - B + B * F.col("words") / F.lit(size.words)))
    scored = posting.join(having, "term").groupBy("key").agg(
        F.collect_list(F.struct("term", score.alias("score"))).alias("postings"), F.sum(score).alias("own"))
    return segments.join(scored, "key").select("item_id", "key", "question", "answer", F.transform(
        "postings", lambda p: F.struct(p["term"].alias("term"), (p["score"] / F.col("own")).alias("score"))).alias("postings"))


@dataclass
class Index:
    """Postings in numpy: of term ``t`` and block ``b`` those from ``first[t * blocks + b]`` on."""

    item_ids: list
    grams: list[tuple[np.ndarray, np.ndarray]]
    terms: np.ndarray
    blocks: int
    first: np.ndarray
    items: np.ndarray
    scores: np.ndarray
    highest: np.ndarray
    block_highest: np.ndarray

    @classmethod
    def build(cls, rows: list[Row]) -> Index:
        rows = sorted(rows, key=lambda r: (len(r.postings), r.key))  # items of one length have similar scores
        blocks = -(-len(rows) // BLOCK_ITEMS)
        items = np.repeat(np.arange(len(rows)), [len(r.postings) for r in rows])
        terms, term = np.unique(np.array([p.term for r in rows for p in r.postings], np.int64).view(np.uint64), return_inverse=True)
        scores = np.array([p.score for r in rows for p in r.postings])
        cell = term * blocks + items // BLOCK_ITEMS
        order = np.argsort(cell, kind="stable")
        block_highest = np.zeros(len(terms) * blocks)
        np.maximum.at(block_highest, cell, scores)
        block_highest = block_highest.reshape(len(terms), blocks)
        grams = [tuple(np.array(g, np.int64).view(np.uint64) for g in (r.question, r.answer)) for r in rows]
        return cls([r.item_id for r in rows], grams, terms, blocks, np.searchsorted(cell[order], np.arange(len(terms) * blocks + 1)),
                   items[order], scores[order], block_highest.max(1), block_highest)

    def retrieve(self, words: Words, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and score of all passages that reach ``threshold``."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        at = np.searchsorted(self.terms, words.hashes)
        at[at == len(self.terms)] = 0
        known = np.flatnonzero(self.terms[at] == words.hashes)
        if not len(known):
            return none
        term = at[known]
        total = np.concatenate([[0.0], np.cumsum(self.highest[term])])
        passages = np.maximum(1, -(-(words.counts - PASSAGE_WORDS) // STEP_WORDS) + 1)
        text = np.repeat(np.arange(len(passages)), passages)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
        begin = words.first[:-1][text] + nth * STEP_WORDS
        end = np.minimum(begin + PASSAGE_WORDS, words.first[1:][text])
        a, b = np.searchsorted(known, begin), np.searchsorted(known, end)
        open_ = np.flatnonzero(total[b] - total[a] >= threshold - 1e-9)
        if not len(open_):
            return none
        # The distinct terms of each passage that is still open.
        sizes = (b - a)[open_]
        passage = np.repeat(np.arange(len(open_)), sizes)
        spot = np.arange(len(passage)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(a[open_], sizes)
        pair = np.unique(passage * len(self.terms) + term[spot])
        passage, distinct = pair // len(self.terms), pair % len(self.terms)
        starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        bound = np.add.reduceat(self.block_highest[distinct], starts)
        row, block = np.nonzero(bound >= threshold - 1e-9)
        if not len(row):
            return none
        # Score the items of each block that can reach the threshold.
        sizes = np.diff(np.append(starts, len(passage)))[row]
        case = np.repeat(np.arange(len(row)), sizes)
        spot = np.arange(len(case)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts[row], sizes)
        cell = distinct[spot] * self.blocks + np.repeat(block, sizes)
        sizes = self.first[cell + 1] - self.first[cell]
        posting = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self.first[cell], sizes)
        slot = np.repeat(case, sizes) * BLOCK_ITEMS + self.items[posting] % BLOCK_ITEMS
        score = np.bincount(slot, self.scores[posting], len(row) * BLOCK_ITEMS)
        hit = np.flatnonzero(score >= threshold)
        case = hit // BLOCK_ITEMS
        return text[open_[passage[starts[row[case]]]]], block[case] * BLOCK_ITEMS + hit % BLOCK_ITEMS, score[hit]


def _leaks(shared, threshold: float, overlap: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: Index = shared.value
        for batch in batches:
            for words in read_words(batch.column("text"), letters=True):
                best: dict[tuple[int, int], float] = {}
                for text, item, score in zip(*(x.tolist() for x in index.retrieve(words, threshold)), strict=True):
                    best[text, item] = max(score, best.get((text, item), 0.0))
                if not best:
                    continue
                hashes, at = words.sequences(OVERLAP_WORDS)
                bounds = np.searchsorted(at, words.first)
                rows = []
                for (text, item), score in best.items():
                    own = hashes[bounds[text] : bounds[text + 1]]
                    shares = [float(np.isin(grams, own).mean()) if len(grams) else 0.0 for grams in index.grams[item]]
                    if min(shares) >= overlap:
                        rows.append((text + words.rows.start, index.item_ids[item], min(score, 1.0), *shares))
                if rows:
                    text, *rest = zip(*rows, strict=True)
                    kinds = [pa.int64(), *[pa.float64()] * 3]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("place").take(pa.array(text)), *(pa.array(c, k) for c, k in zip(rest, kinds, strict=True))],
                        ["place", "item_id", "score", "question_overlap", "answer_overlap"])

    return scan


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Case, punctuation and line breaks make no difference. Columns: ``place``
    (see ``rows.located``), ``item_id``, ``score`` (share of the item's own BM25
    score that a passage reaches), ``question_overlap`` and ``answer_overlap``
    (shares of their five-word sequences that the document has). Null and
    empty texts contain nothing; items of fewer than five words are too common to
    count as leaks; an empty benchmark gives no rows; repeated documents are
    each reported."""
    spark = docs.sparkSession
    docs = located(docs).select("place", F.lower("text").alias("text"))
    folder = run_folder(spark, "benchmark-index")
    index_items(items, folder).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    shards = -(-index.count() // SHARD_ITEMS)
    found = spark.createDataFrame([], LEAK)
    for shard in range(shards):
        own = index.where(F.pmod(F.xxhash64("key"), F.lit(shards)) == shard).collect()
        if own:
            shared = spark.sparkContext.broadcast(Index.build(own))
            found = found.unionByName(docs.mapInArrow(_leaks(shared, threshold, overlap), LEAK))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("place", "item_id").agg(best).select("place", "item_id", "best.*")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain an item of the benchmark."""
    docs = stored(docs)
    return located(docs).join(find_leaks(docs, items).select("place"), "place", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the table ``documents`` that contain items of the table ``benchmark``."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(doc_of("place").alias("doc_id"), "item_id", "score", "question_overlap", "answer_overlap")
