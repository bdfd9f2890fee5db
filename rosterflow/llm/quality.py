"""Text quality by a small convolutional network over bytes, in numpy.

Filters slide over overlapping chunks that together cover a whole document. The
strongest answer of each filter in a chunk feeds a linear layer, and the mean over
all chunks gives one probability."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources.tables import read_table

FILTERS, WIDTH = 32, 6
CHUNK, STEP = 1024, 960
# At most so many labelled documents, and chunks of each, are learned from.
LEARNED_DOCUMENTS, LEARNED_CHUNKS = 4000, 3
# At most so many chunks are held at once.
BATCH_CHUNKS = 64


def chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks of a text, padded with zeros; one empty chunk for an empty text."""
    count = max(1, -(-(len(text) - (CHUNK - STEP)) // STEP))
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class ByteNetwork:
    """``filters[k, byte]`` is what a byte at offset ``k`` adds to each filter."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def new(cls, seed: int = 7) -> ByteNetwork:
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        return cls(normal(WIDTH, 256, FILTERS, scale=0.3), np.zeros(FILTERS, np.float32), normal(FILTERS, scale=0.1), 0.0)

    def strongest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest answer of each filter in each chunk, and where it is."""
        size = rows.shape[1] - WIDTH + 1
        values, places = np.empty((len(rows), FILTERS), np.float32), np.empty((len(rows), FILTERS), np.int64)
        total, part = np.empty((size, FILTERS), np.float32), np.empty((size, FILTERS), np.float32)
        for i, row in enumerate(rows):
            np.take(self.filters[0], row[:size], 0, total)
            for k in range(1, WIDTH):
                total += np.take(self.filters[k], row[k : k + size], 0, part)
            places[i] = total.argmax(0)
            values[i] = total[places[i], np.arange(FILTERS)]
        return np.maximum(values + self.bias, 0), places

    def logits(self, rows: np.ndarray) -> np.ndarray:
        size = rows.shape[1] - WIDTH + 1
        total, part = np.empty((size, FILTERS), np.float32), np.empty((size, FILTERS), np.float32)
        values = np.empty((len(rows), FILTERS), np.float32)
        for i, row in enumerate(rows):
            np.take(self.filters[0], row[:size], 0, total)
            for k in range(1, WIDTH):
                total += np.take(self.filters[k], row[k : k + size], 0, part)
            total.max(0, out=values[i])
        return np.maximum(values + self.bias, 0) @ self.weights + self.offset

    def probability(self, text: bytes) -> float:
        rows = chunks(text)
        total = sum(float(self.logits(rows[i : i + BATCH_CHUNKS]).sum()) for i in range(0, len(rows), BATCH_CHUNKS))
        return float(1 / (1 + np.exp(-np.clip(total / len(rows), -30, 30))))

    def fit(self, rows: np.ndarray, labels: np.ndarray, rounds: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on the log loss, both labels counting the same; a filter learns where it answered most."""
        random = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.01, 0.99)
        importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        values = [self.filters, self.bias, self.weights, np.array([self.offset])]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        turn = 0
        for _ in range(rounds):
            order = random.permutation(len(rows))
            for chosen in np.split(order, range(batch, len(order), batch)):
                answers, places = self.strongest(rows[chosen])
                error = 1 / (1 + np.exp(-np.clip(answers @ self.weights + self.offset, -30, 30))) - labels[chosen]
                error = (error * importance[chosen] / len(chosen)).astype(np.float32)
                back = np.outer(error, self.weights) * (answers > 0)
                slopes = [np.zeros_like(self.filters), back.sum(0), answers.T @ error + 1e-4 * self.weights, error.sum()]
                for k in range(WIDTH):
                    seen = np.take_along_axis(rows[chosen], places + k, 1)
                    np.add.at(slopes[0][k], (seen, np.arange(FILTERS)), back)
                turn += 1
                for v, m, s, slope in zip(values, first, second, slopes, strict=True):
                    m += 0.1 * (slope - m)
                    s += 0.01 * (slope * slope - s)
                    v -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.99**turn)) + 1e-6)
                self.offset = float(values[3][0])


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning, to measure what was learned: a third, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = LEARNED_DOCUMENTS) -> ByteNetwork:
    """A network fitted to ``labels.quality`` of documents that are not held out.

    At most ``documents`` labelled rows, chosen by a hash of their id, are used,
    with chunks from all over each text; so what reaches the driver is bounded.
    Rows without id or label are passed over. Without any label, or with one
    value only, the network knows no difference and calls every text good or
    gives all the same score."""
    labelled = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).where(
        ~held_out("doc_id") & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).distinct()
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents)
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, quality, words in zip(batch.doc_id, batch.quality, batch.text, strict=True):
                parts = chunks(words.encode())
                rows += [(doc, k, quality, parts[k].tobytes()) for k in {*np.linspace(0, len(parts) - 1, LEARNED_CHUNKS).astype(int)}]
            yield pd.DataFrame(rows, columns=["doc_id", "nth", "quality", "chunk"])

    rows = text.join(F.broadcast(chosen), "doc_id").mapInPandas(
        spread, "doc_id BIGINT, nth INT, quality INT, chunk BINARY").orderBy("doc_id", "nth", "quality", "chunk").limit(
        documents * LEARNED_CHUNKS).toPandas()
    network = ByteNetwork.new()
    if rows.quality.nunique() == 2:
        network.fit(np.frombuffer(b"".join(rows.chunk), np.uint8).reshape(len(rows), CHUNK), rows.quality.to_numpy())
    else:
        network.weights[:], network.offset = 0, 1.0
    return network


def quality_score(network: ByteNetwork):
    """A function of a text column: the probability that a text is good. Null counts as the empty text."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([network.probability((t or "").encode()) for t in text], dtype=float)

    return score


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those more likely bad than good."""
    score = quality_score(learn_quality(docs, labels))
    return docs.where(score(F.col("text").cast("string")) >= 0.5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document in the table ``documents``, learned from the table ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    score = quality_score(learn_quality(docs, read_table(spark, tables_dir, "labels")))
    scored = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out("doc_id").alias("held_out"), score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
