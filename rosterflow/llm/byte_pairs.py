"""Byte-level BPE: texts to token ids and back, with the merges done by recursive DuckDB queries.

Every task has a small DuckDB database of its own with the vocabulary, the pairs
that merge, and the words it has met lately. Spark deals out the documents."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.words import SLICE_BYTES, texts
from rosterflow.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
LETTER, NUMBER, SPACE = 1, 2, 3

# Words encoded by one query, words remembered by a task, and tokens decoded by one query.
QUERY_WORDS, KNOWN_WORDS, QUERY_TOKENS = 50_000, 500_000, 1_000_000
# A query keeps every step of each word; longer words (in bytes) are merged one by one.
LONG_WORD = 200

# Each step takes a word's cheapest pair, the leftmost of equal ones, and looks
# up the pairs that its tokens then form. A pair's cost is its rank and place.
_PAIRS = """
    SELECT word, place, token, before, (CAST(merged AS BIGINT) << 32) + place AS cost
    FROM (
        SELECT word, place, token, lag(place) OVER run AS before,
            CASE WHEN lead(word) OVER run = word THEN lead(token) OVER run END AS after
        FROM {tokens} WINDOW run AS (ORDER BY place)
    ) LEFT JOIN merges ON first = token AND second = after"""
ENCODE_WORDS = f"""
WITH RECURSIVE steps AS (
    SELECT word, place, token, before, min(cost) OVER (PARTITION BY word) AS cheapest FROM ({_PAIRS.format(tokens="bytes_of_words")})
    UNION ALL
    SELECT word, place, token, before, min(cost) OVER (PARTITION BY word) AS cheapest FROM ({_PAIRS.format(tokens='''(
        SELECT word, place, CASE WHEN place = cheapest & 4294967295 THEN CAST(cheapest >> 32 AS INT) ELSE token END AS token
        FROM steps WHERE cheapest IS NOT NULL AND before IS DISTINCT FROM cheapest & 4294967295)''')})
)
SELECT word, list(token ORDER BY place) AS ids FROM steps WHERE cheapest IS NULL GROUP BY word"""
# One thread aggregates rows in the order in which it gets them.
DECODE_TEXTS = """
SELECT text, string_agg(bytes, '') AS bytes
FROM (SELECT text, bytes FROM tokens_of_texts JOIN vocabulary USING (token) ORDER BY place) GROUP BY text"""


def _characters_of(kind: str) -> np.ndarray:
    """Which code points a class of the split pattern takes in, by the library's own Unicode tables.

    After a zero byte, a character of the class is one word with it, and their bytes merge."""
    ranks = {bytes([b]): b for b in range(256)} | {bytes([0, b]): 256 + b for b in range(256)}
    probe = tiktoken.Encoding(kind, pat_str=rf"\x00{kind}|(?s:.)", mergeable_ranks=ranks, special_tokens={})
    codes = np.r_[1:0xD800, 0xE000:0x110000]
    tokens = np.array(probe.encode_ordinary("".join(f"\0{chr(c)}" for c in codes.tolist())))
    found = np.zeros(0x110000, bool)
    found[codes] = tokens[(tokens == 0) | (tokens >= 256)] >= 256
    return found


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        kinds[_characters_of(pattern)] = kind
    return kinds


def word_starts(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """The byte at which each word of some texts starts; text ``i`` lies from ``bounds[i]`` to ``bounds[i + 1]``.

    Words are runs of letters, of numbers or of other signs, each with a space
    before it, then endings such as ``'s``, and white space; of white space before
    a word the last character stands alone, or goes with the word if it is a space."""
    codes = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    at = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    kinds = character_kinds()[codes]
    edge = np.zeros(len(codes) + 4, bool)
    edge[np.searchsorted(at, bounds)] = True
    starts = edge.copy()
    starts[1 : len(codes)] |= kinds[1:] != kinds[:-1]
    after = 1 + np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1 : len(codes)])
    starts[after - 1] = True
    starts[after] = codes[after - 1] != ord(" ")
    quote = np.flatnonzero((codes == ord("'")) & starts[: len(codes)])
    following = np.append(codes, np.zeros(2, codes.dtype))
    one, two = following[quote + 1], following[quote + 2]
    inside = ~edge[quote + 1]
    short = quote[inside & np.isin(one, [ord(c) for c in "stmd"])]
    long = quote[inside & ~edge[quote + 2] & np.any([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)]
    starts[short + 1] = starts[long + 1] = starts[long + 2] = False
    starts[short + 2] = starts[long + 3] = True
    return at[starts[: len(codes)]]


class BytePairCodec:
    """Encodes words by the ranks of a vocabulary, in which a merged pair's rank is its token id."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items() for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        self._fill("merges", dict(zip(("first", "second", "merged"), np.array(merges, np.int32).reshape(-1, 3).T, strict=True)))
        # Bytes stand as the characters of the same number.
        self._fill("vocabulary", {"token": list(self.ranks.values()), "bytes": [t.decode("latin-1") for t in self.ranks]})
        self.db.execute("CREATE TABLE known (word VARCHAR, ids INTEGER[])")

    def _fill(self, name: str, columns: dict) -> None:
        self.db.register("columns_of_table", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM columns_of_table")
        self.db.unregister("columns_of_table")

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each of some distinct words."""
        db = self.db
        if db.execute("SELECT count(*) FROM known").fetchall()[0][0] > KNOWN_WORDS:
            db.execute("DELETE FROM known")
        db.register("words", pa.table({"word": words, "number": np.arange(len(words))}))
        new = db.sql("SELECT word FROM words ANTI JOIN known USING (word)").to_arrow_table()["word"].to_pylist()
        whole, rest = {}, []
        for word in new:
            data = word.encode()
            if data in self.ranks:
                whole[word] = [self.ranks[data]]
            elif len(data) > LONG_WORD:
                whole[word] = self.merge_long(data)
            else:
                rest.append(word)
        self._remember(whole)
        for start in range(0, len(rest), QUERY_WORDS):
            self._merge(rest[start : start + QUERY_WORDS])
        found = db.sql("SELECT ids FROM words JOIN known USING (word) ORDER BY number").to_arrow_table()["ids"].combine_chunks()
        db.unregister("words")
        return found

    def _remember(self, ids: dict[str, list[int]]) -> None:
        self.db.register("found", pa.table({"word": pa.array(ids, pa.string()), "ids": pa.array(ids.values(), pa.list_(pa.int32()))}))
        self.db.execute("INSERT INTO known SELECT word, ids FROM found")
        self.db.unregister("found")

    def _merge(self, words: list[str]) -> None:
        data = [word.encode() for word in words]
        tokens = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        numbers = np.repeat(np.arange(len(data), dtype=np.int32), [len(d) for d in data])
        self.db.register("bytes_of_words", pa.table({"word": numbers, "place": np.arange(len(tokens), dtype=np.int32), "token": tokens}))
        self.db.register("texts_of_words", pa.table({"word": np.arange(len(data), dtype=np.int32), "text": words}))
        self.db.execute(f"INSERT INTO known SELECT text, ids FROM ({ENCODE_WORDS}) JOIN texts_of_words USING (word)")
        self.db.unregister("bytes_of_words")
        self.db.unregister("texts_of_words")

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges in one word, with its pairs in a heap."""
        ends = list(range(1, len(word) + 1))  # of the token that starts at each byte; 0 once it is merged
        before = list(range(-1, len(word)))  # where the token before each one starts

        def pair(at: int) -> list[tuple[int, int, int, int]]:
            middle = ends[at]
            rank = self.ranks.get(word[at : ends[middle]]) if middle < len(word) else None
            return [] if rank is None else [(rank, at, middle, ends[middle])]

        heap = [found for at in range(len(word)) for found in pair(at)]
        heapq.heapify(heap)
        while heap:
            _, at, middle, end = heapq.heappop(heap)
            if ends[at] == middle and ends[middle] == end:
                ends[at], ends[middle], before[end] = end, 0, at
                for changed in (*pair(at), *(pair(before[at]) if at else [])):
                    heapq.heappush(heap, changed)
        found, at = [], 0
        while at < len(word):
            found.append(self.ranks[word[at : ends[at]]])
            at = ends[at]
        return found

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The ids of each text of an Arrow column, as :func:`texts` gives it."""
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        data = pa.py_buffer(column.buffers()[2] or b"")[offsets[0] : offsets[-1]]
        bounds = offsets - offsets[0]
        cuts = np.append(word_starts(bytes(data), bounds), bounds[-1])
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
        ids = pc.take(self.encode_words(words.dictionary), words.indices)
        first = ids.offsets.to_numpy()[np.searchsorted(cuts[:-1], bounds)]
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), ids.values)

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        bounds, every = ids.offsets.to_numpy(), ids.values.to_numpy()
        numbers = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(bounds))
        found = [[] for _ in range(len(ids))]
        for start in range(int(bounds[0]), int(bounds[-1]), QUERY_TOKENS):
            part = every[start : min(start + QUERY_TOKENS, bounds[-1])]
            of_text = numbers[start - bounds[0] :][: len(part)]
            self.db.register("tokens_of_texts", pa.table({"text": of_text, "place": np.arange(len(part), dtype=np.int32), "token": part}))
            for text, some in self.db.execute(DECODE_TEXTS).fetchall():
                found[text].append(some.encode("latin-1"))
            self.db.unregister("tokens_of_texts")
        return [b"".join(parts) for parts in found]


@lru_cache(maxsize=1)
def _codec(ranks: bytes) -> BytePairCodec:
    return BytePairCodec(ranks)


def _portions(column: pa.Array, most: int) -> Iterator[slice]:
    """Neighbouring rows with at most so many bytes or list entries together, or a single row."""
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32, len(column) + 1, column.offset * (8 if wide else 4))
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1
        yield slice(begin, end := min(max(end, begin + 1), len(column)))
        begin = end


def read_ranks(folder: str | None = None, file: str = RANKS_FILE) -> bytes:
    """The vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as source:
        return source.read()


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of each whole text.

    No string counts as a special token. Null and empty texts have no tokens;
    rows are independent, so repeated ones give equal results, rows without an
    id are kept, and an empty table gives no rows. Other columns don't matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            column = texts(batch.column("text"))
            for part in _portions(column, SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], codec.encode(column[part])], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id BIGINT, ids ARRAY<INT>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``bytes``, what the ids of :func:`encode` stand for; nothing for null ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, _, data in _decoded(batches, ranks):
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(data, pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id BIGINT, bytes BINARY")


def _decoded(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[tuple[pa.Array, pa.ListArray, list[bytes]]]:
    codec = _codec(ranks)
    for batch in batches:
        column = pc.fill_null(batch.column("ids"), [])
        for part in _portions(column, QUERY_TOKENS):
            yield batch.column("doc_id")[part], column[part], codec.decode(column[part])


def token_digests(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Number and digest of the ids of each document (little-endian, four bytes each) and digest of what they decode to."""
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, ids, data in _decoded(batches, ranks):
            bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            every = memoryview(ids.flatten().to_numpy().astype("<u4"))
            columns = np.diff(bounds), [digest(every[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], map(digest, data)
            yield pa.RecordBatch.from_arrays(
                [doc_id, *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the tokens of every document in the table ``documents``, and of their decoded bytes."""
    ranks = read_ranks()
    return token_digests(encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
