"""SentencePiece encoding that keeps, for every piece, where in the text it came from."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from rosterflow.llm.words import texts
from rosterflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements of a model's compiled character map.

    The map is a double-array trie of prefixes, whose leaves point into a block
    of zero-ended replacements."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
    texts_at = compiled[4 + size :]
    found, open_nodes = {}, [(0, b"")]
    while open_nodes:
        node, prefix = open_nodes.pop()
        unit = units[node]
        base = node ^ ((unit >> 10) << ((unit & 512) >> 6))
        if unit & 256:
            start = units[base] & 0x7FFFFFFF
            found[prefix.decode()] = texts_at[start : texts_at.index(b"\0", start)].decode()
        for byte in range(1, 256):
            child = base ^ byte
            if child < len(units) and units[child] & 0x800000FF == byte:
                open_nodes.append((child, prefix + bytes([byte])))
    return found


class PieceCodec:
    """Encodes texts as the sentencepiece library does, with byte spans; decodes ids."""

    def __init__(self, model: bytes):
        spec = model_format.ModelProto.FromString(model)
        self.library = SentencePieceProcessor(model_proto=model)
        self.rules = spec.normalizer_spec
        self.replace = character_map(self.rules.precompiled_charsmap)
        self.longest = max(map(len, self.replace), default=0)
        self.starts = re.compile("[" + re.escape("".join({k[0] for k in self.replace})) + "]") if self.replace else None
        self.unknown = self.library.unk_id()
        self.all_known = spec.trainer_spec.byte_fallback  # unknown characters become bytes
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in spec.pieces], np.int64)

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text that pieces are cut from, in UTF-8, and the byte of ``text`` that
        each of its bytes (and its end) comes from.

        At every position the longest prefix that the character map knows is
        replaced; all other characters stay."""
        chunks: list[tuple[str, str]] = []
        at = 0
        while self.starts and (hit := self.starts.search(text, at)):
            at, begin = hit.start(), at
            known = next((n for n in range(min(self.longest, len(text) - at), 0, -1) if text[at : at + n] in self.replace), 0)
            chunks += [(c, c) for c in text[begin:at]]
            source = text[at : at + max(known, 1)]
            chunks.append((source, self.replace.get(source, source)))
            at += len(source)
        if chunks:
            chunks += [(c, c) for c in text[at:]]
            data = "".join(new for _, new in chunks).encode()
            old = np.cumsum([0] + [len(o.encode()) for o, _ in chunks])
            source = np.append(np.repeat(old[:-1], [len(new.encode()) for _, new in chunks]), old[-1])
        else:
            data = text.encode()
            source = np.arange(len(data) + 1)
        if self.rules.remove_extra_whitespaces:
            raw = np.frombuffer(data, np.uint8) == 32
            keep = ~raw
            keep[1:] |= raw[1:] & ~raw[:-1]
            words = np.flatnonzero(~raw)
            keep[: words[0] if len(words) else len(raw)] = False
            keep[words[-1] + 1 if len(words) else 0 :] = False
            end = source[words[-1] + 1] if len(words) else 0
            data = np.frombuffer(data, np.uint8)[keep].tobytes()
            source = np.append(source[:-1][keep], end)
        if data and self.rules.add_dummy_prefix:
            data, source = b" " + data, np.concatenate([source[:1], source])
        if self.rules.escape_whitespaces:
            times = 1 + (len(SPACE.encode()) - 1) * (np.frombuffer(data, np.uint8) == 32)
            data, source = data.replace(b" ", SPACE.encode()), np.append(np.repeat(source[:-1], times), source[-1])
        return data, source

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each piece in the UTF-8 form of ``text``."""
        sizes = self.sizes[ids]
        if not self.all_known and (ids == self.unknown).any():
            pieces = self.library.encode(text, out_type=str)
            sizes = np.where(ids == self.unknown, [len(p.encode()) for p in pieces], sizes)
        _, source = self.normalise(text)
        ends = np.cumsum(sizes)
        return source[ends - sizes], source[ends]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(folder: str | None = None) -> bytes:
    """The model in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` of the pieces, and ``begins`` and ``ends``, the bytes that each covers in the text.

    Every text is encoded whole, without begin or end ids. Null and empty texts
    have no pieces; rows are independent, so repeated ones give equal results.
    A piece for the space that the library sets before a text covers no byte."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            column = texts(batch.column("text"))
            for start in range(0, len(column), 256):
                part = column.slice(start, 256).to_pylist()
                ids = codec.ids(part)
                bounds = np.cumsum([0] + [len(i) for i in ids])
                every = np.fromiter(chain.from_iterable(ids), np.int32, bounds[-1])
                spans = [codec.spans(t, every[a:b]) for t, a, b in zip(part, bounds[:-1], bounds[1:], strict=True)]
                offsets = pa.array(bounds, pa.int32())
                flat = [every, *(np.concatenate(side).astype(np.int32) for side in zip(*spans, strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, 256), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in flat)],
                    ["doc_id", "ids", "begins", "ends"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id BIGINT, ids ARRAY<INT>, begins ARRAY<INT>, ends ARRAY<INT>")


def piece_digests(encoded: DataFrame, model: bytes) -> DataFrame:
    """Number and digest of the ids of each document, the digest of the text
    decoded from them, and how many bytes of the original its pieces cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        names = [str(i) for i in range(len(codec.sizes))]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for ids, begins, ends in zip(batch.column("ids"), batch.column("begins"), batch.column("ends"), strict=True):
                listed = ids.values.to_numpy().tolist()
                covered = int(ends.values.to_numpy().sum(dtype=np.int64) - begins.values.to_numpy().sum(dtype=np.int64))
                rows.append((len(listed), digest(",".join(map(names.__getitem__, listed))), digest(codec.decode(listed)), covered))
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes"])

    return encoded.mapInArrow(
        run, "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING, n_bytes BIGINT")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the pieces of every document in the table ``documents``, and of their decoded text."""
    model = read_model()
    return piece_digests(encode(read_table(spark, tables_dir, "documents"), model), model)
