"""Byte-level BPE against the tiktoken library, and back. All texts are made up for the tests."""

import base64
import random

import pytest
import tiktoken

from rosterflow.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RNG = random.Random(3)
TEXTS = [
    None, "", " ", "a", "  two  spaces\n\n and\tlines ", "don't 's 'store we'll'll 're'", "é中ß İ x ₂½  b", "<|endoftext|>", "a" * 3000,
    "".join(RNG.choice("abcdefghij") for _ in range(5000)), " " * 500 + "x", "Wörter " * 2000,
    *("".join(RNG.choice("ab'stremvld  \n\t 1é!- 中") for _ in range(RNG.randint(1, 80))) for _ in range(400))]


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_pairs.read_ranks().splitlines())}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_library_and_decode_to_the_text(spark, library):
    ranks = byte_pairs.read_ranks()
    docs = spark.createDataFrame(
        [*((i, t, 1, "x") for i, t in enumerate(TEXTS)), (None, "no id", 1, "x"), (5, TEXTS[5], 1, "x")], "doc_id INT, text STRING, ids INT, bytes STRING")
    encoded = byte_pairs.encode(docs, ranks)
    for rows, column, want in (
        (encoded.collect(), "ids", library.encode_ordinary), (byte_pairs.decode(encoded, ranks).collect(), "bytes", str.encode)):
        assert len(rows) == len(TEXTS) + 2
        for row in rows:
            assert row[column] == want("no id" if row.doc_id is None else TEXTS[row.doc_id] or "")
    assert byte_pairs.token_digests(encoded, ranks).where("n_tokens = 0").count() == 2
    assert byte_pairs.token_digests(byte_pairs.encode(docs.limit(0), ranks), ranks).count() == 0


def test_words_are_cut_and_merged_alike_however_long_they_are(library, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(byte_pairs, "QUERY_WORDS", 7)
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 100)
    monkeypatch.setattr(byte_pairs, "QUERY_TOKENS", 50)
    want = [library.encode_ordinary(t or "") for t in TEXTS[20:]]
    for long_word in (0, 10_000):
        monkeypatch.setattr(byte_pairs, "LONG_WORD", long_word)
        codec = byte_pairs.BytePairCodec(byte_pairs.read_ranks())
        for _ in range(2):
            ids = codec.encode(pa.array(TEXTS[20:], pa.large_string()))
            assert ids.to_pylist() == want
            assert codec.decode(ids) == [t.encode() for t in TEXTS[20:]]


def test_every_character_is_of_the_kind_the_pattern_gives_it():
    kinds = byte_pairs.character_kinds()
    assert [kinds[ord(c)] for c in "aé中1½ \n !'\0"] == [1, 1, 1, 2, 2, 3, 3, 3, 0, 0, 0]
