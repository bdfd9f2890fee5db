"""Secrets in source code, configuration and prose.

Three fixed patterns find what looks like a secret wherever it stands. Beyond
them, assignments are read as pairs of a name and a literal, whatever the
syntax (``name = "x"``, ``name: x``, ``"name" => 'x'``, ``export NAME=x``);
names that only refer to another name take over its literal; and a literal is
reported when a name it reaches is a sensitive one and it looks random enough."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.words import texts
from rosterflow.sources.tables import read_table

# Kind, pattern, group whose length counts, least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [*(kind for kind, *_ in PATTERNS), "literal"]

# How much each word of a name says that its value is secret.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "apikey": 1.0, "token": 0.9, "bearer": 0.8, "auth": 0.6, "signing": 0.6, "private": 0.5, "access": 0.4, "key": 0.5,
}
REPORTED_SCORE = 1.2
SHORTEST_LITERAL = 8

_PAIR = re.compile(
    r"""(?<![\w.-])["']?(?P<name>[A-Za-z_][\w.-]*+)["']?[ \t]*+(?::=|=>|=(?![=>])|:(?![:/]))[ \t]*+"""
    r"""(?:"(?P<double>[^"\\\n]*(?:\\.[^"\\\n]*)*)"|'(?P<single>[^'\\\n]*(?:\\.[^'\\\n]*)*)'|(?P<bare>[^\s"',;(){}\[\]]+))""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> float:
    """Sum of the scores of the words of a name in any of the usual spellings, at most 1."""
    words = [w.lower() for w in _NAME_WORD.findall(name)]
    words += ["".join(pair) for pair in zip(words, words[1:], strict=False)]
    return min(1.0, sum(NAME_SCORES.get(w, 0.0) for w in set(words)))


def literal_score(value: str) -> float:
    """How random a literal looks, from 0 to 1: entropy of its characters and mix of letters and digits."""
    if len(value) < SHORTEST_LITERAL or " " in value:
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    return min(1.0, entropy / 4) * (1.0 if mixed else 0.3)


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that sensitive names get, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    values: dict[str, set[tuple[int, int]]] = {}
    refers: dict[str, set[str]] = {}
    for hit in _PAIR.finditer(text):
        name = hit["name"]
        if hit["bare"] is not None:
            refers.setdefault(hit["bare"].strip("$"), set()).add(name)
        kind = next(k for k in ("double", "single", "bare") if hit[k] is not None)
        values.setdefault(name, set()).add(hit.span(kind))
    # Each name is as sensitive as the most sensitive name its value flows to.
    scores = {name: name_score(name) for name in values}
    waiting = [name for name, score in scores.items() if score]
    flows: dict[str, set[str]] = {}
    for source, targets in refers.items():
        if source in values:
            for target in targets:
                flows.setdefault(target, set()).add(source)
    while waiting:
        target = waiting.pop()
        for source in flows.get(target, ()):
            if scores[source] < scores[target]:
                scores[source] = scores[target]
                waiting.append(source)
    return sorted({
        (a, b) for name, spans in values.items() if scores[name] for a, b in spans
        if text[a:b] not in values and scores[name] + literal_score(text[a:b]) >= REPORTED_SCORE})


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret in ``text``, by start and then kind, in characters."""
    found = [
        (kind, *hit.span()) for kind, pattern, group, least in PATTERNS
        for hit in pattern.finditer(text) if len(hit[group]) >= least]
    covered = sorted((a, b) for _, a, b in found)
    for a, b in sensitive_literals(text):
        if not any(x < b and a < y for x, y in covered):
            found.append(("literal", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of kind, start and end, for every row of ``docs``.

    Whole texts are read, of any length; null and empty ones have no secrets.
    Rows are independent, so repeated rows give equal results."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text.as_py())] for text in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id BIGINT, secrets ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document in the table ``documents``: how many of each
    fixed pattern, a digest of those, and all spans as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
