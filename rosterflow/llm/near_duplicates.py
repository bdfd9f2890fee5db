"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each distinct shingle set gets one signature. A tree of the forest orders all
sets by its own part of the signature; sets that are close in that order share
a long prefix. How deep a prefix has to be shared depends on the region: as
deep as needed to leave a few sets. Links are confirmed on the full shingle
sets, and linked documents form groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.components import connected_groups
from rosterflow.llm.rows import doc_of, keep_places, located, possibly_in, stored
from rosterflow.llm.words import Words, mix, read_words
from rosterflow.session import run_folder
from rosterflow.sources.tables import read_table

SHINGLE_WORDS = 5
TREES, DEPTH = 8, 8
# Largest region, in sets, within which every pair is a candidate.
REGION = 6
# Values of the signature that are shared by a crowd. Two similar sets share as many in
# some tree, and where no crowd does, they are compared there.
CROWD_DEPTH = 2
# In larger regions, how many sets that follow in the order each set is compared with.
WINDOW = 64
PLACE = "STRUCT<doc: BIGINT, file: BIGINT, at: BIGINT>"

_FACTORS = mix(np.arange(TREES * DEPTH, dtype=np.uint64), 11) | np.uint64(1)


def _distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles, sorted within each text, and where each text's begin."""
    hashes, at = words.sequences(size, short=True)
    text = words.text_of_word()[at]
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.uint16) if len(words.counts) < 65536 else text[order], kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(words.counts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in read_words(batch.column("text"), lower=True):
            hashes, first = _distinct_shingles(words, SHINGLE_WORDS)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sizes), len(_FACTORS)), ">u4")
            key = np.zeros((len(sizes), 2), np.int64)
            if len(full):
                starts = first[:-1][full]
                for k, factor in enumerate(_FACTORS):
                    signature[full, k] = np.minimum.reduceat(hashes * factor, starts) >> np.uint64(32)
                for k in (0, 1):
                    key[full, k] = np.add.reduceat(mix(hashes, 20 + k), starts).view(np.int64)
            low = signature.astype(np.uint8)
            packed = [pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(x.itemsize * len(_FACTORS)), len(sizes), [None, pa.py_buffer(x.tobytes())]).cast(pa.binary()) for x in (signature, low)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").slice(words.rows.start, len(sizes)), pa.array(sizes.astype(np.int64)),
                 pa.array(key[:, 0]), pa.array(key[:, 1]), *packed],
                ["place", "n_shingles", "key_a", "key_b", "signature", "sketch"])


def signatures(docs: DataFrame) -> DataFrame:
    """Size, key and MinHash signature of each document's set of shingles, for ``located``
    documents; ``sketch`` has the last byte of each value of the signature."""
    return docs.select("place", "text").mapInArrow(
        _signatures, f"place {PLACE}, n_shingles BIGINT, key_a BIGINT, key_b BIGINT, signature BINARY, sketch BINARY")


def _leaf_depth(label: np.ndarray, tree: np.ndarray, region: int) -> np.ndarray:
    """For sorted rows, a number shared by all rows of one leaf: a prefix that at most
    ``region`` rows share, or the whole label where even that is shared by more."""
    n = len(label)
    leaf = np.full(n, -1, np.int64)
    change = np.ones(n, bool)
    change[1:] = tree[1:] != tree[:-1]
    for depth in range(label.shape[1]):
        change[1:] |= label[1:, depth] != label[:-1, depth]
        starts = np.flatnonzero(change)
        size = np.repeat(np.diff(np.append(starts, n)), np.diff(np.append(starts, n)))
        done = (leaf < 0) & ((size <= region) | (depth == label.shape[1] - 1))
        leaf[done] = (np.cumsum(change)[done] - 1) * label.shape[1] + depth
    return leaf


def _forest_neighbours(floor: float):
    """Candidates of one range of the forest's order.

    Rows come sorted by tree and label. In each leaf, every row meets the next
    few. In regions that are too large for a leaf, each row also meets the one
    most like it among those that follow, and is reported once more (``b`` is
    null), with how typical it is, so that the region can get a hub. It is
    ``crowded`` if more rows than a leaf holds share ``CROWD_DEPTH`` values with it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if kept is not None:
                batch = pa.concat_batches([kept, batch])
            if not len(batch):
                continue
            kept = batch.slice(max(0, len(batch) - WINDOW))
            tree = batch.column("tree").to_numpy(zero_copy_only=False)
            label = np.frombuffer(b"".join(batch.column("label").to_pylist()), ">u4").reshape(-1, DEPTH).astype(np.uint32)
            low = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(len(batch), -1)
            leaf = _leaf_depth(label, tree, REGION)
            left, right, alike = [], [], []
            for step in range(1, min(REGION, len(batch))):
                i = np.flatnonzero(leaf[step:] == leaf[:-step])
                share = (low[i] == low[i + step]).mean(1)
                i, share = i[share >= floor], share[share >= floor]
                left.append(i), right.append(i + step), alike.append(share)
            new = np.ones(len(batch), bool)
            new[1:] = (tree[1:] != tree[:-1]) | (label[1:, 0] != label[:-1, 0])
            starts = np.append(np.flatnonzero(new), len(batch))
            ends = np.repeat(starts[1:], np.diff(starts))
            large = np.flatnonzero(np.repeat(np.diff(starts) > REGION, np.diff(starts)))
            new[1:] |= (label[1:, :CROWD_DEPTH] != label[:-1, :CROWD_DEPTH]).any(1)
            sizes = np.diff(np.append(np.flatnonzero(new), len(batch)))
            crowded = np.repeat(sizes > REGION, sizes)
            best, partner = np.zeros(len(large)), np.full(len(large), -1)
            for step in range(1, WINDOW + 1):
                i = np.flatnonzero(large + step < ends[large])
                if not len(i):
                    break
                share = (low[large[i]] == low[large[i] + step]).mean(1)
                better = share > best[i]
                best[i[better]], partner[i[better]] = share[better], large[i[better]] + step
            close = best >= floor
            left.append(large[close]), right.append(partner[close]), alike.append(best[close])
            typical = np.zeros(len(batch))
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if b - a > REGION:
                    usual = np.array([np.bincount(column, minlength=256).argmax() for column in low[a:b].T], np.uint8)
                    typical[a:b] = (low[a:b] == usual).mean(1)
            a = np.concatenate([*left, large]).astype(np.int64)
            b = np.concatenate([*right, np.full(len(large), -1)]).astype(np.int64)
            place = batch.column("place")
            yield pa.RecordBatch.from_arrays(
                [place.take(pa.array(a)), place.take(pa.array(b, mask=b < 0)), pa.array(tree[a]),
                 pa.array(label[a, 0].astype(np.int64)), pa.array(np.concatenate([*alike, typical[large]]).astype(float)),
                 batch.column("sketch").take(pa.array(a, mask=b >= 0)), pa.array(crowded[a])],
                ["a", "b", "tree", "region", "alike", "sketch", "crowded"])

    return scan


def _same_share(a: str, b: str) -> F.Column:
    """Share of equal bytes of two sketches."""
    return F.expr(
        f"aggregate(sequence(1, {TREES * DEPTH}), 0, (n, k) -> n + if(substring({a}, k, 1) = substring({b}, k, 1), 1, 0)) / {TREES * DEPTH}")


def _floor(similarity: float, errors: int) -> float:
    """Share of two signatures that must agree for a look at the full sets: so many standard errors less than ``similarity``."""
    return similarity - errors * (similarity * (1 - similarity) / (TREES * DEPTH)) ** 0.5


def rare_partners(crowded: DataFrame, docs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of sets that share what few others have, among sets of regions that are too large to compare all.

    Texts of one form look alike in any signature; two that are closer than that
    share shingles that the form lacks. Each shingle pairs the first and the last
    of its sets in an order of its own, which are all there are if it is in two.
    Only these two are kept per shingle, in every task already, so a shingle of
    very many sets costs no more than a rare one."""
    members = crowded.select(F.col("a").alias("place"), F.xxhash64("a").alias("id"))
    shingles = possibly_in(docs.select("place", "text"), members.select("place"), "place").join(members.select("place"), "place").mapInArrow(
        _shingle_sets, f"place {PLACE}, shingles ARRAY<BIGINT>").select(F.xxhash64("place").alias("id"), F.explode("shingles").alias("shingle"))
    # Exclusive or with the shingle gives the order, and the id back.
    order = F.col("id").bitwiseXOR(F.col("shingle"))
    pairs = shingles.groupBy("shingle").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first != last").select(
        F.col("first").bitwiseXOR(F.col("shingle")).alias("x"), F.col("last").bitwiseXOR(F.col("shingle")).alias("y")).select(
        F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
    known = members.join(sets.select("place", "sketch"), "place")
    end = lambda id, name: known.select(F.col("id").alias(id), F.col("place").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    return pairs.join(end("x", "a"), "x").join(end("y", "b"), "y").where(_same_share("sketch_a", "sketch_b") >= _floor(similarity, 5)).select("a", "b")


def candidates(sets: DataFrame, docs: DataFrame, folder: str, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of sets that may be similar, ``a`` before ``b``.

    The number of pairs grows with the number of sets, also where thousands
    share a prefix: such a region gets the neighbours in each order, the pairs
    with its hub, and, for sets in a crowd, :func:`rare_partners`, not all pairs."""
    spark = sets.sparkSession
    floor = _floor(similarity, 3)
    label = F.col("signature").substr(F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * DEPTH))
    trees = sets.select("place", "sketch", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "place", "sketch", "tree", label.alias("label"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    near = trees.repartitionByRange(parts, "tree", "label").sortWithinPartitions("tree", "label").mapInArrow(
        _forest_neighbours(floor), f"a {PLACE}, b {PLACE}, tree INT, region BIGINT, alike DOUBLE, sketch BINARY, crowded BOOLEAN")
    near.write.parquet(f"{folder}/neighbours")
    near = spark.read.schema(near.schema).parquet(f"{folder}/neighbours")
    members = near.where("b IS NULL").select("a", "tree", "region", "alike", "sketch")
    hubs = members.groupBy("tree", "region").agg(F.max(F.struct("alike", "a", "sketch")).alias("hub"))
    to_hub = members.join(hubs, ["tree", "region"]).where(_same_share("sketch", "hub.sketch") >= floor).select(
        "a", F.col("hub.a").alias("b"))
    rare = rare_partners(near.where("b IS NULL AND crowded").select("a").distinct(), docs, sets, similarity)
    pairs = near.where("b IS NOT NULL").select("a", "b").unionByName(to_hub).unionByName(rare).where("a != b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in read_words(batch.column("text"), lower=True):
            hashes, first = _distinct_shingles(words, SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").slice(words.rows.start, len(first) - 1),
                 pa.LargeListArray.from_arrays(pa.array(first.astype(np.int64)), pa.array(hashes.view(np.int64))).cast(
                     pa.list_(pa.int64()))],
                ["place", "shingles"])


def _confirmed(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("in_a"), batch.column("in_b")
            links = []
            for i in range(len(batch)):
                x, y = a[i].values.to_numpy(), b[i].values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                links.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    return check


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked when their sets of five-word shingles (A to Z
    lower-cased; fewer words count as one shingle) share at least ``percent``
    of their union; groups are what links connect. Null, empty and blank texts
    have an empty set and are linked with nothing. Rows with equal sets are one
    node, so large groups of copies cost no more than one row. Columns:
    ``place`` (see ``rows.located``), ``n_shingles``, ``component_id`` (the
    smallest document id of the group; null when all are null), ``kept`` (true
    for exactly one row of each group). An empty table gives no rows."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs = located(docs)
    found = signatures(docs)
    found.write.parquet(f"{folder}/signatures")
    found = spark.read.schema(found.schema).parquet(f"{folder}/signatures")
    sets = found.where("n_shingles > 0").groupBy("key_a", "key_b").agg(
        F.min(F.struct("place", "signature", "sketch")).alias("least")).select("key_a", "key_b", "least.*")
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.schema(sets.schema).parquet(f"{folder}/sets")

    pairs = candidates(sets, docs, folder, percent / 100)
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema(pairs.schema).parquet(f"{folder}/pairs")
    ends = pairs.select(F.col("a").alias("place")).unionByName(pairs.select(F.col("b").alias("place"))).distinct()
    full = possibly_in(docs.select("place", "text"), ends, "place").join(ends, "place").mapInArrow(
        _shingle_sets, f"place {PLACE}, shingles ARRAY<BIGINT>")
    full.write.parquet(f"{folder}/shingles")
    full = spark.read.schema(full.schema).parquet(f"{folder}/shingles")
    links = pairs.join(full.select(F.col("place").alias("a"), F.col("shingles").alias("in_a")), "a").join(
        full.select(F.col("place").alias("b"), F.col("shingles").alias("in_b")), "b").select(
        "a", "b", "in_a", "in_b").mapInArrow(_confirmed(percent), f"a {PLACE}, b {PLACE}")
    groups = connected_groups(links, f"{folder}/groups").withColumnRenamed("node", "place")

    sets = sets.join(groups, "place", "left").select("key_a", "key_b", F.coalesce("root", "place").alias("root"))
    # Empty sets have no node; they keep their own place as root.
    return found.join(sets, ["key_a", "key_b"], "left").select(
        "place",
        "n_shingles",
        doc_of(F.coalesce("root", "place")).alias("component_id"),
        (F.col("place") == F.coalesce("root", "place")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row, that of the smallest document id, for each group of near-duplicates."""
    docs = stored(docs)
    return keep_places(located(docs), near_duplicates(docs, percent).where("kept").select("place"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document in the table ``documents``, at 85 % of shared shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs, 85).select(
        doc_of("place").alias("doc_id"), "n_shingles", "component_id", "kept")
