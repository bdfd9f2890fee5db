"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.rows import FIRST, doc_of, keep_places, located, stored
from rosterflow.session import run_folder
from rosterflow.sources.tables import read_table


class DigestIndex:
    """One row per text seen so far: its SHA-256 digest and the row that stays.

    The index is a table under ``path`` (a folder that all executors share),
    bucketed and sorted by digest. New batches meet it in a sort-merge join
    that moves no index rows. Opening an existing path continues that index;
    ``buckets`` must then be the number it was made with."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, stays STRUCT<doc: BIGINT, file: BIGINT, at: BIGINT>, "
            f"copies BIGINT) USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def append(self, groups: DataFrame) -> None:
        """Add the digests of ``groups`` that the index lacks; digests it has keep their row."""
        known = self.spark.table(self.table).select("digest").hint("merge")
        new = groups.join(known, "digest", "left_anti")
        new.select("digest", "stays", "copies").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def rows(self) -> DataFrame:
        """The index as plain files, so that a join may split a digest that very many rows share."""
        schema = self.spark.table(self.table).schema
        return self.spark.read.schema(schema).parquet(self.path)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for each row of ``docs`` whether it stays, and add its texts to ``index``.

    Texts are equal when identical; null counts as the empty text. Of equal
    texts that the index does not have yet, the row with the largest document
    id stays (null ids come last; of rows with the same id, exactly one). A
    text that the index has already loses all its rows of this batch.
    Columns: ``place`` (see ``rows.located``), ``doc_id``, ``keep_id`` (of the
    row that stays), ``group_size`` (rows with this text in the batch that
    brought it), ``kept``, ``text_sha256``. An empty table gives no rows."""
    spark = docs.sparkSession
    folder = run_folder(spark, "digests")
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    located(docs, null_as=FIRST).select("place", "doc_id", digest.alias("digest")).write.parquet(folder)
    rows = spark.read.schema(
        "place STRUCT<doc: BIGINT, file: BIGINT, at: BIGINT>, doc_id BIGINT, digest BINARY").parquet(folder)
    index.append(rows.groupBy("digest").agg(F.max("place").alias("stays"), F.count("*").alias("copies")))
    return rows.join(index.rows(), "digest").select(
        "place",
        "doc_id",
        doc_of("stays", FIRST).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("place") == F.col("stays")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, by a new index."""
    docs = stored(docs)
    index = DigestIndex(docs.sparkSession, run_folder(docs.sparkSession, "digest-index"))
    return keep_places(located(docs, null_as=FIRST), deduplicate(docs, index).where("kept").select("place"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of which, over the table ``documents``."""
    index = DigestIndex(spark, run_folder(spark, "digest-index"))
    return deduplicate(read_table(spark, tables_dir, "documents"), index).drop("place")


# The same decision, stated over the table: the greatest id of equal texts stays.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
