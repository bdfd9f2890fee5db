"""Stable identities for the rows of a document table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.session import run_folder

FIRST, LAST = -(2**63), 2**63 - 1


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` if it comes straight from files; otherwise a copy of it in the shared folder.

    Only rows in files have a position to refer to. Whoever refers to rows by
    ``place`` in two frames derives both from one stored frame."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        spark = docs.sparkSession
        path = f"{run_folder(spark, 'documents')}/rows"
        docs.write.parquet(path)
        return spark.read.schema(docs.schema).parquet(path)


def located(docs: DataFrame, null_as: int = LAST) -> DataFrame:
    """``row`` (all columns of ``docs`` as one struct), ``doc_id``, ``text`` and ``place``.

    ``place`` is a struct of document id, file and position in the file. It is
    unique even where ids repeat or are null, orders rows by document id
    (null ids count as ``null_as``), and stays the same however often and by
    however many executors the table is read."""
    docs = stored(docs)
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        doc_id.alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.struct(
            F.coalesce(doc_id, F.lit(null_as)).alias("doc"),
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("at"),
        ).alias("place"),
    )


def keep_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``place`` (of :func:`located`) is in ``places``, with the columns of ``docs``."""
    return docs.join(places, "place", "left_semi").select("row.*")


def doc_of(place: Column | str, null_as: int = LAST) -> Column:
    """The document id that a ``place`` holds; null where the row had none."""
    doc = (F.col(place) if isinstance(place, str) else place)["doc"]
    return F.when(doc != null_as, doc)


# Bits of the filter that possibly_in sends to every task: 4 MB.
FILTER_BITS = 25


def possibly_in(frame: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``frame`` whose ``column`` may be among those of ``keys``; none that is gets lost.

    A bitmap of hashed keys, whose size is fixed, is broadcast. It spares an
    exact join the shuffle of rows that have no partner; with more keys than
    bits it lets more of them through. Follow it with an inner join: Spark would
    move a semi join ahead of the filter."""
    cell = F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS))
    bits = keys.select(cell.alias("cell")).groupBy(F.shiftright("cell", 15).alias("__part")).agg(
        F.bitmap_construct_agg(F.col("cell").bitwiseAND(32767)).alias("__bits"))
    byte = F.conv(F.hex(F.expr("substring(__bits, cast(__bit DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    tested = frame.withColumn("__part", F.shiftright(cell, 15)).withColumn("__bit", cell.bitwiseAND(32767))
    return tested.join(F.broadcast(bits), "__part").where(
        byte.bitwiseAND(F.expr("shiftleft(1, cast(__bit % 8 AS INT))")) != 0).drop("__part", "__bits", "__bit")
