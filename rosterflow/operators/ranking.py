"""Per-key selection and contiguous id allocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (lexicographic, then by the
    remaining columns so the choice is total).

    Uses ``max(struct(...))``, which aggregates partially on the map side, so a
    key with many rows never gathers them in one task."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(F.max(packed).alias("__best")).select(
        *keys, *[F.col(f"__best.{c}").alias(c) for c in order + rest]
    ).select(*df.columns)


def least_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """As :func:`greatest_per_key`, taking the least row."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(F.min(packed).alias("__best")).select(
        *keys, *[F.col(f"__best.{c}").alias(c) for c in order + rest]
    ).select(*df.columns)


def allocate_ids(df: DataFrame, order: list[str], offset: Column, name: str = "seq", buckets: int = 64) -> DataFrame:
    """Number rows ``offset + 1 .. offset + n`` without an unpartitioned window.

    Rows are spread over ``buckets`` by a hash of ``order`` (deterministic, so a
    recomputed task gets the same numbers), ranked inside their bucket, and
    shifted by the running total of the bucket sizes. Only the per-bucket counts
    (``buckets`` rows) are combined in one place. ``order`` must identify a row."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)).cast("int")
    tagged = df.withColumn("__bucket", bucket)
    sizes = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select(
        "__bucket",
        (F.sum("__n").over(Window.orderBy("__bucket")) - F.col("__n")).alias("__start"),
    )
    ranked = tagged.withColumn(
        "__rank", F.row_number().over(Window.partitionBy("__bucket").orderBy(*[F.col(c) for c in order]))
    )
    out = ranked.join(F.broadcast(starts), "__bucket")
    return out.withColumn(name, (offset + F.col("__start") + F.col("__rank")).cast("long")).drop(
        "__bucket", "__rank", "__start"
    )


def number_in_order(df: DataFrame, order: list[str], offset: Column, path: str, name: str = "seq") -> DataFrame:
    """Number rows ``offset + 1 .. offset + n`` in ascending ``order``, also when there are many.

    The rows are stored at ``path``, sorted over all tasks, so that their places
    stay; each task's places are then shifted by the rows of the tasks before it."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = df.sparkSession.read.schema(placed.schema).parquet(path).withColumn("__task", F.shiftright("__place", 33))
    sizes = placed.groupBy("__task").agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select("__task", (F.sum("__n").over(Window.orderBy("__task")) - F.col("__n")).alias("__start"))
    within = F.col("__place") - F.shiftleft("__task", 33) + 1
    return placed.join(F.broadcast(starts), "__task").withColumn(name, offset + F.col("__start") + within).drop("__task", "__place", "__start")
