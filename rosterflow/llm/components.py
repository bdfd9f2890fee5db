"""Connected groups of a link table, found with joins and group-bys only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``links`` (``a``, ``b``).

    Large-star and small-star steps alternate until nothing changes: each
    links the neighbours of a node to the smallest of them, so the number of
    links never grows and a group of any shape takes a logarithmic number of
    rounds. Every round is written under ``folder``, a shared folder, which
    ends its lineage. Self-links and repeated links do no harm; a node
    without any link does not appear."""
    spark = links.sparkSession
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    kind = links.schema["a"].dataType.simpleString()

    def stored(frame: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        frame.write.parquet(f"{folder}/{name}")
        frame = spark.read.schema(f"a {kind}, b {kind}").parquet(f"{folder}/{name}")
        return frame, tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, mark = stored(links.where("a != b").select(larger, smaller).distinct(), "links-0")
    turn = 0
    while mark[0]:
        turn += 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        near = near.unionByName(least.withColumnRenamed("m", "b")).distinct()
        now, new = stored(near, f"links-{turn}")
        if new == mark:
            break
        mark = new
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
