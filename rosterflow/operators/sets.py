"""Set operations with the three NULL rules kept apart.

* ``EXCEPT`` (``subtract``) removes duplicates and treats NULLs as equal.
* ``NOT EXISTS`` (``left_anti`` on ``=``) never matches a NULL key.
* ``NOT IN`` returns nothing once the right side holds a NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` not in ``right``; NULLs compare equal (SQL ``EXCEPT``).

    Both sides are tagged, unioned and grouped on all columns: one shuffle,
    with repeated rows collapsed by the map-side partial aggregate. (A plain
    ``subtract`` shuffles each side and again for the null-safe join keys.)"""
    cols = left.columns
    tagged = left.select(*cols, F.lit(True).alias("__left"), F.lit(False).alias("__right")).unionByName(
        right.select(*cols, F.lit(False).alias("__left"), F.lit(True).alias("__right"))
    )
    return presence(tagged, cols, {"__l": F.col("__left"), "__r": F.col("__right")}).filter(
        F.col("__l") & ~F.col("__r")
    ).select(*cols)


def presence(df: DataFrame, cols: list[str], flags: dict[str, Column]) -> DataFrame:
    """Distinct ``cols`` with, per flag, whether any row of the group satisfied it.

    The basis of every snapshot diff: tag rows by the snapshot they come from,
    group once, and read added / removed / kept from the flags."""
    return df.groupBy(*cols).agg(*[F.coalesce(F.bool_or(c), F.lit(False)).alias(n) for n, c in flags.items()])


def added(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Rows new or changed in ``current`` relative to ``previous``."""
    return except_distinct(current, previous)


def removed(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Rows of ``previous`` that ``current`` no longer has."""
    return except_distinct(previous, current)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Append rows, aligning columns by name and keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``."""
    return union_by_name(*dfs).distinct()


def not_exists(left: DataFrame, right: DataFrame, on: list[str] | Column) -> DataFrame:
    """Rows of ``left`` with no equal key in ``right``; a NULL key never matches."""
    return left.join(right, on=on, how="left_anti")


def not_in(left: DataFrame, key: Column, right: DataFrame, right_key: str) -> DataFrame:
    """SQL ``key NOT IN (SELECT right_key FROM right)``.

    Spark plans a literal ``NOT IN`` as a null-aware anti join that must
    broadcast the right side. Here the NULL rules are checked with two
    scalars (right side empty, right side has a NULL) and the match itself is
    an ordinary anti join on non-null keys, which can shuffle at any size."""
    stats = right.agg(
        (F.count(F.lit(1)) == 0).alias("empty"),
        F.coalesce(F.max(F.col(right_key).isNull()), F.lit(False)).alias("has_null"),
    )
    is_empty = stats.select("empty").scalar()
    has_null = stats.select("has_null").scalar()
    keys = right.select(F.col(right_key).alias("__key")).filter(F.col("__key").isNotNull()).distinct()
    tagged = left.withColumn("__probe", key)
    kept = tagged.join(keys, tagged["__probe"] == keys["__key"], "left_anti")
    kept = kept.filter(is_empty | (F.col("__probe").isNotNull() & ~has_null))
    return kept.drop("__probe")
