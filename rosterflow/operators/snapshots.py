"""Snapshot selection over an append-only table of full extracts.

Each extract is one value of a version column (``file`` for rosters). The
greatest value as text is the current snapshot, the second greatest the
previous one. The two names are resolved once with a top-2 over the distinct
versions (a partial aggregate, then two scalars to the Spark driver) and used
as literals, so the filters reach the Parquet scan and, on a table partitioned
by version, prune partitions when the plan is made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.sets import presence


def top_versions(df: DataFrame, version: str = "file", k: int = 2) -> list:
    """The k greatest distinct versions, greatest first (fewer if there are fewer)."""
    rows = df.select(version).filter(F.col(version).isNotNull()).distinct().orderBy(F.col(version).desc()).limit(k).collect()
    return [r[0] for r in rows]


def _literal(value, df: DataFrame, version: str) -> Column:
    return F.lit(value).cast(dict(df.dtypes)[version])


def current_version(df: DataFrame, version: str = "file") -> Column:
    """Greatest distinct version as a literal (NULL for an empty table)."""
    top = top_versions(df, version, 1)
    return _literal(top[0] if top else None, df, version)


def previous_version(df: DataFrame, version: str = "file") -> Column:
    """Second greatest distinct version as a literal (NULL when there is only one)."""
    top = top_versions(df, version, 2)
    return _literal(top[1] if len(top) > 1 else None, df, version)


def current_snapshot(df: DataFrame, version: str = "file") -> DataFrame:
    return df.filter(F.col(version) == current_version(df, version))


def previous_snapshot(df: DataFrame, version: str = "file") -> DataFrame:
    """Rows of the second greatest version; empty when there is only one."""
    return df.filter(F.col(version) == previous_version(df, version))


def earlier_snapshots(df: DataFrame, version: str = "file") -> DataFrame:
    """Rows of every version except the current one."""
    return df.filter(F.col(version) != current_version(df, version))


def same_period(df: DataFrame, anchor: Column, version: str = "file", width: int = 4) -> DataFrame:
    """Rows whose version starts with the first ``width`` characters of ``anchor``."""
    return df.filter(F.col(version).startswith(F.substring(anchor, 1, width)))


def diff_versions(df: DataFrame, cols: list[str], version: str = "file",
                  current: Column | None = None, previous: Column | None = None) -> DataFrame:
    """Distinct ``cols`` of the current and previous snapshot with flags
    ``in_current`` and ``in_previous``; NULLs compare equal.

    When ``df`` is already filtered or joined, pass ``current`` and
    ``previous`` resolved on the whole table (see :func:`snapshot_bounds`):
    the snapshots are the two greatest files of the table, not of the rows
    that survived a filter.

    Reads both snapshots in one scan and groups once, so added (current only),
    removed (previous only) and kept rows come from a single shuffle."""
    if current is None or previous is None:
        bounds = snapshot_bounds(df, version)
        cur = bounds[0] if current is None else current
        prev = bounds[1] if previous is None else previous
    else:
        cur, prev = current, previous
    v = F.col(version)
    rows = df.filter((v == cur) | (v == prev))
    return presence(rows, cols, {"in_current": v == cur, "in_previous": v == prev})


def snapshot_bounds(table: DataFrame, version: str = "file") -> tuple[Column, Column]:
    """(current, previous) versions of the whole table, resolved with one top-2."""
    top = top_versions(table, version, 2) + [None, None]
    return _literal(top[0], table, version), _literal(top[1], table, version)


def first_seen(df: DataFrame, cols: list[str], version: str = "file", current: Column | None = None) -> DataFrame:
    """Distinct ``cols`` of the current snapshot that no other snapshot had.

    A value that existed earlier, vanished and came back is not new. Pass
    ``current`` when ``df`` is already filtered, so the version is taken from
    the whole table."""
    cur = current_version(df, version) if current is None else current
    v = F.col(version)
    flags = presence(df, cols, {"__cur": v == cur, "__other": v != cur})
    return flags.filter(F.col("__cur") & ~F.col("__other")).select(*cols)


def latest_versions(df: DataFrame, version: str = "file", k: int = 2) -> DataFrame:
    """The k greatest distinct versions with their rank (1 = current) and row count.

    A top-k over the distinct versions; the row counts come from the same
    partial aggregate, so the table is scanned once."""
    counts = df.groupBy(version).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col(version).desc()).limit(k)
    w = Window.orderBy(F.col(version).desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), version, "rows")


def version_pairs(versions: DataFrame, version: str = "file") -> DataFrame:
    """Each version with its predecessor in text order (``previous_<version>``).

    ``versions`` holds one row per distinct version; there is one snapshot per
    extract, so this frame stays small (a few hundred rows for decades of
    monthly extracts) and the unpartitioned window over it is cheap."""
    w = Window.orderBy(version)
    return versions.select(version, F.lag(version).over(w).alias(f"previous_{version}"))
