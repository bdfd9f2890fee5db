"""Person-to-site links (edges) that ended or began since the previous snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.codes import prefix_id
from rosterflow.operators.sites import join_sites, union_rows
from rosterflow.operators.snapshots import diff_versions, snapshot_bounds
from rosterflow.plans.people import PERSON_PREFIX
from rosterflow.sources.tables import Tables

EDGE_COLUMNS = ["empid", "site_id", "site_name"]


def edge_flags(roster: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct (person, site) pairs of the current and previous snapshot with
    presence flags; both sides are case-folded for the match."""
    rows = join_sites(union_rows(roster), sites, fold_case=True)
    pairs = rows.select("file", prefix_id("empid", PERSON_PREFIX).alias("empid"), "site_id", "site_name")
    return diff_versions(pairs, EDGE_COLUMNS, "file", *snapshot_bounds(roster))


def edges_added(roster: DataFrame, sites: DataFrame) -> DataFrame:
    f = edge_flags(roster, sites)
    return f.filter(F.col("in_current") & ~F.col("in_previous")).select(*EDGE_COLUMNS)


def edges_removed(roster: DataFrame, sites: DataFrame) -> DataFrame:
    f = edge_flags(roster, sites)
    return f.filter(F.col("in_previous") & ~F.col("in_current")).select(*EDGE_COLUMNS)


def site_edges_added(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return edges_added(t.barg_rows, t.work_sites)


def site_edges_removed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return edges_removed(t.barg_rows, t.work_sites)


# The edge change sets stated as SQL over the same tables (DuckDB dialect).
_EDGES_SQL = """
WITH pairs AS (
  SELECT b.file, 'EMP-' || b.empid AS empid, w.id AS site_id, w.name AS site_name
  FROM barg_rows b JOIN work_sites w
    ON upper(b.workstreet || ', ' || b.workcity || ', ' || b.workstate_acronym) = upper(w.name)
  WHERE b.unionname = 'UCW'),
c AS (SELECT max(file) AS v FROM barg_rows),
p AS (SELECT max(file) AS v FROM barg_rows WHERE file < (SELECT v FROM c))
SELECT empid, site_id, site_name FROM pairs WHERE file = (SELECT v FROM {a})
EXCEPT
SELECT empid, site_id, site_name FROM pairs WHERE file = (SELECT v FROM {b})
"""
EDGES_ADDED_SQL = _EDGES_SQL.format(a="c", b="p")
EDGES_REMOVED_SQL = _EDGES_SQL.format(a="p", b="c")
