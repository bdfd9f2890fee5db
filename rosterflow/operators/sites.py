"""Joins between roster rows and the work-site dimension.

A roster row names its site by the label ``street, city, ST``; the dimension
stores ``name``. Some jobs compare the roster label as keyed (not case-folded)
with ``upper(name)``; the person and edge jobs fold both sides. The site
dimension is much smaller than the roster, so adaptive execution broadcasts it
when its runtime size allows and otherwise splits the hot site (about a tenth
of all rows share one address) with skew-join handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import site_label

UNION = "UCW"
REMOTE_STREET = "WORKS FROM HOME"


def union_rows(roster: DataFrame, union: str = UNION) -> DataFrame:
    """Rows of one union (``!=`` semantics: NULL union names are not members)."""
    return roster.filter(F.col("unionname") == union)


def roster_label():
    return site_label("workstreet", "workcity", "workstate_acronym")


def site_columns(sites: DataFrame) -> DataFrame:
    return sites.select(
        F.col("id").alias("site_id"),
        F.col("name").alias("site_name"),
        F.col("status").alias("site_status"),
        F.upper("name").alias("__name_key"),
    )


def join_sites(roster: DataFrame, sites: DataFrame, fold_case: bool, how: str = "inner") -> DataFrame:
    """Roster rows with ``site_id``, ``site_name`` and ``site_status`` of each
    site whose ``upper(name)`` equals the row's label (upper-cased too when
    ``fold_case``). A place listed under two ids matches both."""
    label = F.upper(roster_label()) if fold_case else roster_label()
    s = site_columns(sites)
    r = roster.withColumn("__label", label)
    return r.join(s, r["__label"] == s["__name_key"], how).drop("__label", "__name_key")
