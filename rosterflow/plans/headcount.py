"""Dues headcount: distinct dues-paying workers per quarter and reporting cell.

The dashboard table counts each worker once per cell of (quarter, subsidiary,
district, local, work city/state/ZIP, contract, job title, metro area). Facts
of both subsidiaries arrive in one table with a ``subsidiary`` label, so a
single join tree serves both and the label makes a final de-duplication
unnecessary.

Plan shape: the date filter reaches the scan; Spark broadcasts the lookup tables
(states, unit codes, ZIP areas) as long as their size allows, so the facts do not
move for the joins; the distinct count runs as a partial aggregate on (cell, uuid)
followed by a count per cell, which keeps a hot cell spread over many tasks. Metro
areas depend on the ZIP alone, so they are joined last, to the counted cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import strip_leading_zeros
from rosterflow.session import run_folder
from rosterflow.sources.tables import Tables

HEADCOUNT_START = dt.date(2017, 7, 1)
NULL_LABEL = "(null)"
CELL_KEYS = [
    "date", "subsidiary", "district", "local", "work_city", "work_state",
    "work_zip", "contract", "job_title", "cbsa_title",
]


def in_unit(facts: DataFrame, fmc_codes: DataFrame) -> DataFrame:
    """Facts inside the bargaining unit.

    A fact is dropped only when its (code, reason) pair matches a unit row with
    ``in_barg_unit = false``; unmatched pairs and NULL flags stay."""
    fmc = fmc_codes.select(F.col("fmc_code").alias("__code"), F.col("fmc_reason_type").alias("__reason"), "in_barg_unit")
    same_code = (F.col("fmc_code") == F.col("__code")) & (F.col("fmc_reason_type") == F.col("__reason"))
    return facts.join(fmc, same_code, "left").filter(F.coalesce(F.col("in_barg_unit"), F.lit(True)))


def in_unit_facts(facts: DataFrame, fmc_codes: DataFrame, states: DataFrame, start=HEADCOUNT_START) -> DataFrame:
    """Facts since ``start`` inside the bargaining unit, with their district."""
    kept = in_unit(facts.filter(F.col("date") >= F.lit(start)), fmc_codes)
    districts = states.select(F.col("state").alias("__state"), "district")
    return kept.join(districts, F.col("building_state") == F.col("__state"), "left")


def _label(c):
    """Report label of a key: its text, or ``(null)``."""
    return F.coalesce(c.cast("string"), F.lit(NULL_LABEL))


def headcount(facts: DataFrame, states: DataFrame, fmc_codes: DataFrame, zip_cbsa: DataFrame,
              start=HEADCOUNT_START, by_quarter: bool = False) -> DataFrame:
    """One row per reporting cell with ``count`` = distinct non-null ``uuid``.

    A ZIP that belongs to two metro areas counts the worker in both; a NULL
    key or a missing lookup becomes ``(null)``. With ``by_quarter`` the cells of
    a quarter are gathered for storing; a large quarter is split."""
    workers = in_unit_facts(facts, fmc_codes, states, start).select(
        F.col("date"),
        _label(F.col("subsidiary")).alias("subsidiary"),
        _label(F.col("district")).alias("district"),
        _label(strip_leading_zeros("employer_local")).alias("local"),
        _label(F.col("building_city")).alias("work_city"),
        _label(F.col("building_state")).alias("work_state"),
        _label(F.col("building_zip5")).alias("work_zip"),
        _label(F.col("contract_code")).alias("contract"),
        _label(F.col("job_title")).alias("job_title"),
        F.col("uuid"),
    )
    counts = workers.groupBy(*[k for k in CELL_KEYS if k != "cbsa_title"]).agg(F.count_distinct("uuid").alias("count"))
    if by_quarter:
        counts = counts.hint("rebalance", "date")
    # One row per ZIP and area; the label of a missing ZIP has no area.
    areas = zip_cbsa.filter(F.col("zip") != NULL_LABEL).select(F.col("zip").alias("work_zip"), _label(F.col("cbsa_title")).alias("cbsa_title")).distinct()
    return counts.join(areas, "work_zip", "left").withColumn("cbsa_title", _label(F.col("cbsa_title"))).select(*CELL_KEYS, "count")


def headcount_approx(facts: DataFrame, states: DataFrame, fmc_codes: DataFrame, rsd: float = 0.01,
                     start=HEADCOUNT_START) -> DataFrame:
    """Approximate distinct workers per (quarter, subsidiary, district).

    HyperLogLog++ sketches merge on the map side, so each task ships one small
    sketch per group however many rows the group has. ``rsd`` is the target
    relative standard deviation."""
    rows = in_unit_facts(facts, fmc_codes, states, start)
    return rows.groupBy(
        "date",
        F.coalesce(F.col("subsidiary"), F.lit(NULL_LABEL)).alias("subsidiary"),
        F.coalesce(F.col("district"), F.lit(NULL_LABEL)).alias("district"),
    ).agg(F.approx_count_distinct("uuid", rsd).alias("approx_count"))


def store_headcount(cells: DataFrame, path: str) -> None:
    """Overwrite the stored headcount table, one ``date`` partition per quarter.

    Each task writes a file for every quarter it has, so ``cells`` should come
    from :func:`headcount` with ``by_quarter``."""
    cells.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(path)


def headcount_cells(spark: SparkSession, root: str, by_quarter: bool = False) -> DataFrame:
    """The headcount cells computed from the tables under ``root``."""
    t = Tables(spark, root)
    return headcount(t.dues_facts, t.state_districts, t.fmc_codes, t.zip_cbsa, by_quarter=by_quarter)


def refresh_headcount(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Recompute the headcount table, store it at ``path`` and read it back."""
    cells = headcount_cells(spark, root, by_quarter=True)
    store_headcount(cells, path)
    return spark.read.schema(cells.schema).parquet(path).select(*CELL_KEYS, "count")


def dues_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored headcount table in a new run folder and return it."""
    return refresh_headcount(spark, root, run_folder(spark, "dues_headcount") + "/headcount")


def dues_headcount_approx(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return headcount_approx(t.dues_facts, t.state_districts, t.fmc_codes)


# The headcount stated as SQL over the same tables (DuckDB dialect), used to
# check the DataFrame plan.
HEADCOUNT_SQL = """
WITH f AS (
  SELECT d.* FROM dues_facts d
  LEFT JOIN fmc_codes m ON d.fmc_code = m.fmc_code AND d.fmc_reason_type = m.fmc_reason_type
  WHERE d.date >= DATE '2017-07-01' AND coalesce(m.in_barg_unit, true)
)
SELECT f.date,
       coalesce(f.subsidiary, '(null)') AS subsidiary,
       coalesce(s.district, '(null)') AS district,
       coalesce(ltrim(f.employer_local, '0'), '(null)') AS local,
       coalesce(f.building_city, '(null)') AS work_city,
       coalesce(f.building_state, '(null)') AS work_state,
       coalesce(f.building_zip5, '(null)') AS work_zip,
       coalesce(f.contract_code, '(null)') AS contract,
       coalesce(f.job_title, '(null)') AS job_title,
       coalesce(z.cbsa_title, '(null)') AS cbsa_title,
       count(DISTINCT f.uuid) AS count
FROM f
LEFT JOIN state_districts s ON f.building_state = s.state
LEFT JOIN zip_cbsa z ON f.building_zip5 = z.zip
GROUP BY ALL
"""
