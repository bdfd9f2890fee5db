"""Membership statuses: the refresh table and its change set, member classes,
and the monthly membership history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.codes import LISTED_UNITS, is_active_status, member_class, prefix_id, status_head
from rosterflow.functions.dates import period_from_file
from rosterflow.operators.ranking import greatest_per_key
from rosterflow.operators.sets import not_exists
from rosterflow.operators.sites import union_rows
from rosterflow.operators.snapshots import current_snapshot
from rosterflow.plans.people import PERSON_PREFIX
from rosterflow.session import run_folder
from rosterflow.sources.stored import StoredTable
from rosterflow.sources.tables import Tables

REFRESH_COLUMNS = ["id", "firstname", "lastname", "statusname", "member_status", "empid"]
HISTORY_COLUMNS = [
    "date", "firstname", "lastname", "unionlocal", "company", "worktourtype", "workstreet", "workcity",
    "workstate_acronym", "id", "statusname", "member_status", "empid",
]


def status_refresh(roster: DataFrame, members: DataFrame, units: list[str] = LISTED_UNITS) -> DataFrame:
    """Active or on-leave statuses of current union employees in the listed units."""
    cur = union_rows(current_snapshot(roster)).select("empid", "firstname", "lastname")
    m = members.filter(is_active_status("statusname") & F.col("processingunitnumber").isin(units)).select(
        "id", F.col("clockid").alias("empid"), "statusname"
    )
    joined = cur.join(m, "empid")
    return joined.select(
        "id", "firstname", "lastname", "statusname",
        status_head("statusname").alias("member_status"),
        prefix_id("empid", PERSON_PREFIX).alias("empid"),
    ).distinct()


def status_changes(refresh: DataFrame, baseline: DataFrame) -> DataFrame:
    """Refresh rows whose (empid, statusname) the baseline lacks (NULL never
    matches), one per person, shaped for the CRM member-info update."""
    sent = baseline.select("empid", "statusname").filter(F.col("empid").isNotNull() & F.col("statusname").isNotNull())
    fresh = not_exists(refresh, sent, ["empid", "statusname"])
    best = greatest_per_key(fresh.select("empid", "id", "statusname", "firstname", "lastname"), ["empid"], ["id", "statusname"])
    return best.select(
        "empid", prefix_id(F.col("id").cast("string"), "custom_id_3:").alias("custom_id_3"),
        "firstname", "lastname", "statusname",
    )


def status_classes(members: DataFrame) -> DataFrame:
    """Head, activity and member class of each distinct status name."""
    return (
        members.filter(F.col("statusname").isNotNull())
        .groupBy("statusname")
        .agg(F.count(F.lit(1)).alias("members"))
        .select(
            "statusname",
            status_head("statusname").alias("head"),
            is_active_status("statusname").alias("active"),
            member_class("statusname").alias("member_class"),
            "members",
        )
    )


def history_rows(roster: DataFrame, members: DataFrame) -> DataFrame:
    """Roster rows with their month and member class; several member rows give
    several rows and repeated roster rows stay repeated."""
    m = members.select(F.col("clockid").alias("__clockid"), "id", "statusname")
    joined = roster.join(m, roster["empid"] == m["__clockid"], "left")
    return joined.select(
        period_from_file("file").alias("date"),
        "firstname", "lastname", "unionlocal", "company", "worktourtype", "workstreet", "workcity",
        "workstate_acronym", "id", "statusname", member_class("statusname").alias("member_status"), "empid",
    )


def history_month(roster: DataFrame, members: DataFrame) -> DataFrame:
    """The current snapshot's slice of the history, all unions."""
    return history_rows(current_snapshot(roster), members)


def membership_counts_by_local(roster: DataFrame, members: DataFrame) -> DataFrame:
    """Current union employees per local, split by member class."""
    cur = union_rows(current_snapshot(roster)).select("empid", "unionlocal")
    m = members.select(F.col("clockid").alias("__clockid"), member_class("statusname").alias("cls"))
    joined = cur.join(m, cur["empid"] == m["__clockid"], "left")
    person = joined.filter(F.col("empid").isNotNull()).groupBy("unionlocal", "empid").agg(
        F.bool_or(F.col("cls") == "Member").alias("m"),
        F.bool_or(F.col("cls") == "Non-Member").alias("n"),
        F.bool_or(F.col("cls") == "AFP").alias("a"),
        F.bool_or(F.col("cls").isNull()).alias("u"),
    )
    counts = person.groupBy("unionlocal").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if("m").alias("members"),
        F.count_if("n").alias("non_members"),
        F.count_if("a").alias("afp"),
        F.count_if("u").alias("unclassified"),
    )
    locals_ = cur.select("unionlocal").distinct()
    out = locals_.join(counts, locals_["unionlocal"].eqNullSafe(counts["unionlocal"]), "left").select(
        locals_["unionlocal"],
        *[F.coalesce(counts[c], F.lit(0)).alias(c) for c in ["employees", "members", "non_members", "afp", "unclassified"]],
    )
    return out


# Entry points over a tables folder. ``store`` names the folder in which the
# baseline and the history are maintained from run to run; without it a run
# starts from the given tables.

def _refresh_baseline(spark: SparkSession, root: str, store: str | None) -> tuple[DataFrame, DataFrame]:
    """The refresh table, which becomes the baseline of the next run, and what changed against the last one."""
    t, folder = Tables(spark, root), run_folder(spark, "member_statuses")
    table = StoredTable(spark, f"{store or folder}/status_baseline")
    refresh = table.stage(status_refresh(t.barg_rows, t.member_statuses).select(*REFRESH_COLUMNS))
    status_changes(refresh, table.current(t.status_baseline.select(*REFRESH_COLUMNS))).write.parquet(f"{folder}/changes")
    table.publish()
    return refresh, spark.read.parquet(f"{folder}/changes")


def member_status_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All statuses to send, published as the next baseline after the change set is built."""
    return _refresh_baseline(spark, root, store)[0]


def member_status_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Statuses that the last baseline lacks; all current ones then become the baseline."""
    return _refresh_baseline(spark, root, store)[1]


def member_status_classes(spark: SparkSession, root: str) -> DataFrame:
    return status_classes(Tables(spark, root).member_statuses)


def _store_months(spark: SparkSession, rows: DataFrame, store: str | None) -> DataFrame:
    """Replace the months of ``rows`` in the history and leave all others."""
    table = StoredTable(spark, f"{store or run_folder(spark, 'membership')}/history")
    stored = table.stage_parts(rows, "date")
    table.publish()
    return stored


def membership_history_month(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The current snapshot's month of the history, which replaces the one of an earlier run."""
    t = Tables(spark, root)
    return _store_months(spark, history_month(t.barg_rows, t.member_statuses).select(*HISTORY_COLUMNS), store)


def membership_history_backfill(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every month of the history, rebuilt."""
    t = Tables(spark, root)
    rows = history_rows(t.barg_rows, t.member_statuses)
    return _store_months(spark, rows.select("date", "empid", "unionlocal", "id", "statusname", "member_status"), store)


def membership_by_local(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return membership_counts_by_local(t.barg_rows, t.member_statuses)


# Membership jobs stated as SQL over the same tables (DuckDB dialect).
_ACTIVE = "(lower(statusname) LIKE '%- active -%' OR lower(statusname) LIKE '%on leave%')"
_CLASS = f"""CASE WHEN {_ACTIVE} THEN CASE
  WHEN lower(statusname) LIKE 'agency fee payer%' THEN 'AFP'
  WHEN lower(statusname) LIKE 'non member%' THEN 'Non-Member'
  WHEN lower(statusname) LIKE 'member%' THEN 'Member' END END"""

STATUS_REFRESH_SQL = f"""
SELECT DISTINCT m.id, b.firstname, b.lastname, m.statusname,
  trim(split_part(m.statusname, '-', 1), ' \t\n\r') AS member_status, 'EMP-' || b.empid AS empid
FROM barg_rows b JOIN member_statuses m ON b.empid = m.clockid
WHERE b.file = (SELECT max(file) FROM barg_rows) AND b.unionname = 'UCW' AND {_ACTIVE.replace('statusname', 'm.statusname')}
  AND m.processingunitnumber IN (SELECT '000' || n || '01' FROM range(51, 75) t(n))
"""

STATUS_CHANGES_SQL = f"""
WITH r AS ({STATUS_REFRESH_SQL}),
n AS (SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM status_baseline s WHERE s.empid = r.empid AND s.statusname = r.statusname)),
k AS (SELECT *, row_number() OVER (PARTITION BY empid ORDER BY id DESC, statusname DESC, firstname DESC NULLS LAST, lastname DESC NULLS LAST) AS rn FROM n)
SELECT empid, 'custom_id_3:' || id AS custom_id_3, firstname, lastname, statusname FROM k WHERE rn = 1
"""

STATUS_CLASSES_SQL = f"""
SELECT statusname, trim(split_part(statusname, '-', 1), ' \t\n\r') AS head, {_ACTIVE} AS active,
  {_CLASS} AS member_class, count(*) AS members
FROM member_statuses WHERE statusname IS NOT NULL GROUP BY statusname
"""

HISTORY_MONTH_SQL = f"""
SELECT make_date(2000 + CAST(substr(b.file, 1, 2) AS INT), CAST(substr(b.file, 3, 2) AS INT), 1) AS date,
  b.firstname, b.lastname, b.unionlocal, b.company, b.worktourtype, b.workstreet, b.workcity,
  b.workstate_acronym, m.id, m.statusname, {_CLASS.replace('statusname', 'm.statusname')} AS member_status, b.empid
FROM barg_rows b LEFT JOIN member_statuses m ON b.empid = m.clockid
WHERE b.file = (SELECT max(file) FROM barg_rows)
"""

HISTORY_BACKFILL_SQL = f"""
SELECT CASE WHEN regexp_matches(b.file, '^[0-9]{{2}}(0[1-9]|1[0-2])')
         THEN make_date(2000 + CAST(substr(b.file, 1, 2) AS INT), CAST(substr(b.file, 3, 2) AS INT), 1) END AS date,
  b.empid, b.unionlocal, m.id, m.statusname, {_CLASS.replace('statusname', 'm.statusname')} AS member_status
FROM barg_rows b LEFT JOIN member_statuses m ON b.empid = m.clockid
"""

MEMBERSHIP_BY_LOCAL_SQL = f"""
WITH j AS (
  SELECT b.unionlocal, b.empid, {_CLASS.replace('statusname', 'm.statusname')} AS cls
  FROM barg_rows b LEFT JOIN member_statuses m ON b.empid = m.clockid
  WHERE b.file = (SELECT max(file) FROM barg_rows) AND b.unionname = 'UCW')
SELECT unionlocal, count(DISTINCT empid) AS employees,
  count(DISTINCT CASE WHEN cls = 'Member' THEN empid END) AS members,
  count(DISTINCT CASE WHEN cls = 'Non-Member' THEN empid END) AS non_members,
  count(DISTINCT CASE WHEN cls = 'AFP' THEN empid END) AS afp,
  count(DISTINCT CASE WHEN cls IS NULL THEN empid END) AS unclassified
FROM j GROUP BY unionlocal
"""
