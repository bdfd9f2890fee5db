"""Who each person on the roster is and was: assignments over all snapshots, and the employee behind a sign-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rosterflow.functions.text import blank_to_null, pad_zip, strip_ws
from rosterflow.operators.sites import roster_label, union_rows
from rosterflow.operators.snapshots import current_snapshot
from rosterflow.plans import signup
from rosterflow.plans.people import PERSON_KEY_PREFIX
from rosterflow.sources.tables import Tables


def number_versions(df: DataFrame, version: str = "file") -> DataFrame:
    """Each distinct version with its ``number`` in text order, and whether it is the ``last``.

    There is one version per extract, so the windows over them stay small."""
    ordered = Window.orderBy(version)
    return df.select(version).distinct().select(
        version, F.row_number().over(ordered).alias("number"), F.lead(version).over(ordered).isNull().alias("last"))


def spells(states: DataFrame, versions: DataFrame, key: str, state: list[str], version: str = "file") -> DataFrame:
    """Runs of neighbouring versions in which a key keeps its state (NULLs equal).

    ``states`` has one row per key and ``number`` of a version. Only the first and
    last row of a run are kept; how many versions it has follows from their numbers."""
    order, held = Window.partitionBy(key).orderBy("number"), F.struct(*state)

    def continued(neighbour, step: int):
        return neighbour("number").over(order).eqNullSafe(F.col("number") + step) & neighbour(held).over(order).eqNullSafe(held)

    ends = states.withColumns({"begins": ~continued(F.lag, -1), "ends": ~continued(F.lead, 1)}).filter("begins OR ends")
    runs = ends.withColumn("final", F.when(F.col("ends"), F.col("number")).otherwise(F.lead("number").over(order))).filter("begins")
    firsts = versions.select("number", F.col(version).alias(f"first_{version}"))
    finals = versions.select(F.col("number").alias("final"), F.col(version).alias(f"last_{version}"), F.col("last").alias("current"))
    return runs.join(F.broadcast(firsts), "number").join(F.broadcast(finals), "final").select(
        key, *state, f"first_{version}", f"last_{version}", (F.col("final") - F.col("number") + 1).cast("bigint").alias(f"{version}s"), "current")


def assignment_history(roster: DataFrame) -> DataFrame:
    """Spells of unchanged local and work site of each union employee.

    The files of each assignment are collected first. Most people keep theirs for
    many files, and repeated rows collapse where they are read, so little is left
    to bring together by employee, where the greatest assignment of a file counts.
    Employees are dealt over all shuffle partitions: partitions merged by their size
    would hold very many rows once there is a row per file again."""
    parts = int(roster.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    versions, assignment = number_versions(roster), ["unionlocal", "work_site"]
    rows = union_rows(roster).filter(F.col("empid").isNotNull()).join(F.broadcast(versions), "file")
    held = rows.groupBy("empid", "unionlocal", F.upper(roster_label()).alias("work_site")).agg(F.collect_set("number").alias("numbers"))
    states = held.repartition(parts, "empid").withColumn("number", F.explode("numbers")).groupBy("empid", "number").agg(
        F.max(F.struct(*assignment)).alias("assigned")).select("empid", "number", "assigned.*")
    return spells(states, versions, "empid", assignment).select(
        "empid", "first_file", "last_file", "unionlocal", "work_site", "files", "current")


def _identity(first: str, last: str, zip_code: str) -> list:
    """Names without white space around them and regardless of case, and a five-digit ZIP; NULL where nothing can match."""
    return [blank_to_null(F.upper(strip_ws(first))).alias("first"), blank_to_null(F.upper(strip_ws(last))).alias("last"), pad_zip(zip_code).alias("zip")]


def match_signups(signups: DataFrame, roster: DataFrame) -> DataFrame:
    """The current union employee behind each sign-up, if names and home ZIP fit exactly one.

    Employees who share names and ZIP are counted before the join, so a sign-up
    meets one row however many they are; none of them is chosen by guess."""
    keys = ["first", "last", "zip"]
    employees = union_rows(current_snapshot(roster)).select("empid", *_identity("firstname", "lastname", "homezip")).dropna().distinct()
    known = employees.groupBy(*keys).agg(F.count("empid").alias("n"), F.min("empid").alias("empid"))
    return signups.select("session_id", *_identity("first_name", "last_name", "home_zip")).join(known, keys, "left").select(
        "session_id", F.coalesce("n", F.lit(0)).alias("candidates"),
        F.when(F.col("n") == 1, F.concat(F.lit(PERSON_KEY_PREFIX), "empid")).alias("person_key"))


# Entry points over a tables folder.

def employee_assignment_history(spark: SparkSession, root: str) -> DataFrame:
    return assignment_history(Tables(spark, root).barg_rows)


def signup_roster_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_signups(signup.entities(signup.new_signups(t.survey_responses, t.response_ledger)), t.barg_rows)


ASSIGNMENT_HISTORY_SQL = """
WITH files AS (SELECT file, row_number() OVER (ORDER BY file) AS n FROM (SELECT DISTINCT file FROM barg_rows)),
ranked AS (
  SELECT empid, n, file, unionlocal, upper(workstreet || ', ' || workcity || ', ' || workstate_acronym) AS work_site
  FROM barg_rows JOIN files USING (file) WHERE unionname = 'UCW' AND empid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY empid, file ORDER BY unionlocal DESC NULLS LAST, work_site DESC NULLS LAST) = 1),
marked AS (
  SELECT *, CASE WHEN lag(n) OVER w = n - 1 AND lag(unionlocal) OVER w IS NOT DISTINCT FROM unionlocal
    AND lag(work_site) OVER w IS NOT DISTINCT FROM work_site THEN 0 ELSE 1 END AS starts
  FROM ranked WINDOW w AS (PARTITION BY empid ORDER BY n)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY empid ORDER BY n) AS spell FROM marked)
SELECT empid, min(file), max(file), any_value(unionlocal), any_value(work_site), count(*), max(file) = (SELECT max(file) FROM barg_rows)
FROM numbered GROUP BY empid, spell
"""
