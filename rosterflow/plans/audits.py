"""Where records of the same people disagree: dues, membership, roster and signed e-cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.answers import answer
from rosterflow.functions.codes import member_class
from rosterflow.functions.text import blank_to_null, strip_tags, strip_ws
from rosterflow.operators.ranking import greatest_per_key
from rosterflow.operators.sites import UNION
from rosterflow.operators.snapshots import top_versions
from rosterflow.plans.ecards import form_status
from rosterflow.sources.surveys import COMPLETE, ECARD_SURVEYS, parse_responses
from rosterflow.sources.tables import Tables

DUES_WAGE_TYPE = "UNION DUES"
PERIOD_WIDTH = 4


def dues_paid(lines: DataFrame, *keys: str) -> DataFrame:
    """Union dues per employee and ``keys``; repeated lines are separate deductions."""
    dues = F.sum(F.when(F.col("wagetypedesc") == DUES_WAGE_TYPE, F.col("amount")))
    return lines.filter(F.col("empid").isNotNull()).groupBy("empid", *keys).agg(
        F.coalesce(dues, F.lit(0)).cast("decimal(22,2)").alias("dues"))


def roster_presence(roster: DataFrame, period: str) -> DataFrame:
    """Employees on a period's roster, and whether any of their rows is a union row (``in_union``)."""
    return roster.filter(F.col("file").startswith(period) & F.col("empid").isNotNull()).groupBy("empid").agg(
        F.coalesce(F.bool_or(F.col("unionname") == UNION), F.lit(False)).alias("in_union"))


def membership_records(members: DataFrame) -> DataFrame:
    """Per employee the distinct member ``classes``, and whether any status is an ``active_member`` or ``on_leave``."""
    status, of_class = F.lower("statusname"), member_class("statusname")
    return members.filter(F.col("clockid").isNotNull()).groupBy(F.col("clockid").alias("empid")).agg(
        F.array_sort(F.collect_set(of_class)).alias("classes"),
        F.coalesce(F.bool_or((of_class == "Member") & status.contains("- active -")), F.lit(False)).alias("active_member"),
        F.coalesce(F.bool_or(status.contains("on leave")), F.lit(False)).alias("on_leave"))


def audit_membership(lines: DataFrame, roster: DataFrame, members: DataFrame) -> DataFrame:
    """Payers of the latest dues file who are no members, and active members on its period's roster who pay nothing."""
    latest = (top_versions(lines, k=1) or [""])[0]
    dues = dues_paid(lines.filter(F.col("file") == latest))
    people = dues.join(roster_presence(roster, latest[:PERIOD_WIDTH]).filter("in_union"), "empid", "full").join(membership_records(members), "empid", "left")
    pays, classes = F.coalesce(F.col("dues") > 0, F.lit(False)), F.coalesce("classes", F.array().cast("array<string>"))
    finding = F.when(pays & ~F.arrays_overlap(classes, F.array(F.lit("Member"), F.lit("AFP"))), "not_member").when(
        ~pays & F.col("in_union") & F.col("active_member"), "not_paying")
    return people.select(
        "empid", finding.alias("finding"), F.coalesce("dues", F.lit(0)).cast("decimal(22,2)").alias("dues"), classes.alias("classes")
    ).filter(F.col("finding").isNotNull())


def lapsed_dues(lines: DataFrame, roster: DataFrame, members: DataFrame) -> DataFrame:
    """Payers of the dues period before the latest who pay nothing in the latest, and why as far as records show."""
    period = F.substring("file", 1, PERIOD_WIDTH)
    latest, before = [*top_versions(lines.select(period.alias("period")), "period"), None, None][:2]
    recent = lines.filter(F.col("file").startswith(latest or "") | F.col("file").startswith(before or "")).withColumn("latest", period == F.lit(latest))
    paid = dues_paid(recent, "latest").groupBy("empid").agg(
        F.max(F.when(~F.col("latest"), F.col("dues"))).alias("last_dues"), F.max(F.when(F.col("latest"), F.col("dues"))).alias("dues"))
    lapsed = paid.filter((F.col("last_dues") > 0) & ~F.coalesce(F.col("dues") > 0, F.lit(False)) & F.lit(before is not None))
    reason = F.when(F.col("in_union").isNull(), "left").when(~F.col("in_union"), "transferred").when(F.col("on_leave"), "on_leave").otherwise("unexplained")
    return lapsed.join(roster_presence(roster, latest or ""), "empid", "left").join(membership_records(members), "empid", "left").select(
        "empid", "last_dues", reason.alias("reason"))


def unreflected_cards(landed: DataFrame, members: DataFrame) -> DataFrame:
    """Latest signed e-card of each employee where the membership system still says otherwise."""
    consent = strip_tags(answer("doc", "101"))
    cards = parse_responses(landed.filter(F.col("survey_id").isin(ECARD_SURVEYS))).filter(F.col("status") == COMPLETE).select(
        blank_to_null(strip_ws(answer("doc", "4/148"))).alias("emp_id"), "date_submitted", "response_id", "survey_id", "session_id",
        form_status("MEMBER", consent).alias("decision")).filter(F.col("emp_id").isNotNull() & F.col("decision").isNotNull())
    latest = greatest_per_key(cards, ["emp_id"], ["date_submitted", "response_id", "survey_id"])
    listed = membership_records(members).select(F.col("empid").alias("emp_id"), F.array_contains("classes", "Member").alias("listed"))
    listed_now = F.coalesce("listed", F.lit(False))
    action = F.when((F.col("decision") == "MEMBERSHIP ACCEPTED") & ~listed_now, "enrol").when(
        (F.col("decision") == "MEMBERSHIP DECLINED") & listed_now, "withdraw")
    return latest.join(listed, "emp_id", "left").select("emp_id", action.alias("action"), "session_id", "date_submitted").filter(F.col("action").isNotNull())


# Entry points over a tables folder.

def dues_membership_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit_membership(t.dues_lines, t.barg_rows, t.member_statuses)


def dues_lapses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lapsed_dues(t.dues_lines, t.barg_rows, t.member_statuses)


def ecard_membership_followup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unreflected_cards(t.survey_responses, t.member_statuses)


# The audits stated as SQL over the same tables (DuckDB dialect).
_CLASS = """CASE WHEN lower(statusname) LIKE '%- active -%' OR lower(statusname) LIKE '%on leave%' THEN CASE
    WHEN lower(statusname) LIKE 'agency fee payer%' THEN 'AFP' WHEN lower(statusname) LIKE 'non member%' THEN 'Non-Member'
    WHEN lower(statusname) LIKE 'member%' THEN 'Member' END END"""

DUES_AUDIT_SQL = f"""
WITH last AS (SELECT max(file) AS f FROM dues_lines),
paid AS (
  SELECT empid, coalesce(sum(amount) FILTER (WHERE wagetypedesc = 'UNION DUES'), 0) AS dues
  FROM dues_lines, last WHERE file = f AND empid IS NOT NULL GROUP BY empid),
classed AS (SELECT clockid AS empid, lower(statusname) AS status, {_CLASS} AS class FROM member_statuses),
people AS (SELECT empid FROM paid UNION SELECT empid FROM barg_rows WHERE empid IS NOT NULL),
found AS (
  SELECT empid, coalesce(dues, 0) AS dues,
    coalesce((SELECT list_sort(list_distinct(list(class) FILTER (WHERE class IS NOT NULL))) FROM classed c WHERE c.empid = p.empid), []) AS classes,
    p.empid IN (SELECT empid FROM barg_rows, last WHERE unionname = 'UCW' AND left(file, 4) = left(f, 4) AND empid IS NOT NULL) AS on_roster,
    p.empid IN (SELECT empid FROM classed WHERE class = 'Member' AND status LIKE '%- active -%' AND empid IS NOT NULL) AS active
  FROM people p LEFT JOIN paid USING (empid))
SELECT empid, CASE WHEN dues > 0 THEN 'not_member' ELSE 'not_paying' END AS finding, CAST(dues AS DECIMAL(22,2)), classes FROM found
WHERE (dues > 0 AND NOT list_has_any(classes, ['Member', 'AFP'])) OR (dues <= 0 AND on_roster AND active)
"""

DUES_LAPSES_SQL = """
WITH p AS (SELECT max(left(file, 4)) AS now FROM dues_lines),
l AS (SELECT max(left(file, 4)) AS before FROM dues_lines, p WHERE left(file, 4) < now),
paid AS (
  SELECT empid, sum(amount) FILTER (WHERE left(file, 4) = before) AS last_dues, sum(amount) FILTER (WHERE left(file, 4) = now) AS dues
  FROM dues_lines, p, l WHERE wagetypedesc = 'UNION DUES' AND empid IS NOT NULL GROUP BY empid),
roster AS (SELECT empid, unionname FROM barg_rows, p WHERE left(file, 4) = now AND empid IS NOT NULL)
SELECT empid, CAST(last_dues AS DECIMAL(22,2)), CASE
  WHEN empid NOT IN (SELECT empid FROM roster) THEN 'left'
  WHEN empid NOT IN (SELECT empid FROM roster WHERE unionname = 'UCW') THEN 'transferred'
  WHEN empid IN (SELECT clockid FROM member_statuses WHERE lower(statusname) LIKE '%on leave%' AND clockid IS NOT NULL) THEN 'on_leave'
  ELSE 'unexplained' END AS reason
FROM paid WHERE last_dues > 0 AND coalesce(dues, 0) <= 0
"""

CARD_FOLLOWUP_SQL = f"""
WITH r AS (SELECT survey_id, try_cast(response_json AS JSON) AS j FROM survey_responses WHERE survey_id IN (520001, 520002)),
cards AS (
  SELECT survey_id, j ->> '$.id' AS id, j ->> '$.session_id' AS session_id, j ->> '$.date_submitted' AS submitted,
    nullif(regexp_replace(j ->> '$.survey_data."4".subquestions."148".answer', '^\\s+|\\s+$', '', 'g'), '') AS emp_id,
    regexp_replace(j ->> '$.survey_data."101".answer', '<[^>]+>', '', 'g') AS consent
  FROM r WHERE j ->> '$.status' = 'Complete'),
latest AS (
  SELECT * FROM cards WHERE emp_id IS NOT NULL AND consent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY submitted DESC NULLS LAST, CAST(id AS BIGINT) DESC, survey_id DESC) = 1),
listed AS (SELECT clockid FROM member_statuses WHERE clockid IS NOT NULL AND {_CLASS} = 'Member'),
judged AS (
  SELECT *, consent <> 'I do not wish to join at this time.' AS joined, emp_id IN (SELECT clockid FROM listed) AS listed FROM latest)
SELECT emp_id, CASE WHEN joined THEN 'enrol' ELSE 'withdraw' END AS action, session_id, submitted FROM judged WHERE joined <> listed
"""
