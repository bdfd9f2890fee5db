"""Person change sets of one roster period: person records, dues-only payers,
home addresses and terminations.

Each diff reads the current and previous snapshot in one scan and groups once
(:func:`diff_versions`); the CRM shaping (title case, ``''`` for NULL, one row
per person) runs only on the changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.codes import dues_local, local_district, prefix_id, strip_prefix
from rosterflow.functions.text import address_case, is_whole_number, pad_zip, title_case
from rosterflow.operators.ranking import greatest_per_key
from rosterflow.operators.sets import not_exists
from rosterflow.operators.sites import REMOTE_STREET, join_sites, union_rows
from rosterflow.operators.snapshots import current_version, diff_versions, same_period, snapshot_bounds
from rosterflow.sources.tables import Tables

PERSON_PREFIX = "EMP-"
PERSON_KEY_PREFIX = "custom_id_1:EMP-"
REMOTE_LABEL = "Works From Home"
DISTRICT = "D7"

PERSON_TUPLE = [
    "empid", "firstname", "lastname", "unionlocal", "district", "worklocation", "workstreet", "workcity",
    "workstate", "company", "worktourtype", "servicedate", "wfh_status", "workstate_acronym",
]
PERSON_COLUMNS = [
    "empid", "firstname", "lastname", "unionlocal", "district", "worklocation", "worklocation_display",
    "company", "worktourtype", "servicedate", "wfh_status", "workstate_acronym",
]


def _bounds(roster: DataFrame):
    """("file", current, previous) of the whole roster, for :func:`diff_versions`."""
    return ("file", *snapshot_bounds(roster))


def _blank(c):
    return F.coalesce(c, F.lit(""))


def person_changes(roster: DataFrame, sites: DataFrame, district: str = DISTRICT) -> DataFrame:
    """Union employees whose person tuple is new or changed since the previous snapshot.

    Rows join to the dimension with both sides case-folded; remote workers get
    the location ``Works From Home``. After the diff, NULL becomes ``''``,
    names are title-cased and one row per person is kept (the greatest by work
    location, then the other columns)."""
    rows = join_sites(union_rows(roster), sites, fold_case=True)
    remote = F.col("workstreet") == REMOTE_STREET
    tuples = rows.select(
        "file",
        prefix_id("empid", PERSON_PREFIX).alias("empid"),
        "firstname", "lastname", "unionlocal",
        F.lit(district).alias("district"),
        F.when(remote, F.lit(REMOTE_LABEL)).otherwise(F.col("site_name")).alias("worklocation"),
        "workstreet", "workcity", "workstate", "company", "worktourtype", "servicedate",
        F.when(remote, F.lit(REMOTE_LABEL)).alias("wfh_status"),
        "workstate_acronym",
    )
    flags = diff_versions(tuples, PERSON_TUPLE, *_bounds(roster))
    changed = flags.filter(F.col("in_current") & ~F.col("in_previous")).select(*PERSON_TUPLE)
    shaped = changed.select(
        *[
            title_case(_blank(F.col(c))).alias(c) if c in ("firstname", "lastname")
            else _blank(F.date_format("servicedate", "yyyy-MM-dd")).alias(c) if c == "servicedate"
            else _blank(F.col(c)).alias(c)
            for c in PERSON_TUPLE
        ]
    )
    order = ["worklocation"] + [c for c in PERSON_TUPLE if c not in ("empid", "worklocation")]
    best = greatest_per_key(shaped, ["empid"], order)
    display = F.when(
        F.col("wfh_status") == REMOTE_LABEL, F.concat(F.col("worklocation"), F.lit(" - "), F.col("workstate_acronym"))
    ).otherwise(F.col("worklocation"))
    return best.withColumn("worklocation_display", display).select(*PERSON_COLUMNS)


def dues_only_people(dues: DataFrame, roster: DataFrame) -> DataFrame:
    """Payers of the latest dues period with no union roster row in that period.

    The period is the first four characters (``YYMM``) of the greatest dues
    file; the roster match is ``NOT EXISTS`` on ``empid`` (NULL never matches)."""
    anchor = current_version(dues)
    payers = same_period(dues, anchor)
    members = union_rows(same_period(roster, anchor)).select("empid").filter(F.col("empid").isNotNull()).distinct()
    unmatched = not_exists(payers, members, "empid")
    local = dues_local("local")
    tuples = unmatched.select(
        prefix_id("empid", PERSON_PREFIX).alias("empid"), "firstname", "lastname",
        local.alias("local"), local_district(local, otherwise="").alias("district"),
    ).distinct()
    shaped = tuples.select(
        _blank(F.col("empid")).alias("empid"),
        title_case(_blank(F.col("firstname"))).alias("firstname"),
        title_case(_blank(F.col("lastname"))).alias("lastname"),
        _blank(F.col("local")).alias("local"),
        _blank(F.col("district")).alias("district"),
    )
    return greatest_per_key(shaped, ["empid"], ["local", "firstname", "lastname"])


ADDRESS_TUPLE = ["empid", "firstname", "lastname", "homestreet", "homecity", "state", "homezip"]
ADDRESS_COLUMNS = ["person_key", "firstname", "lastname", "homestreet", "homecity", "state", "zip", "action", "address_id"]


def address_diff(roster: DataFrame, state_column: str = "workstate_acronym") -> DataFrame:
    """Union rows whose name or home address tuple is new since the previous snapshot.

    The state column is a parameter; the CRM sync has always sent the work
    state here."""
    tuples = union_rows(roster).select("file", *[F.col(state_column).alias("state") if c == "state" else c for c in ADDRESS_TUPLE])
    flags = diff_versions(tuples, ADDRESS_TUPLE, *_bounds(roster))
    return flags.filter(F.col("in_current") & ~F.col("in_previous")).select(*ADDRESS_TUPLE)


def address_rejects(changes: DataFrame) -> DataFrame:
    """Changed rows that cannot be sent, with the reasons that apply."""
    reasons = F.array_compact(F.array(
        F.when(F.col("homestreet").isNull(), F.lit("homestreet_missing")),
        F.when(F.col("homecity").isNull(), F.lit("homecity_missing")),
        F.when(F.col("state").isNull(), F.lit("state_missing")),
        F.when(~is_whole_number("homezip"), F.lit("zip_invalid")),
    ))
    return changes.withColumn("reasons", reasons).filter(F.size("reasons") > 0)


def latest_address_ids(crosswalk: DataFrame) -> DataFrame:
    """One CRM address id per person key: the greatest ``interact_id`` as text,
    without its 5-character prefix, and the number of distinct ids."""
    return (
        crosswalk.filter(F.col("custom_id_1").isNotNull())
        .groupBy("custom_id_1")
        .agg(F.max("interact_id").alias("__best"), F.count_distinct("interact_id").alias("ids"))
        .select("custom_id_1", strip_prefix("__best", 5).alias("address_id"), "ids")
    )


def address_changes(roster: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Changed home addresses marked ``replace`` (known address id) or ``insert``."""
    changes = address_diff(roster)
    valid = changes.filter(
        F.col("homestreet").isNotNull() & F.col("homecity").isNotNull() & F.col("state").isNotNull()
        & is_whole_number("homezip")
    )
    shaped = valid.select(
        prefix_id("empid", PERSON_KEY_PREFIX).alias("person_key"),
        title_case("firstname").alias("firstname"),
        title_case("lastname").alias("lastname"),
        address_case("homestreet").alias("homestreet"),
        address_case("homecity").alias("homecity"),
        "state",
        pad_zip("homezip").alias("zip"),
    )
    best = greatest_per_key(shaped, ["person_key"], ["firstname", "lastname", "homestreet", "homecity", "state", "zip"])
    ids = latest_address_ids(crosswalk).select(F.col("custom_id_1").alias("person_key"), "address_id")
    out = best.join(ids, "person_key", "left")
    return out.withColumn(
        "action", F.when(F.col("address_id").isNotNull(), F.lit("replace")).otherwise(F.lit("insert"))
    ).select(*ADDRESS_COLUMNS)


def terminations(roster: DataFrame) -> DataFrame:
    """Union employees of the previous snapshot with no union row in the current one."""
    flags = diff_versions(union_rows(roster).select("file", "empid"), ["empid"], *_bounds(roster))
    gone = flags.filter(F.col("in_previous") & ~F.col("in_current"))
    return gone.select(prefix_id("empid", PERSON_KEY_PREFIX).alias("empid"), F.lit("Inactive").alias("status"))


# Entry points over a tables folder.

def person_changes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return person_changes(t.barg_rows, t.work_sites)


def dues_only_people_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dues_only_people(t.dues_lines, t.barg_rows)


def roster_terminations(spark: SparkSession, root: str) -> DataFrame:
    """Who left, from the given roster. For rosters kept in a ``SnapshotTable``,
    ``terminations(table.latest())`` finds them without moving roster rows."""
    return terminations(Tables(spark, root).barg_rows)


def crosswalk_latest_address(spark: SparkSession, root: str) -> DataFrame:
    return latest_address_ids(Tables(spark, root).address_crosswalk)


# Change sets stated as SQL over the same tables (DuckDB dialect), used to
# check the DataFrame plans.
TERMINATIONS_SQL = """
WITH f AS (SELECT DISTINCT file FROM barg_rows ORDER BY file DESC LIMIT 2),
c AS (SELECT max(file) AS v FROM f), p AS (SELECT min(file) AS v FROM f WHERE file < (SELECT v FROM c)),
d AS (
  SELECT empid FROM barg_rows WHERE file = (SELECT v FROM p) AND unionname = 'UCW'
  EXCEPT
  SELECT empid FROM barg_rows WHERE file = (SELECT v FROM c) AND unionname = 'UCW')
SELECT 'custom_id_1:EMP-' || empid AS empid, 'Inactive' AS status FROM d
"""

CROSSWALK_LATEST_SQL = """
SELECT custom_id_1, substr(max(interact_id), 6) AS address_id, count(DISTINCT interact_id) AS ids
FROM address_crosswalk WHERE custom_id_1 IS NOT NULL GROUP BY custom_id_1
"""
