"""Brings the CRM's links between people and work sites in line with the current roster.

Unlike the monthly changes in ``edges``, this compares everything the CRM has
with everything the roster says, so it also mends what earlier runs missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.sites import roster_label, union_rows
from rosterflow.operators.snapshots import current_snapshot
from rosterflow.plans.people import PERSON_KEY_PREFIX
from rosterflow.session import run_folder
from rosterflow.sources.tables import Tables

PAIR = ["person_key", "place"]


def wanted_links(roster: DataFrame) -> DataFrame:
    """Current union employees and their work places; sites of one name are one place."""
    return union_rows(current_snapshot(roster)).select(
        F.concat(F.lit(PERSON_KEY_PREFIX), "empid").alias("person_key"), F.upper(roster_label()).alias("place")).dropna().distinct()


def crm_people(directory: DataFrame) -> DataFrame:
    """CRM ids of people; some have several."""
    return directory.filter(F.col("identifier").startswith("custom_id_1:")).select(F.col("identifier").alias("person_key"), "crm_id").distinct()


def crm_places(directory: DataFrame, sites: DataFrame) -> DataFrame:
    """CRM ids of work places; a place has one for each of its sites or more."""
    named = sites.select(F.concat(F.lit("custom_id_4:"), "id").alias("identifier"), F.upper("name").alias("place")).dropna()
    return directory.join(named, "identifier").select("place", F.col("crm_id").alias("site_crm_id")).distinct()


def active_links(connections: DataFrame, people: DataFrame, places: DataFrame) -> DataFrame:
    """The pairs that each active connection links, with the ``connection`` they come from; other connections drop out."""
    listed = connections.select("crm_id", F.posexplode("connections").alias("at", "c")).filter(~F.coalesce("c.inactive", F.lit(False)))
    return listed.select("crm_id", F.struct("crm_id", "at").alias("connection"), "c.connection_id", "c.site_crm_id").join(
        people, "crm_id").join(places, "site_crm_id").select(*PAIR, "connection", "connection_id")


def reconcile_links(roster: DataFrame, sites: DataFrame, directory: DataFrame, connections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(links to add or end, wanted pairs whose person or place has no CRM id)."""
    wanted, people, places = wanted_links(roster), crm_people(directory), crm_places(directory, sites)
    linked = active_links(connections, people, places).join(wanted.withColumn("wanted", F.lit(True)), PAIR, "left")
    missing = wanted.join(linked.select(*PAIR).distinct(), PAIR, "left_anti").join(
        people.select("person_key", F.lit(True).alias("has_person")).distinct(), "person_key", "left").join(
        places.select("place", F.lit(True).alias("has_place")).distinct(), "place", "left")
    known = F.col("has_person").isNotNull() & F.col("has_place").isNotNull()
    added = missing.filter(known).select(*PAIR, F.lit("add").alias("action"), F.array().cast("array<string>").alias("connection_ids"))
    # A connection that also links a wanted pair stays.
    kept = linked.filter("wanted").select("connection").distinct()
    ended = linked.join(kept, "connection", "left_anti").groupBy(*PAIR).agg(F.array_sort(F.collect_set("connection_id")).alias("connection_ids"))
    reasons = F.array_compact(F.array(F.when(F.col("has_person").isNull(), "person_not_found"), F.when(F.col("has_place").isNull(), "site_not_found")))
    return added.unionByName(ended.withColumn("action", F.lit("end"))), missing.filter(~known).select(*PAIR, reasons.alias("reasons"))


def crm_link_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Links to add and to end; wanted ones that the CRM cannot have yet go to ``rejects`` in the run's folder."""
    t, folder = Tables(spark, root), run_folder(spark, "crm_links")
    changes, rejects = reconcile_links(t.barg_rows, t.work_sites, t.crm_directory, t.crm_connections)
    rejects.write.parquet(f"{folder}/rejects")
    return changes


LINK_CHANGES_SQL = """
WITH wanted AS (
  SELECT DISTINCT 'custom_id_1:EMP-' || empid AS person, upper(workstreet || ', ' || workcity || ', ' || workstate_acronym) AS place FROM barg_rows
  WHERE file = (SELECT max(file) FROM barg_rows) AND unionname = 'UCW' AND empid IS NOT NULL
    AND workstreet || workcity || workstate_acronym IS NOT NULL),
places AS (
  SELECT DISTINCT upper(name) AS place, crm_id FROM work_sites JOIN crm_directory ON identifier = 'custom_id_4:' || id WHERE name IS NOT NULL),
people AS (SELECT identifier AS person, crm_id FROM crm_directory WHERE identifier LIKE 'custom_id_1:%'),
listed AS (SELECT crm_id, generate_subscripts(connections, 1) AS place_no, unnest(connections) AS c FROM crm_connections),
linked AS (
  SELECT l.crm_id, place_no, person, place, c.connection_id AS id, (person, place) IN (SELECT (person, place) FROM wanted) AS wanted
  FROM listed l JOIN people p ON p.crm_id = l.crm_id JOIN places s ON s.crm_id = c.site_crm_id WHERE NOT coalesce(c.inactive, false))
SELECT person, place, 'add', CAST([] AS VARCHAR[]) FROM wanted
WHERE (person, place) NOT IN (SELECT (person, place) FROM linked) AND person IN (SELECT person FROM people) AND place IN (SELECT place FROM places)
UNION ALL
SELECT person, place, 'end', coalesce(list_sort(list_distinct(list(id) FILTER (WHERE id IS NOT NULL))), []) FROM linked
WHERE (crm_id, place_no) NOT IN (SELECT (crm_id, place_no) FROM linked WHERE wanted) GROUP BY person, place
"""
