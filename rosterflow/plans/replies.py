"""What the CRM answered to a run: outcomes of the outbox and new address ids.

The reply log has a row for every attempt. A message may have failed for good,
failed and then succeeded, been sent again after a success, or have no answer,
and some answers belong to no message of the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.sets import union_by_name
from rosterflow.plans import crm, people
from rosterflow.session import run_folder
from rosterflow.sources.stored import StoredTable
from rosterflow.sources.tables import Tables

ADDRESS_STEP = 7


def counting_replies(replies: DataFrame) -> DataFrame:
    """The reply that counts for each step and identifier: the first success, else the last failure.

    A success counts whatever follows it. The choice is a minimum and a maximum
    of rows, so repeated attempts are combined before they are shuffled."""
    reply = F.struct("attempt", "reply_id", "status_code", "body")
    accepted = F.col("status_code").isin(*crm.SUCCESS)
    best = F.coalesce("accepted", "last")
    return replies.groupBy("step", "identifier").agg(
        F.min(F.when(accepted, reply)).alias("accepted"), F.max(reply).alias("last"), F.count(F.lit(1)).alias("attempts"),
    ).select("step", "identifier", "attempts", F.col("accepted").isNotNull().alias("success"),
             best["status_code"].alias("status"), best["body"].alias("reply"))


def _addressed(outbox: DataFrame) -> DataFrame:
    """The outbox with the identifier that the CRM answers to: the person's, or for steps on sites the site's."""
    person = F.concat(F.lit("custom_id_1:"), F.regexp_extract("entity_key", r"EMP-[^|]*", 0))
    site = F.concat(F.lit("custom_id_4:"), F.substring_index("entity_key", "|", 1))
    return outbox.withColumn("identifier", F.when(F.col("step_no") <= 4, site).otherwise(person))


def match_replies(outbox: DataFrame, replies: DataFrame) -> DataFrame:
    """The outcome of every outbox row, with the number of ``attempts``; no status if no answer came."""
    counted = counting_replies(replies).withColumnRenamed("step", "step_no")
    return _addressed(outbox).join(counted, ["step_no", "identifier"], "left").select(
        "outbox_id", "step", "entity_key", "status", "reply", F.coalesce("success", F.lit(False)).alias("success"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"))


def orphan_replies(outbox: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies to nothing that the outbox holds."""
    sent = _addressed(outbox).select(F.col("step_no").alias("step"), "identifier").distinct()
    return replies.join(sent, ["step", "identifier"], "left_anti")


def new_address_ids(changes: DataFrame, replies: DataFrame) -> DataFrame:
    """``custom_id_1`` of every accepted address insert, with the ``interact_id`` the CRM gave it, if its reply names one."""
    inserts = changes.where("action = 'insert'").select(F.col("person_key").alias("identifier"))
    accepted = counting_replies(replies.where(F.col("step") == ADDRESS_STEP)).where("success")
    address_id = F.try_variant_get(F.try_parse_json("reply"), "$.postal_addresses[0].identifier", "string")
    return inserts.join(accepted, "identifier").select(address_id.alias("interact_id"), F.col("identifier").alias("custom_id_1"))


def _sync_addresses(spark: SparkSession, root: str, store: str | None) -> tuple[DataFrame, DataFrame]:
    """The period's address changes, and the crosswalk with the ids of accepted inserts, which is published.

    Rows that cannot be sent go to ``rejects`` in the run's folder, and accepted
    inserts whose reply names no address id to ``without_id``."""
    t, folder = Tables(spark, root), run_folder(spark, "home_addresses")
    table = StoredTable(spark, f"{store or folder}/address_crosswalk")
    crosswalk = table.current(t.address_crosswalk.select("interact_id", "custom_id_1"))
    people.address_rejects(people.address_diff(t.barg_rows)).write.parquet(f"{folder}/rejects")
    people.address_changes(t.barg_rows, crosswalk).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    found = new_address_ids(changes, t.crm_replies)
    found.where("interact_id IS NULL").select("custom_id_1").write.parquet(f"{folder}/without_id")
    refreshed = table.stage(union_by_name(crosswalk, found.where("interact_id IS NOT NULL")).distinct())
    table.publish()
    return changes, refreshed


# Entry points over a tables folder. ``store`` names the folder in which the
# crosswalk is maintained; without it a run starts from the given table.

def home_address_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Address inserts and replacements of the period; ids of accepted inserts go to the crosswalk."""
    return _sync_addresses(spark, root, store)[0]


def address_crosswalk_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The crosswalk that the next run reads, so that it replaces new addresses instead of inserting them again."""
    return _sync_addresses(spark, root, store)[1]


def _answered(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, str]:
    folder, replies = run_folder(spark, "delivery"), Tables(spark, root).crm_replies
    outbox = crm.store_outbox(spark, root, folder)
    orphan_replies(outbox, replies).write.parquet(f"{folder}/orphans")
    match_replies(outbox, replies).write.parquet(f"{folder}/outcomes")
    return outbox, spark.read.parquet(f"{folder}/outcomes"), folder


def crm_delivery_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What came of each message of the period's outbox; replies to no message are set aside."""
    return _answered(spark, root)[1]


def roster_sync_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Publish the step metrics of the period's run and report the latest run of the run-metrics table."""
    outbox, outcomes, folder = _answered(spark, root)
    published = f"{folder}/run_metrics"
    crm.publish_step_metrics(crm.tally(outbox, outcomes), folder.rsplit("/", 1)[-1], published)
    return crm.run_summary(crm.latest_run_metrics(spark.read.parquet(published)))


# The crosswalk after a run. ``home_address_changes`` holds the period's changes.
CROSSWALK_SQL = """
SELECT DISTINCT interact_id, custom_id_1 FROM address_crosswalk UNION
SELECT try_cast(body AS JSON) ->> '$.postal_addresses[0].identifier' AS interact_id, person_key FROM (
  SELECT c.person_key, arg_min(coalesce(r.body, ''), (r.attempt, r.reply_id)) AS body
  FROM home_address_changes c JOIN crm_replies r ON r.identifier = c.person_key AND r.step = 7 AND r.status_code IN (200, 201)
  WHERE c.action = 'insert' GROUP BY c.person_key)
WHERE interact_id IS NOT NULL
"""
