"""CRM side of the jobs: field mapping of import files, import validation,
tag vocabulary gaps, id resolution, connection matching, the outbox of one
roster period, delivery outcomes and the run summary.

Nothing here talks to a service by itself: ``send`` and the directory of CRM
ids are supplied by the caller, so the same plans run against a live CRM, a
recorded one, or a test double."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.ranking import least_per_key
from rosterflow.operators.sets import union_by_name
from rosterflow.operators.snapshots import current_version, top_versions
from rosterflow.plans import edges, membership, people, signup, sites
from rosterflow.session import run_folder
from rosterflow.sources.snapshots import SnapshotTable
from rosterflow.sources.stored import StoredTable
from rosterflow.sources.tables import Tables

# Field map of the sign-up campaign: export columns to CRM person fields and
# tag sections. Each campaign has a name and ``fields`` with the match id, the
# person fields, the email and phone types, and the tag columns.
SIGNUP_FIELD_MAP = {
    "signup": {
        "campaign_name": "Member Sign-up",
        "fields": {
            "id": {"column": "session_id", "ab_type": "custom_id_2"},
            "people": {
                "first_name": "First Name", "last_name": "Last Name", "email": "Email", "phone": "Phone",
                "home_addr": "Street Address", "home_city": "City", "home_state": "State", "home_zip": "Zip",
            },
            "email_type": "Personal",
            "phone_type": "Cell",
            "info": {
                "mass_texts": {"name": "Mass Texts", "section": "Contact Preferences", "type": "standard"},
                "engagement": {"name": "Engagement", "section": "Organizing", "type": "standard"},
                "studio": {"name": "Studio", "section": "Work", "type": "text"},
                "team_or_dept": {"name": "Team or Department", "section": "Work", "type": "text"},
                "job_title": {"name": "Job Title", "section": "Work", "type": "text", "note_col": "job_title_note"},
                "work_location": {"name": "Work Location", "section": "Work", "type": "text"},
                "facebook": {"name": "Facebook", "section": "Social Media", "type": "text",
                             "note_col": "social_media_tag_fb"},
                "twitter": {"name": "Twitter", "section": "Social Media", "type": "text",
                            "note_col": "social_media_tag_twitter"},
                "auth_card": {"name": "Authorization Card", "section": "Membership", "type": "date",
                              "note_col": "date_signed"},
                "home_addr": {"name": "Home Address", "section": "Contact", "type": "address",
                              "city": "home_city", "state": "home_state", "zip": "home_zip"},
            },
        },
    }
}


def campaign_fields(field_map: dict, campaign: str) -> dict:
    if campaign not in field_map:
        raise KeyError(f"unknown campaign {campaign!r}; known: {sorted(field_map)}")
    return field_map[campaign]["fields"]


def map_entity_fields(df: DataFrame, field_map: dict, campaign: str) -> DataFrame:
    """Person rows with CRM field labels; columns the map does not name are skipped."""
    spec = campaign_fields(field_map, campaign)
    ident = spec["id"]
    people = [F.col(c).alias(label) for c, label in spec.get("people", {}).items() if c in df.columns]
    return df.select(
        F.lit(field_map[campaign]["campaign_name"]).alias("campaign"),
        F.concat(F.lit(ident["ab_type"] + ":"), F.col(ident["column"])).alias("match_id"),
        *people,
        F.lit(spec.get("email_type")).cast("string").alias("email_type"),
        F.lit(spec.get("phone_type")).cast("string").alias("phone_type"),
    )


# What an address tag holds besides its street.
ADDRESS_PARTS = ["city", "state", "zip", "lat", "lon"]


def map_tag_fields(df: DataFrame, field_map: dict, campaign: str) -> DataFrame:
    """One row per (person, tag) with a value: section, field, type, value, note and,
    for tags of type ``address`` (whose value is the street), the rest of the address."""
    spec = campaign_fields(field_map, campaign)
    ident = spec["id"]
    tags = []
    for column, tag in spec.get("info", {}).items():
        if column not in df.columns:
            continue
        named = lambda part, tag=tag: F.col(tag[part]).cast("string") if tag.get(part) in df.columns else F.lit(None).cast("string")
        tags.append(F.struct(
            F.lit(tag["section"]).alias("section"), F.lit(tag["name"]).alias("field"), F.lit(tag["type"]).alias("type"),
            F.col(column).cast("string").alias("value"),
            named("note_col").alias("note"),
            F.when(F.lit(tag["type"] == "address"), F.struct(*[named(part).alias(part) for part in ADDRESS_PARTS])).alias("address"),
        ))
    rows = df.select(F.concat(F.lit(ident["ab_type"] + ":"), F.col(ident["column"])).alias("match_id"),
                     F.inline(F.array(*tags)))
    return rows.filter(F.col("value").isNotNull() & (F.col("value") != ""))


# Field rules of the CRM person import: column -> list of (rule, argument).
SIGNUP_IMPORT_RULES = {
    "session_id": [("required", None)],
    "first_name": [("required", None), ("max_length", 100)],
    "last_name": [("required", None), ("max_length", 100)],
    "email": [("required", None), ("pattern", r"^[^@\s]+@[^@\s]+\.[^@\s]+\z")],
    "home_state": [("pattern", r"^[A-Z]{2}\z")],
    "home_zip": [("pattern", r"^[0-9]{5}(-[0-9]{4})?\z")],
    "home_addr": [("max_length", 255)],
}


def _violation(c: Column, rule: str, arg) -> Column:
    if rule == "required":
        return c.isNull() | (F.trim(c) == "")
    if rule == "max_length":
        return F.length(c) > arg
    if rule == "pattern":
        return c.isNotNull() & ~c.rlike(arg)
    if rule == "one_of":
        return c.isNotNull() & ~c.isin(arg)
    raise ValueError(f"unknown rule {rule!r}")


def validate_import(df: DataFrame, rules: dict) -> DataFrame:
    """``df`` with ``errors``: the broken rules of each row as ``column: rule``."""
    checks = [F.when(_violation(F.col(c), rule, arg), F.lit(f"{c}: {rule}"))
              for c, rs in rules.items() if c in df.columns for rule, arg in rs]
    return df.withColumn("errors", F.array_compact(F.array(*checks)))


def publish_import(checked: DataFrame, table: StoredTable, rejects: str) -> bool:
    """Store the rows of :func:`validate_import` and publish them as ``table`` only if none has errors.

    Rows are counted while they are written. An import with errors leaves the
    table as it was and lists its bad rows at ``rejects``."""
    counts = Observation()
    table.stage(checked.observe(counts, F.count_if(F.size("errors") > 0).alias("rejected")).drop("errors"))
    if counts.get["rejected"]:
        table.staged.clear()
        checked.filter(F.size("errors") > 0).write.parquet(rejects)
        return False
    table.publish()
    return True


def missing_tag_values(tags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Distinct (section, field, value) of ``tags`` that the vocabulary lacks."""
    wanted = tags.filter(F.col("type") == "standard").select("section", "field", "value").distinct()
    return wanted.join(vocabulary.select("section", "field", "value").distinct(), ["section", "field", "value"],
                       "left_anti")


def resolve_ids(edges: DataFrame, directory: DataFrame, person_col: str = "person_key",
                site_col: str = "site_key") -> tuple[DataFrame, DataFrame]:
    """(resolved, rejects): CRM ids of each edge's person and site.

    The directory maps ``identifier`` to ``crm_id``; when an identifier has
    several entries the first (least) id is taken. Edges with a miss are
    rejects with the side that missed."""
    first = least_per_key(directory.select("identifier", "crm_id"), ["identifier"], ["crm_id"])
    people = first.select(F.col("identifier").alias(person_col), F.col("crm_id").alias("person_crm_id"))
    sites = first.select(F.col("identifier").alias(site_col), F.col("crm_id").alias("site_crm_id"))
    joined = edges.join(people, person_col, "left").join(sites, site_col, "left")
    miss = F.array_compact(F.array(
        F.when(F.col("person_crm_id").isNull(), F.lit("person_not_found")),
        F.when(F.col("site_crm_id").isNull(), F.lit("site_not_found")),
    ))
    tagged = joined.withColumn("reasons", miss)
    return tagged.filter(F.size("reasons") == 0).drop("reasons"), tagged.filter(F.size("reasons") > 0)


def match_edges(removals: DataFrame, connections: DataFrame) -> DataFrame:
    """Every CRM connection of each person that points at the removed site.

    ``connections`` holds ``crm_id`` and ``connections`` (array of
    ``person_id``, ``href``), where ``person_id`` names the connected site.
    Each removal gets ``matched`` (with every matching href), ``no_match``
    (connections, none to the site) or ``no_connections``."""
    links = connections.select(F.col("crm_id").alias("person_crm_id"),
                               F.explode_outer("connections").alias("c")).select(
        "person_crm_id", F.col("c.person_id").alias("linked_id"), F.col("c.href").alias("href"))
    per_person = links.groupBy("person_crm_id").agg(F.count("linked_id").alias("__n"))
    hits = links.join(removals.select("person_crm_id", "site_crm_id"),
                      (links["person_crm_id"] == removals["person_crm_id"]) & (links["linked_id"] == removals["site_crm_id"]),
                      "left_semi")
    hit_lists = hits.groupBy("person_crm_id", F.col("linked_id").alias("site_crm_id")).agg(
        F.sort_array(F.collect_list("href")).alias("hrefs"))
    out = removals.join(hit_lists, ["person_crm_id", "site_crm_id"], "left").join(per_person, "person_crm_id", "left")
    status = (F.when(F.col("hrefs").isNotNull(), F.lit("matched"))
              .when(F.coalesce(F.col("__n"), F.lit(0)) > 0, F.lit("no_match")).otherwise(F.lit("no_connections")))
    return out.withColumn("status", status).withColumn(
        "hrefs", F.coalesce(F.col("hrefs"), F.array().cast("array<string>"))).drop("__n")


def link_ids(links: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(links with the CRM ids of person and site, rejects) for links of roster keys."""
    return resolve_ids(links.select(
        "*", F.concat(F.lit("custom_id_1:"), "empid").alias("person_key"),
        F.concat(F.lit("custom_id_4:"), "site_id").alias("site_key")), directory)


def ended_connections(links: DataFrame, directory: DataFrame, connections: DataFrame) -> DataFrame:
    """Ended links with every CRM connection (``hrefs``) of the person to the old site that is still active, and ``status``."""
    active = F.filter("connections", lambda c: ~F.coalesce(c["inactive"], F.lit(False)))
    listed = connections.select("crm_id", F.transform(active, lambda c: F.struct(
        c["site_crm_id"].alias("person_id"), c["connection_id"].alias("href"))).alias("connections"))
    return match_edges(link_ids(links, directory)[0], listed)


def addressed_links(changes: dict[str, DataFrame], directory: DataFrame, connections: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """(``changes`` whose link changes can be sent, link changes that cannot).

    New links need the CRM ids of both ends, ended ones the connections to end.
    A link to a site that this run creates waits until the directory has it."""
    added, lost_added = link_ids(changes["edges_added"], directory) if "edges_added" in changes else (None, None)
    removed = ended_connections(changes["edges_removed"], directory, connections)
    lost = [removed.filter(F.size("hrefs") == 0).select("empid", "site_id", F.array("status").alias("reasons")),
            link_ids(changes["edges_removed"], directory)[1].select("empid", "site_id", "reasons")]
    out = {**changes, "edges_removed": removed.select("*", F.explode("hrefs").alias("connection_id"))}
    if added is not None:
        out["edges_added"] = added
        lost.append(lost_added.select("empid", "site_id", "reasons"))
    return out, union_by_name(*lost)


OUTBOX_COLUMNS = ["outbox_id", "run_id", "step", "step_no", "version", "entity_key", "method", "payload"]


def outbox_rows(df: DataFrame, run_id: str, step: str, step_no: int, version: Column, key: Column, method: str,
                payload: Column) -> DataFrame:
    """Outbox rows of one change set; ``outbox_id`` is stable for (step, version, key)."""
    return df.select(
        F.sha2(F.concat_ws("|", F.lit(step), version, key), 256).alias("outbox_id"),
        F.lit(run_id).alias("run_id"), F.lit(step).alias("step"), F.lit(step_no).alias("step_no"),
        version.alias("version"), key.alias("entity_key"), F.lit(method).alias("method"), F.to_json(payload).alias("payload"),
    )


def _tag(section: str, field: str, value) -> Column:
    return F.struct(F.lit(section).alias("section"), F.lit(field).alias("field"),
                    (value if isinstance(value, Column) else F.lit(value)).alias("response"))


def build_outbox(changes: dict[str, DataFrame], roster: DataFrame, run_id: str) -> DataFrame:
    """One outbox of a roster period from the change sets, in dependency order:
    sites first (new, inactive, reactive, site info), then people, addresses,
    terminations, links and statuses."""
    version = current_version(roster)
    parts = []

    def add(name, no, key, method, payload):
        if name in changes:
            parts.append(outbox_rows(changes[name], run_id, name, no, version, key, method, payload))

    add("new_sites", 1, F.col("id"), "POST", F.struct(F.struct(
        F.array(F.concat(F.lit("custom_id_4:"), F.col("id"))).alias("identifiers"),
        F.lit("Work Location").alias("entity_type"), F.col("name").alias("name"),
        F.array(F.struct(F.col("address").alias("address_lines"), F.col("city").alias("locality"),
                         F.col("state").alias("region"), F.lit("US").alias("country"),
                         F.lit("verified").alias("status"))).alias("postal_addresses")).alias("person")))
    site_tags = F.struct(F.array(_tag("Work Location Info", "District", F.col("district")),
                                 _tag("Work Location Info", "Local", F.col("local"))).alias("add_tags"))
    add("deactivate_sites", 2, F.col("id"), "POST", site_tags)
    add("reactivate_sites", 3, F.concat_ws("|", F.col("id"), F.col("unionlocal")), "POST", F.struct(F.array(
        _tag("Work Location Info", "District", F.col("district")),
        _tag("Work Location Info", "Local", F.col("unionlocal"))).alias("add_tags")))
    add("site_local_changes", 4, F.concat_ws("|", F.col("id"), F.col("unionlocal")), "POST", F.struct(F.array(
        _tag("Work Location Info", "District", "D7"), _tag("Work Location Info", "Local", F.col("unionlocal"))).alias("add_tags")))
    add("person_changes", 5, F.col("empid"), "POST", F.struct(
        F.struct(F.col("firstname").alias("given_name"), F.col("lastname").alias("family_name")).alias("person"),
        F.array(F.concat(F.lit("custom_id_1:"), F.col("empid"))).alias("identifiers"),
        F.array(_tag("Member Info", "Local", F.col("unionlocal")), _tag("Member Info", "District", F.col("district")),
                _tag("Member Info", "Work Location", F.col("worklocation")),
                _tag("Member Info", "Company Code", F.col("company")),
                _tag("Member Info", "Tour Type", F.col("worktourtype")),
                _tag("Member Info", "Service Date", F.col("servicedate")),
                _tag("Member Info", "Remote Status", F.col("wfh_status")),
                _tag("Member Info", "Work State", F.col("workstate_acronym"))).alias("add_tags")))
    add("dues_only_people", 6, F.col("empid"), "POST", F.struct(
        F.struct(F.col("firstname").alias("given_name"), F.col("lastname").alias("family_name")).alias("person"),
        F.array(F.concat(F.lit("custom_id_1:"), F.col("empid"))).alias("identifiers"),
        F.array(_tag("Member Info", "Local", F.col("local")), _tag("Member Info", "District", F.col("district"))).alias("add_tags")))
    add("address_changes", 7, F.col("person_key"), "POST", F.struct(
        F.col("person_key").alias("identifier"), F.col("action").alias("action"), F.col("address_id").alias("address_id"),
        F.when(F.col("action") == "insert", F.col("firstname")).alias("given_name"),
        F.when(F.col("action") == "insert", F.col("lastname")).alias("family_name"),
        F.array(F.struct(F.array(F.col("homestreet")).alias("address_lines"), F.col("homecity").alias("locality"),
                         F.col("state").alias("region"), F.col("zip").alias("postal_code"))).alias("postal_addresses")))
    add("terminations", 8, F.col("empid"), "POST", F.struct(F.array(
        _tag("Member Info", "Local", F.col("status")), _tag("Member Info", "District", F.col("status")),
        _tag("Member Info", "Work Location", F.col("status"))).alias("add_tags")))
    add("edges_removed", 9, F.concat_ws("|", F.col("empid"), F.col("site_id"), F.col("connection_id")), "PUT",
        F.struct(F.col("connection_id"), F.lit(True).alias("inactive")))
    add("edges_added", 10, F.concat_ws("|", F.col("empid"), F.col("site_id")), "POST",
        F.struct(F.col("person_crm_id").alias("person"), F.struct(F.col("site_crm_id").alias("person_id")).alias("connection")))
    add("member_status_changes", 11, F.col("empid"), "POST", F.struct(
        F.array(F.concat(F.lit("custom_id_1:"), F.col("empid")), F.col("custom_id_3")).alias("identifiers"),
        F.array(_tag("Member Info", "Member Status", F.col("statusname"))).alias("add_tags")))
    return union_by_name(*parts).select(*OUTBOX_COLUMNS)


OUTCOME_SCHEMA = "outbox_id string, step string, entity_key string, status int, reply string, success boolean"
SUCCESS = (200, 201)


def deliver(outbox: DataFrame, send: Callable[[str, str, str, str, str], tuple[int, str]], partitions: int = 8) -> DataFrame:
    """Call ``send(step, method, key, payload, outbox_id)`` for each outbox row and
    record (status, reply). A task that runs again sends its rows again with the
    same ``outbox_id``, by which the receiver knows them; 200 and 201 are success, anything else (or an exception)
    is an error row. The partition count bounds concurrent calls."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for oid, step, method, key, payload in zip(b["outbox_id"], b["step"], b["method"], b["entity_key"], b["payload"]):
                try:
                    status, reply = send(step, method, key, payload, oid)
                except Exception as exc:
                    status, reply = None, f"{type(exc).__name__}: {exc}"
                out.append({"outbox_id": oid, "step": step, "entity_key": key, "status": status, "reply": reply,
                            "success": status in SUCCESS})
            yield pd.DataFrame(out, columns=["outbox_id", "step", "entity_key", "status", "reply", "success"])

    rows = outbox.select("outbox_id", "step", "method", "entity_key", "payload")
    return rows.repartition(partitions, "outbox_id").mapInPandas(run, OUTCOME_SCHEMA)


def deliver_in_order(outbox: DataFrame, send: Callable[[str, str, str, str, str], tuple[int, str]], folder: str) -> DataFrame:
    """Deliver a run's steps one after another, so that a site exists before people are linked to it.

    The outcomes of each step are stored under ``folder`` before the next begins."""
    spark = outbox.sparkSession
    steps = sorted(r["step_no"] for r in outbox.select("step_no").distinct().collect())
    for number in steps:
        deliver(outbox.filter(F.col("step_no") == number), send).write.parquet(f"{folder}/step_no={number}")
    if not steps:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(*[f"{folder}/step_no={number}" for number in steps])


def pending(outbox: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outbox rows without a successful outcome (to send on the next attempt)."""
    done = outcomes.filter("success").select("outbox_id")
    return outbox.join(done, "outbox_id", "left_anti")


def _sent(outbox: DataFrame, outcomes: DataFrame) -> DataFrame:
    return outbox.select("outbox_id", "step", "step_no").join(
        outcomes.select("outbox_id", "entity_key", "status", "success"), "outbox_id", "left"
    ).withColumn("success", F.coalesce(F.col("success"), F.lit(False)))


def failures(outbox: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every outbox row without a successful outcome: (step_no, step,
    outbox_id, entity_key, status); ``status`` is NULL when no reply came.
    A distributed table, however many rows failed."""
    return _sent(outbox, outcomes).filter(~F.col("success")).select(
        "step_no", "step", "outbox_id", "entity_key", "status")


def tally(outbox: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per step: ``number`` of rows, ``count`` of successes and
    ``error_counts``, the failures per reply status as sorted (status, n).

    Counting runs as partial aggregates; a step's list holds one entry per
    distinct status, never one per failed row (those are in :func:`failures`)."""
    per_status = _sent(outbox, outcomes).groupBy("step_no", "step", "status", "success").agg(
        F.count(F.lit(1)).alias("n"))
    return per_status.groupBy("step_no", "step").agg(
        F.sum("n").alias("number"),
        F.coalesce(F.sum(F.when(F.col("success"), F.col("n"))), F.lit(0)).alias("count"),
        F.sort_array(F.collect_list(F.when(~F.col("success"), F.struct("status", "n")))).alias("error_counts"),
    )


# JSON shape of one step's published result.
STEP_OUTPUT_SCHEMA = "number long, count long, error_counts array<struct<status:int,n:long>>"


def publish_step_metrics(metrics: DataFrame, run_id: str, path: str) -> None:
    """Publish each step's result of run ``run_id`` to the run-metrics table
    at ``path``: (run_id, step_no, step, published_at, output JSON).

    The table is partitioned by ``run_id`` with dynamic overwrite, so
    republishing a run replaces its rows and other runs stay as they are."""
    out = metrics.select(
        F.lit(run_id).alias("run_id"), "step_no", "step",
        F.current_timestamp().alias("published_at"),
        F.to_json(F.struct("number", "count", "error_counts")).alias("output"),
    )
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)


def latest_run_metrics(published: DataFrame) -> DataFrame:
    """Step metrics of the most recently published run, decoded from JSON:
    (run_id, step_no, step, number, count, error_counts)."""
    latest = published.agg(F.max_by("run_id", "published_at").alias("run_id"))
    rows = published.join(latest, "run_id", "left_semi")
    return rows.select("run_id", "step_no", "step", F.from_json("output", STEP_OUTPUT_SCHEMA).alias("o")).select(
        "run_id", "step_no", "step", "o.number", "o.count", "o.error_counts")


def run_summary(metrics: DataFrame, run_id: str | None = None) -> DataFrame:
    """One report text per run: a line per step in order, with its failures
    counted per reply status (``no reply`` when none came).

    With ``run_id`` the metrics are of that one run (a run without steps
    still gets a report); otherwise ``metrics`` carries a ``run_id`` column."""
    def line(m):
        errors = F.array_join(F.transform(m["error_counts"], lambda e: F.concat(
            e["n"].cast("string"), F.lit(" \u00d7 "), F.coalesce(e["status"].cast("string"), F.lit("no reply")))), ", ")
        return F.concat(m["step"], F.lit(": "), m["count"].cast("string"), F.lit(" of "), m["number"].cast("string"),
                        F.lit(" sent"), F.when(F.size(m["error_counts"]) > 0, F.concat(F.lit("; errors: "), errors))
                        .otherwise(F.lit("")))

    steps = F.sort_array(F.collect_list(F.struct("step_no", "step", "number", "count", "error_counts"))).alias("m")
    if run_id is None:
        ordered = metrics.groupBy("run_id").agg(steps)
    else:
        ordered = metrics.agg(steps).select(F.lit(run_id).alias("run_id"), "m")
    return ordered.select(
        "run_id",
        F.concat(F.lit("Roster sync run "), F.col("run_id"), F.lit("\n"), F.array_join(F.transform("m", line), "\n")).alias("report"),
        F.aggregate("m", F.lit(0).cast("long"), lambda acc, m: acc + m["number"]).alias("rows"),
        F.aggregate("m", F.lit(0).cast("long"), lambda acc, m: acc + m["count"]).alias("sent"),
    )


def reply_fields(outcomes: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Successful outcomes with values read from their JSON reply.

    ``fields`` maps a column name to a JSON path, e.g. ``{"crm_id": "$.id"}``
    or ``"$.identifiers[0]"`` for the first identifier. A reply that is not
    JSON, or lacks the path, gives NULL."""
    doc = F.try_parse_json("reply")
    return outcomes.filter(F.col("success")).select(
        "outbox_id", "step", "entity_key",
        *[F.try_variant_get(doc, path, "string").alias(name) for name, path in fields.items()],
    )


def change_sets(spark: SparkSession, root: str, folder: str, parallel: int = 4) -> tuple[dict[str, DataFrame], DataFrame]:
    """All change sets of the current roster period, each written as its own
    table under ``folder`` and read back.

    The two newest snapshots are stored once, bucketed by employee; the jobs that
    compare them read no older ones and find their rows in place.

    New sites are written first, so their ids are fixed once and the site,
    person and link jobs join to the extended dimension. The other change sets
    are independent; their jobs are submitted from a small thread pool so
    several run at once on the cluster. Written tables also cut the lineage:
    a lost executor costs one step, not the whole period."""
    t = Tables(spark, root)
    roster = t.barg_rows
    snapshots = SnapshotTable(spark, f"{folder}/roster", roster)
    snapshots.load(roster.filter(F.col("file").isin(top_versions(roster))))
    recent = snapshots.latest()
    sites.new_sites(recent, t.work_sites).write.mode("errorifexists").parquet(f"{folder}/new_sites")
    created = spark.read.parquet(f"{folder}/new_sites")
    dim = union_by_name(t.work_sites.select(*sites.SITE_COLUMNS), created)
    refresh = membership.status_refresh(recent, t.member_statuses)
    plans = {
        "deactivate_sites": sites.unstaffed_sites(recent, dim),
        "reactivate_sites": sites.reactivated_sites(recent, dim),
        "site_local_changes": sites.site_local_changes(roster, dim),
        "person_changes": people.person_changes(recent, dim),
        "dues_only_people": people.dues_only_people(t.dues_lines, roster),
        "address_changes": people.address_changes(recent, t.address_crosswalk),
        "terminations": people.terminations(recent),
        "edges_removed": edges.edges_removed(recent, dim),
        "edges_added": edges.edges_added(recent, dim),
        "member_status_changes": membership.status_changes(refresh, t.status_baseline),
    }

    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, plans.items()))
    out = {"new_sites": created}
    out.update({name: spark.read.parquet(f"{folder}/{name}") for name in plans})
    snapshots.forget()
    return out, roster


# Entry points over a tables folder.

def end_site_links(spark: SparkSession, root: str) -> DataFrame:
    """Person-to-site links that ended since the previous snapshot, written
    with their outbox rows, which mark each link inactive in the CRM."""
    t = Tables(spark, root)
    folder = run_folder(spark, "end_site_links")
    edges.edges_removed(t.barg_rows, t.work_sites).write.mode("errorifexists").parquet(f"{folder}/edges_removed")
    removed = spark.read.parquet(f"{folder}/edges_removed")
    sendable, rejects = addressed_links({"edges_removed": removed}, t.crm_directory, t.crm_connections)
    rejects.write.parquet(f"{folder}/rejects")
    build_outbox(sendable, t.barg_rows, folder.rsplit("/", 1)[-1]).write.mode(
        "errorifexists").parquet(f"{folder}/outbox")
    return removed


def _signup_exports(spark: SparkSession, root: str, seen: bool = False) -> DataFrame:
    t = Tables(spark, root)
    rows = signup.new_signups(t.survey_responses, t.response_ledger, seen=seen)
    return signup.entities(rows).join(signup.info(rows), "session_id").join(signup.twitter(rows), "session_id")


def crm_field_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Person rows of the new sign-ups with CRM labels, plus their tags as an array."""
    exports = _signup_exports(spark, root)
    people_rows = map_entity_fields(exports, SIGNUP_FIELD_MAP, "signup")
    tags = map_tag_fields(exports, SIGNUP_FIELD_MAP, "signup").groupBy("match_id").agg(
        F.sort_array(F.collect_list(F.struct("section", "field", "type", "value", "note", "address"))).alias("tags"))
    return people_rows.join(tags, "match_id", "left")


def crm_import_validation(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the sign-up person import if it keeps its field rules; each row has
    its errors and whether the whole import went ahead."""
    t, folder = Tables(spark, root), run_folder(spark, "crm_import")
    rows = signup.entities(signup.new_signups(t.survey_responses, t.response_ledger))
    checked = validate_import(rows, SIGNUP_IMPORT_RULES)
    checked.write.parquet(f"{folder}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{folder}/checked")
    allowed = publish_import(checked, StoredTable(spark, f"{store or folder}/people_import"), f"{folder}/rejects")
    return checked.select("session_id", "errors", (F.size("errors") == 0).alias("valid"), F.lit(allowed).alias("import_allowed"))


def tag_vocabulary_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Standard tag values of the new sign-up import that no earlier import
    (the sessions already in the ledger) has created."""
    new_tags = map_tag_fields(_signup_exports(spark, root), SIGNUP_FIELD_MAP, "signup")
    known = map_tag_fields(_signup_exports(spark, root, seen=True), SIGNUP_FIELD_MAP, "signup")
    return missing_tag_values(new_tags, known)


def roster_sync_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the outbox of the current period, with per-step counts."""
    return store_outbox(spark, root, run_folder(spark, "roster_sync"))


def resolve_crm_ids(spark: SparkSession, root: str) -> DataFrame:
    """CRM ids of person and site for every link that began or ended; misses have ``reasons``."""
    t = Tables(spark, root)
    links = edges.edges_added(t.barg_rows, t.work_sites).unionByName(edges.edges_removed(t.barg_rows, t.work_sites))
    resolved, rejects = link_ids(links, t.crm_directory)
    return resolved.withColumn("reasons", F.array().cast("array<string>")).unionByName(rejects)


def match_site_connections(spark: SparkSession, root: str) -> DataFrame:
    """The CRM connections that each ended link stands for."""
    t = Tables(spark, root)
    return ended_connections(edges.edges_removed(t.barg_rows, t.work_sites), t.crm_directory, t.crm_connections)


def store_outbox(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the change sets, the outbox, its counts and the links that cannot be sent under ``folder``."""
    changes, roster = change_sets(spark, root, f"{folder}/changes")
    t = Tables(spark, root)
    changes, rejects = addressed_links(changes, t.crm_directory, t.crm_connections)
    rejects.write.parquet(f"{folder}/rejects")
    run_id = folder.rsplit("/", 1)[-1]
    build_outbox(changes, roster, run_id).write.mode("errorifexists").parquet(f"{folder}/outbox")
    outbox = spark.read.parquet(f"{folder}/outbox")
    outbox.groupBy("run_id", "step_no", "step").agg(F.count(F.lit(1)).alias("number")).write.parquet(f"{folder}/counts")
    return outbox
