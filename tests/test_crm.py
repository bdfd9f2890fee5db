"""CRM mapping, validation, id resolution, connection matching, delivery and
the run summary, on small hand-built rows."""

import json

import pytest
from pyspark.sql import functions as F

from rosterflow.plans import crm
from rosterflow.session import run_folder
from rosterflow.sources.fetch import fetch_by_key
from rosterflow.sources.stored import StoredTable


def test_unknown_campaign_is_an_error(spark):
    df = spark.createDataFrame([("s1", "Ann")], "session_id string, first_name string")
    with pytest.raises(KeyError):
        crm.map_entity_fields(df, crm.SIGNUP_FIELD_MAP, "nope")


def test_field_and_tag_mapping(spark):
    df = spark.createDataFrame([("s1", "Ann", "Opted-In", "", "Dev", "Dev", "extra")],
                               "session_id string, first_name string, mass_texts string, engagement string, "
                               "job_title string, job_title_note string, unmapped string")
    people = crm.map_entity_fields(df, crm.SIGNUP_FIELD_MAP, "signup").first().asDict()
    assert people["match_id"] == "custom_id_2:s1" and people["First Name"] == "Ann"
    assert people["email_type"] == "Personal" and "unmapped" not in people
    tags = {(r["field"], r["value"], r["note"]) for r in crm.map_tag_fields(df, crm.SIGNUP_FIELD_MAP, "signup").collect()}
    assert tags == {("Mass Texts", "Opted-In", None), ("Job Title", "Dev", "Dev")}
    homes = spark.createDataFrame([("s1", "1 Oak St", "Lima", "OH", "45801")], "session_id string, home_addr string, home_city string, home_state string, home_zip string")
    home = crm.map_tag_fields(homes, crm.SIGNUP_FIELD_MAP, "signup").first()
    assert (home.type, home.value, *home.address) == ("address", "1 Oak St", "Lima", "OH", "45801", None, None)


def test_validation_and_gaps(spark):
    # Made-up contact details for the test.
    df = spark.createDataFrame([("s1", "Ann", "Lee", "ann@example.org", "CO", "80202"),
                                ("s2", "", "Lee", "not-an-email", "Colorado", "802")],
                               "session_id string, first_name string, last_name string, email string, home_state string, home_zip string")
    checked = {r["session_id"]: r["errors"] for r in crm.validate_import(df, crm.SIGNUP_IMPORT_RULES).collect()}
    assert checked["s1"] == []
    assert checked["s2"] == ["first_name: required", "email: pattern", "home_state: pattern", "home_zip: pattern"]
    path = run_folder(spark, "import")
    all_rows = crm.validate_import(df, crm.SIGNUP_IMPORT_RULES)
    assert crm.publish_import(all_rows.filter("session_id = 's1'"), StoredTable(spark, f"{path}/people"), f"{path}/none")
    # A bad import leaves the table as it was and lists its rejects.
    assert not crm.publish_import(all_rows, StoredTable(spark, f"{path}/people"), f"{path}/rejects")
    assert [r.session_id for r in StoredTable(spark, f"{path}/people").current(df).collect()] == ["s1"]
    assert [r.session_id for r in spark.read.parquet(f"{path}/rejects").collect()] == ["s2"]
    tags = spark.createDataFrame([("m", "S", "F", "standard", "A", None), ("m", "S", "F", "standard", "B", None),
                                  ("m", "S", "G", "text", "free", None)],
                                 "match_id string, section string, field string, type string, value string, note string")
    vocab = spark.createDataFrame([("S", "F", "A")], "section string, field string, value string")
    assert [tuple(r) for r in crm.missing_tag_values(tags, vocab).collect()] == [("S", "F", "B")]


def test_resolve_and_match(spark):
    edges = spark.createDataFrame([("EMP-1", "site_1"), ("EMP-2", "site_1"), ("EMP-3", "site_9"), ("EMP-4", "site_2")],
                                  "person_key string, site_key string")
    directory = spark.createDataFrame([("EMP-1", "p1"), ("EMP-1", "p0"), ("EMP-2", "p2"), ("EMP-4", "p4"),
                                       ("site_1", "c1"), ("site_2", "c2")], "identifier string, crm_id string")
    ok, rejects = crm.resolve_ids(edges, directory)
    got = {r["person_key"]: (r["person_crm_id"], r["site_crm_id"]) for r in ok.collect()}
    assert got == {"EMP-1": ("p0", "c1"), "EMP-2": ("p2", "c1"), "EMP-4": ("p4", "c2")}
    assert [(r["person_key"], r["reasons"]) for r in rejects.collect()] == [("EMP-3", ["person_not_found", "site_not_found"])]
    conns = spark.createDataFrame(
        [("p0", [("c1", "h/1"), ("c1", "h/2"), ("c7", "h/3")]), ("p2", [("c7", "h/4")])],
        "crm_id string, connections array<struct<person_id:string, href:string>>",
    )
    m = {r["person_crm_id"]: (r["status"], r["hrefs"]) for r in crm.match_edges(ok, conns).collect()}
    assert m == {"p0": ("matched", ["h/1", "h/2"]), "p2": ("no_match", []), "p4": ("no_connections", [])}


def test_delivery_tally_and_summary(spark):
    outbox = spark.createDataFrame(
        [(f"o{i}", "run", "person_changes", 5, "2301", f"EMP-{i}", "POST", "{}") for i in range(4)],
        "outbox_id string, run_id string, step string, step_no int, version string, entity_key string, method string, payload string",
    )
    replies = {"EMP-0": 200, "EMP-1": 201, "EMP-2": 204, "EMP-3": 500}

    def send(step, method, key, payload, outbox_id):
        return replies[key], json.dumps({"ok": replies[key] < 300})

    outcomes = crm.deliver(outbox, send, partitions=2).cache()
    assert sorted((r["entity_key"], r["success"]) for r in outcomes.collect()) == [
        ("EMP-0", True), ("EMP-1", True), ("EMP-2", False), ("EMP-3", False)]
    assert sorted(r["outbox_id"] for r in crm.pending(outbox, outcomes).collect()) == ["o2", "o3"]
    m = crm.tally(outbox, outcomes).first()
    assert (m["number"], m["count"], [tuple(e) for e in m["error_counts"]]) == (4, 2, [(204, 1), (500, 1)])
    failed = sorted((r["entity_key"], r["status"]) for r in crm.failures(outbox, outcomes).collect())
    assert failed == [("EMP-2", 204), ("EMP-3", 500)]
    report = crm.run_summary(crm.tally(outbox, outcomes), "run").first()["report"]
    assert report == "Roster sync run run\nperson_changes: 2 of 4 sent; errors: 1 \u00d7 204, 1 \u00d7 500"
    # A row with no outcome at all counts as a failure with no reply.
    unsent = outbox.unionByName(outbox.limit(1).withColumn("outbox_id", F.lit("o9")).withColumn("entity_key", F.lit("EMP-9")))
    report = crm.run_summary(crm.tally(unsent, outcomes), "run").first()["report"]
    assert report.endswith("2 of 5 sent; errors: 1 \u00d7 no reply, 1 \u00d7 204, 1 \u00d7 500")


def test_fetch_retries(spark):
    calls = {}

    def fetch(key, attempt):
        calls[key] = calls.get(key, 0) + 1
        assert calls[key] == attempt
        if key == "bad":
            raise ConnectionError("down")
        return 200, f"body-{key}"

    keys = spark.createDataFrame([("a",), ("bad",), ("a",)], "k string")
    got = {r["key"]: (r["body"], r["error"], r["attempts"]) for r in fetch_by_key(keys, "k", fetch, 2, [0, 0, 0]).collect()}
    assert got["a"] == ("body-a", None, 1)
    assert got["bad"][0] is None and got["bad"][1].startswith("ConnectionError") and got["bad"][2] == 3


def test_published_metrics_report_latest_run(spark, tmp_path):
    metrics = spark.createDataFrame(
        [(1, "new_sites", 3, 3, []), (5, "person_changes", 4, 2, [(None, 1), (500, 1)])],
        "step_no int, step string, number long, count long, error_counts array<struct<status:int,n:long>>",
    )
    path = str(tmp_path / "run_metrics")
    crm.publish_step_metrics(metrics.filter("step_no = 1"), "r1", path)
    crm.publish_step_metrics(metrics, "r2", path)
    # Republishing a run replaces its rows instead of adding to them.
    crm.publish_step_metrics(metrics, "r2", path)
    published = spark.read.parquet(path)
    assert sorted((r["run_id"], r["n"]) for r in published.groupBy("run_id").agg(F.count("*").alias("n")).collect()) == [
        ("r1", 1), ("r2", 2)]
    latest = crm.latest_run_metrics(published)
    assert sorted((r["run_id"], r["step"]) for r in latest.collect()) == [("r2", "new_sites"), ("r2", "person_changes")]
    report = crm.run_summary(latest).collect()
    assert len(report) == 1 and report[0]["run_id"] == "r2" and (report[0]["rows"], report[0]["sent"]) == (7, 5)
    assert report[0]["report"] == ("Roster sync run r2\nnew_sites: 3 of 3 sent\n"
                                   "person_changes: 2 of 4 sent; errors: 1 × no reply, 1 × 500")
    # A run without steps still gets its report line.
    empty = crm.run_summary(metrics.limit(0), "r3").collect()
    assert [(r["run_id"], r["report"], r["rows"]) for r in empty] == [("r3", "Roster sync run r3\n", 0)]


def test_reply_fields(spark):
    # Made-up CRM replies for the test, including one that is not JSON.
    outcomes = spark.createDataFrame(
        [("o1", "address", "EMP-1", 201, '{"id": "c1", "identifiers": ["i1", "i2"]}', True),
         ("o2", "address", "EMP-2", 200, "not json", True),
         ("o3", "address", "EMP-3", 500, '{"id": "c3"}', False),
         ("o4", "address", "EMP-4", 200, None, True)],
        crm.OUTCOME_SCHEMA,
    )
    got = {r["entity_key"]: (r["crm_id"], r["first_identifier"])
           for r in crm.reply_fields(outcomes, {"crm_id": "$.id", "first_identifier": "$.identifiers[0]"}).collect()}
    assert got == {"EMP-1": ("c1", "i1"), "EMP-2": (None, None), "EMP-4": (None, None)}


def test_end_site_links_writes_inactive_outbox(spark, sf01):
    from rosterflow.plans import edges
    from rosterflow.sources.tables import Tables

    t = Tables(spark, sf01)
    removed = crm.end_site_links(spark, sf01)
    assert sorted(removed.collect()) == sorted(edges.edges_removed(t.barg_rows, t.work_sites).collect())


def test_links_go_out_with_crm_ids_and_in_order(spark, tmp_path):
    # Made-up people, sites and CRM ids.
    links = "empid string, site_id string, site_name string"
    changes = {
        "edges_added": spark.createDataFrame([("EMP-1", "s1", "A"), ("EMP-1", "new", "B")], links),
        "edges_removed": spark.createDataFrame([("EMP-1", "s2", "C"), ("EMP-2", "s2", "C"), ("EMP-9", "s2", "C")], links)}
    directory = spark.createDataFrame(
        [("custom_id_1:EMP-1", "p1"), ("custom_id_1:EMP-2", "p2"), ("custom_id_4:s1", "c1"), ("custom_id_4:s2", "c2")],
        "identifier string, crm_id string")
    connections = spark.createDataFrame(
        [("p1", [("k1", "c2", False), ("k2", "c2", True), ("k3", "c1", False)]), ("p2", [])],
        "crm_id string, connections array<struct<connection_id: string, site_crm_id: string, inactive: boolean>>")
    sendable, rejects = crm.addressed_links(changes, directory, connections)
    assert sorted((r.empid, r.site_id, r.reasons[0]) for r in rejects.collect()) == [
        ("EMP-1", "new", "site_not_found"), ("EMP-2", "s2", "no_connections"), ("EMP-9", "s2", "person_not_found")]
    roster = spark.createDataFrame([("2306_barg.xlsx",)], "file string")
    outbox = crm.build_outbox(sendable, roster, "run")
    sent = sorted((r.step_no, json.loads(r.payload)) for r in outbox.filter("step_no = 10").collect())
    assert sent == [(10, {"person": "p1", "connection": {"person_id": "c1"}})]
    assert sorted(json.loads(r.payload)["connection_id"] for r in outbox.filter("step_no = 9").collect()) == ["k1"]
    outcomes = crm.deliver_in_order(outbox, lambda step, method, key, payload, outbox_id: (200, outbox_id), str(tmp_path / "out"))
    assert all(r.reply == r.outbox_id for r in outcomes.collect()) and outcomes.count() == 2
