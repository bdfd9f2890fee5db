"""Outcomes and address ids from the CRM's reply log."""

import os

import pytest
from conftest import data_root, duck, duck_rows, rows_of

from rosterflow.plans import crm, people, replies
from rosterflow.session import run_folder
from rosterflow.sources.stored import StoredTable
from rosterflow.sources.tables import Tables

REPLIES = "reply_id long, step int, identifier string, attempt int, status_code int, body string"


def test_the_first_success_counts_or_else_the_last_failure(spark):
    # Made-up replies: late success, sent again after a success, failure for good, and one to no message.
    log = spark.createDataFrame(
        [(9, 5, "custom_id_1:EMP-1", 1, 503, None), (8, 5, "custom_id_1:EMP-1", 2, 201, "late"), (7, 5, "custom_id_1:EMP-1", 3, 500, "after"),
         (6, 5, "custom_id_1:EMP-2", 1, 200, "second"), (5, 5, "custom_id_1:EMP-2", 1, 201, "first"), (4, 5, "custom_id_1:EMP-3", 1, 429, None),
         (3, 5, "custom_id_1:EMP-3", 2, 400, "no"), (2, 1, "custom_id_4:emp_worksite_1", 1, 201, "site"), (1, 5, "custom_id_1:EMP-9", 1, 200, "?")], REPLIES)
    outbox = spark.createDataFrame(
        [("a", "people", 5, "EMP-1"), ("b", "people", 5, "EMP-2"), ("c", "people", 5, "EMP-3"), ("d", "people", 5, "EMP-4"),
         ("e", "sites", 1, "emp_worksite_1"), ("f", "links", 10, "EMP-1|emp_worksite_1")], "outbox_id string, step string, step_no int, entity_key string")
    found = {r.outbox_id: (r.status, r.reply, r.success, r.attempts) for r in replies.match_replies(outbox, log).collect()}
    assert found == {
        "a": (201, "late", True, 3), "b": (201, "first", True, 2), "c": (400, "no", False, 2), "d": (None, None, False, 0),
        "e": (201, "site", True, 1), "f": (None, None, False, 0)}
    assert [r.identifier for r in replies.orphan_replies(outbox, log).collect()] == ["custom_id_1:EMP-9"]
    metrics = {r["step"]: (r["number"], r["count"]) for r in crm.tally(outbox, replies.match_replies(outbox, log)).collect()}
    assert metrics == {"people": (4, 2), "sites": (1, 1), "links": (1, 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crosswalk_matches_sql_and_added_people_are_replaced_next_time(spark, folder):
    root, store = os.path.join(data_root(), folder), run_folder(spark, "store")
    t, con = Tables(spark, root), duck(root)
    changes = people.address_changes(t.barg_rows, t.address_crosswalk).toPandas()
    con.execute("CREATE TABLE home_address_changes AS SELECT * FROM changes")
    crosswalk = replies.address_crosswalk_refresh(spark, root, store)
    assert rows_of(crosswalk) == duck_rows(con, replies.CROSSWALK_SQL)
    added = {r.custom_id_1 for r in crosswalk.subtract(t.address_crosswalk).collect()}
    again = {r.person_key: r.action for r in replies.home_address_changes(spark, root, store).collect()}
    assert added and all(again[key] == "replace" for key in added)
    assert StoredTable(spark, f"{store}/address_crosswalk").number == 2


def test_accepted_inserts_without_an_id_add_nothing(spark):
    changes = spark.createDataFrame([(f"custom_id_1:EMP-{n}", "insert") for n in range(5)] + [("custom_id_1:EMP-9", "replace")], "person_key string, action string")
    body = lambda key: '{"id": "x", "postal_addresses": [{"identifier": "%s"}]}' % key
    # Made-up replies, some of them not JSON.
    log = spark.createDataFrame(
        [(1, 7, "custom_id_1:EMP-0", 1, 200, body("addr_0")), (2, 7, "custom_id_1:EMP-1", 1, 200, None), (3, 7, "custom_id_1:EMP-1", 2, 200, body("addr_1")),
         (4, 7, "custom_id_1:EMP-2", 1, 201, "oops"), (5, 7, "custom_id_1:EMP-3", 1, 500, body("addr_3")), (6, 5, "custom_id_1:EMP-4", 1, 200, body("addr_4")),
         (7, 7, "custom_id_1:EMP-9", 1, 200, body("addr_9"))], REPLIES)
    found = {r.custom_id_1[-1]: r.interact_id for r in replies.new_address_ids(changes, log).collect()}
    assert found == {"0": "addr_0", "1": None, "2": None}
