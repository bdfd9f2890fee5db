"""CRM link reconciliation and worker trends, against SQL and small tables."""

import datetime as dt
import os

import pytest
from conftest import data_root, duck, duck_rows, rows_of

from rosterflow.plans import links, worker_trends
from rosterflow.session import run_folder
from rosterflow.sources.stored import StoredTable


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (links.crm_link_reconcile, links.LINK_CHANGES_SQL), (worker_trends.dues_worker_retention, worker_trends.RETENTION_SQL)], ids=["links", "retention"])
def test_matches_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    want = duck_rows(duck(root), sql)
    assert want and rows_of(job(spark, root)) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_year_is_close_to_exact_counts(spark, folder):
    root = os.path.join(data_root(), folder)
    want = {(q, d): n for q, d, n in duck(root).execute(worker_trends.EXACT_YEAR_SQL).fetchall()}
    found = {(r.quarter, r.district): r.workers for r in worker_trends.headcount_rolling_year(spark, root).collect()}
    assert set(found) == set(want)
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in want.items())


def test_only_changed_quarters_are_counted_again(spark):
    rows = lambda *r: spark.createDataFrame([(dt.date(2020, m, 1), "east", "D7", u) for m, u in r], "quarter date, subsidiary string, district string, uuid string")
    year = lambda table: {(r.quarter.month, r.district): round(r.workers) for r in worker_trends.rolling_year(table).collect()}
    path = run_folder(spark, "store")
    first = [(1, "a"), (1, "b"), (4, "a"), (4, None), (7, None)]
    assert year(worker_trends.refresh_quarters(rows(*first), StoredTable(spark, path))) == {(m, d): 2 for m in (1, 4, 7) for d in ("D7", "all")}
    parts = StoredTable(spark, path).parts
    worker_trends.refresh_quarters(rows(*reversed(first)), StoredTable(spark, path))
    assert StoredTable(spark, path).number == 1
    assert year(worker_trends.refresh_quarters(rows((4, "a"), (4, "c"), (7, None)), StoredTable(spark, path))) == {(m, d): 2 for m in (4, 7) for d in ("D7", "all")}
    changed = {part for part, folder in StoredTable(spark, path).parts.items() if folder != parts[part]}
    assert changed == {"part=2020-01-01", "part=2020-04-01"}


def test_links_after_the_changes_need_none(spark):
    # Made-up people and CRM ids: one wanted link is there, one is missing, one is inactive, and one person has left.
    roster = spark.createDataFrame(
        [("1", "1 Oak St"), ("2", "1 OAK ST"), ("3", "2 ELM ST"), ("4", "1 OAK ST"), ("5", "9 NEW ST")], "empid string, workstreet string"
    ).selectExpr("*", "'2306' file", "'UCW' unionname", "'LIMA' workcity", "'OH' workstate_acronym")
    sites = spark.createDataFrame([("s1", "1 Oak St, Lima, OH"), ("s2", "1 OAK ST, LIMA, OH"), ("s3", "2 Elm St, Lima, OH"), ("s4", None)], "id string, name string")
    directory = spark.createDataFrame(
        [*((f"custom_id_1:EMP-{n}", f"p{n}") for n in "12359"), ("custom_id_1:EMP-1", "p1b"), *((f"custom_id_4:s{n}", f"c{n}") for n in "1234")],
        "identifier string, crm_id string")
    schema = "crm_id string, connections array<struct<connection_id: string, site_crm_id: string, inactive: boolean>>"
    held = [("p1b", [("k1", "c2", None), ("k2", "c3", False)]), ("p3", [("k3", "c3", True), ("k4", "other", False)]), ("p9", [("k6", "c1", False), ("k5", "c1", False), (None, "c1", False)])]
    changes, rejects = links.reconcile_links(roster, sites, directory, spark.createDataFrame(held, schema))
    oak, elm = "1 OAK ST, LIMA, OH", "2 ELM ST, LIMA, OH"
    assert {(r.person_key[-1], r.place, r.action, *r.connection_ids) for r in changes.collect()} == {
        ("1", elm, "end", "k2"), ("2", oak, "add"), ("3", elm, "add"), ("9", oak, "end", "k5", "k6")}
    assert {(r.person_key[-1], *r.reasons) for r in rejects.collect()} == {("4", "person_not_found"), ("5", "site_not_found")}
    mended = [("p1b", [("k1", "c2", None)]), ("p2", [("n1", "c1", False)]), ("p3", [("n2", "c3", False), ("k4", "other", False)])]
    assert links.reconcile_links(roster, sites, directory, spark.createDataFrame(mended, schema))[0].count() == 0
