"""Maintained tables: versions that the next run reads."""

import pytest

from rosterflow.session import run_folder
from rosterflow.sources.stored import PublishConflict, StoredTable


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_runs_build_on_each_other_and_unpublished_data_is_unseen(spark):
    path = run_folder(spark, "stored")
    first = spark.createDataFrame([(1, "a")], "id INT, name STRING")
    table = StoredTable(spark, path)
    assert rows(table.current(first)) == [(1, "a")]
    table.stage(table.current(first).union(spark.createDataFrame([(2, "b")], first.schema)))
    assert StoredTable(spark, path).number == 0
    table.publish()
    again = StoredTable(spark, path)
    assert rows(again.current(first)) == [(1, "a"), (2, "b")]
    again.stage(first.limit(0))
    assert rows(StoredTable(spark, path).current(first)) == [(1, "a"), (2, "b")]
    again.publish()
    assert rows(StoredTable(spark, path).current(first)) == []


def test_only_one_of_two_runs_from_the_same_version_can_publish(spark):
    path = run_folder(spark, "stored")
    runs = [StoredTable(spark, path) for _ in range(2)]
    for number, run in enumerate(runs):
        run.stage(spark.range(number, number + 1))
    runs[0].publish()
    with pytest.raises(PublishConflict):
        runs[1].publish()
    assert rows(StoredTable(spark, path).read(spark.range(0).schema)) == [(0,)]


def test_a_run_replaces_only_its_own_parts(spark):
    path = run_folder(spark, "stored")
    months = lambda *r: spark.createDataFrame(r, "month STRING, n INT")
    table = StoredTable(spark, path)
    table.stage_parts(months(("05", 1), ("05", 2), ("06", 3)), "month")
    table.publish()
    table = StoredTable(spark, path)
    table.stage_parts(months(("06", 4), ("07", 5)), "month")
    table.stage_parts(months(("", 0)).limit(0), "month")
    table.publish()
    stored = StoredTable(spark, path).read(months(("", 0)).schema)
    assert stored.columns == ["month", "n"]
    assert rows(stored) == [("05", 1), ("05", 2), ("06", 4), ("07", 5)]


def test_member_jobs_replace_their_baseline_month_and_ledger(spark, sf01):
    from rosterflow.plans import membership, responses
    from rosterflow.sources.tables import Tables

    store = run_folder(spark, "store")
    assert membership.member_status_changes(spark, sf01, store).count() > 0
    assert membership.member_status_changes(spark, sf01, store).count() == 0
    month = membership.membership_history_month(spark, sf01, store)
    assert month.columns == membership.HISTORY_COLUMNS
    membership.membership_history_month(spark, sf01, store)
    history = StoredTable(spark, f"{store}/history")
    assert history.number == 2 and history.read(month.schema).count() == month.count()
    once = responses.ledger_compaction(spark, sf01, store)
    assert once.count() < Tables(spark, sf01).response_ledger.count()
    assert rows(responses.ledger_compaction(spark, sf01, store)) == rows(once)


def test_signups_are_imported_once(spark, sf01):
    from rosterflow.plans import signup

    store = run_folder(spark, "store")
    assert signup.signup_intake_entities(spark, sf01, store).count() > 0
    assert signup.signup_intake_entities(spark, sf01, store).count() == 0


def test_snapshots_are_compared_where_they_lie(spark, sf01):
    from rosterflow.plans import people
    from rosterflow.sources.snapshots import SnapshotTable
    from rosterflow.sources.tables import Tables

    roster, path = Tables(spark, sf01).barg_rows, run_folder(spark, "roster")
    first = SnapshotTable(spark, path, roster, buckets=4)
    first.load(roster)
    first.forget()
    table = SnapshotTable(spark, path, roster, buckets=4)
    table.load(roster.filter(roster.file == table.files()[1]))
    assert table.latest(99).count() == roster.count()
    gone = people.terminations(table.latest())
    assert "Exchange" not in gone._jdf.queryExecution().executedPlan().toString()
    assert rows(gone) == rows(people.terminations(roster))
