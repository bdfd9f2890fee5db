import datetime as dt

from conftest import duck, duck_rows, rows_of
from pyspark.sql import functions as F

from rosterflow.plans import headcount as hc


def test_headcount_matches_sql(spark, sf01):
    got = hc.headcount_cells(spark, sf01)
    assert got.columns == hc.CELL_KEYS + ["count"]
    want = duck_rows(duck(sf01), hc.HEADCOUNT_SQL)
    assert rows_of(got) == want


def test_headcount_on_odd_rows(spark, odd):
    assert rows_of(hc.headcount_cells(spark, odd)) == duck_rows(duck(odd), hc.HEADCOUNT_SQL)


def test_headcount_edge_cases(spark):
    facts = spark.createDataFrame(
        [
            (dt.date(2018, 1, 1), "east", "u1", "007", "A", "CO", "80202", "c", "t", "t1", "F", "1"),
            (dt.date(2018, 1, 1), "east", "u1", "007", "A", "CO", "80202", "c", "t", "t1", "F", "2"),
            (dt.date(2018, 1, 1), "east", "u2", "007", "A", "CO", "80202", "c", "t", "t1", "F", "1"),
            (dt.date(2017, 6, 30), "east", "u3", "007", "A", "CO", "80202", "c", "t", "t1", "O", "1"),
            (dt.date(2018, 1, 1), "west", None, None, None, "ZZ", "99999", None, None, None, None, None),
        ],
        "date date, subsidiary string, uuid string, employer_local string, building_city string, "
        "building_state string, building_zip5 string, contract_code string, job_title_code string, "
        "job_title string, fmc_code string, fmc_reason_type string",
    )
    states = spark.createDataFrame([("CO", "D7")], "state string, district string")
    fmc = spark.createDataFrame([("F", "1", False), ("F", "2", None)], "fmc_code string, fmc_reason_type string, in_barg_unit boolean")
    zips = spark.createDataFrame([("80202", "1", "Denver"), ("80202", "2", "Boulder")], "zip string, cbsa_code string, cbsa_title string")
    out = {(r["subsidiary"], r["cbsa_title"], r["local"], r["district"]): r["count"] for r in hc.headcount(facts, states, fmc, zips).collect()}
    # u1 matched the out-of-unit pair once and the NULL-flag pair once: kept once.
    assert out[("east", "Denver", "7", "D7")] == 1
    assert out[("east", "Boulder", "7", "D7")] == 1
    # Only NULL uuids: count 0, every missing key labelled.
    assert out[("west", "(null)", "(null)", "(null)")] == 0
    assert len(out) == 3


def test_headcount_plan_broadcasts_lookups(spark, sf01):
    plan = hc.headcount_cells(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_metro_areas_join_counted_cells(spark, sf01):
    """Names of metro areas, and rows repeated for them, stay out of the shuffles of workers and cells."""
    plan = hc.headcount_cells(spark, sf01, by_quarter=True)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(date" in line]
    assert len(moved) == 3 and not any("cbsa_title" in line for line in moved)


def test_repeated_and_missing_areas(spark):
    facts = spark.createDataFrame(
        [(dt.date(2018, 1, 1), "east", u, z) for u, z in [("u1", "80202"), ("u2", "80202"), ("u2", "80202"), ("u3", None), ("u3", "(null)"), ("u4", "1")]],
        "date date, subsidiary string, uuid string, building_zip5 string",
    ).selectExpr("*", *[f"string(null) {c}" for c in ("employer_local", "building_city", "building_state", "contract_code", "job_title", "fmc_code", "fmc_reason_type")])
    states = spark.createDataFrame([("CO", "D7")], "state string, district string")
    fmc = spark.createDataFrame([], "fmc_code string, fmc_reason_type string, in_barg_unit boolean")
    # One area under two codes, a row that comes twice, and areas without a name or a ZIP.
    zips = spark.createDataFrame(
        [("80202", "1", "Denver"), ("80202", "2", "Denver"), ("80202", "2", "Denver"), ("1", "3", None), ("1", "4", "(null)"), (None, "5", "Nowhere")],
        "zip string, cbsa_code string, cbsa_title string")
    out = [(r["work_zip"], r["cbsa_title"], r["count"]) for r in hc.headcount(facts, states, fmc, zips).collect()]
    assert sorted(out) == [("(null)", "(null)", 1), ("1", "(null)", 1), ("80202", "Denver", 2)]


def test_stored_quarters_have_few_files(spark, sf01, tmp_path):
    stored = hc.refresh_headcount(spark, sf01, str(tmp_path / "headcount"))
    assert rows_of(stored) == rows_of(hc.headcount_cells(spark, sf01))
    assert {len(list(quarter.glob("*.parquet"))) for quarter in (tmp_path / "headcount").glob("date=*")} == {1}


def test_headcount_approx_within_error(spark, sf01):
    exact = (
        hc.in_unit_facts(hc.Tables(spark, sf01).dues_facts, hc.Tables(spark, sf01).fmc_codes, hc.Tables(spark, sf01).state_districts)
        .groupBy("date", "subsidiary", F.coalesce("district", F.lit("(null)")).alias("district"))
        .agg(F.count_distinct("uuid").alias("n"))
    )
    got = hc.dues_headcount_approx(spark, sf01).join(exact, ["date", "subsidiary", "district"], "full")
    for r in got.collect():
        assert r["approx_count"] is not None and r["n"] is not None
        if r["n"] == 0:
            assert r["approx_count"] == 0
        else:
            assert abs(r["approx_count"] - r["n"]) <= 0.05 * r["n"]
