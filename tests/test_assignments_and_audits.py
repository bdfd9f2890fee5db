"""Assignment history, sign-up matching and audits, against SQL and small rosters."""

import os

import pytest
from conftest import data_root, duck, duck_rows, rows_of

from rosterflow.plans import assignments, audits

JOBS = [
    (assignments.employee_assignment_history, assignments.ASSIGNMENT_HISTORY_SQL), (audits.dues_membership_audit, audits.DUES_AUDIT_SQL),
    (audits.dues_lapses, audits.DUES_LAPSES_SQL), (audits.ecard_membership_followup, audits.CARD_FOLLOWUP_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=["assignments", "dues", "lapses", "cards"])
def test_matches_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    want = duck_rows(duck(root), sql)
    assert rows_of(job(spark, root)) == want and (want or folder == "odd")


def test_spells_end_where_a_file_lacks_the_employee(spark):
    rows = [("1", "1", "A"), ("2", "1", "a"), ("4", "1", "A"), ("4", "1", "A"), ("5", "2", None), ("5", "1", "Z"), ("6", "2", None)]
    roster = spark.createDataFrame(
        [("7", f, "UCW", local, site, "X", "OH") for f, local, site in rows] + [("8", "3", "MGMT", "1", "A", "X", "OH"), (None, "3", "UCW", "1", "A", "X", "OH")],
        "empid string, file string, unionname string, unionlocal string, workstreet string, workcity string, workstate_acronym string")
    assert rows_of(assignments.assignment_history(roster)) == sorted([
        ("7", "1", "2", "1", "A, X, OH", 2, False), ("7", "4", "4", "1", "A, X, OH", 1, False), ("7", "5", "6", "2", None, 2, True)], key=repr)


def test_spells_of_ids_with_several_assignments(spark):
    """The greatest assignment of a file counts, also where a lesser one goes on beside it; NULLs are lowest and equal."""
    held = [("7", "1", "1", "A"), ("7", "1", "1", "B"), ("7", "2", "1", "A"), ("7", "3", "1", "B"), ("7", "3", None, "Z"),
            ("8", "1", None, None), ("8", "2", None, None), ("8", "2", None, None), ("8", "3", None, "A"), ("8", "3", None, None)]
    roster = spark.createDataFrame(
        [(e, f, "UCW", local, site, "X", "OH") for e, f, local, site in held],
        "empid string, file string, unionname string, unionlocal string, workstreet string, workcity string, workstate_acronym string")
    assert rows_of(assignments.assignment_history(roster)) == sorted([
        ("7", "1", "1", "1", "B, X, OH", 1, False), ("7", "2", "2", "1", "A, X, OH", 1, False), ("7", "3", "3", "1", "B, X, OH", 1, True),
        ("8", "1", "2", None, None, 2, False), ("8", "3", "3", None, "A, X, OH", 1, True)], key=repr)
    assert rows_of(assignments.assignment_history(roster.limit(0))) == []


def test_history_moves_a_row_per_assignment_to_each_employee(spark):
    """Rows of all files are shuffled once; what meets by employee has one row per assignment, whatever the number of files."""
    files = [(str(e), f"{f:02}", "UCW", "1", "A", "X", "OH") for e in range(5) for f in range(20)]
    roster = spark.createDataFrame(files, "empid string, file string, unionname string, unionlocal string, workstreet string, workcity string, workstate_acronym string")
    plan = assignments.assignment_history(roster)._jdf.queryExecution().executedPlan().toString()
    moved = [i for i, line in enumerate(plan.splitlines()) if "Exchange hashpartitioning(empid" in line]
    between = plan.splitlines()[moved[0]:moved[1]]
    assert len(moved) == 2 and any("collect_set(number" in line for line in between) and not any("explode" in line for line in between)


def test_signups_match_one_employee_or_none(spark):
    # Made-up people: twins, a bad ZIP, names that differ by an accent, and rows that repeat.
    roster = spark.createDataFrame(
        [("1", "ANA ", "LEE", "501.0"), ("1", "ANA", "LEE", "501"), ("2", "BO", "KIM", "44101"), ("3", "BO", "KIM", "44101"), ("4", "CY", "ROE", "4410-1"),
         ("5", "RENÉ", "FAY", "44102"), (None, "DI", "POE", "44103"), ("6", "", "SUE", "44104")], "empid string, firstname string, lastname string, homezip string"
    ).selectExpr("*", "'2306_barg.xlsx' file", "'UCW' unionname")
    signups = spark.createDataFrame(
        [("a", "Ana", " lee", "00501"), ("b", "Bo", "Kim", "44101"), ("c", "Cy", "Roe", "4410-1"), ("d", "Rene", "Fay", "44102"), ("e", "René", "Fay", "44102.0"),
         ("f", "Di", "Poe", "44103"), ("g", "", "Sue", "44104"), ("h", None, None, None)], "session_id string, first_name string, last_name string, home_zip string")
    found = {r.session_id: (r.candidates, r.person_key) for r in assignments.match_signups(signups, roster).collect()}
    assert found == {
        "a": (1, "custom_id_1:EMP-1"), "b": (2, None), "c": (0, None), "d": (0, None), "e": (1, "custom_id_1:EMP-5"), "f": (0, None), "g": (0, None), "h": (0, None)}
