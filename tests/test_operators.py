"""Relational building blocks on small hand-built frames, including NULL keys,
repeated rows and empty inputs."""

from pyspark.sql import functions as F

from rosterflow.operators import ranking, sets, snapshots


def keys(df, col="k"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v))


def test_three_null_rules(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right_with_null = spark.createDataFrame([("a",), (None,)], "k string")
    right_plain = spark.createDataFrame([("a",)], "k string")
    empty = spark.createDataFrame([], "k string")
    # NOT IN: one NULL on the right removes every row; an empty right keeps all.
    assert keys(sets.not_in(left, F.col("k"), right_with_null, "k")) == []
    assert keys(sets.not_in(left, F.col("k"), right_plain, "k")) == ["b"]
    assert keys(sets.not_in(left, F.col("k"), empty, "k")) == ["a", "b", None]
    # NOT EXISTS: NULL never matches.
    assert keys(sets.not_exists(left, right_with_null, "k")) == ["b", None]
    # EXCEPT: NULLs compare equal, duplicates removed.
    dup = left.unionByName(left)
    assert keys(sets.except_distinct(dup, right_with_null)) == ["b"]


def test_diff_versions_single_and_returning(spark):
    rows = spark.createDataFrame(
        [("2301", "x", None), ("2302", "x", None), ("2302", "y", "1"), ("2303", "x", None), ("2303", "z", "2")],
        "file string, k string, v string",
    )
    one = rows.filter(F.col("file") == "2301")
    flags = snapshots.diff_versions(one, ["k", "v"]).collect()
    assert [(r["k"], r["in_current"], r["in_previous"]) for r in flags] == [("x", True, False)]
    f = {(r["k"], r["v"]): (r["in_current"], r["in_previous"]) for r in snapshots.diff_versions(rows, ["k", "v"]).collect()}
    # An unchanged row with a NULL is kept, not reported as changed.
    assert f[("x", None)] == (True, True)
    assert f[("y", "1")] == (False, True) and f[("z", "2")] == (True, False)
    # Present, absent, present: added against the previous file but not first seen.
    gone_back = spark.createDataFrame([("1", "q"), ("2", "r"), ("3", "q")], "file string, k string")
    assert keys(snapshots.first_seen(gone_back, ["k"])) == []


def test_latest_versions_and_pairs(spark):
    rows = spark.createDataFrame([("2212_barg.xlsx",), ("2301_barg.xlsx",), ("2301_barg.xlsx",), ("2211_barg.xlsx",)], "file string")
    top = [tuple(r) for r in snapshots.latest_versions(rows).orderBy("rank").collect()]
    assert top == [(1, "2301_barg.xlsx", 2), (2, "2212_barg.xlsx", 1)]
    pairs = {r["file"]: r["previous_file"] for r in snapshots.version_pairs(rows.distinct()).collect()}
    assert pairs == {"2211_barg.xlsx": None, "2212_barg.xlsx": "2211_barg.xlsx", "2301_barg.xlsx": "2212_barg.xlsx"}


def test_allocate_ids_contiguous(spark):
    new = spark.createDataFrame([(f"s{i}",) for i in range(37)], "k string").repartition(5)
    out = ranking.allocate_ids(new, ["k"], F.lit(10), buckets=7)
    assert sorted(r["seq"] for r in out.collect()) == list(range(11, 48))
    again = ranking.allocate_ids(new.repartition(3), ["k"], F.lit(10), buckets=7)
    assert {(r["k"], r["seq"]) for r in out.collect()} == {(r["k"], r["seq"]) for r in again.collect()}
    empty = spark.createDataFrame([], "k string")
    assert ranking.allocate_ids(empty, ["k"], F.lit(0)).count() == 0


def test_greatest_per_key_total_order(spark):
    df = spark.createDataFrame([("a", "1", "x"), ("a", "1", "y"), ("a", None, "z"), ("b", None, None)], "k string, o string, r string")
    got = {r["k"]: (r["o"], r["r"]) for r in ranking.greatest_per_key(df, ["k"], ["o"]).collect()}
    assert got == {"a": ("1", "y"), "b": (None, None)}
    least = {r["k"]: (r["o"], r["r"]) for r in ranking.least_per_key(df, ["k"], ["o"]).collect()}
    assert least["a"] == (None, "z")


def test_edge_diff_law(spark, sf01):
    """(previous - removed) + added = current, as sets of links."""
    from rosterflow.plans import edges
    from rosterflow.sources.tables import Tables

    t = Tables(spark, sf01)
    flags = edges.edge_flags(t.barg_rows, t.work_sites).cache()
    cur = {tuple(r) for r in flags.filter("in_current").select(*edges.EDGE_COLUMNS).collect()}
    prev = {tuple(r) for r in flags.filter("in_previous").select(*edges.EDGE_COLUMNS).collect()}
    added = {tuple(r) for r in edges.edges_added(t.barg_rows, t.work_sites).collect()}
    gone = {tuple(r) for r in edges.edges_removed(t.barg_rows, t.work_sites).collect()}
    assert (prev - gone) | added == cur
    flags.unpersist()
