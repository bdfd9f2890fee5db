"""Jobs with name and address casing, checked against plain pandas versions of
their definitions."""

import os
import re

import pandas as pd
import pytest
from conftest import data_root

from rosterflow.plans import people, roster_reports
from rosterflow.sources.tables import Tables

FOLDERS = ["sf0.01", "odd"]


def proper(s):
    """Capitals from A to Z stay at the start of the text and after white space only."""
    before = " " + s
    return "".join(c.lower() if "A" <= c <= "Z" and not before[i].isspace() else c for i, c in enumerate(s))


def address(v):
    if v is None:
        return None
    words = proper(v).split(" ")
    capitals = {"At&t": "AT&T"} | ({w: w.upper() for w in ("Ne", "Nw", "Se", "Sw")} if len(words) > 1 else {})
    out = " ".join(capitals.get(w, w) for w in words)
    return "P" + out[1:].replace("o", "O", 1) if out.startswith(("Po Box", "P.o. Box")) else out


def title(v):
    return None if v is None else v.title()


def load(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def nn(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def records(df):
    return sorted([tuple(nn(x) for x in r) for r in df.itertuples(index=False)], key=repr)


def spark_records(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def versions(b):
    files = sorted(b["file"].unique(), reverse=True)
    return files[0], (files[1] if len(files) > 1 else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_address_case_values(spark, folder):
    root = os.path.join(data_root(), folder)
    b = load(root, "barg_rows")
    vals = set(v for v in pd.concat([b.workstreet, b.workcity]) if isinstance(v, str))
    want = sorted([(v, address(v)) for v in vals], key=repr)
    assert spark_records(roster_reports.address_values(Tables(spark, root).barg_rows)) == want


def person_tuples(b, w, f):
    u = b[(b.file == f) & (b.unionname == "UCW")].copy()
    u["label"] = [
        None if any(nn(x) is None for x in (s, c, a)) else f"{s}, {c}, {a}".upper()
        for s, c, a in zip(u.workstreet, u.workcity, u.workstate_acronym)
    ]
    ws = w[w.name.notna()].assign(key=lambda d: d.name.str.upper())
    j = u.merge(ws[["key", "name", "id"]], left_on="label", right_on="key")
    out = set()
    for r in j.itertuples(index=False):
        remote = r.workstreet == "WORKS FROM HOME"
        out.add((
            "EMP-" + r.empid if nn(r.empid) else None, nn(r.firstname), nn(r.lastname), nn(r.unionlocal), "D7",
            "Works From Home" if remote else r.name, nn(r.workstreet), nn(r.workcity), nn(r.workstate),
            nn(r.company), nn(r.worktourtype), nn(r.servicedate), "Works From Home" if remote else None,
            nn(r.workstate_acronym),
        ))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_person_changes(spark, folder):
    root = os.path.join(data_root(), folder)
    b, w = load(root, "barg_rows"), load(root, "work_sites")
    c, p = versions(b)
    changed = person_tuples(b, w, c) - (person_tuples(b, w, p) if p else set())
    best = {}
    for t in changed:
        t = tuple("" if x is None else x for x in t)
        t = (t[0], title(t[1]), title(t[2])) + t[3:11] + (str(t[11]) if t[11] != "" else "",) + t[12:]
        key = (t[5],) + t[1:5] + t[6:]
        if t[0] not in best or key > best[t[0]][0]:
            best[t[0]] = (key, t)
    want = []
    for _, t in best.values():
        display = t[5] + " - " + t[13] if t[12] == "Works From Home" else t[5]
        want.append((t[0], t[1], t[2], t[3], t[4], t[5], display, t[9], t[10], t[11], t[12], t[13]))
    got = spark_records(people.person_changes(Tables(spark, root).barg_rows, Tables(spark, root).work_sites))
    assert got == sorted(want, key=repr)


def district(local):
    if local is None:
        return ""
    if local == "13000":
        return "D2-13"
    return {"1": "D1", "2": "D2-13", "3": "D3", "4": "D4", "6": "D6", "7": "D7", "9": "D9"}.get(local[:1], "")


@pytest.mark.parametrize("folder", FOLDERS)
def test_dues_only_people(spark, folder):
    root = os.path.join(data_root(), folder)
    b, d = load(root, "barg_rows"), load(root, "dues_lines")
    period = max(d.file)[:4]
    members = set(b[(b.file.str.startswith(period)) & (b.unionname == "UCW")].empid.dropna())
    rows = d[d.file.str.startswith(period)]
    tuples = set()
    for r in rows.itertuples(index=False):
        if nn(r.empid) is not None and r.empid in members:
            continue
        m = re.search(r"[0-9]+", r.local) if nn(r.local) else None
        local = m.group(0).lstrip("0") if m else None
        tuples.add(("EMP-" + r.empid if nn(r.empid) else None, nn(r.firstname), nn(r.lastname), local, district(local)))
    best = {}
    for t in tuples:
        t = tuple("" if x is None else x for x in t)
        t = (t[0], title(t[1]), title(t[2]), t[3], t[4])
        key = (t[3], t[1], t[2], t[4])
        if t[0] not in best or key > best[t[0]][0]:
            best[t[0]] = (key, t)
    want = sorted([t for _, t in best.values()], key=repr)
    got = spark_records(people.dues_only_people(Tables(spark, root).dues_lines, Tables(spark, root).barg_rows))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_home_address_changes(spark, folder):
    root = os.path.join(data_root(), folder)
    b, x = load(root, "barg_rows"), load(root, "address_crosswalk")
    c, p = versions(b)

    def tuples(f):
        u = b[(b.file == f) & (b.unionname == "UCW")]
        return set(
            tuple(nn(v) for v in r)
            for r in u[["empid", "firstname", "lastname", "homestreet", "homecity", "workstate_acronym", "homezip"]].itertuples(index=False)
        )

    changed = tuples(c) - (tuples(p) if p else set())
    ids = {}
    for r in x.itertuples(index=False):
        if nn(r.custom_id_1) is not None and (r.custom_id_1 not in ids or r.interact_id > ids[r.custom_id_1]):
            ids[r.custom_id_1] = r.interact_id
    best = {}
    for e, fn, ln, st, ci, sa, z in changed:
        if st is None or ci is None or sa is None or z is None or not re.fullmatch(r"[0-9]+(\.0)?", z):
            continue
        n = str(int(z.split(".")[0]))
        key = "custom_id_1:EMP-" + e if e is not None else None
        t = (title(fn), title(ln), address(st), address(ci), sa, n.zfill(5))
        if key not in best or tuple("" if v is None else v for v in t) > tuple("" if v is None else v for v in best[key]):
            best[key] = t
    want = []
    for key, t in best.items():
        a = ids.get(key)
        want.append((key,) + t + (("replace", a[5:]) if a else ("insert", None)))
    got = spark_records(people.address_changes(Tables(spark, root).barg_rows, Tables(spark, root).address_crosswalk))
    assert got == sorted(want, key=repr)


def test_churn_deals_employees_over_all_partitions(spark):
    """Merged partitions would hold more rows the larger the roster is."""
    rows = [("a", "1"), ("a", "2"), ("a", "2"), ("b", "2"), ("b", "3"), ("b", None), ("d", "1"), ("d", "3")]
    roster = spark.createDataFrame([(f, e, "UCW") for f, e in rows] + [("c", "1", "MGMT")], "file string, empid string, unionname string")
    churn = roster_reports.churn_by_file(roster)
    assert sorted(map(tuple, churn.collect())) == [("b", "a", 1, 1, 1), ("c", "b", 0, 2, 0), ("d", "c", 2, 0, 0)]
    plan = churn._jdf.queryExecution().executedPlan().toString()
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    assert re.search(rf"hashpartitioning\(empid#\d+, {parts}\), REPARTITION_BY_NUM", plan)
