"""Workbook loading and the two streams, with restarts, on inputs built here."""

import io
import json
import os
import tempfile
import time
import zipfile

import pandas as pd
import pyarrow as pa
from conftest import data_root
from workbook_files import workbook
from rosterflow.streaming import responses as response_stream

ROSTER_HEADER = ["Personnel number", "PS text", "CoCd", "Perner", "PSubarea", "Home Street Address", "City",
                 "Description", "Zip", "Amount", "Crcy", "SERVICE DATE", "Work Address", "Wk City", "Description",
                 "Name of EG"]
# Made-up employees for the test, with odd rows: a one-word name, a missing
# local, a lower-case state, an unknown state and an accented name.
ROSTER_ROWS = [
    ["mary ann lee", "UCW L07019 WEST", "0T12", "000000001", "7019", "1 main st", "denver", "colorado", "80202",
     12.5, "USD", 44927, "400 EXCHANGE CENTER DR", "LAKEWOOD", "colorado", "FULL TIME"],
    ["SAM", "UCW LOCAL 7019", "0T12", "000000002", "7019", None, None, "COLORADO", "501", 3, "USD", "2020-02-03",
     "WORKS FROM HOME", "REMOTE", "COLORDO", "TEMPORARY"],
    ["RENÉE O'NEIL", "MGMT L00001 EAST", "0W05", "000000003", "1", "2 ELM", "BOISE", "IDAHO", "83702.0", None, None,
     None, "9 OAK", "BOISE", "IDAHO", None],
]
DUES_HEADER = ["Full Employee Name", "Company Code", "Personnel No", "emp_uuid", "WAGE TYPE", "WAGE TYPE DESCRIPTIO",
               "Amount", "Personnel Subarea", "PS Text"]
DUES_ROWS = [["LEE MARY ANN", "0T12", "000000001", "u1", "1U10", "UNION DUES", 9.99, "7019", "UCW 07019"],
             ["SAM", "0T12", "000000002", "u2", "1U10", "UNION DUES", 1, "7019", "000"]]


def write(folder, name, rows, shared=True, mtime=None):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(workbook(rows, shared))
    if mtime:
        os.utime(path, (mtime, mtime))
    return path


def expected_sessions(root):
    import json

    landed = pd.read_parquet(os.path.join(root, "survey_responses.parquet"))
    led = pd.read_parquet(os.path.join(root, "response_ledger.parquet"))
    seen = {s for s in led.session_id if isinstance(s, str) and s.strip()}
    best = {}
    for r in landed.itertuples(index=False):
        try:
            d = json.loads(r.response_json)
        except ValueError:
            continue
        if not isinstance(d, dict) or d.get("id") is None or d.get("status") != "Complete":
            continue
        s = d.get("session_id")
        if s is None or s in seen:
            continue
        k = (r.fetched_at, d["id"])
        if s not in best or k < best[s][0]:
            best[s] = (k, r.survey_id)
    return sorted((sid, s, k[1], k[0].to_pydatetime()) for s, (k, sid) in best.items())


def test_response_stream_restarts(spark):
    root = os.path.join(data_root(), "sf0.01")
    landed = pd.read_parquet(os.path.join(root, "survey_responses.parquet")).sort_values("fetched_at")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    parts = [landed.iloc[j * len(landed) // 4:(j + 1) * len(landed) // 4] for j in range(4)]
    ledger = spark.read.parquet(os.path.join(root, "response_ledger.parquet"))
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "ckpt")
    now = time.time()
    for j, part in enumerate(parts):
        path = os.path.join(landing, f"part-{j}.parquet")
        part.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (now - 100 + j, now - 100 + j))
        if j in (1, 3):
            response_stream.start(spark, landing, ledger, sink, ckpt).awaitTermination()
    # A repeated fetch of rows already emitted lands later and adds nothing.
    again = os.path.join(landing, "part-9.parquet")
    parts[0].to_parquet(again, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    response_stream.start(spark, landing, ledger, sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in response_stream.read_sink(spark, sink).collect())
    assert got == expected_sessions(root)


def test_response_stream_keeps_the_ledger_off_the_driver(spark, tmp_path, capsys):
    # Made-up responses for the test.
    text = json.dumps({"id": 1, "session_id": "s1", "status": "Complete"})
    landed = spark.sql("SELECT 1L survey_id, 'x' survey_title, 1 page, TIMESTAMP_NTZ'2023-01-01 00:00:00' fetched_at").selectExpr(
        "*", f"""'{text}' response_json""")
    landed.write.parquet(str(tmp_path / "landing"))
    ledger = spark.createDataFrame([("s0",)], "session_id string")
    query = response_stream.start(spark, str(tmp_path / "landing"), ledger, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [r.session_id for r in response_stream.read_sink(spark, str(tmp_path / "sink")).collect()] == ["s1"]


def test_quoted_tab_stays_in_its_field(spark, tmp_path):
    from rosterflow.sources.delimited import read_tsv

    (tmp_path / "a.tsv").write_text('x\ty\n"say ""hi""\tnow"\t2\n')
    assert [tuple(r) for r in read_tsv(spark, str(tmp_path)).collect()] == [('say "hi"\tnow', "2")]


def _without(content, name, instead):
    """A workbook in which one part is missing or replaced."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for part in old.namelist():
            if part != name:
                new.writestr(part, old.read(part))
            elif instead is not None:
                new.writestr(part, instead)
    return out.getvalue()
