"""Survey jobs against plain-Python versions of their definitions."""

import datetime as dt
import hashlib
import html
import json
import math
import os
import urllib.request
import re

import pandas as pd
import pytest
from conftest import data_root, duck, duck_rows, rows_of

from rosterflow.plans import ecards, responses, signup
from rosterflow.sources.tables import Tables

FOLDERS = ["sf0.01", "odd"]


def load(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def docs(root):
    """Distinct responses: (survey_id, id) -> (title, first fetch, json dict)."""
    out = {}
    for r in load(root, "survey_responses").itertuples(index=False):
        try:
            d = json.loads(r.response_json)
        except (ValueError, TypeError):
            continue
        if not isinstance(d, dict) or d.get("id") is None:
            continue
        k = (r.survey_id, d["id"])
        if k not in out or r.fetched_at < out[k][1]:
            out[k] = (r.survey_title, r.fetched_at, d)
    return out


def ans(d, spec):
    q, _, sub = spec.partition("/")
    node = (d.get("survey_data") or {}).get(q)
    if sub and isinstance(node, dict):
        node = (node.get("subquestions") or {}).get(sub)
    if not isinstance(node, dict):
        return None
    a = node.get("answer")
    return None if a is None else (a if isinstance(a, str) else json.dumps(a))


def opt(d, spec, option):
    q, _, sub = spec.partition("/")
    node = (d.get("survey_data") or {}).get(q)
    if sub and isinstance(node, dict):
        node = (node.get("subquestions") or {}).get(sub)
    if not isinstance(node, dict):
        return None
    o = (node.get("options") or {}).get(option)
    return o if isinstance(o, dict) else None


def ledger_keys(root, flow):
    led = load(root, "response_ledger")
    return {s for s, f in zip(led.session_id, led.flow) if isinstance(s, str) and s.strip() and f == flow}


def new_sessions(root, surveys, flow):
    seen = ledger_keys(root, flow)
    best = {}
    for (sid, rid), (title, _, d) in docs(root).items():
        if sid in surveys and d.get("status") == "Complete" and d.get("session_id") is not None and d["session_id"] not in seen:
            s = d["session_id"]
            if s not in best or rid < best[s][0]:
                best[s] = (rid, title, d)
    return best


def spark_rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("build,sql", [
    (lambda t: responses.scan_responses(t.survey_responses), responses.RESPONSE_SCAN_SQL),
    (lambda t: responses.reconcile(t.survey_responses, t.response_ledger), responses.RECONCILE_SQL),
    (lambda t: responses.compact_ledger(t.response_ledger), responses.LEDGER_COMPACTION_SQL),
    (lambda t: ecards.form_statuses(ecards.split_cards(ecards.new_cards(t.survey_responses, t.response_ledger),
                                                       t.state_districts)[0]), ecards.VALID_CARDS_SQL),
    (lambda t: ecards.notifications(t.state_districts, ecards.split_cards(
        ecards.new_cards(t.survey_responses, t.response_ledger), t.state_districts)[0]), ecards.NOTIFICATIONS_SQL),
    (lambda t: responses.late_responses(t.survey_responses), responses.LATE_RESPONSES_SQL),
    (lambda t: responses.consent_texts(t.survey_responses), responses.CONSENT_TEXTS_SQL),
    (lambda t: responses.flatten_answers(t.survey_responses), responses.FLATTEN_ANSWERS_SQL),
], ids=["scan", "reconcile", "compaction", "ecard_statuses", "ecard_flags", "late", "consent", "flatten"])
def test_matches_sql(spark, folder, build, sql):
    root = os.path.join(data_root(), folder)
    assert rows_of(build(Tables(spark, root))) == duck_rows(duck(root), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_signup_exports(spark, folder):
    root = os.path.join(data_root(), folder)
    def strip(v):
        return None if v is None else v.strip()

    def proper(v):
        # Capitals from A to Z stay at the start of the text and after white space only.
        return v and "".join(c.lower() if "A" <= c <= "Z" and i and not v[i - 1].isspace() else c for i, c in enumerate(v))

    ent, inf, tw = [], [], []
    for s, (rid, _, d) in new_sessions(root, {510001}, "signup").items():
        a = {k: strip(ans(d, p)) for k, p in signup.SIGNUP_ANSWERS.items()}
        texts = (opt(d, "4/70", "10104") or {}).keys().__contains__("original_answer")
        ent.append((s, a["first_name"], a["last_name"], proper(a["home_addr"]), proper(a["home_city"]), a["home_state"],
                    a["home_zip"], a["email"], "subscribed", a["phone"], "subscribed" if texts else ""))
        fb = strip((opt(d, "66", "10039") or {}).get("original_answer"))
        eng = "option" in (opt(d, "4/33", "10038") or {})
        sub = dt.datetime.strptime(d["date_submitted"], "%Y-%m-%d %H:%M:%S")
        days = (sub - dt.datetime(1970, 1, 1)).total_seconds() / 86400
        signed = dt.date(1970, 1, 1) + dt.timedelta(days=round(days))
        loc = None if a["work_city"] is None or a["work_state"] is None else a["work_city"] + ", " + a["work_state"]
        inf.append((s, "Opted-In" if texts else "", "Public Supporter" if eng else "", a["studio"], a["team_or_dept"],
                    a["job_title"], a["job_title"], loc, fb if fb is not None else "",
                    "Facebook Profile" if fb is not None else "", "Date Signed", signed))
        h = strip((opt(d, "66", "10040") or {}).get("original_answer"))
        if h is not None and "@" in h:
            tw.append((s, "https://twitter.com/" + h.split("@", 1)[1], "Twitter"))
        else:
            tw.append((s, "", ""))
    assert spark_rows(signup.signup_intake_entities(spark, root)) == sorted(ent, key=repr)
    assert spark_rows(signup.signup_intake_info(spark, root)) == sorted(inf, key=repr)
    assert spark_rows(signup.signup_intake_twitter(spark, root)) == sorted(tw, key=repr)


def test_signup_ledger_rerun_is_empty(spark, sf01):
    t = Tables(spark, sf01)
    folder = f"{spark.sparkContext.getCheckpointDir()}/test-signup-{os.getpid()}"
    when = dt.datetime(2024, 1, 2, 3, 4, 5)
    added = signup.run_signup_intake(t.survey_responses, t.response_ledger, [f"{folder}/out", f"{folder}/arch"], when,
                                     f"{folder}/ledger")
    n = added.count()
    assert n == signup.new_signups(t.survey_responses, t.response_ledger).count() > 0
    ledger = spark.read.parquet(f"{folder}/ledger")
    assert ledger.count() == t.response_ledger.count() + n
    assert signup.new_signups(t.survey_responses, ledger).count() == 0
    out = spark.read.option("header", True).csv(f"{folder}/out/entity_2024-01-02_03-04-05")
    assert out.count() == n and out.columns == signup.ENTITY_COLUMNS


def ecard_expected(root):
    states = dict(zip(load(root, "state_districts").state, load(root, "state_districts").district))
    def strip(v):
        return None if v is None else re.sub(r"<[^>]+>", "", v)

    out = {}
    for s, (rid, title, d) in new_sessions(root, {520001, 520002}, "ecard").items():
        local = (ans(d, "4/168") if title == "Unit East eCard" else None) or ans(d, "4/170") or ans(d, "4/80")
        ws = ans(d, "4/156")
        consents = [strip(ans(d, q)) for q in ("101", "167", "162")]
        if ws is None or ws not in states or any(c is None for c in consents):
            continue
        st = []
        for word, c, decline in zip(["MEMBERSHIP", "DUES", "COPE"], consents, ecards.DECLINE_TEXT.values()):
            st.append(f"{word} DECLINED" if c == decline else f"{word} ACCEPTED")
        out[s] = dict(d=d, title=title, row=(s, title, ans(d, "4/5"), ans(d, "4/6"), ans(d, "4/148"), local, ws, states[ws], *st))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_ecard_statuses_and_names(spark, folder):
    root = os.path.join(data_root(), folder)
    exp = ecard_expected(root)
    assert spark_rows(ecards.ecard_form_statuses(spark, root)) == sorted([e["row"] for e in exp.values()], key=repr)
    names = []
    for s, e in exp.items():
        d = e["d"]
        for form, (ln, fn, hs, ts), status in zip(
            ecards.FORMS,
            [("4/6", "4/5", "4/160", "59"), ("81/83", "81/82", "81/89", "133"), ("115/117", "115/116", "115/159", "136")],
            e["row"][8:],
        ):
            if form == "COPE":
                status = status + "-" + (ans(d, "130") or "None") + "-" + (ans(d, "129") or "None")
            parts = [ans(d, ln), ans(d, fn), ans(d, hs), ans(d, ts)]
            try:
                stamp = dt.datetime.strptime(parts[3], "%Y-%m-%d %H:%M:%S").strftime("%Y-%m-%d %Hhr%Mm%Ss")
            except (TypeError, ValueError):
                stamp = None
            if None in parts[:3] or stamp is None or e["title"] is None:
                name = None
            else:
                name = f"{parts[0]} {parts[1]}-{form}-{status}-{e['title']}-{parts[2]}-{stamp}"
                name = name.replace("/", "-").replace("\\", "-") + ".pdf"
            names.append((s, form, name))
    assert spark_rows(ecards.ecard_document_names(spark, root)) == sorted(names, key=repr)


def test_every_link_of_a_card_opens_its_document(spark, sf01):
    cards = ecards.ecard_forms(spark, sf01).collect()
    assert cards
    for card in cards:
        for form in ("member", "dues", "cope"):
            with urllib.request.urlopen(card[f"{form}_url"]) as found:
                data = found.read()
            assert data.startswith(b"%PDF") and int(data.split()[-2]) == data.index(b"xref\n")
            assert card["session_id"].encode() in data or form != "member"
            assert card[f"{form}_url"].endswith(".pdf")


def test_stored_documents_have_short_names_and_equal_bytes_on_a_second_try(spark, tmp_path):
    # Made-up documents: a very long name, signs that links must encode, one without a name.
    docs = spark.createDataFrame(
        [("s 1", "DUES", "é" * 200 + ".pdf", "T", "<p>", ["a (b) \\ " * 900]), ("s#2", "COPE", "a b+c%.pdf", "T", "<p>", []), ("s3", "COPE", None, "T", "<p>", [])],
        "session_id string, form string, doc_name string, title string, markup string, paragraphs array<string>")
    first = ecards.store_documents(docs, f"{tmp_path}/files", f"{tmp_path}/links").collect()
    again = ecards.store_documents(docs, f"{tmp_path}/files", f"{tmp_path}/links2").collect()
    assert sorted(first) == sorted(again) and len(first) == 2
    for row in first:
        with urllib.request.urlopen(row.url) as found:
            assert hashlib.sha256(found.read()).hexdigest() == row.sha256
    long = next(r for r in first if r.form == "DUES")
    with urllib.request.urlopen(long.url) as found:
        assert b"/Count 2" in found.read()


def test_ecard_digests_and_flags(spark, sf01):
    exp = ecard_expected(sf01)
    digests = {r["district"]: r for r in ecards.ecard_district_digests(spark, sf01).collect()}
    by_district = {}
    for s, e in exp.items():
        by_district.setdefault(e["row"][7], []).append(s)
    assert set(digests) == set(by_district)
    for district, sessions in by_district.items():
        r = digests[district]
        assert r["card_count"] == len(sessions)
        assert r["session_ids"] == sorted(sessions, reverse=True)
        body = r["body"]
        assert body.startswith(f"**Total New Cards: {len(sessions)}**  \n  \n")
        assert all(line.endswith("  ") for line in body.split("\n")[:-1])
        first = exp[r["session_ids"][0]]
        assert body.split("\n")[2] == f"Name: {first['row'][2]} {first['row'][3]}  "
        assert body.count("[Download Link](file:") == 3 * len(sessions)
    flags = {r["district"]: r for r in ecards.ecard_notifications(spark, sf01).collect()}
    assert set(flags) == {"D1", "D2-13", "D3", "D4", "D6", "D7", "D9"}
    for d, r in flags.items():
        n = len(by_district.get(d, []))
        assert (r["card_count"], r["status"], r["subject"]) == (n, n > 0, f"New e-cards for {d}" if n else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_and_consent(spark, folder):
    root = os.path.join(data_root(), folder)
    flat, consent = [], []
    for (sid, rid), (_, _, d) in docs(root).items():
        for q, node in (d.get("survey_data") or {}).items():
            if not isinstance(node, dict):
                continue
            if node.get("answer") is not None:
                flat.append((sid, rid, q, None, ans(d, q)))
            for sub, sn in (node.get("subquestions") or {}).items():
                if isinstance(sn, dict) and sn.get("answer") is not None:
                    flat.append((sid, rid, q, sub, ans(d, f"{q}/{sub}")))
        if sid in (520001, 520002):
            for q in responses.CONSENT_QUESTIONS:
                raw = ans(d, q)
                if raw is not None:
                    stripped = re.sub(r"<[^>]+>", "", raw)
                    consent.append((sid, rid, q, raw, stripped, html.escape(stripped)))
    assert spark_rows(responses.survey_answer_flatten(spark, root)) == sorted(flat, key=repr)
    assert spark_rows(responses.consent_text_cleaning(spark, root)) == sorted(consent, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_responses(spark, folder):
    root = os.path.join(data_root(), folder)
    groups = {}
    for (sid, rid), (_, first, d) in docs(root).items():
        try:
            sub = dt.datetime.strptime(d.get("date_submitted") or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        delay = first.to_pydatetime() - sub
        if delay >= dt.timedelta(days=7):
            week = (first.to_pydatetime() - dt.timedelta(days=first.weekday())).date()
            g = groups.setdefault((sid, week), [0, 0])
            g[0] += 1
            g[1] = max(g[1], math.floor(delay.total_seconds() / 86400))
    want = sorted([(k[0], k[1], v[0], v[1]) for k, v in groups.items()], key=repr)
    assert spark_rows(responses.late_response_report(spark, root)) == want


def test_ecard_run_quarantines_appends_ledger_and_publishes(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    folder = str(tmp_path / "ecards")
    paths = ecards.run_ecards(t.survey_responses, t.response_ledger, t.state_districts, folder)
    exp = ecard_expected(sf01)
    cards = spark.read.parquet(paths["cards"])
    assert sorted(r["session_id"] for r in cards.collect()) == sorted(exp)
    rejects = spark.read.parquet(paths["rejects"]).collect()
    assert rejects and all(r["reason"] for r in rejects)
    assert not {r["session_id"] for r in rejects} & set(exp)
    ledger = spark.read.parquet(paths["response_ledger"])
    added = ledger.filter("flow = 'ecard'").join(t.response_ledger.filter("flow = 'ecard'"), "session_id", "left_anti")
    assert sorted(r["session_id"] for r in added.collect()) == sorted(exp)
    output = {r["district"]: json.loads(r["output"]) for r in spark.read.parquet(paths["run_output"]).collect()}
    assert set(output) == {"D1", "D2-13", "D3", "D4", "D6", "D7", "D9"}
    for district, o in output.items():
        assert o["status"] == (o["card_count"] > 0)
        assert (o["body"] is None) == (o["card_count"] == 0)
    # A second run over the new ledger finds no new cards.
    again = ecards.split_cards(ecards.new_cards(t.survey_responses, ledger), t.state_districts)[0]
    assert again.count() == 0
