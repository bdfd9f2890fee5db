"""Survey response reports: envelope scan, long-form answers, consent text
cleaning, ledger reconciliation and compaction, and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.answers import answer
from rosterflow.functions.dates import MICROS_PER_DAY, micros_between, parse_wall_clock, week_monday
from rosterflow.functions.text import escape_html, strip_tags, strip_ws
from rosterflow.operators.ranking import least_per_key
from rosterflow.session import run_folder
from rosterflow.sources.surveys import (
    COMPLETE, ECARD_SURVEYS, SIGNUP_SURVEY, distinct_documents, ledger_keys, parse_responses, scan_responses,
)
from rosterflow.sources.stored import StoredTable
from rosterflow.sources.tables import Tables

CONSENT_QUESTIONS = ["101", "167", "162", "68", "131", "138"]
LATE_AFTER_DAYS = 7


def flatten_answers(landed: DataFrame) -> DataFrame:
    """Every answer of every distinct response in long form.

    ``survey_data`` is read as a map of question id to document, exploded, and
    each question's subquestions exploded again; questions with only options
    give no row."""
    docs = distinct_documents(landed)
    questions = docs.select(
        "survey_id", "response_id",
        F.explode(F.try_variant_get("doc", "$.survey_data", "map<string,variant>")).alias("question", "qdoc"),
    )
    top = questions.select(
        "survey_id", "response_id", "question", F.lit(None).cast("string").alias("sub"),
        F.try_variant_get("qdoc", "$.answer", "string").alias("answer"),
    )
    subs = questions.select(
        "survey_id", "response_id", "question",
        F.explode(F.try_variant_get("qdoc", "$.subquestions", "map<string,variant>")).alias("sub", "sdoc"),
    ).select("survey_id", "response_id", "question", "sub", F.try_variant_get("sdoc", "$.answer", "string").alias("answer"))
    return top.unionByName(subs).filter(F.col("answer").isNotNull())


def consent_texts(landed: DataFrame, questions: list[str] = CONSENT_QUESTIONS) -> DataFrame:
    """Raw, tag-free and HTML-escaped forms of consent and signature answers."""
    docs = distinct_documents(landed, ECARD_SURVEYS)
    long = docs.select(
        "survey_id", "response_id",
        F.inline(F.array(*[F.struct(F.lit(q).alias("question"), answer("doc", q).alias("raw")) for q in questions])),
    ).filter(F.col("raw").isNotNull())
    stripped = strip_tags("raw")
    return long.select("survey_id", "response_id", "question", "raw", stripped.alias("stripped"),
                       escape_html(stripped).alias("escaped"))


def reconcile(landed: DataFrame, ledger: DataFrame, survey: int = SIGNUP_SURVEY, flow: str = "signup") -> DataFrame:
    """Keys only in the source (``new``) or only in the ledger (``stale``)."""
    source = (
        parse_responses(landed.filter(F.col("survey_id") == survey))
        .filter((F.col("status") == COMPLETE) & F.col("session_id").isNotNull())
        .select(F.col("session_id"), F.lit(True).alias("__src"))
        .distinct()
    )
    known = ledger_keys(ledger, flow).select("session_id", F.lit(True).alias("__led"))
    both = source.join(known, "session_id", "full")
    return both.filter(F.col("__src").isNull() | F.col("__led").isNull()).select(
        "session_id", F.when(F.col("__src").isNotNull(), F.lit("new")).otherwise(F.lit("stale")).alias("state")
    )


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """One row per usable (session_id, flow): the earliest processing, ties
    broken by the smallest submission text (NULLs last)."""
    usable = ledger.filter(F.col("session_id").isNotNull() & (strip_ws("session_id") != ""))
    keyed = usable.select(
        "session_id", "flow",
        F.col("processed_at").isNull().alias("__pn"), "processed_at",
        F.col("date_submitted").isNull().alias("__dn"), "date_submitted",
    )
    best = least_per_key(keyed, ["session_id", "flow"], ["__pn", "processed_at", "__dn", "date_submitted"])
    return best.select("session_id", "flow", "date_submitted", "processed_at")


def late_responses(landed: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Responses that landed ``days`` or more after submission, per survey and
    Monday of the arrival week."""
    scanned = scan_responses(landed)
    delay = micros_between(parse_wall_clock("date_submitted"), "first_fetched_at")
    late = scanned.select("survey_id", "first_fetched_at", delay.alias("__delay")).filter(
        F.col("__delay") >= F.lit(days * MICROS_PER_DAY)
    )
    return late.groupBy("survey_id", week_monday("first_fetched_at").alias("arrival_week")).agg(
        F.count(F.lit(1)).alias("late_responses"),
        F.max(F.floor(F.col("__delay") / F.lit(MICROS_PER_DAY))).cast("long").alias("max_delay_days"),
    )


# Entry points over a tables folder.

def survey_response_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_responses(Tables(spark, root).survey_responses)


def survey_answer_flatten(spark: SparkSession, root: str) -> DataFrame:
    return flatten_answers(Tables(spark, root).survey_responses)


def consent_text_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return consent_texts(Tables(spark, root).survey_responses)


def response_ledger_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile(t.survey_responses, t.response_ledger)


def ledger_compaction(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the compacted ledger, which the next run over ``store`` reads, and return it."""
    table = StoredTable(spark, f"{store or run_folder(spark, 'ledger_compaction')}/response_ledger")
    compacted = table.stage(compact_ledger(table.current(Tables(spark, root).response_ledger)))
    table.publish()
    return compacted


def late_response_report(spark: SparkSession, root: str) -> DataFrame:
    return late_responses(Tables(spark, root).survey_responses)


# Reports stated as SQL over the same tables (DuckDB dialect).
RESPONSE_SCAN_SQL = """
WITH p AS (
  SELECT survey_id, survey_title, fetched_at, try_cast(response_json AS JSON) AS j FROM survey_responses),
k AS (
  SELECT survey_id, survey_title, fetched_at, CAST(j->>'id' AS BIGINT) AS response_id, j->>'session_id' AS session_id,
         j->>'status' AS status, j->>'date_submitted' AS date_submitted FROM p WHERE j->>'id' IS NOT NULL)
SELECT survey_id, arg_min(survey_title, fetched_at) AS survey_title, response_id,
  arg_min(session_id, fetched_at) AS session_id, arg_min(status, fetched_at) AS status,
  arg_min(date_submitted, fetched_at) AS date_submitted, min(fetched_at) AS first_fetched_at, count(*) AS fetch_count
FROM k GROUP BY survey_id, response_id
"""

RECONCILE_SQL = """
WITH s AS (SELECT DISTINCT try_cast(response_json AS JSON)->>'session_id' AS k FROM survey_responses
           WHERE survey_id = 510001 AND try_cast(response_json AS JSON)->>'status' = 'Complete'
             AND try_cast(response_json AS JSON)->>'session_id' IS NOT NULL AND try_cast(response_json AS JSON)->>'id' IS NOT NULL),
l AS (SELECT DISTINCT session_id AS k FROM response_ledger
      WHERE flow = 'signup' AND session_id IS NOT NULL AND trim(session_id, ' \t\n\r') <> '')
SELECT k AS session_id, 'new' AS state FROM (SELECT k FROM s EXCEPT SELECT k FROM l)
UNION ALL
SELECT k, 'stale' FROM (SELECT k FROM l EXCEPT SELECT k FROM s)
"""

LEDGER_COMPACTION_SQL = """
SELECT session_id, flow, date_submitted, processed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, flow
    ORDER BY processed_at ASC NULLS LAST, date_submitted ASC NULLS LAST) AS rn
  FROM response_ledger WHERE session_id IS NOT NULL AND trim(session_id, ' \t\n\r') <> '')
WHERE rn = 1
"""

LATE_RESPONSES_SQL = f"""
WITH d AS (
  SELECT survey_id, CAST(json_extract(response_json, '$.id') AS BIGINT) AS rid, min(fetched_at) AS arrival,
         arg_min(json_extract_string(response_json, '$.date_submitted'), fetched_at) AS ds
  FROM survey_responses GROUP BY 1, 2),
l AS (
  SELECT survey_id, arrival,
         date_diff('microsecond', CASE WHEN regexp_matches(ds, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                                   THEN try_strptime(ds, '%Y-%m-%d %H:%M:%S') END, arrival) AS us
  FROM d WHERE rid IS NOT NULL)
SELECT survey_id, CAST(date_trunc('week', arrival) AS DATE) AS arrival_week, count(*) AS late_responses,
       CAST(max(floor(us / 86400000000)) AS BIGINT) AS max_delay_days
FROM l WHERE us >= {LATE_AFTER_DAYS} * 86400000000 GROUP BY 1, 2
"""

CONSENT_TEXTS_SQL = "WITH d AS (\n" + f"""
  SELECT survey_id, CAST(json_extract(response_json, '$.id') AS BIGINT) AS response_id,
         arg_min(response_json, fetched_at) AS j
  FROM survey_responses WHERE survey_id IN ({", ".join(str(s) for s in ECARD_SURVEYS)}) GROUP BY 1, 2),
a AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT survey_id, response_id, '{q}' AS question, "
    f"json_extract_string(j, '$.survey_data.\"{q}\".answer') AS raw FROM d WHERE response_id IS NOT NULL"
    for q in CONSENT_QUESTIONS
) + """),
s AS (SELECT *, regexp_replace(raw, '<[^>]+>', '', 'g') AS stripped FROM a WHERE raw IS NOT NULL)
SELECT survey_id, response_id, question, raw, stripped,
  replace(replace(replace(replace(replace(stripped, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS escaped
FROM s
"""

FLATTEN_ANSWERS_SQL = """
WITH d AS (
  SELECT survey_id, CAST(json_extract(response_json, '$.id') AS BIGINT) AS response_id,
         arg_min(response_json, fetched_at) AS j
  FROM survey_responses GROUP BY 1, 2),
q AS (SELECT survey_id, response_id, j, unnest(json_keys(j, '$.survey_data')) AS question
      FROM d WHERE response_id IS NOT NULL),
top AS (SELECT survey_id, response_id, question, CAST(NULL AS VARCHAR) AS sub,
               json_extract_string(j, '$.survey_data."' || question || '".answer') AS answer FROM q),
s AS (SELECT survey_id, response_id, question, j,
             unnest(json_keys(j, '$.survey_data."' || question || '".subquestions')) AS sub FROM q),
subs AS (SELECT survey_id, response_id, question, sub,
                json_extract_string(j, '$.survey_data."' || question || '".subquestions."' || sub || '".answer') AS answer
         FROM s)
SELECT * FROM top WHERE answer IS NOT NULL
UNION ALL
SELECT * FROM subs WHERE answer IS NOT NULL
"""
