"""Landed survey-service pages: one row per fetched response.

The landing table holds ``survey_id``, ``survey_title``, ``page``,
``fetched_at`` and the response JSON. A response fetched again later lands
again with the same JSON, so readers collapse on (survey_id, response id)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.answers import envelope
from rosterflow.functions.text import strip_ws

SIGNUP_SURVEY = 510001
ECARD_SURVEYS = [520001, 520002]
COMPLETE = "Complete"


def parse_responses(landed: DataFrame) -> DataFrame:
    """Parse each landed row once: ``doc`` (variant), ``response_id``,
    ``session_id``, ``status`` and ``date_submitted``. Rows whose JSON does not
    parse or has no id are dropped."""
    parsed = landed.select(
        "survey_id", "survey_title", "fetched_at", F.try_parse_json("response_json").alias("doc")
    )
    return parsed.select(
        "survey_id", "survey_title", "fetched_at", "doc",
        envelope("doc", "id", "long").alias("response_id"),
        envelope("doc", "session_id").alias("session_id"),
        envelope("doc", "status").alias("status"),
        envelope("doc", "date_submitted").alias("date_submitted"),
    ).filter(F.col("response_id").isNotNull())


def scan_responses(landed: DataFrame) -> DataFrame:
    """One row per distinct (survey_id, response_id) with its envelope fields,
    first fetch time and fetch count. Only narrow envelope columns are
    shuffled; repeated fetches collapse in the map-side partial aggregate."""
    parsed = parse_responses(landed)
    first = F.min_by(F.struct("survey_title", "session_id", "status", "date_submitted"), F.col("fetched_at"))
    return parsed.groupBy("survey_id", "response_id").agg(
        first.alias("__f"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("fetch_count"),
    ).select(
        "survey_id", F.col("__f.survey_title").alias("survey_title"), "response_id",
        F.col("__f.session_id").alias("session_id"), F.col("__f.status").alias("status"),
        F.col("__f.date_submitted").alias("date_submitted"), "first_fetched_at", "fetch_count",
    )


def distinct_documents(landed: DataFrame, surveys: list[int] | None = None) -> DataFrame:
    """One parsed document per distinct (survey_id, response_id): the JSON of
    its first fetch, with ``first_fetched_at``."""
    src = landed if surveys is None else landed.filter(F.col("survey_id").isin(surveys))
    keyed = src.select(
        "survey_id", "fetched_at", "response_json",
        envelope(F.try_parse_json("response_json"), "id", "long").alias("response_id"),
    ).filter(F.col("response_id").isNotNull())
    firsts = keyed.groupBy("survey_id", "response_id").agg(
        F.min_by("response_json", "fetched_at").alias("response_json"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return firsts.select("survey_id", "response_id", "first_fetched_at", F.parse_json("response_json").alias("doc"))


def ledger_keys(ledger: DataFrame, flow: str | None) -> DataFrame:
    """Distinct usable session keys of the ledger (of one flow, or all):
    NULL and blank keys are ignored; keys compare exactly."""
    rows = ledger if flow is None else ledger.filter(F.col("flow") == flow)
    return rows.filter(F.col("session_id").isNotNull() & (strip_ws("session_id") != "")).select("session_id").distinct()


def new_complete_sessions(landed: DataFrame, ledger: DataFrame, surveys: list[int], flow: str | None,
                          seen: bool = False) -> DataFrame:
    """Parsed complete responses of ``surveys`` whose session the ledger lacks.

    The anti join runs before any answer is extracted, so only unseen
    responses are flattened (late materialization)."""
    parsed = parse_responses(landed.filter(F.col("survey_id").isin(surveys))).filter(
        (F.col("status") == COMPLETE) & F.col("session_id").isNotNull()
    )
    return parsed.join(ledger_keys(ledger, flow), "session_id", "left_semi" if seen else "left_anti")
