"""Sign-up intake: complete sign-up responses not yet in the ledger become
three CRM import files (entities, tag info, Twitter profiles) and ledger rows.

Order of effects: exports are written first, then the ledger version that
includes the new sessions, so a failed export is retried on the next run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.answers import clean_answer, option_field, option_has
from rosterflow.functions.dates import parse_wall_clock, round_to_day
from rosterflow.functions.text import proper_case, strip_ws
from rosterflow.operators.ranking import least_per_key
from rosterflow.session import run_folder
from rosterflow.sources.exports import export_csv
from rosterflow.sources.stored import StoredTable
from rosterflow.sources.surveys import SIGNUP_SURVEY, ledger_keys, new_complete_sessions
from rosterflow.sources.tables import Tables

FLOW = "signup"

# Question paths of the sign-up form ("question/subquestion").
SIGNUP_ANSWERS = {
    "first_name": "4/5", "last_name": "4/6", "home_addr": "4/9", "home_city": "4/11", "home_state": "4/12",
    "home_zip": "4/13", "email": "4/15", "phone": "4/18", "studio": "71/78", "team_or_dept": "71/79",
    "job_title": "71/74", "work_city": "71/75", "work_state": "71/77",
}
TWITTER_URL = "https://twitter.com/"

ENTITY_COLUMNS = ["session_id", "first_name", "last_name", "home_addr", "home_city", "home_state", "home_zip",
                  "email", "email_subscribed", "phone", "phone_subscribed"]
INFO_COLUMNS = ["session_id", "mass_texts", "engagement", "studio", "team_or_dept", "job_title", "job_title_note",
                "work_location", "facebook", "social_media_tag_fb", "auth_card", "date_signed"]
TWITTER_COLUMNS = ["session_id", "twitter", "social_media_tag_twitter"]
LEDGER_COLUMNS = ["session_id", "date_submitted", "flow"]


def new_signups(landed: DataFrame, ledger: DataFrame, survey: int = SIGNUP_SURVEY, seen: bool = False) -> DataFrame:
    """One flattened, cleaned row per new complete sign-up session (lowest
    response id); with ``seen`` the sessions the ledger already has instead."""
    fresh = new_complete_sessions(landed, ledger, [survey], FLOW, seen=seen)
    texts_opt = F.coalesce(option_has("doc", "4/70", "10104", "original_answer"), F.lit(False))
    engaged = F.coalesce(option_has("doc", "4/33", "10038", "option"), F.lit(False))
    facebook = strip_ws(option_field("doc", "66", "10039", "original_answer"))
    handle = strip_ws(option_field("doc", "66", "10040", "original_answer"))
    flat = fresh.select(
        "session_id", "response_id", "date_submitted",
        *[clean_answer("doc", path).alias(name) for name, path in SIGNUP_ANSWERS.items()],
        texts_opt.alias("__texts"), engaged.alias("__engaged"), facebook.alias("__facebook"), handle.alias("__handle"),
    )
    return least_per_key(flat, ["session_id"], ["response_id"])


def entities(signups: DataFrame) -> DataFrame:
    return signups.select(
        "session_id", "first_name", "last_name",
        proper_case("home_addr").alias("home_addr"), proper_case("home_city").alias("home_city"),
        "home_state", "home_zip", "email", F.lit("subscribed").alias("email_subscribed"), "phone",
        F.when(F.col("__texts"), F.lit("subscribed")).otherwise(F.lit("")).alias("phone_subscribed"),
    )


def info(signups: DataFrame) -> DataFrame:
    has_fb = F.col("__facebook").isNotNull()
    return signups.select(
        "session_id",
        F.when(F.col("__texts"), F.lit("Opted-In")).otherwise(F.lit("")).alias("mass_texts"),
        F.when(F.col("__engaged"), F.lit("Public Supporter")).otherwise(F.lit("")).alias("engagement"),
        "studio", "team_or_dept", "job_title", F.col("job_title").alias("job_title_note"),
        F.concat(F.col("work_city"), F.lit(", "), F.col("work_state")).alias("work_location"),
        F.when(has_fb, F.col("__facebook")).otherwise(F.lit("")).alias("facebook"),
        F.when(has_fb, F.lit("Facebook Profile")).otherwise(F.lit("")).alias("social_media_tag_fb"),
        F.lit("Date Signed").alias("auth_card"),
        round_to_day(parse_wall_clock("date_submitted")).alias("date_signed"),
    )


def twitter(signups: DataFrame) -> DataFrame:
    """Twitter profile URL from the text after the first ``@``.

    A value without ``@`` (a plain handle, ``N/A`` or nothing) gives ``''``."""
    h = F.col("__handle")
    at = F.coalesce(F.instr(h, "@"), F.lit(0))
    has_at = at > 0
    return signups.select(
        "session_id",
        F.when(has_at, F.concat(F.lit(TWITTER_URL), F.substr(h, at + 1))).otherwise(F.lit("")).alias("twitter"),
        F.when(has_at, F.lit("Twitter")).otherwise(F.lit("")).alias("social_media_tag_twitter"),
    )


def ledger_rows(signups: DataFrame, flow: str = FLOW) -> DataFrame:
    return signups.select("session_id", "date_submitted", F.lit(flow).alias("flow"))


def run_signup_intake(landed: DataFrame, ledger: DataFrame, export_dirs: list[str], run_time: dt.datetime,
                      ledger_path: str, work_dir: str | None = None) -> DataFrame:
    """Write the three exports to every export folder, then a new ledger
    version at ``ledger_path`` with the new sessions appended (existing rows,
    blank and stale keys included, are kept). Returns the appended rows.

    With ``work_dir`` the new sessions are written there once and every export
    reads that copy, instead of parsing the responses again per file."""
    signups = new_signups(landed, ledger)
    if work_dir is not None:
        signups.write.mode("errorifexists").parquet(f"{work_dir}/signups")
        signups = landed.sparkSession.read.schema(signups.schema).parquet(f"{work_dir}/signups")
    for stem, df in {"entity": entities(signups), "info": info(signups), "twitter": twitter(signups)}.items():
        export_csv(df, export_dirs, stem, run_time)
    appended = ledger_rows(signups).withColumn("processed_at", F.lit(run_time).cast("timestamp_ntz"))
    ledger.unionByName(appended).write.mode("overwrite").parquet(ledger_path)
    stored = ledger.sparkSession.read.parquet(ledger_path)
    return stored.filter(
        (F.col("flow") == FLOW) & (F.col("processed_at") == F.lit(run_time).cast("timestamp_ntz"))
    ).join(ledger_keys(ledger, FLOW), "session_id", "left_anti").select(*LEDGER_COLUMNS)


# Entry points over a tables folder.

def _signups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return new_signups(t.survey_responses, t.response_ledger)


def _run(spark: SparkSession, root: str, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the whole intake on sessions that the ledger of ``store`` (or the given
    one) lacks; the sign-ups it handled and the ledger rows it appended. The new
    ledger is published last."""
    t, folder = Tables(spark, root), run_folder(spark, "signup_intake")
    table = StoredTable(spark, f"{store or folder}/ledger")
    ledger = table.current(t.response_ledger)
    appended = run_signup_intake(
        t.survey_responses, ledger, [f"{folder}/exports", f"{folder}/archive"],
        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0), f"{folder}/response_ledger",
        work_dir=f"{folder}/work",
    )
    table.adopt(f"{folder}/response_ledger")
    table.publish()
    schema = new_signups(t.survey_responses, ledger).schema
    return spark.read.schema(schema).parquet(f"{folder}/work/signups"), appended


def signup_intake_entities(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the intake and return the person rows it exported."""
    return entities(_run(spark, root, store)[0]).select(*ENTITY_COLUMNS)


def signup_intake_info(spark: SparkSession, root: str) -> DataFrame:
    return info(_signups(spark, root)).select(*INFO_COLUMNS)


def signup_intake_twitter(spark: SparkSession, root: str) -> DataFrame:
    return twitter(_signups(spark, root)).select(*TWITTER_COLUMNS)


def signup_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Run the intake and return the ledger rows it appended."""
    return _run(spark, root)[1]
