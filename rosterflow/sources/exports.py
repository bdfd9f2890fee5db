"""CSV exports for CRM imports: UTF-8 with a header, no index, named with the
run time, written once per destination folder (for example an outbox and an
archive copy)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

EXPORT_TIME_FORMAT = "%Y-%m-%d_%H-%M-%S"

# Options that make Spark's CSV writer produce what spreadsheet tools and
# pandas write: empty strings stay empty, quotes are doubled, spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "emptyValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_name(stem: str, run_time: dt.datetime) -> str:
    return f"{stem}_{run_time.strftime(EXPORT_TIME_FORMAT)}"


def export_csv(df: DataFrame, dirs: list[str], stem: str, run_time: dt.datetime) -> list[str]:
    """Write ``df`` as CSV to ``<dir>/<stem>_<run time>`` for each folder.

    ``df`` must be deterministic (every job here is), so each copy holds the
    same rows. An existing export of the same name is never overwritten."""
    paths = [f"{d.rstrip('/')}/{export_name(stem, run_time)}" for d in dirs]
    for p in paths:
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(p)
    return paths


def read_export(spark, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
