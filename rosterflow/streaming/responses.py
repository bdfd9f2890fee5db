"""Emit each complete survey session once across runs.

The landed responses are read as a file stream. A state store remembers the
sessions that have been seen, in the stream's checkpoint and without expiry, so
late rows still count, a restart neither loses nor repeats a session, and no
batch reads what earlier ones wrote. Keep the store in RocksDB
(:data:`STATE_STORE`): it holds what does not fit into memory on disk."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rosterflow.session import run_folder
from rosterflow.sources.surveys import COMPLETE, ledger_keys, parse_responses
from rosterflow.sources.tables import read_table

OUTPUT_COLUMNS = ["survey_id", "session_id", "response_id", "first_fetched_at"]
OUTPUT_SCHEMA = "survey_id long, session_id string, response_id long, first_fetched_at timestamp_ntz"
LANDED_SCHEMA = "survey_id long, survey_title string, page int, fetched_at timestamp_ntz, response_json string"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch then uploads only what it changed.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def first_fetch(key: tuple[Any, ...], fetches: Iterator[pd.DataFrame], seen: GroupState) -> Iterator[pd.DataFrame]:
    """The first fetch of a session that has not been seen before (of equal times the lowest response id)."""
    best = None
    for rows in fetches:
        if not seen.exists:
            best = pd.concat([best, rows]).sort_values(["first_fetched_at", "response_id"]).head(1)
    if best is not None:
        seen.update((True,))
        yield best[OUTPUT_COLUMNS]


def new_sessions(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Complete sessions of a stream that the ledger lacks, once each."""
    complete = parse_responses(landed).filter(f"status = '{COMPLETE}' AND session_id IS NOT NULL")
    rows = complete.withColumnRenamed("fetched_at", "first_fetched_at").select(*OUTPUT_COLUMNS)
    # Every batch would send a broadcast ledger through the driver again.
    known = ledger_keys(ledger, None).hint("merge")
    return rows.join(known, "session_id", "left_anti").groupBy("session_id").applyInPandasWithState(
        first_fetch, OUTPUT_SCHEMA, "seen boolean", "append", GroupStateTimeout.NoTimeout)


def start(spark: SparkSession, landing: str, ledger: DataFrame, sink: str, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True):
    """Start the stream over the landing folder (or file glob) and return the query."""
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    landed = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = new_sessions(landed, ledger).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """What the stream has emitted; files of unfinished batches are left out."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(sink)


def new_response_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the stream over the landed responses of ``root`` until all are read, and return every session it has emitted.

    ``store`` names the folder of its output and checkpoint, from which a later run goes on."""
    folder = store or run_folder(spark, "new_response_stream")
    ledger = read_table(spark, root, "response_ledger")
    q = start(spark, f"{root.rstrip('/')}/survey_response[s].parquet", ledger, f"{folder}/sink", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_sink(spark, f"{folder}/sink")
