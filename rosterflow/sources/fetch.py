"""Fetching full records by key from a remote service, with retries.

Keys are spread over ``partitions`` tasks, which bounds how many requests run
at once; each task calls the caller's ``fetch(key, attempt)`` for its keys. A failed
call (an exception or a status other than 200) is retried after the given
waits; the outcome of every key is one row: the body, or the last error."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "key string, status int, body string, error string, attempts int"
DEFAULT_WAITS = [0, 5, 10, 15, 20, 25, 30, 35, 40, 45]


def fetch_by_key(keys: DataFrame, key: str, fetch: Callable[[str, int], tuple[int, str]], partitions: int = 8,
                 waits: list[float] | None = None) -> DataFrame:
    """One row per key: ``status``, ``body`` or ``error``, and ``attempts``.

    ``fetch`` gets the key and the number of the attempt, from 1, returns
    (status, body) and may raise; ``waits`` lists the pause
    before each attempt (ten attempts by default)."""
    plan = list(DEFAULT_WAITS if waits is None else waits)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k in batch[key]:
                status, body, error, n = None, None, None, 0
                for pause in plan:
                    if pause:
                        time.sleep(pause)
                    n += 1
                    try:
                        status, body = fetch(k, n)
                        error = None if status == 200 else f"status {status}"
                    except Exception as exc:
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    if error is None:
                        break
                out.append({"key": k, "status": status, "body": body if error is None else None,
                            "error": error, "attempts": n})
            yield pd.DataFrame(out, columns=["key", "status", "body", "error", "attempts"])

    return keys.select(key).distinct().repartition(partitions, key).mapInPandas(run, FETCH_SCHEMA)
