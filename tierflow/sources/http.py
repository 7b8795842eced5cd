"""Fetching JSON documents for a table of requests, on the executors.

Requests are rows; ``mapInPandas`` sends each partition's requests from
one executor task, so the partition count bounds concurrency against the
remote service.  Every request gets one landed row with its status, body
and error, whether it succeeded or not: a timeout or a refused connection
is data, not a job failure.

Spark may rerun a task (executor loss, speculation), which repeats its
requests; land the results once with :func:`land_responses` and parse the
landed copy, never the live fetch, downstream.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Transport = Callable[[str, float], tuple[int, str]]

RESPONSE_SCHEMA = "request_id bigint, url string, status int, body string, error string, attempts int"
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})


def urllib_transport(url: str, timeout_s: float) -> tuple[int, str]:
    """GET ``url``; return (HTTP status, body text).  Error statuses are returned, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as reply:
            return reply.status, reply.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _fetch_one(url: str, transport: Transport, timeout_s: float, max_attempts: int,
               backoff_s: float) -> tuple[int | None, str | None, str | None, int]:
    status, body, error = None, None, None
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = transport(url, timeout_s)
            error = None
            if status not in RETRY_STATUSES:
                return status, body, None, attempt
        except Exception as exc:  # a failed request becomes a landed row
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if attempt < max_attempts and backoff_s > 0:
            time.sleep(backoff_s * 2 ** (attempt - 1))
    return status, body, error, max_attempts


def fetch_json(requests: DataFrame, transport: Transport = urllib_transport, timeout_s: float = 10.0,
               max_attempts: int = 3, backoff_s: float = 1.0, concurrency: int | None = None) -> DataFrame:
    """One row per request (``request_id``, ``url``): status, body, error and attempts.

    Statuses 429 and 5xx and transport errors are retried up to
    ``max_attempts`` times with exponential back-off.  With ``concurrency``
    the requests are dealt over that many tasks, so at most that many
    requests are in flight at once; otherwise the request table's own
    partitions set it.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [_fetch_one(u, transport, timeout_s, max_attempts, backoff_s) for u in pdf["url"]]
            yield pd.DataFrame({
                "request_id": pdf["request_id"].astype("int64"),
                "url": pdf["url"],
                "status": pd.array([r[0] for r in results], dtype="Int32"),
                "body": [r[1] for r in results],
                "error": [r[2] for r in results],
                "attempts": pd.array([r[3] for r in results], dtype="Int32"),
            })

    todo = requests.select("request_id", "url")
    if concurrency:
        todo = todo.repartition(concurrency)
    return todo.mapInPandas(fetch, RESPONSE_SCHEMA)


# Executors receive the fetch code by value, so they need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and return the landed copy for parsing."""
    responses.write.mode("append").parquet(path)
    return responses.sparkSession.read.parquet(path)
