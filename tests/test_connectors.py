"""JDBC publishing to an embedded Derby database and the HTTP fetch source."""

import json
import tempfile

import pytest

from tierflow.plans import weather
from tierflow.sources import http

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url() -> str:
    return f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"


def test_replace_is_repeatable_and_keeps_names(spark, sf001):
    url = derby_url()
    silver = weather.silver_frame(weather.bronze_frame(spark.read.parquet(f"{sf001}/weather_responses.parquet")))
    expected = silver.count()
    for _ in range(2):
        report = {r.table_kind: r.rows_written for r in
                  weather.publish_gold_to_database(spark, silver, url, "METRIC", "IMPERIAL", DERBY).collect()}
        assert report == {"metric": expected, "imperial": expected}
    back = spark.read.format("jdbc").options(url=url, dbtable="METRIC", **DERBY).load()
    assert "temperature (c)." in back.columns and "humidity (%)." in back.columns


class FlakyService:
    """A made-up service: fails each URL's first call with 503, then answers."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, timeout_s):
        self.calls[url] = self.calls.get(url, 0) + 1
        if url.endswith("down"):
            raise TimeoutError("read timed out")
        if self.calls[url] == 1:
            return 503, ""
        return 200, json.dumps({"url": url})


def test_fetch_retries_and_lands_errors(spark):
    requests = spark.createDataFrame([(1, "https://service.invalid/a"), (2, "https://service.invalid/down")],
                                     "request_id bigint, url string")
    rows = {r.request_id: r for r in http.fetch_json(requests, FlakyService(), timeout_s=0.1, max_attempts=3,
                                                     backoff_s=0.0).collect()}
    assert (rows[1].status, rows[1].attempts, rows[1].error) == (200, 2, None)
    assert json.loads(rows[1].body) == {"url": "https://service.invalid/a"}
    assert rows[2].status is None and rows[2].attempts == 3 and rows[2].error.startswith("TimeoutError")
    landed = http.land_responses(http.fetch_json(requests, FlakyService(), backoff_s=0.0),
                                 tempfile.mkdtemp(prefix="landed-") + "/replies")
    assert landed.count() == 2


def test_fetch_concurrency_sets_the_task_count(spark):
    requests = spark.createDataFrame([(i, f"https://service.invalid/{i}") for i in range(20)],
                                     "request_id bigint, url string")
    fetched = http.fetch_json(requests, FlakyService(), backoff_s=0.0, concurrency=3)
    assert fetched.rdd.getNumPartitions() == 3
    assert sorted(r.request_id for r in fetched.collect()) == list(range(20))
