"""Weather history on small replies.  All replies are made up for the tests."""

import datetime as dt
import json
import random
import tempfile
import urllib.parse

from pyspark.sql import functions as F

from tierflow.plans import history

NOON = 1_736_164_800  # 6 January 2025, 12:00 UTC


def hour(offset, temp, **more):
    return {"time_epoch": NOON + 3600 * offset, "time": f"at {offset}", "temp_c": temp, "condition": {"text": "Clear"}, **more}


def reply(reply_id, fetched, days, location_id=1, day=6, status=200):
    body = json.dumps({"location": {"name": "X"}, "forecast": {"forecastday": [{"hour": h} for h in days]}}) if isinstance(days, list) else days
    return (reply_id, location_id, dt.date(2025, 1, day), dt.datetime(2025, 4, 1, fetched), status, body)


REPLIES = [
    reply(1, 3, [[hour(0, 1.0, humidity=50), hour(1, 2.0)], [hour(1, 2.5)]]),
    reply(2, 2, [[hour(0, 9.0, gust_kph=7.5), hour(2, None)]]),
    reply(3, 3, [[hour(2, 4.0), {"time": "no epoch"}]]),
    reply(3, 3, [[hour(2, 4.0), {"time": "no epoch"}]]),
    reply(4, 4, []), reply(5, 4, [[]], day=7), reply(6, 4, None, status=503, day=8), reply(7, 5, None, status=429, day=8),
    reply(8, 4, '{"error":{}}', status=400, day=9), reply(9, 4, '{"location":{"name":"X"},"forecast":{"forecastday":7}}', day=9),
    reply(10, 4, '{"location":{"name":"X"}', day=10), reply(11, 4, [[hour(900, -3.0)]], location_id=2),
]
HOURLY = {(1, 0): (1.0, 50, None, 1), (1, 1): (2.5, None, None, 1), (1, 2): (4.0, None, None, 3), (2, 900): (-3.0, None, None, 11)}


def hours_of(table):
    # Session times are UTC.
    rows = table.withColumn("epoch", F.unix_timestamp("observed_at")).collect()
    return {(r.location_id, (r.epoch - NOON) // 3600): (r.temp_c, r.humidity, r.gust_kph, r.reply_id) for r in rows}


def test_any_order_of_arrival_gives_the_same_table(spark):
    rng = random.Random(1)
    for n_runs in (1, 3):
        root, order = tempfile.mkdtemp(prefix="history-"), rng.sample(REPLIES, len(REPLIES))
        for i in [*range(n_runs), 0]:
            table = history.backfill_history(spark, spark.createDataFrame(order[i::n_runs], history.REPLY_SCHEMA), root)
        assert hours_of(table) == HOURLY and table.count() == len(HOURLY)
        rejected = spark.read.parquet(f"{root}/rejected").select("reply_id", "reason").distinct().collect()
        assert sorted(map(tuple, rejected)) == [(6, "status"), (7, "status"), (8, "status"), (9, "error_document"), (10, "malformed")]


def test_unusable_replies_alone_leave_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="history-")
    table = history.backfill_history(spark, spark.createDataFrame(REPLIES[6:9], history.REPLY_SCHEMA), root)
    assert table.columns == history.HOURLY_COLUMNS and table.count() == 0


def test_retry_list_names_requests_without_a_usable_reply(spark):
    locations = spark.createDataFrame([(1, " Ana "), (3, "Bo")], "location_id long, query string")
    replies = spark.createDataFrame([*REPLIES, REPLIES[6]], history.REPLY_SCHEMA)
    todo = history.retry_list(locations, replies, "2025-01-06", "2025-01-10").collect()
    found = {(r.location_id, r.obs_date.day): (r.n_failed, r.last_status) for r in todo}
    assert found == {(1, 8): (2, 429), (1, 9): (2, 200), (1, 10): (1, 200), **{(3, d): (0, None) for d in range(6, 11)}}
    assert {r.params for r in todo if r.location_id == 1} == {f"q=Ana&dt=2025-01-{d:02}" for d in (8, 9, 10)}


class HistoryService:
    """A made-up history service that refuses the days in ``down``."""

    def __init__(self, down):
        self.down = down

    def __call__(self, url, timeout_s):
        asked = urllib.parse.parse_qs(url.split("?")[1])
        day = int(asked["dt"][0][-2:])
        if day in self.down:
            raise TimeoutError("no answer")
        return 200, reply(0, 0, [[hour(24 * (day - 6), float(day))]])[-1]


def test_a_stopped_download_goes_on_with_what_is_missing(spark):
    root, locations = tempfile.mkdtemp(prefix="history-"), spark.createDataFrame([(1, "Ana"), (2, "Bo")], "location_id long, query string")
    args = (spark, locations, root, "https://service.invalid/history.json", "2025-01-06", "2025-01-08")
    first = history.fetch_missing(*args, HistoryService({7}), backoff_s=0.0)
    assert {k: v[0] for k, v in hours_of(first).items()} == {(i, 24 * d): 6.0 + d for i in (1, 2) for d in (0, 2)}
    # The second run must not ask again for what the first one got.
    second = history.fetch_missing(*args, HistoryService({6, 8}), backoff_s=0.0)
    assert {k: v[0] for k, v in hours_of(second).items()} == {(i, 24 * d): 6.0 + d for i in (1, 2) for d in range(3)}
    assert spark.read.schema(history.REPLY_SCHEMA).parquet(f"{root}/replies").count() == 8


def test_history_never_changes_a_live_hour(spark):
    at = lambda minute: dt.datetime(2025, 1, 6, 12, 0) + dt.timedelta(minutes=minute)
    live = spark.createDataFrame([(1, at(0), 1.0, None), (1, at(59), 2.0, 40), (1, at(60), None, 40)],
                                 "location_id long, last_updated timestamp, temp_c double, humidity long")
    past = spark.createDataFrame([(1, at(30), 50.0, 90), (1, at(90), 5.0, None), (2, at(0), None, 10)],
                                 "location_id long, observed_at timestamp, temp_c double, humidity long")
    found = sorted(tuple(r)[2:] for r in history.hourly_series(live, past).collect())
    assert found == [("history", 1, 5.0, None), ("live", 2, 1.5, 40.0)]
