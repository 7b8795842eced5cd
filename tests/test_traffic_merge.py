"""Traffic merges: one-pass results against a batch-by-batch replay."""

import datetime as dt
import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tierflow.operators import merge
from tierflow.plans import traffic

RESPONSES = "response_id bigint, feed_code string, fetched_at timestamp, http_status int, body string"
BASE_MS = 1_738_000_000_000  # a Monday morning in February 2025, in epoch milliseconds


def reading(minute_offset: int, travel: float | None = 1.5, jams: float = 2.0, ms: int = 0) -> dict:
    return {"JamsDelay": 1.0, "TrafficIndexLive": 30, "JamsLength": jams, "JamsCount": 2,
            "TrafficIndexWeekAgo": 25, "UpdateTimeWeekAgo": BASE_MS - 7 * 86_400_000 + minute_offset * 60_000,
            "TravelTimeLive": travel, "TravelTimeHistoric": 1.4, "UpdateTime": BASE_MS + minute_offset * 60_000 + ms}


def poll(rid: int, minutes_after: int, records: list[dict], feed: str = "F1", status: int = 200):
    fetched = dt.datetime(2025, 1, 27, 17, 0) + dt.timedelta(minutes=minutes_after)
    body = json.dumps({"data": records, "feed": feed}) if records is not None else None
    return (rid, feed, fetched, status, body)


def sample(spark):
    """Made-up overlapping polls for the tests: repeats, a revised value, a re-landed copy, a late reading,
    a record without UpdateTime, an error reply and duplicate readings in one poll."""
    rows = [
        poll(1, 0, [reading(0), reading(5), reading(10, ms=999)]),
        poll(2, 10, [reading(5, travel=9.9), reading(10), reading(15), reading(15)]),
        poll(2, 10, [reading(5, travel=9.9), reading(10), reading(15), reading(15)]),
        poll(3, 20, [reading(15, travel=7.7), reading(20), reading(-5000)]),
        poll(4, 30, [{"JamsDelay": 1.0, "TravelTimeLive": 2.0}, reading(25, travel=None)]),
        poll(5, 40, None, status=502),
        poll(6, 50, [reading(0)], feed="F2"),
    ]
    return spark.createDataFrame(rows, RESPONSES)


def sequential(spark, responses, apply):
    """Apply batches one at a time in (fetched_at, response_id) order, each copy a batch."""
    readings = traffic.bronze_readings(responses, keep_position=True).collect()
    batches = sorted({(r.fetched_at, r.response_id) for r in readings})
    silver = []
    for landed in sorted(responses.collect(), key=lambda r: (r.fetched_at, r.response_id)):
        if (landed.fetched_at, landed.response_id) not in batches:
            continue
        batch = list({r._position: r for r in readings if r.response_id == landed.response_id}.values())
        silver = apply(silver, batch)
    return silver


def key(r):
    return (r.feed_code, r.date, r.hour, r.minute)


def has_key(r):
    return None not in key(r)


def drop_pos(rows):
    return sorted((tuple(v for k, v in r.asDict().items() if k != "_position") for r in rows), key=repr)


def by_update_time(r):
    return (r.UpdateTime is not None, r.UpdateTime or dt.datetime.min)


def test_first_arrival_equals_replay(spark):
    responses = sample(spark)

    def apply(silver, batch):
        seen = {key(r) for r in silver}
        fresh = {}
        for r in sorted(batch, key=by_update_time):
            if has_key(r) and key(r) not in seen and key(r) not in fresh:
                fresh[key(r)] = r
        return silver + list(fresh.values())

    expected = drop_pos(sequential(spark, responses, apply))
    got = drop_pos(traffic.silver_first_arrival(traffic.bronze_readings(responses)).collect())
    assert got == expected


def test_plain_merge_equals_replay(spark):
    responses = sample(spark)

    def apply(silver, batch):
        seen = {key(r) for r in silver if has_key(r)}
        return silver + [r for r in batch if not has_key(r) or key(r) not in seen]

    expected = drop_pos(sequential(spark, responses, apply))
    got = drop_pos(traffic.silver_plain_merge(traffic.bronze_readings(responses, keep_position=True)).collect())
    assert got == expected


def test_upsert_equals_replay(spark):
    responses = sample(spark)

    def apply(silver, batch):
        latest = {key(r): r for r in silver}
        for r in sorted(batch, key=by_update_time):
            if has_key(r):
                latest[key(r)] = r
        return list(latest.values())

    expected = drop_pos(sequential(spark, responses, apply))
    got = drop_pos(traffic.silver_latest(traffic.bronze_readings(responses)).collect())
    assert got == expected


def test_merge_counts_sum_to_silver(spark):
    responses = sample(spark)
    readings = traffic.bronze_readings(responses)
    counts = {r.response_id: r.num_inserted_rows for r in traffic.merge_counts(responses, readings).collect()}
    assert set(counts) == {1, 2, 3, 4, 5, 6}
    assert counts[5] == 0
    assert sum(counts.values()) == traffic.silver_first_arrival(readings).count()


def test_epoch_milliseconds_are_truncated(spark):
    rows = traffic.bronze_readings(sample(spark)).where(F.col("response_id") == 1).collect()
    ten = [r for r in rows if r.minute == (dt.datetime.fromtimestamp(BASE_MS / 1000, dt.timezone.utc).minute + 10) % 60]
    assert ten and ten[0].UpdateTime.microsecond == 0


def test_small_merge_cases(spark):
    target = spark.createDataFrame([(1,)], "k int")
    source = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string")
    assert merge.insert_unmatched(source, target, ["k"]).count() == 3
    after = target.unionByName(merge.insert_unmatched(source, target, ["k"]).select("k"))
    assert merge.insert_unmatched(source, after, ["k"]).count() == 1
    assert merge.insert_new(source, target, ["k"], ["v"]).count() == 1
    after = target.unionByName(merge.insert_new(source, target, ["k"], ["v"]).select("k"))
    assert merge.insert_new(source, after, ["k"], ["v"]).count() == 0


def test_batch_merge_replay_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="merge-")
    first = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    second = spark.createDataFrame([(2, 99), (3, 30), (3, 31)], "k int, v int")
    assert merge.merge_batch_into(spark, first, f"{folder}/t", 0, ["k"], ["v"]).count() == 2
    assert merge.merge_batch_into(spark, second, f"{folder}/t", 1, ["k"], ["v"]).count() == 1
    assert merge.merge_batch_into(spark, second, f"{folder}/t", 1, ["k"], ["v"]).count() == 1
    rows = sorted((r.k, r.v) for r in spark.read.parquet(f"{folder}/t").collect())
    assert rows == [(1, 10), (2, 20), (3, 30)]


def test_batch_merge_opens_only_the_dates_of_the_batch(spark):
    folder = tempfile.mkdtemp(prefix="merge-")
    first = spark.createDataFrame([("2025-01-01", 1, 10), ("2025-01-02", 1, 11)], "d string, k int, v int")
    second = spark.createDataFrame([("2025-01-02", 1, 99), ("2025-01-03", 1, 12)], "d string, k int, v int")
    args = dict(keys=["d", "k"], order=["v"], partition="d")
    assert merge.merge_batch_into(spark, first, f"{folder}/t", 0, **args).count() == 2
    # A file that nobody can read shows that the other date stays closed.
    with open(f"{folder}/t/d=2025-01-01/_batch=0/part-broken.parquet", "w") as broken:
        broken.write("made up")
    for _ in range(2):
        assert [tuple(r) for r in merge.merge_batch_into(spark, second, f"{folder}/t", 1, **args).collect()] == [("2025-01-03", 1, 12)]
    rows = merge.read_partitions(spark, f"{folder}/t", second.schema, "d", ["2025-01-02", "2025-01-03", "2025-01-04"])
    assert sorted(map(tuple, rows.collect())) == [("2025-01-02", 1, 11), ("2025-01-03", 1, 12)]


def files_of(folder):
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in Path(folder).rglob("part-*.parquet")}


def test_silver_update_changes_only_dates_with_changes(spark):
    silver = tempfile.mkdtemp(prefix="update-") + "/silver"
    responses = sample(spark)
    # The next day brings one new minute; one minute of the sample is revised, another polled again unchanged.
    later = [poll(7, 1500, [reading(1440)]), poll(8, 1510, [reading(1440), reading(5, travel=3.3), reading(0)]),
             poll(9, 5000, [reading(2880, travel=None)])]
    traffic.silver_first_arrival(traffic.bronze_readings(responses)).write.partitionBy("date").parquet(silver)
    before = files_of(silver)

    def run(replies):
        return {str(r.date): tuple(r)[1:] for r in traffic.update_silver(spark, replies, silver).collect()}

    everything = responses.unionByName(spark.createDataFrame(later, RESPONSES))
    counts = run(everything)
    fields = [*traffic.MERGE_KEY, *traffic.RECORD_SCHEMA.names]
    expected = traffic.silver_latest(traffic.bronze_readings(everything))
    stored = traffic.read_silver(spark, silver)
    assert drop_pos(stored.select(*fields).collect()) == drop_pos(expected.select(*fields).collect())
    # Revised: minutes 5 and 15; the late reading of days before lies alone on its date.
    assert counts == {"2025-01-24": (0, 0, 1, 0, 0), "2025-01-27": (0, 2, 5, 2, 0), "2025-01-28": (1, 0, 0, 1, 0), "2025-01-29": (1, 0, 0, 1, 0)}
    after = files_of(silver)
    assert {f for f in before if f in after} == {f for f in before if f.startswith("date=2025-01-24")} != set()
    assert {k: (0, 0, sum(v[:3]), 0, 0) for k, v in counts.items()} == run(everything) == run(responses)
    assert files_of(silver) == after
    assert {r.response_id for r in stored.where("minute(UpdateTime) = minute(timestamp_millis(%d))" % BASE_MS).collect()} >= {1}


def test_silver_upsert_into_a_stored_table(spark):
    silver = tempfile.mkdtemp(prefix="upsert-") + "/silver"
    responses = sample(spark)
    everything = [c for c in traffic.READING_COLUMNS if c not in traffic.MERGE_KEY]
    # The later half comes first: what is stored already must win over older batches.
    for ids in ([3, 4, 5, 6], [1, 2], [2]):
        traffic.update_silver(spark, responses.where(F.col("response_id").isin(ids)), silver, everything)
    expected = traffic.silver_latest(traffic.bronze_readings(responses))
    assert drop_pos(traffic.read_silver(spark, silver).collect()) == drop_pos(expected.collect())


def test_update_of_missing_and_stored_folders_with_odd_rows(spark):
    folder = tempfile.mkdtemp(prefix="update-") + "/t"
    schema = "d string, k int, at int, v string"
    def update(*rows):
        changes = merge.update_partitions(spark, folder, spark.createDataFrame(rows, schema), ["d", "k"], ["at"], ["v"], "d")
        return sorted(map(tuple, changes.collect()))

    assert update() == []
    assert update(("a", 1, 1, "x"), ("a", 2, 1, None), ("a", None, 1, "n"), (None, 3, 1, "lost")) == [("a", 3, 0, 0)]
    # A missing key matches nothing; a later value replaces a missing one, an earlier or equal one changes nothing.
    again = [("a", 1, 0, "old"), ("a", 2, 2, "y"), ("a", None, 1, "n"), ("b", 1, 1, None)]
    assert update(*again) == [("a", 1, 1, 2), ("b", 1, 0, 0)]
    stored = spark.read.parquet(folder).select("d", "k", "at", "v").collect()
    assert sorted(map(tuple, stored), key=str) == sorted(
        [("a", 1, 1, "x"), ("a", 2, 2, "y"), ("a", None, 1, "n"), ("a", None, 1, "n"), ("b", 1, 1, None)], key=str)
