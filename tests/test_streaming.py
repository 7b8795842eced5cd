"""Streaming refreshes: stopping and restarting gives the one-pass result."""

import datetime as dt
import tempfile
import time

from tests.test_traffic_merge import sample as traffic_sample
from tierflow.plans import traffic, weather
from tierflow.streaming import refresh, windows


def arrival_files(df, path, order, n_files=None):
    """Split rows into ``n_files`` files in ``order`` (default one per row) with increasing
    modification times, so a file stream reads them in arrival order."""
    n = n_files or df.count()
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(path)
    jvm = df.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    files = sorted((st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().endswith(".parquet")),
                   key=lambda p: p.getName())
    for i, f in enumerate(files):
        fs.setTimes(f, 1_700_000_000_000 + 10_000 * i, 1_700_000_000_000 + 10_000 * i)
    return path


def stop_after(query, batches, timeout_s=120):
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches:
            break
        time.sleep(0.2)
    query.stop()


def test_traffic_refresh_survives_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    responses = traffic_sample(spark)
    landing = arrival_files(responses, f"{root}/landing", ["fetched_at", "response_id"])
    args = (spark, landing, f"{root}/layers", f"{root}/ckpt", responses.schema)
    first = refresh.start_traffic_refresh(*args, max_files_per_trigger=1, available_now=False,
                                          processing_time="100 milliseconds")
    stop_after(first, 3)
    refresh.run_to_end(refresh.start_traffic_refresh(*args, max_files_per_trigger=2))
    got = sorted(map(tuple, refresh.read_traffic_silver(spark, f"{root}/layers").collect()), key=repr)
    expected = sorted(map(tuple, traffic.silver_first_arrival(traffic.bronze_readings(responses)).collect()), key=repr)
    assert got == expected
    counts = refresh.read_layer(spark, f"{root}/layers", "merge_counts")
    assert sum(r.num_inserted_rows for r in counts.collect()) == len(expected)
    compacted = refresh.compact_layer(spark, f"{root}/layers", "silver", f"{root}/silver_compacted", ["date"])
    assert sorted(map(tuple, compacted.select(*traffic.READING_COLUMNS).collect()), key=repr) == expected
    assert refresh.read_traffic_silver(spark, f"{root}/layers").count() == len(expected)


def test_weather_refresh_equals_batch_gold(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-")
    replies = spark.read.parquet(f"{sf0001}/weather_responses.parquet")
    landing = arrival_files(replies, f"{root}/landing", ["landed_at", "response_id"], n_files=6)
    subset = spark.read.parquet(landing)
    args = (spark, landing, f"{root}/layers", f"{root}/ckpt", replies.schema)
    first = refresh.start_weather_refresh(*args, max_files_per_trigger=1, available_now=False,
                                          processing_time="100 milliseconds")
    stop_after(first, 2)
    refresh.run_to_end(refresh.start_weather_refresh(*args, max_files_per_trigger=2))
    got = sorted(map(tuple, refresh.read_layer(spark, f"{root}/layers", "gold_metric").collect()), key=repr)
    batch = weather.gold_metric_frame(weather.silver_frame(weather.bronze_frame(subset)))
    assert got == sorted(map(tuple, batch.collect()), key=repr)


def test_hourly_windows_report_every_hour_and_drop_repeats(spark):
    from tests.test_traffic_merge import RESPONSES, poll, reading

    root = tempfile.mkdtemp(prefix="stream-")
    responses = traffic_sample(spark).unionByName(spark.createDataFrame([poll(9, 400, [reading(400)])], RESPONSES))
    landing = arrival_files(responses, f"{root}/landing", ["fetched_at", "response_id"])
    args = (spark, landing, f"{root}/out", f"{root}/ckpt", responses.schema)
    refresh.run_to_end(windows.start_hourly_windows(*args, max_files_per_trigger=1))
    # The next run brings a reading that is hours late, and another one of the last hour.
    spark.createDataFrame([poll(10, 410, [reading(2, travel=9.0), reading(402, travel=2.5)])], RESPONSES).write.mode("append").parquet(landing)
    refresh.run_to_end(windows.start_hourly_windows(*args, max_files_per_trigger=1))
    found = {(r.feed_code, r.window_start.hour): (r.n_readings, r.avg_time_per_km)
             for r in windows.read_hourly_windows(spark, f"{root}/out").collect() if r.window_start >= dt.datetime(2025, 1, 27)}
    assert found == {("F1", 17): (3, 1.5), ("F1", 18): (3, 1.5), ("F2", 17): (1, 1.5), ("F1", 0): (2, 2.0)}


def test_scheduled_traffic_runs_equal_the_one_pass_silver(spark):
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="runs-")
    responses = traffic_sample(spark)
    cut = sorted(r.fetched_at for r in responses.select("fetched_at").collect())[3]
    early, late = responses.where(F.col("fetched_at") <= cut), responses.where(F.col("fetched_at") > cut)
    refresh.merge_traffic_run(spark, early, root, 0)
    refresh.merge_traffic_run(spark, late, root, 1)
    counts = refresh.merge_traffic_run(spark, late, root, 1)
    expected = traffic.silver_first_arrival(traffic.bronze_readings(responses))
    got = refresh.read_traffic_silver(spark, root)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert counts.count() == late.select("response_id").distinct().count()
    gold = spark.read.parquet(f"{root}/gold_hourly")
    assert sorted(map(tuple, gold.collect())) == sorted(map(tuple, traffic.gold_hourly(expected).collect()))
