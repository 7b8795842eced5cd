"""Customer erasure, reading history, price estimates and the field inventory on small rows made up for the tests."""

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from tests.test_traffic_merge import poll, reading, sample, RESPONSES
from tierflow.functions.text import clean_key
from tierflow.plans import campaign, estimates, prices, reading_history, traffic
from tierflow.sinks.files import write_snapshot


def files_in(folder) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def customers(spark, ids):
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "ID long, Recency int")
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in campaign.CAMPAIGN_SCHEMA.fields])


def test_erased_customers_leave_every_snapshot(spark, tmp_path):
    days = [dt.date(2025, 4, d) for d in (1, 2, 3, 4)]
    contents = [[1, 1, 2, 3, None, None], [2, None], [1, 3, 3], []]
    for layer in campaign.LAYERS:
        for day, ids in zip(days, contents):
            write_snapshot(customers(spark, ids), f"{tmp_path}/{layer}", day)
    before = files_in(tmp_path)
    ids = spark.createDataFrame([(1,), (3,), (3,), (99,), (None,)], "ID long")
    report = {(r.layer, r.run_date): tuple(r)[2:] for r in campaign.erase_customers(spark, str(tmp_path), ids).collect()}
    counts = dict(zip(days, [(6, 3, 3, 2), (2, 0, 2, 0), (3, 3, 0, 2), (0, 0, 0, 0)]))
    assert report == {(layer, day): counts[day] for layer in campaign.LAYERS for day in days}
    for layer in campaign.LAYERS:
        left = [[r.ID for r in campaign.read_snapshot(spark, f"{tmp_path}/{layer}", day).orderBy("Recency").collect()] for day in days]
        assert left == [[2, None, None], [2, None], [], []]
    after = files_in(tmp_path)
    untouched = [f for f in before if "04-02" in f or "04-04" in f]
    assert untouched and all(after.get(f) == before[f] for f in untouched)
    again = campaign.erase_customers(spark, str(tmp_path), ids).agg(F.sum("rows_erased"), F.sum("rows_after")).first()
    assert tuple(again) == (0, 15) and files_in(tmp_path) == after


def test_reading_history_is_the_same_in_any_order_of_runs(spark, tmp_path):
    # Minute 0 changes, returns to its first value and stays.
    returning = [poll(10 + i, 60 + i, [reading(0, travel=t), reading(1)]) for i, t in enumerate([1.0, 2.0, None, None, 1.0, 1.0])]
    polls = sample(spark).unionAll(spark.createDataFrame(returning, RESPONSES))

    def load(name, *runs):
        for run in runs:
            reading_history.extend_history(spark, run, f"{tmp_path}/{name}")
        return sorted(map(str, reading_history.read_history(spark, f"{tmp_path}/{name}").collect()))

    whole = load("whole", polls)
    parts = [polls.where(F.col("response_id") % 3 == i) for i in (2, 0, 1)]
    assert load("parts", *parts, parts[0]) == whole
    stored = files_in(tmp_path / "whole")
    assert load("whole", polls) == whole and files_in(tmp_path / "whole") == stored

    history = reading_history.read_history(spark, f"{tmp_path}/whole")
    minute = history.where((F.col("feed_code") == "F1") & (F.unix_seconds("UpdateTime") * 1000 == reading(0)["UpdateTime"]))
    assert [(r.version, r.TravelTimeLive) for r in minute.orderBy("version").collect()] == [(1, 1.5), (2, 1.0), (3, 2.0), (4, None), (5, 1.0)]
    columns = [*traffic.MERGE_KEY, *reading_history.FIELDS]
    latest = traffic.silver_latest(traffic.bronze_readings(polls)).select(*columns)
    current = history.where(F.col("valid_to").isNull()).select(*columns)
    assert sorted(map(str, latest.collect())) == sorted(map(str, current.collect()))


SALES = "vin string, year int, make string, sellingprice int"


def test_own_price_never_enters_an_estimate(spark):
    def estimate(price):
        rows = [("a", 2020, "X", price), ("a", 2020, "X", price), ("a", 2021, " x", None), ("b", 2020, "x", 9000), ("c", None, None, 5000), (None, 2020, "x", 7000)]
        found = estimates.price_estimates(spark.createDataFrame(rows, SALES)).collect()
        assert len(found) == len(rows) and all(r.estimated_price > 0 for r in found)
        return sorted((r.year, r.estimated_price) for r in found if r.vin == "a")

    assert estimate(100) == estimate(1_000_000)
    alone = estimates.price_estimates(spark.createDataFrame([("a", 2020, "X", 500), ("b", 2020, "X", 0)], SALES))
    assert {r.vin: r.estimated_price and round(r.estimated_price) for r in alone.collect()} == {"a": None, "b": 500}


def test_estimates_beat_the_median_of_the_make(spark, sf001):
    sales = estimates.price_estimates(spark.read.parquet(f"{sf001}/car_sales.parquet")).where("sellingprice > 0").withColumn("make", clean_key("make"))
    medians = sales.groupBy("make").agg(F.median("sellingprice").alias("plain"))
    error = lambda c: F.median(F.abs(F.col(c) - F.col("sellingprice")) / F.col("sellingprice"))
    ours, plain = sales.join(medians, sales.make.eqNullSafe(medians.make)).agg(error("estimated_price"), error("plain")).first()
    assert ours <= 0.85 * plain


def test_price_changes_compare_the_same_offers(spark):
    rows = [("2025-01", 1, 1, 10.0), ("2025-01", 1, 1, 30.0), ("2025-01", 2, 1, 5.0), ("2025-03", 1, 1, 40.0), ("2025-03", 2, 1, 2.5),
            ("2025-03", 9, 9, 1000.0), ("2025-04", 1, 1, float("nan")), ("2025-04", 2, 1, 0.0), ("2025-05", 1, 1, 80.0)]
    found = prices.inflation(spark.createDataFrame(rows, "extract_month string, item_code long, premise_code long, price double")).orderBy("extract_month")
    assert [(r.n_offers, r.price_ratio, round(r.price_level, 6)) for r in found.collect()] == [(0, None, 100), (2, 1.0, 100), (0, None, 100), (0, None, 100)]
