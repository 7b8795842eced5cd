"""Loads that come one by one, reruns without rows, and malformed bodies.  All rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tierflow.operators import versioning as V
from tierflow.operators.flatten import is_well_formed, with_parsed
from tierflow.plans import prices, traffic, weather
from tierflow.sinks.files import write_snapshot
from tierflow.streaming import refresh

COMMIT = dt.datetime(2025, 4, 1)
SCHEMA = "extract_month string, date string, premise_code bigint, item_code bigint, price double"


def folder() -> str:
    return tempfile.mkdtemp(prefix="tierflow-reruns-")


def month(spark, name, n):
    return spark.createDataFrame([(name, f"{name}-01", i, 1, 1.0) for i in range(n)], SCHEMA)


def test_months_loaded_one_by_one_equal_one_load(spark):
    months = [month(spark, f"2025-0{m}", m) for m in (1, 2, 3)]
    one, together = folder() + "/prices", folder() + "/prices"
    for extract in months:
        prices.load_versions(extract, one, COMMIT)
    prices.load_versions(months[0].unionAll(months[1]).unionAll(months[2]), together, COMMIT)
    assert sorted(V.read_versions(spark, one).collect()) == sorted(V.read_versions(spark, together).collect())
    prices.load_versions(month(spark, "2025-02", 5), one, COMMIT)
    per_version = lambda: {r[0]: r[1] for r in V.read_versions(spark, one).groupBy(V.VERSION).count().collect()}
    assert per_version() == {0: 1, 1: 5, 2: 3}
    prices.load_versions(month(spark, "2025-02", 0), one, COMMIT, months=["2025-02"])
    assert per_version() == {0: 1, 2: 3}


def test_rows_without_a_month_fail_and_a_missing_date_is_null(spark):
    with pytest.raises(ValueError, match="without a batch id"):
        prices.load_versions(month(spark, None, 1), folder() + "/prices", COMMIT)
    path = folder() + "/prices"
    prices.load_versions(month(spark, "2025-02", 2).drop("date"), path, COMMIT)
    assert [r.date for r in V.read_versions(spark, path).collect()] == [None, None]


def test_an_empty_rerun_replaces_a_snapshot(spark):
    path, rows = folder() + "/layer", spark.range(3)
    for day in (1, 2):
        write_snapshot(rows, path, dt.date(2025, 4, day))
    write_snapshot(rows.limit(0), path, dt.date(2025, 4, 1))
    assert {str(r.run_date) for r in spark.read.parquet(path).collect()} == {"2025-04-02"}


def test_traffic_runs_that_add_nothing(spark, sf0001):
    replies = spark.read.parquet(f"{sf0001}/traffic_responses.parquet")
    failed, root = replies.where("http_status = 502"), folder()
    if failed.isEmpty():
        failed = replies.limit(2).withColumn("http_status", F.lit(502)).withColumn("body", F.lit(None).cast("string"))
    for run_id, batch in enumerate([failed, replies, replies, failed]):
        refresh.merge_traffic_run(spark, batch, root, run_id)
    merged = refresh.read_traffic_silver(spark, root)
    assert merged.count() == traffic.silver_first_arrival(traffic.bronze_readings(replies)).count() > 0


def test_malformed_bodies_are_rejected(spark, sf0001):
    good = spark.read.parquet(f"{sf0001}/weather_responses.parquet").where("http_status = 200 and body like '%}' and body like '%\"cloud\"%'")
    body = good.select("body").first()[0]
    bodies = [body, body.replace('"', "'"), body.replace('"cloud":', '"cloud":NaN,"x":'), body + " trailing", body + body, None]
    # What follows the first value would complete the text that the parser wraps around a body.
    bodies += [body + end for end in (', "x": 2', ',"v":' + body, '],"v":[' + body, "]}", '],"x":[1', "}")]
    mistyped = body.replace('"cloud":', '"cloud":"many","x":')
    bodies += [mistyped, "5", '"text"', "[1, 2]", "{}", mistyped + ', "x": 2', mistyped + "]}", " "]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    parsed = with_parsed(rows, "body", weather.REPLY_SCHEMA, "reply").select("i", is_well_formed("body", F.col("reply")).alias("ok"))
    assert [r.ok for r in parsed.orderBy("i").collect()] == [True] + [False] * 11 + [True] * 5 + [False] * 3


def test_published_gold_keeps_its_order_over_several_files_per_task(spark):
    path = folder() + "/gold"
    rows = spark.range(2000).select(F.timestamp_seconds(F.pmod(F.col("id") * 7919, F.lit(1000))).alias("localtime"), "id")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "50")
    try:
        weather.publish_gold_table(rows, path)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    times = [r.localtime for r in weather.read_published_gold(spark, path).collect()]
    assert times == sorted(times) and len(times) == 2000
