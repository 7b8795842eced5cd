"""Versioned datasets, delimited round trips, snapshots and partitioned exports."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.operators import versioning as V
from tierflow.plans import campaign, prices, runlog
from tierflow.sinks.files import write_partitioned, write_snapshot
from tierflow.sources.files import read_delimited, read_leaf, read_partitioned, write_delimited

COMMIT = dt.datetime(2025, 4, 1, 6, 0, tzinfo=dt.timezone.utc)


def folder() -> str:
    return tempfile.mkdtemp(prefix="tierflow-test-")


def extracts(spark):
    # Made-up monthly price extracts.
    rows = [("2025-01", "2025-01-08", 3178, 1, 41.01), ("2025-01", "2025-01-08", 3178, 1, 41.01),
            ("2025-01", "2025-01-09", 7, 2, None), ("2025-02", None, 3178, 1, 42.4),
            ("2025-03", "2025-03-31", 3178, 1, 43.0), ("2025-03", "2025-03-01", 8, 3, 1.0)]
    return spark.createDataFrame(rows, "extract_month string, date string, premise_code bigint, "
                                       "item_code bigint, price double")


def test_conform_matches_by_name(spark):
    target = prices.PRICE_SCHEMA
    batch = spark.createDataFrame([(2.5, 9, 3)], "price double, item_code int, premise_code int")
    (row,) = V.conform(batch, target).collect()
    assert row.asDict() == {"date": None, "premise_code": 3, "item_code": 9, "price": 2.5}
    with pytest.raises(ValueError):
        V.conform(spark.createDataFrame([(1.0, 2)], "price double, extra int"), target)


def test_versions_replay_and_feed(spark):
    path = folder() + "/prices"
    for _ in range(2):
        prices.load_versions(extracts(spark), path, COMMIT)
    versions = V.read_versions(spark, path)
    assert versions.count() == 6
    assert sorted({r._commit_version for r in versions.collect()}) == [0, 1, 2]
    assert V.change_feed(versions, 1).count() == 3
    assert V.change_feed(versions, 3).count() == 0
    history = prices.key_history(V.change_feed(versions, 0)).collect()
    assert [r._commit_version for r in history] == [0, 0, 1, 2]
    assert {r._change_type for r in history} == {"insert"}
    assert history[0].date == dt.datetime(2025, 1, 8)
    periods = {(r.year, r.month) for r in prices.periods(V.current(versions)).collect()}
    assert periods == {(2025, 1), (None, None), (2025, 3)}


def test_replaying_one_version_replaces_only_it(spark):
    path = folder() + "/prices"
    prices.load_versions(extracts(spark), path, COMMIT)
    later = extracts(spark).where(F.col("extract_month") == "2025-03").limit(1)
    months = ["2025-01", "2025-02", "2025-03"]
    V.append_versions(V.number_batches(prices.conformed_batches(later), prices.BATCH_COLUMN, COMMIT, months)
                      .drop(prices.BATCH_COLUMN), path)
    counts = {r._commit_version: r["count"] for r in V.read_versions(spark, path).groupBy(V.VERSION).count().collect()}
    assert counts == {0: 3, 1: 1, 2: 1}


def test_key_history_filter_reaches_the_scan(spark):
    path = folder() + "/prices"
    prices.load_versions(extracts(spark), path, COMMIT)
    plan = prices.key_history(V.change_feed(V.read_versions(spark, path), 1))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(premise_code), IsNotNull(item_code), EqualTo(premise_code,3178)" in plan
    assert "PartitionFilters: [isnotnull(_commit_version" in plan


def test_delimited_round_trip(spark):
    # Made-up rows with commas, quotes, a dash, empty text, NULLs and leading spaces.
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("n", T.IntegerType())])
    rows = [(1, 'a, "quoted" value', 5), (2, "", None), (3, None, 7), (4, "  leading", 0), (5, "—", -1)]
    for sep in (",", "\t"):
        path = folder() + "/text"
        write_delimited(spark.createDataFrame(rows, schema), path, sep=sep)
        assert sorted(read_delimited(spark, path, schema, sep=sep).collect()) == sorted(rows)


def test_partitioned_export_and_leaf(spark):
    rows = [(1, " Single", "PhD", 1), (2, "Married/Together", "PhD", 0), (3, None, "Basic", 1),
            (4, "Divorced", "Graduation", 1), (5, "Divorced", "Graduation", 1)]
    schema = "ID bigint, Marital_Status string, Education string, Response int"
    df = spark.createDataFrame(rows, schema)
    path = folder() + "/export"
    write_partitioned(df, path, ["Marital_Status", "Education", "Response"])
    write_partitioned(df, path, ["Marital_Status", "Education", "Response"])
    back = read_partitioned(spark, path, df.schema).select(*df.columns)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    leaf = read_leaf(spark, path, df.schema, {"Marital_Status": "Divorced", "Education": "Graduation", "Response": 1})
    assert leaf.columns == ["ID"] and sorted(r.ID for r in leaf.collect()) == [4, 5]


def test_snapshot_rerun_replaces_only_its_date(spark):
    path = folder() + "/layer"
    df = spark.createDataFrame([(1,), (2,)], "ID bigint")
    write_snapshot(df, path, dt.date(2025, 4, 1))
    write_snapshot(df, path, dt.date(2025, 4, 2))
    write_snapshot(df, path, dt.date(2025, 4, 1))
    counts = {r.run_date: r["count"] for r in spark.read.parquet(path).groupBy("run_date").count().collect()}
    assert counts == {dt.date(2025, 4, 1): 2, dt.date(2025, 4, 2): 2}


def test_campaign_snapshot_layers(spark):
    # Made-up campaign customers, one with a NULL ID and one repeated.
    rows = [(1, 1970, "PhD", " Single", 1.0, 0, 0, "01-01-2024", 1, 1, 1, 1, 1, 1, 1, 0, 0, 1),
            (None, 1980, "Basic", "YOLO", None, 1, 1, "02-01-2024", 2, 2, 2, 2, 2, 2, 2, 0, 1, 0),
            (None, 1980, "Basic", "YOLO", None, 1, 1, "02-01-2024", 2, 2, 2, 2, 2, 2, 2, 0, 1, 0)]
    root = folder()
    write_delimited(spark.createDataFrame(rows, campaign.CAMPAIGN_SCHEMA).coalesce(1), f"{root}/tsv", sep="\t")
    day = dt.date(2025, 4, 1)
    campaign.snapshot_layers(spark, f"{root}/tsv", f"{root}/layers", day)
    gold = campaign.snapshot_layers(spark, f"{root}/tsv", f"{root}/layers", day)
    assert gold.count() == 3 and {r.run_date for r in gold.collect()} == {day}
    assert campaign.read_snapshot(spark, f"{root}/layers/gold", dt.date(2025, 4, 2)).count() == 0
    assert {r.Marital_Status for r in gold.collect()} == {" Single", "YOLO"}


def test_run_log_changes_date_at_sixteen_utc(spark):
    runs = spark.createDataFrame([(dt.datetime(2025, 1, 1, 15, 59, 59),), (dt.datetime(2025, 1, 1, 16, 0),)],
                                 "run_at timestamp")
    rows = runlog.clock_rows(runs).collect()
    assert [(r.current_date, r.current_hour, r.current_minute) for r in rows] == [
        ("2025-01-01", 23, 59), ("2025-01-02", 0, 0)]


def test_versions_come_from_a_literal_map_without_a_join(spark):
    tagged = V.number_batches(prices.conformed_batches(extracts(spark)), prices.BATCH_COLUMN, COMMIT,
                              ["2025-01", "2025-02", "2025-03"])
    assert "Join" not in tagged._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.extract_month, r._commit_version) for r in tagged.collect()} == {
        ("2025-01", 0), ("2025-02", 1), ("2025-03", 2)}


def test_an_unlisted_batch_fails_the_load(spark):
    tagged = V.number_batches(prices.conformed_batches(extracts(spark)), prices.BATCH_COLUMN, COMMIT,
                              ["2025-01", "2025-02"])
    with pytest.raises(Exception, match="batch not in the version list"):
        tagged.collect()
