"""Physical plan properties: pushdown, pruning, one parse per body, no Python in row paths."""

import pytest

from tierflow.operators import merge
from tierflow.plans import campaign, listings, prices, traffic, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("module,name", [
    (weather, "weather_daily_summary"), (weather, "weather_profile_distinct"), (weather, "weather_late_landings"),
    (traffic, "traffic_plain_merge"), (traffic, "traffic_gold_hourly"),
    (prices, "price_item_monthly_change"), (listings, "rental_rent_by_area"), (campaign, "campaign_response_rates"),
])
def test_no_python_in_row_processing(spark, sf001, module, name):
    plan = executed(getattr(module, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_each_reply_body_is_parsed_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/weather_responses.parquet")
    assert optimized(weather.bronze_frame(raw)).count("from_json(") == 1
    assert optimized(traffic.bronze_readings(spark.read.parquet(f"{sf001}/traffic_responses.parquet"))) \
        .count("from_json(") == 1


def test_leaf_read_prunes_partitions(spark, sf001):
    assert "PartitionFilters: [isnotnull(Marital_Status" in executed(campaign.campaign_leaf_read(spark, sf001))


def test_profiles_are_one_scan(spark, sf001):
    plan = executed(weather.weather_profile_null_counts(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_key_merges_aggregate_before_the_shuffle(spark, sf001):
    plan = executed(traffic.silver_first_arrival(traffic.bronze_readings(
        spark.read.parquet(f"{sf001}/traffic_responses.parquet"))))
    assert "partial_min(" in plan and "Window" not in plan
    plan = executed(weather.weather_observation_dedup(spark, sf001))
    assert "partial_min(" in plan and "partial_count(" in plan


def test_a_table_without_stored_rows_needs_no_join(spark, tmp_path):
    rows = spark.createDataFrame([("2025-01-01", 1)], "d string, k int")
    stored = merge.read_partitions(spark, str(tmp_path / "missing"), rows.schema, "d", ["2025-01-01"])
    assert "Join" not in optimized(rows.join(stored, ["d", "k"], "full_outer"))
