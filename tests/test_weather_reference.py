"""Weather jobs against their reference SQL, on a regular and an odd table folder."""

import pytest

from tests.compare import assert_same_rows
from tierflow.plans import history
from tierflow.plans.reference import reference_sql

QUERIES = [
    "weather_bronze_landing", "weather_rejected_responses", "weather_silver_clean", "weather_gold_metric",
    "weather_gold_imperial", "weather_completeness", "weather_profile_null_counts", "weather_profile_distinct",
    "weather_daily_summary", "weather_hourly_profile", "weather_earliest_rows", "weather_latest_rows",
    "weather_observation_dedup", "weather_air_quality_daily", "weather_late_landings", "weather_location_coverage",
    "weather_request_fanout", "weather_rejection_summary", "weather_current_board", "weather_location_coverage_window",
]


@pytest.mark.parametrize("name", ["weather_history_backfill", "weather_history_retry_list", "weather_hourly_series", "weather_monthly_climate"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_history_matches_reference(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(history, name)(spark, base), reference_sql(name), base)
