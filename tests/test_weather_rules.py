"""Weather layer rules on small hand-built replies."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tierflow.plans import weather

SILVER_NAMES = (
    "location_name location_region location_country location_latitude location_longitude location_timezone_id "
    "location_localtime_epoch location_localtime current_last_updated_epoch current_last_updated "
    "current_temperature_c current_temperature_f current_is_day_or_night current_condition_text "
    "current_condition_icon current_condition_code current_wind_speed_mph current_wind_speed_kph "
    "current_wind_degree current_wind_direction current_wind_pressure_mb current_wind_pressure_in "
    "current_precipitation_mm current_precipitation_in current_humidity_pct current_cloud_condition "
    "current_feelslike_c current_feelslike_f current_windchill_c current_windchill_f current_heatindex_c "
    "current_heatindex_f current_dewpoint_c current_dewpoint_f current_vis_km current_vis_miles current_uv "
    "current_gust_mph current_gust_kph"
).split()

REPLY_COLUMNS = "response_id bigint, location_id bigint, requested_at timestamp, landed_at timestamp, " \
                "http_status int, body string"


def full_body(**current_overrides) -> str:
    """A complete reply body (made-up values)."""
    current = {
        "last_updated_epoch": 1736000000, "last_updated": "2025-01-04 14:00", "temp_c": 20, "temp_f": 68.0,
        "is_day": 1, "condition": {"text": "Clear", "icon": "//icon/113.png", "code": 1000},
        "wind_mph": 3.1, "wind_kph": 5.0, "wind_degree": 10, "wind_dir": "N", "pressure_mb": 1010,
        "pressure_in": 29.8, "precip_mm": 0, "precip_in": 0, "humidity": 50, "cloud": 5,
        "feelslike_c": 19.5, "feelslike_f": 67.1, "windchill_c": 18, "windchill_f": 64.4,
        "heatindex_c": 21, "heatindex_f": 69.8, "dewpoint_c": 9, "dewpoint_f": 48.2, "vis_km": 10,
        "vis_miles": 6, "uv": 4.5, "gust_mph": 5.5, "gust_kph": 8.9,
    }
    current.update(current_overrides)
    current = {k: v for k, v in current.items() if v is not ...}
    location = {"name": "Kota Émi", "region": "North", "country": "Zed", "lat": 1.5, "lon": 2.5,
                "tz_id": "Asia/Tokyo", "localtime_epoch": 1736000100, "localtime": "2025-01-04 9:07"}
    return json.dumps({"location": location, "current": current}, ensure_ascii=False)


def replies(spark, rows):
    t = dt.datetime(2025, 1, 4, 12, 0)
    return spark.createDataFrame([(i, 7, t, t, status, body) for i, (status, body) in enumerate(rows)],
                                 REPLY_COLUMNS)


def test_silver_names_are_the_published_ones():
    assert weather.silver_columns() == SILVER_NAMES


def test_replies_are_classified(spark):
    # Made-up replies; the truncated bodies are deliberately corrupted text.
    rows = [
        (200, full_body()),
        (200, full_body()[:120]),
        (400, '{"error":{"code":1006,"message":"No location"}}'),
        (200, '{"error":{"code":1006}}'),
        (503, None),
        (200, None),
        (200, ""),
        (200, '{"location":"text","current":{}}'),
        (200, "[1, 2]"),
    ]
    got = {r.response_id: r.reason for r in weather.rejected_frame(replies(spark, rows)).collect()}
    assert got == {1: "malformed", 2: "status", 3: "error_document", 4: "status", 5: "malformed",
                   6: "malformed", 7: "error_document", 8: "error_document"}
    assert weather.bronze_frame(replies(spark, rows)).count() == 1


def test_bronze_keeps_text_and_whole_numbers(spark):
    (row,) = weather.bronze_frame(replies(spark, [(200, full_body())])).collect()
    assert row.location_name == "Kota Émi"
    assert row.current_temp_c == 20.0 and isinstance(row.current_temp_c, float)
    assert row.current_condition_code == 1000


def test_silver_drops_rows_with_any_missing_value(spark):
    bodies = [full_body(), full_body(uv=...), full_body(gust_kph=None), full_body()]
    silver = weather.silver_frame(weather.bronze_frame(replies(spark, [(200, b) for b in bodies])))
    assert silver.count() == 2


def test_silver_drops_nan(spark):
    bronze = weather.bronze_frame(replies(spark, [(200, full_body(temp_c=20)), (200, full_body(temp_c=21))]))
    with_nan = bronze.withColumn("current_uv", F.when(F.col("current_temp_c") == 20, F.lit(float("nan")))
                                 .otherwise(F.col("current_uv")))
    assert weather.silver_frame(with_nan).count() == 1


def test_gold_calendar_and_day_flag(spark):
    def body(localtime, is_day):
        b = json.loads(full_body(is_day=is_day))
        b["location"]["localtime"] = localtime
        return json.dumps(b)

    rows = [(200, body("2025-01-05 9:07", 1)), (200, body("2025-01-05 19:07", 0)),
            (200, body("not available", 2)), (200, body("2025-02-30 9:07", 1))]
    silver = weather.silver_frame(weather.bronze_frame(replies(spark, rows)))
    gold = sorted(weather.gold_metric_frame(silver).collect(), key=lambda r: (r.localtime is not None, r.localtime))
    assert [r.is_day_or_night for r in gold if r.localtime is not None] == ["Day", "Night"]
    timed = [r for r in gold if r.localtime is not None]
    assert timed[0].localtime == dt.datetime(2025, 1, 5, 9, 7)
    assert (timed[0].year, timed[0].month, timed[0].day, timed[0].hour, timed[0].minute) == (2025, 1, 5, 9, 7)
    untimed = [r for r in gold if r.localtime is None]
    assert len(untimed) == 2 and all(r.year is None and r.minute is None for r in untimed)
    assert {r.is_day_or_night for r in untimed} == {"Night", "Day"}


def test_gold_tables_share_fourteen_columns():
    shared = set(weather.METRIC_COLUMNS) & set(weather.IMPERIAL_COLUMNS)
    assert len(weather.METRIC_COLUMNS) == len(weather.IMPERIAL_COLUMNS) == 20
    assert len(shared) == 14 and "humidity_pct" in shared


def test_latest_rows_are_the_tail_of_the_order(spark, sf001):
    gold = weather.gold_metric_frame(weather.silver_frame(weather.bronze_frame(
        spark.read.parquet(f"{sf001}/weather_responses.parquet"))))
    timed = gold.where(F.col("localtime").isNotNull())
    everything = timed.orderBy(*[F.col(c).asc_nulls_first() for c in
                                 ["localtime", "location"] + [c for c in gold.columns
                                                              if c not in ("localtime", "location")]]).collect()
    assert weather.latest_rows(gold, 5).collect() == everything[-5:]
    assert weather.earliest_rows(gold, 5).collect() == everything[:5]


def test_request_fanout_encodes_like_form_encoding(spark):
    from urllib.parse import quote_plus

    locations = spark.createDataFrame(
        [(1, "  Kota Bharu ,  Kélantan~*'(x) ")], "location_id bigint, query string")
    rows = weather.request_fanout(locations, "2025-01-30", "2025-02-02").collect()
    assert [r.obs_date for r in rows] == [dt.date(2025, 1, 30), dt.date(2025, 1, 31),
                                           dt.date(2025, 2, 1), dt.date(2025, 2, 2)]
    q = "Kota Bharu ,  Kélantan~*'(x)"
    assert rows[0].q == q
    assert rows[0].params == "q=" + quote_plus(q, safe="*").replace("~", "%7E") + "&dt=2025-01-30"


def test_record_lists_become_rows_with_nested_values_kept(spark):
    from pyspark.sql import types as T

    from tierflow.operators.flatten import explode_records, parse_json

    # Made-up listing attributes: a record list under an envelope key.
    record = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("attrs", T.StructType([T.StructField("rooms", T.StringType())]))])
    envelope = T.StructType([T.StructField("listings", T.ArrayType(record))])
    bodies = spark.createDataFrame([(1, '{"listings":[{"id":7,"attrs":{"rooms":"3"}},{"id":8}]}'),
                                    (2, '{"listings":[]}'), (3, None)], "reply bigint, body string")
    parsed = bodies.select("reply", parse_json("body", envelope).alias("j"))
    rows = explode_records(parsed, F.col("j.listings"), ["reply"]).collect()
    assert [(r.reply, r.id, r.attrs.rooms if r.attrs else None) for r in rows] == [(1, 7, "3"), (1, 8, None)]


def test_keys_match_case_sensitively(spark):
    # Made-up replies whose keys differ from the expected ones only in letter case.
    rows = [(200, '{"Location":{"name":"A"},"current":{"temp_c":1}}'),
            (200, '{"location":{"Name":"A","name":"B"},"current":{"TEMP_C":1,"temp_c":2}}')]
    assert [r.reason for r in weather.rejected_frame(replies(spark, rows)).collect()] == ["error_document"]
    (row,) = weather.bronze_frame(replies(spark, rows)).collect()
    assert (row.location_name, row.current_temp_c) == ("B", 2.0)


def test_published_gold_is_in_local_time_order(spark, sf001):
    rows = weather.weather_gold_metric(spark, sf001).collect()
    times = [r.localtime for r in rows]
    n_null = sum(t is None for t in times)
    assert all(t is None for t in times[:n_null])
    assert times[n_null:] == sorted(times[n_null:])


def test_published_gold_reads_back_in_order_across_many_files(spark, sf001):
    import os
    import tempfile

    gold = weather.gold_metric_frame(weather.silver_frame(weather.bronze_frame(
        spark.read.parquet(f"{sf001}/weather_responses.parquet"))))
    path = tempfile.mkdtemp(prefix="gold-") + "/metric"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        weather.publish_gold_table(gold, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) >= 4
    back = [tuple(r) for r in weather.read_published_gold(spark, path).collect()]
    expected = [tuple(r) for r in weather.in_local_time_order(gold).collect()]
    assert back == expected


def test_whole_layered_job_matches_the_lazy_layers(spark, sf0001):
    import tempfile

    responses = spark.read.parquet(f"{sf0001}/weather_responses.parquet")
    paths = weather.refresh_weather_layers(spark, responses, tempfile.mkdtemp(prefix="layers-"))
    silver = weather.silver_frame(weather.bronze_frame(responses))
    assert spark.read.parquet(paths["bronze"]).count() == weather.bronze_frame(responses).count()
    assert sorted(map(tuple, spark.read.parquet(paths["gold_metric"]).collect()), key=repr) == \
        sorted(map(tuple, weather.gold_metric_frame(silver).collect()), key=repr)
    assert spark.read.parquet(paths["gold_imperial"]).count() == silver.count()
    assert spark.read.parquet(paths["bronze_rejected"]).count() == weather.rejected_frame(responses).count()
