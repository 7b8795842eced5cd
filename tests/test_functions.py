"""Column functions on edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from tierflow.functions import temporal, text


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_monthly_rent_text(spark):
    values = ["RM 1 250 per month", "RM 980 per month", "RM 1  250 per month", "rm 1 250 per month",
              "RM 1,250 per month", "RM 99999999999999999999 per month", "RM  per month", None, ""]
    got = [r.rent for r in one_column(spark, values, "string")
           .select(text.parse_monthly_rent("x").alias("rent")).collect()]
    assert got == [1250, 980, None, None, None, None, None, None, None]


def test_clean_key_trims_spaces_only(spark):
    got = [r.k for r in one_column(spark, ["  domo ", "\tdomo", "Do Mo", None], "string")
           .select(text.clean_key("x").alias("k")).collect()]
    assert got == ["DOMO", "\tDOMO", "DO MO", None]


def test_wall_clock_text(spark):
    values = ["2025-01-05 9:07", "2025-01-05 09:07", "2025-01-05 24:00", "2025-02-29 1:00", "2024-02-29 1:00",
              "2025-01-05 9:7", "2025-1-05 9:07", "2025-01-05", "not available", None]
    got = [r.t for r in one_column(spark, values, "string")
           .select(temporal.parse_wall_clock("x").alias("t")).collect()]
    assert got == [dt.datetime(2025, 1, 5, 9, 7), dt.datetime(2025, 1, 5, 9, 7), None, None,
                   dt.datetime(2024, 2, 29, 1, 0), None, None, None, None, None]


def test_epoch_milliseconds_truncate_and_utc_parts(spark):
    ms = 1_735_689_599_999  # 2024-12-31 23:59:59.999 UTC
    (row,) = one_column(spark, [ms], "bigint").select(
        temporal.epoch_ms_to_timestamp("x").alias("ts"),
        temporal.epoch_seconds_date(F.floor(F.col("x") / 1000)).alias("d"),
        temporal.epoch_seconds_hour(F.floor(F.col("x") / 1000)).alias("h")).collect()
    assert row.ts == dt.datetime(2024, 12, 31, 23, 59, 59)
    assert (row.d, row.h) == (dt.date(2024, 12, 31), 23)


def test_clock_parts_do_not_depend_on_the_session_zone(spark):
    df = one_column(spark, [dt.datetime(2025, 1, 1, 16, 30)], "timestamp")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = df.select(*[v.alias(k) for k, v in temporal.fixed_offset_clock_parts("x", 8).items()]).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = df.select(*[v.alias(k) for k, v in temporal.fixed_offset_clock_parts("x", 8).items()]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other and tuple(utc[0]) == ("2025-01-02", 0, 30)
