"""Sales rules, column profiles and approximate statistics on built and given rows."""

import datetime as dt
import math

from tierflow.operators import profiling
from tierflow.plans import weather

SALES = ("year int, make string, model string, trim string, body string, transmission string, vin string, "
         "state string, condition int, odometer int, color string, interior string, seller string, mmr int, "
         "sellingprice int, saledate string")


# Made-up auction sales.
def sale(make, price, odometer=100, color="white", saledate="Tue Dec 16 2014 12:30:00 GMT-0800 (PST)"):
    return (2020, make, "M", None, "Sedan", "automatic", "vin", "ca", 30, odometer, color, "—", "s", 1, price,
            saledate)


def test_describe_types_and_single_value(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a int, b int")
    rows = {r.column_name: r for r in profiling.describe_numeric(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 1 and rows["a"].mean == 1.0 and rows["a"].stddev is None
    assert rows["b"]["count"] == 0 and rows["b"].min is None


def test_profiles_count_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), None), (float("nan"), "x"), (None, "X")],
                               "v double, s string")
    distinct = {r.column_name: r.distinct_count for r in profiling.distinct_counts(df).collect()}
    assert distinct == {"v": 3, "s": 3}
    nulls = {r.column_name: (r.null_count, r.present_count) for r in profiling.null_counts(df).collect()}
    assert nulls == {"v": (1, 3), "s": (1, 3)}
    (c,) = profiling.completeness(df).collect()
    assert (c.complete_rows, c.total_rows, c.completeness) == (1, 4, 0.25)


def test_profiles_of_an_empty_table(spark):
    df = spark.createDataFrame([], "v double, s string")
    assert {(r.null_count, r.present_count) for r in profiling.null_counts(df).collect()} == {(0, 0)}
    (c,) = profiling.completeness(df).collect()
    assert (c.complete_rows, c.total_rows, c.completeness) == (0, 0, None)
    assert {r.approx_distinct for r in profiling.approx_distinct_counts(df).collect()} == {0.0}


def test_approximate_distinct_within_fifteen_percent(spark, sf001):
    bronze = weather.bronze_frame(spark.read.parquet(f"{sf001}/weather_responses.parquet"))
    exact = bronze.toPandas().nunique(dropna=True).to_dict()
    for r in profiling.approx_distinct_counts(bronze).collect():
        n = exact[r.column_name]
        assert (n == 0 and r.approx_distinct == 0) or math.isclose(r.approx_distinct, n, rel_tol=0.15)
