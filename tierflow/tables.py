"""Access to the input tables by name.

Every input table is one Parquet dataset ``<base_dir>/<name>.parquet``.
Reading goes through :func:`read_table` so each job pins the session to UTC
before it derives calendar values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.session import use_utc

INPUT_TABLES = [
    "weather_responses",
    "weather_locations",
    "traffic_responses",
    "car_sales",
    "brand_ranks",
    "price_extracts",
    "campaign_responses",
    "stolen_vehicles",
    "rental_listings",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base_dir``."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))
