"""Rental adverts and stolen-vehicle records: views, SQL over DataFrames, rent parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.text import parse_monthly_rent
from tierflow.sources.files import register_delimited_view
from tierflow.tables import read_table

RENTAL_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("ads_id", T.LongType()), ("prop_name", T.StringType()), ("completion_year", T.IntegerType()),
    ("monthly_rent", T.StringType()), ("location", T.StringType()), ("property_type", T.StringType()),
    ("rooms", T.StringType()), ("parking", T.StringType()), ("bathroom", T.StringType()),
    ("size", T.StringType()), ("furnished", T.StringType()), ("facilities", T.StringType()),
]])

# Stolen vehicles with a known theft date per type, over a DataFrame bound as {stolen}.
STOLEN_TYPE_COUNTS_SQL = """
SELECT vehicle_type, COUNT(date_stolen) AS total_stolen
FROM {stolen}
GROUP BY vehicle_type
"""

RENTAL_VIEW_SELECT_SQL = "SELECT monthly_rent, location, rooms FROM `{view}`"


def stolen_type_counts_sql(spark: SparkSession, stolen: DataFrame) -> DataFrame:
    """SQL form, run directly over a bound DataFrame."""
    return spark.sql(STOLEN_TYPE_COUNTS_SQL, stolen=stolen)


def stolen_type_counts_df(stolen: DataFrame) -> DataFrame:
    """DataFrame form of the same count; ``count(col)`` skips NULL dates."""
    return stolen.groupBy("vehicle_type").agg(F.count("date_stolen").alias("total_stolen"))


def rental_view_select(spark: SparkSession, path: str, view: str = "rental_listings") -> DataFrame:
    """Register the delimited rental file as a SQL view and select rent, location, rooms."""
    register_delimited_view(spark, view, path, RENTAL_SCHEMA)
    return spark.sql(RENTAL_VIEW_SELECT_SQL.format(view=view))


def rent_by_area(listings: DataFrame) -> DataFrame:
    """Parsed monthly rent summarised per listing location.

    The median is exact with linear interpolation; its buffer holds one
    count per distinct rent of a location, not one entry per listing.
    """
    rent = parse_monthly_rent("monthly_rent")
    return (listings.select("location", rent.alias("rent"))
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("n_listings"), F.count("rent").alias("n_priced"),
                 F.percentile("rent", 0.5).alias("median_rent"), F.max("rent").alias("max_rent")))


def stolen_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stolen_type_counts_sql(spark, read_table(spark, sf_dir, "stolen_vehicles"))


def rental_rent_by_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rent_by_area(read_table(spark, sf_dir, "rental_listings"))
