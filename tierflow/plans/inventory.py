"""Row counts of the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.tables import INPUT_TABLES, read_table


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count (0 when empty)."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return row_counts({name: read_table(spark, sf_dir, name) for name in INPUT_TABLES})
