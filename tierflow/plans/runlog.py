"""A run log: one clock row per run, in a fixed-offset local time, kept in a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.temporal import fixed_offset_clock_parts
from tierflow.sinks import tables

LOCAL_OFFSET_HOURS = 8


def clock_rows(runs: DataFrame, instant_col: str = "run_at", offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """``current_date`` (ISO text), ``current_hour`` and ``current_minute`` of each run
    at UTC+``offset_hours``; a run at 16:00 UTC or later lands on the next date at +8."""
    parts = fixed_offset_clock_parts(instant_col, offset_hours)
    return runs.select(*[v.alias(k) for k, v in parts.items()])


def append_runs(spark: SparkSession, runs: DataFrame, namespace: str, table: str,
                namespace_location: str | None = None, instant_col: str = "run_at") -> DataFrame:
    """Create the namespace if missing, append one row per run, return the whole log."""
    tables.create_namespace(spark, namespace, namespace_location)
    tables.append_managed(clock_rows(runs, instant_col), f"{namespace}.{table}")
    return spark.table(f"`{namespace}`.`{table}`")
