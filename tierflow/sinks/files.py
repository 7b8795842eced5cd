"""File sinks: dated snapshots and partitioned exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

RUN_DATE = "run_date"


def write_snapshot(df: DataFrame, layer_path: str, run_date: dt.date) -> None:
    """Write ``df`` as the ``run_date`` snapshot of a layer.

    Snapshots are partitions of one dataset; rerunning a date replaces that
    date's folder, also by no rows, and other dates stay.
    """
    df.drop(RUN_DATE).write.mode("overwrite").parquet(f"{layer_path}/{RUN_DATE}={run_date.isoformat()}")


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Replace a dataset split into folders by ``columns``.

    Rows are rebalanced on the partition columns first so each folder gets
    few files; adaptive execution splits an oversized value into several
    tasks instead of one.
    """
    (df.hint("rebalance", *columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*columns).parquet(path))
