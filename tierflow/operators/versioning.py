"""Versioned append-only datasets on plain Parquet.

Each load of a batch is a numbered version stored as its own
``_commit_version=<n>`` partition with a ``_commit_timestamp`` column.
Reading the current contents drops those columns; a change feed filters
on the version, which prunes partitions instead of scanning them.
Replaying a version overwrites that partition only (dynamic partition
overwrite), so loads are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.operators.merge import path_exists

VERSION = "_commit_version"
COMMIT_TS = "_commit_timestamp"
CHANGE_TYPE = "_change_type"


def conform(batch: DataFrame, target: T.StructType, carry: list[str] | None = None) -> DataFrame:
    """Give a batch the target's columns and types, matching names (not positions).

    A target column the batch lacks becomes NULL; a batch column the
    target lacks is an error, except bookkeeping columns named in
    ``carry``, which follow the target columns unchanged.
    """
    carry = carry or []
    have = {c.lower(): c for c in batch.columns}
    wanted = {f.name.lower() for f in target.fields} | {c.lower() for c in carry}
    extra = [c for c in batch.columns if c.lower() not in wanted]
    if extra:
        raise ValueError(f"batch columns not in the target schema: {extra}")
    cols = []
    for f in target.fields:
        src = have.get(f.name.lower())
        value = F.col(f"`{src}`").cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return batch.select(*cols, *carry)


def append_versions(batches: DataFrame, path: str) -> None:
    """Write rows carrying ``_commit_version`` and ``_commit_timestamp``.

    Only the versions present in ``batches`` are replaced; others stay.
    Rows are rebalanced on the version, so each version gets few files while
    adaptive execution splits a large version over many tasks.
    """
    (batches.hint("rebalance", VERSION)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(VERSION).parquet(path))


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row with its version columns (version as bigint)."""
    df = spark.read.parquet(path)
    data = [c for c in df.columns if c not in (VERSION, COMMIT_TS)]
    return df.select(*data, F.col(VERSION).cast("bigint").alias(VERSION), COMMIT_TS)


def current(versions: DataFrame) -> DataFrame:
    """Current contents: all versions, without the version columns."""
    return versions.drop(VERSION, COMMIT_TS)


def change_feed(versions: DataFrame, starting_version: int = 0) -> DataFrame:
    """Rows inserted from ``starting_version`` on (inclusive), as change records."""
    data = [c for c in versions.columns if c not in (VERSION, COMMIT_TS)]
    return (versions.where(F.col(VERSION) >= F.lit(starting_version))
            .select(*data, F.lit("insert").alias(CHANGE_TYPE), VERSION, COMMIT_TS))


def register_batches(df: DataFrame, batch_col: str, registry: str) -> list[str]:
    """Every batch id in version order, those new in ``df`` last; the list is kept at ``registry``.

    Each batch id is one load, so the list is as short as the dataset's list
    of version folders.  New ids are stored before their rows are written, so
    a load that failed half-way finds its number again.
    """
    spark = df.sparkSession
    known = {r.batch: r.version for r in spark.read.parquet(registry).collect()} if path_exists(spark, registry) else {}
    present = {r[0] for r in df.select(F.col(batch_col).cast("string")).distinct().collect()}
    if None in present:
        raise ValueError(f"rows without a batch id in {batch_col!r}")
    fresh = sorted(present - known.keys())
    if fresh:
        added = [(batch, len(known) + i) for i, batch in enumerate(fresh)]
        spark.createDataFrame(added, "batch string, version long").coalesce(1).write.mode("append").parquet(registry)
        known.update(added)
    return sorted(known, key=known.get)


def number_batches(df: DataFrame, batch_col: str, commit_time: dt.datetime, known_batches: list[str]) -> DataFrame:
    """Tag rows with a version and the commit time of their load.

    A batch's version is its position in ``known_batches``, so replaying a
    batch keeps its number.  A row of an unlisted batch, or without a batch
    id, fails the load.  The list becomes a literal map, so numbering needs no
    join and no shuffle of the rows by their (few, large) batch.
    """
    pairs = [x for i, b in enumerate(known_batches) for x in (F.lit(b), F.lit(i))]
    version = F.create_map(*pairs)[F.col(batch_col)] if pairs else F.lit(None)
    named = F.coalesce(F.col(batch_col).cast("string"), F.lit("NULL"))
    unlisted = F.raise_error(F.concat(F.lit("batch not in the version list: "), named))
    return (df.withColumn(VERSION, F.coalesce(version.cast("bigint"), unlisted.cast("bigint")))
            .withColumn(COMMIT_TS, F.lit(commit_time).cast("timestamp")))


def clear_version(rows: DataFrame, path: str, version: int) -> None:
    """Replace one stored version by no rows; ``rows`` gives the columns."""
    rows.drop(VERSION).limit(0).write.mode("overwrite").parquet(f"{path}/{VERSION}={version}")
