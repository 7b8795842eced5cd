"""Insert-only merges, upserts and updates in place, without a table format.

A merge is an anti join of a batch against the keys already in the target
followed by an append, so existing rows never change.  Ordering inside a
key uses ``min``/``max`` over a struct whose leading fields are the order
columns: one shuffle on the key, with partial aggregation before it (Spark
runs it as a sort-based aggregation, which spills instead of failing when a
task holds many keys), and no window over whole key groups.

Writers must be single: the anti join and the append are two steps, not
one transaction.  Replaying a batch is safe when each batch is written to
its own folder and the anti join excludes that folder (see
:func:`merge_batch_into`).  Tables that change in place are stored in
folders by date, and only the dates that change are written
(:func:`update_partitions`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.session import run_folder


def keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_pick")
    return (df.groupBy(*keys).agg(agg(packed).alias("_pick"))
            .select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in [*order, *rest]])
            .select(*df.columns))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values (then any)."""
    return _pick(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` values (then any)."""
    return _pick(df, keys, order, F.max)


def insert_new(batch: DataFrame, target_keys: DataFrame | None, keys: Sequence[str],
               order: Sequence[str]) -> DataFrame:
    """Rows a de-duplicating insert-only merge adds to the target.

    Rows with a NULL key part are dropped; of several rows for one new key
    the first in ``order`` wins; keys already in the target are skipped.
    """
    fresh = first_per_key(batch.where(keys_present(keys)), keys, order)
    if target_keys is None:
        return fresh
    return fresh.join(target_keys.select(*keys).distinct(), list(keys), "left_anti")


def insert_unmatched(batch: DataFrame, target_keys: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows a plain insert-when-not-matched merge adds: every batch row whose key
    does not equal a target key.  ``=`` never matches NULL, so NULL-key rows
    are always inserted, and duplicates inside the batch are all inserted."""
    if target_keys is None:
        return batch
    existing = target_keys.select(*[F.col(k).alias(f"_target_{k}") for k in keys]).distinct()
    cond = [F.col(k) == F.col(f"_target_{k}") for k in keys]
    return batch.join(existing, cond, "left_anti")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A dataset that may not exist yet: a missing target counts as empty.

    With a ``schema``, a folder to which only empty batches were written can
    be read as well.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path) if path_exists(spark, path) else None


def stored_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values for which a stored table has a ``column=value`` folder, as text."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = sorted(entry.getPath().getName() for entry in listed)
    return [name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")]


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str, values: Iterable) -> DataFrame:
    """The rows of a stored table that lie in the ``column=value`` folders of some values.

    Other folders are not even listed, so the cost follows the values asked
    for and not the whole table.  A missing table or folder counts as empty.
    Values are dates, or text that needs no escaping in a path.
    """
    wanted = set(map(str, values))
    found = [f"{path}/{column}={value}" for value in stored_values(spark, path, column) if value in wanted]
    if not found:
        # With the limit, the optimizer knows that there are no rows and takes out joins with them.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", path).parquet(*found).select(*schema.names)


def partition_values(rows: DataFrame, column: str) -> list:
    """The distinct non-NULL values of a partition column, such as the dates of a batch."""
    return [r[0] for r in rows.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def merge_batch_into(spark: SparkSession, batch: DataFrame, target_path: str, batch_id: int,
                     keys: Sequence[str], order: Sequence[str], batch_col: str = "_batch",
                     partition: str | None = None) -> DataFrame:
    """Insert a batch's new keys into a stored table; return the rows inserted, as stored.

    Each batch's rows lie in ``<batch_col>=<id>`` folders of their own.  A
    replayed batch overwrites them, and the anti join ignores them, so it
    stores the same rows again instead of inserting nothing or twice.  A
    replay must bring the rows of the first attempt.

    ``partition`` names a key column with few values in a batch, such as a
    date.  Its folders come first, with the batches inside them, and a batch
    reads only the folders of its own values.
    """
    schema = T.StructType([f for f in batch.schema.fields if f.name != batch_col]).add(batch_col, T.LongType())
    values = partition_values(batch, partition) if partition else []

    def stored() -> DataFrame | None:
        return read_partitions(spark, target_path, schema, partition, values) if partition else read_or_none(spark, target_path, schema)

    existing = stored()
    target_keys = existing.where(F.col(batch_col) != batch_id).select(*keys) if existing is not None else None
    inserted = insert_new(batch.drop(batch_col), target_keys, keys, order).withColumn(batch_col, F.lit(batch_id).cast("long"))
    (inserted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*[partition] if partition else [], batch_col).parquet(target_path))
    return stored().where(F.col(batch_col) == batch_id).drop(batch_col)


def update_partitions(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                      compare: Sequence[str], partition: str) -> DataFrame:
    """Update matched rows of a stored table and insert new ones, in place.

    ``rows`` has one row per key.  A row whose key is not stored is inserted.
    It replaces the stored row if it comes later in ``order`` and differs in
    one of the ``compare`` columns (NULL equals NULL).  Everything else is
    unchanged.

    The table is stored in folders by ``partition``, a key column such as a
    date.  Only folders with a change are rewritten, and they are swapped in
    when all of them are written; the others keep their files.  Returns for
    every folder ``num_inserted_rows``, ``num_updated_rows`` and
    ``num_unchanged_rows``.
    """
    scratch, schema = run_folder(spark, "update"), rows.schema
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.schema(schema).parquet(f"{scratch}/rows")

    def meet(values: list, columns: Iterable[str]) -> DataFrame:
        """These columns of rows and stored rows side by side, with the change that a row brings."""
        pack = F.struct(*columns)
        new = rows.where(F.col(partition).isin(values)).select(*keys, pack.alias("_new"))
        old = read_partitions(spark, path, schema, partition, values).select(*keys, pack.alias("_old"))
        fields = lambda side, names: F.struct(*[F.col(f"{side}.{c}") for c in names])
        revised = (fields("_new", order) > fields("_old", order)) & ~fields("_new", compare).eqNullSafe(fields("_old", compare))
        change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNotNull() & revised, "updated")
        return new.join(old, list(keys), "full_outer").withColumn("_change", change)

    counts = [F.count_if(F.col("_change") == kind).alias(f"num_{kind}_rows") for kind in ("inserted", "updated")]
    compared = dict.fromkeys([*order, *compare])
    (meet(partition_values(rows, partition), compared).where(F.col("_change").isNotNull()).groupBy(partition).agg(*counts)
     .write.parquet(f"{scratch}/changes"))
    changes = spark.read.parquet(f"{scratch}/changes")
    changed = partition_values(changes, partition)
    if changed or not path_exists(spark, path):
        kept = F.when(F.col("_change").isNotNull(), F.col("_new")).otherwise(F.col("_old"))
        (meet(changed, schema.names).select(kept.alias("_kept")).select("_kept.*").hint("rebalance", partition)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
    totals = spark.read.schema(schema).parquet(path).groupBy(partition).agg(F.count(F.lit(1)).alias("_n"))
    inserted, updated = (F.coalesce(f"num_{kind}_rows", F.lit(0).cast("long")) for kind in ("inserted", "updated"))
    return totals.join(changes, partition, "left").select(
        partition, inserted.alias("num_inserted_rows"), updated.alias("num_updated_rows"),
        (F.col("_n") - inserted - updated).alias("num_unchanged_rows"))
