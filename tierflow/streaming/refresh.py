"""Continuous layer refreshes over landed replies with Structured Streaming.

Landed reply files are read as a stream; each micro-batch runs the batch
transforms inside ``foreachBatch`` and writes every layer's rows for that
batch into ``_batch=<id>`` folders, replaced if the batch is replayed.
Traffic silver is stored by date first, so a batch opens only its own dates.
Progress lives in the checkpoint, so a stopped job resumes where it
stopped: a batch that failed half-way is recomputed and overwrites its own
folders, and no landed file is processed into the output twice.

No watermark is set: late rows are kept, because the transforms are
per-row (weather) or keyed merges against silver (traffic), not windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierflow.operators.merge import merge_batch_into, read_or_none
from tierflow.plans import traffic, weather

BATCH = "_batch"


def reply_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet reply files as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _batch_folder(root: str, layer: str, batch_id: int) -> str:
    return f"{root}/{layer}/{BATCH}={batch_id}"


def read_layer(spark: SparkSession, root: str, layer: str, columns: list[str] | None = None,
               schema: T.StructType | None = None) -> DataFrame | None:
    """All batches of a layer written by a refresh, without the batch column.

    ``columns`` puts the columns in a given order (folder partition columns
    are read last otherwise).
    """
    df = read_or_none(spark, f"{root}/{layer}", schema)
    if df is None:
        return None
    df = df.drop(BATCH)
    return df.select(*columns) if columns else df


def compact_layer(spark: SparkSession, root: str, layer: str, target: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write all batches of a layer as one consolidated dataset at a new ``target``.

    Frequent triggers leave many small per-batch files; the copy is
    rebalanced into well-sized files (on ``partition_by`` when given, which
    also partitions the copy).  Nothing is overwritten or deleted: the write
    fails if ``target`` exists, and the batch folders stay for the running
    stream.  Returns the consolidated dataset.
    """
    rows = read_layer(spark, root, layer)
    if rows is None:
        raise ValueError(f"layer {layer!r} has no batches under {root}")
    rows = rows.hint("rebalance", *partition_by) if partition_by else rows.hint("rebalance")
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def read_traffic_silver(spark: SparkSession, root: str) -> DataFrame | None:
    """Silver written by the traffic refresh, columns in reading order."""
    bronze = read_or_none(spark, f"{root}/bronze")
    return read_layer(spark, root, "silver", traffic.READING_COLUMNS, bronze.schema) if bronze else None


# ---------------------------------------------------------------- traffic

def traffic_batch(root: str):
    """foreachBatch body: land readings, merge new minute keys into silver, count."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = traffic.bronze_readings(batch)
        readings.write.mode("overwrite").parquet(_batch_folder(root, "bronze", batch_id))
        bronze = spark.read.parquet(_batch_folder(root, "bronze", batch_id))
        inserted = merge_batch_into(spark, bronze, f"{root}/silver", batch_id, traffic.MERGE_KEY,
                                    [*traffic.BATCH_ORDER, "UpdateTime"], BATCH, partition="date")
        (traffic.counts_per_reply(batch, inserted)
         .write.mode("overwrite").parquet(_batch_folder(root, "merge_counts", batch_id)))

    return run


def merge_traffic_run(spark: SparkSession, replies: DataFrame, root: str, run_id: int) -> DataFrame:
    """One scheduled run of the traffic job without a stream.

    Lands the run's replies, inserts their new minute keys into silver,
    records the run's merge counts and replaces the hourly gold table at
    ``<root>/gold_hourly`` from all of silver.  ``run_id`` must grow from run
    to run (replies are merged in that order); rerunning an id replaces that
    run's rows, so a failed run can simply be repeated.  Returns the run's
    merge counts.
    """
    traffic_batch(root)(replies, run_id)
    traffic.gold_hourly(read_traffic_silver(spark, root)).write.mode("overwrite").parquet(f"{root}/gold_hourly")
    return spark.read.parquet(_batch_folder(root, "merge_counts", run_id))


def start_traffic_refresh(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                          schema: T.StructType, max_files_per_trigger: int | None = None,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the traffic bronze-to-silver refresh; silver is ``<root>/silver``."""
    writer = (reply_stream(spark, landing_dir, schema, max_files_per_trigger)
              .writeStream.foreachBatch(traffic_batch(root)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "0 seconds")
    return writer.start()


# ---------------------------------------------------------------- weather

def weather_batch(root: str):
    """foreachBatch body: bronze and quarantine, silver, then both gold tables."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bronze_dir = _batch_folder(root, "bronze", batch_id)
        weather.land_bronze(batch, bronze_dir, _batch_folder(root, "bronze_rejected", batch_id), mode="overwrite")
        silver_dir = _batch_folder(root, "silver", batch_id)
        weather.silver_frame(spark.read.parquet(bronze_dir)).write.mode("overwrite").parquet(silver_dir)
        silver = spark.read.parquet(silver_dir)
        weather.gold_metric_frame(silver).write.mode("overwrite").parquet(
            _batch_folder(root, "gold_metric", batch_id))
        weather.gold_imperial_frame(silver).write.mode("overwrite").parquet(
            _batch_folder(root, "gold_imperial", batch_id))

    return run


def start_weather_refresh(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                          schema: T.StructType, max_files_per_trigger: int | None = None,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the weather layer refresh; gold tables are ``<root>/gold_metric`` and ``gold_imperial``."""
    writer = (reply_stream(spark, landing_dir, schema, max_files_per_trigger)
              .writeStream.foreachBatch(weather_batch(root)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "0 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to drain its input, then surface any failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
