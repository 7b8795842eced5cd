"""Hourly traffic averages over event-time windows, as a stream.

Readings repeat across consecutive polls, so each (feed, reading time) is
kept once with ``dropDuplicatesWithinWatermark``; the watermark bounds both
that de-duplication state and the window state.  A reading older than the
watermark (the latest reading time seen minus the allowed lateness) is
dropped.

Every micro-batch stores the windows that it changed, with their figures so
far.  The newest figures of a window count, so the last hours of a finished
run are there as well, although no later reading ever closes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierflow.operators.merge import last_per_key
from tierflow.plans import traffic
from tierflow.streaming.refresh import BATCH, reply_stream


def hourly_windows(readings: DataFrame, lateness: str = "2 hours", window: str = "1 hour") -> DataFrame:
    """Per feed and event-time window: readings and mean travel time per km."""
    return (readings.withWatermark("UpdateTime", lateness)
            .dropDuplicatesWithinWatermark(["feed_code", "UpdateTime"])
            .groupBy("feed_code", F.window("UpdateTime", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.avg("TravelTimeLive").alias("avg_time_per_km"),
                 F.avg("JamsLength").alias("avg_jam_length_km"))
            .select("feed_code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_readings", "avg_time_per_km", "avg_jam_length_km"))


def start_hourly_windows(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                         schema: T.StructType, lateness: str = "2 hours",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store changed windows in ``out_dir``, one folder per micro-batch; a replayed batch replaces its own."""

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")

    readings = traffic.bronze_readings(reply_stream(spark, landing_dir, schema, max_files_per_trigger))
    return (hourly_windows(readings, lateness).writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_hourly_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest figures of every window that a stream has stored."""
    stored = spark.read.parquet(out_dir)
    return last_per_key(stored, ["feed_code", "window_start", "window_end"], [BATCH]).drop(BATCH)
