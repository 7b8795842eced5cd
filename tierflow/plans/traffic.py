"""City live-traffic readings: landing, minute-keyed merges and hourly profiles.

Each poll reply holds a list of readings; consecutive polls repeat the
readings of the last hour, so silver keeps one reading per minute key
``(feed_code, date, hour, minute)``.  A batch is one landed reply, applied
in ``(fetched_at, response_id)`` order.

Merging replies one at a time would be a driver loop over batches.  The
jobs below compute the same final result in one pass: the reading a key
keeps is the one of the earliest (or, for upserts, latest) batch holding
that key, which is a per-key ``min``/``max`` over ``(fetched_at,
response_id, UpdateTime)``.  The per-batch operator in
:mod:`tierflow.operators.merge` serves the streaming job, where batches
really arrive one after another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.temporal import (
    epoch_ms_to_timestamp, epoch_seconds_date, epoch_seconds_hour, epoch_seconds_minute)
from tierflow.operators.copies import COPIES, count_copies, spread_copies
from tierflow.operators.flatten import is_well_formed, spread, with_parsed
from tierflow.operators.merge import first_per_key, keys_present, last_per_key, update_partitions
from tierflow.session import run_folder, run_namespace
from tierflow.sinks import tables
from tierflow.tables import read_table

D, L = T.DoubleType(), T.LongType()

# Declared schema of one reading in a poll reply (keys are case-sensitive).
RECORD_SCHEMA = T.StructType([
    T.StructField("JamsDelay", D), T.StructField("TrafficIndexLive", L), T.StructField("JamsLength", D),
    T.StructField("JamsCount", L), T.StructField("TrafficIndexWeekAgo", L),
    T.StructField("UpdateTimeWeekAgo", L), T.StructField("TravelTimeLive", D),
    T.StructField("TravelTimeHistoric", D), T.StructField("UpdateTime", L),
])
POLL_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(RECORD_SCHEMA)), T.StructField("feed", T.StringType())])

MERGE_KEY = ["feed_code", "date", "hour", "minute"]
BATCH_ORDER = ["fetched_at", "response_id"]
SILVER_SCHEMA = T.StructType(
    [T.StructField("response_id", L), T.StructField("feed_code", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
     *[T.StructField(f.name, T.TimestampType() if f.name.startswith("UpdateTime") else f.dataType) for f in RECORD_SCHEMA.fields],
     T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType()), T.StructField("minute", T.IntegerType())])
READING_COLUMNS = SILVER_SCHEMA.names
POSITION = "_position"


def bronze_readings(responses: DataFrame, keep_position: bool = False) -> DataFrame:
    """One typed row per reading of every usable 200 reply (re-landed copies repeat).

    Epoch milliseconds become timestamps truncated to whole seconds; date,
    hour and minute are the UTC calendar parts of ``UpdateTime``.  With
    ``keep_position`` the reading's index in its reply is kept, which tells
    a re-landed copy's readings from genuinely repeated readings.
    """
    ok = spread(responses).where(F.col("http_status") == 200).select("response_id", "feed_code", "fetched_at", "body")
    usable = (with_parsed(ok, "body", POLL_SCHEMA, "poll")
              .where(is_well_formed("body", F.col("poll")) & F.col("poll.data").isNotNull()))
    exploded = usable.select("response_id", "feed_code", "fetched_at",
                             F.posexplode("poll.data").alias(POSITION, "r"))
    secs = F.floor(F.col("r.UpdateTime") / 1000)
    cols = [
        "response_id", "feed_code", "fetched_at",
        *[F.col(f"r.{f}").alias(f) for f in ("JamsDelay", "TrafficIndexLive", "JamsLength", "JamsCount",
                                              "TrafficIndexWeekAgo")],
        epoch_ms_to_timestamp("r.UpdateTimeWeekAgo").alias("UpdateTimeWeekAgo"),
        *[F.col(f"r.{f}").alias(f) for f in ("TravelTimeLive", "TravelTimeHistoric")],
        epoch_ms_to_timestamp("r.UpdateTime").alias("UpdateTime"),
        epoch_seconds_date(secs).alias("date"),
        epoch_seconds_hour(secs).cast("int").alias("hour"),
        epoch_seconds_minute(secs).cast("int").alias("minute"),
    ]
    if keep_position:
        cols.append(POSITION)
    return exploded.select(*cols)


def silver_first_arrival(readings: DataFrame) -> DataFrame:
    """Silver after an insert-only, de-duplicating merge of every batch in order.

    Each key keeps the reading of the earliest batch holding it (smallest
    ``UpdateTime`` inside that batch); NULL-key readings are never inserted.
    """
    return first_per_key(readings.where(keys_present(MERGE_KEY)).select(*READING_COLUMNS),
                         MERGE_KEY, [*BATCH_ORDER, "UpdateTime"])


def silver_latest(readings: DataFrame) -> DataFrame:
    """Per key the reading of the latest batch holding it, and of those the one with
    the largest ``UpdateTime``; NULL-key readings are dropped."""
    return last_per_key(readings.where(keys_present(MERGE_KEY)).select(*READING_COLUMNS),
                        MERGE_KEY, [*BATCH_ORDER, "UpdateTime"])


def update_silver(spark: SparkSession, responses: DataFrame, silver_path: str,
                  compare: Sequence[str] = tuple(RECORD_SCHEMA.names)) -> DataFrame:
    """Bring the silver table at ``silver_path`` up to date; return the changes per date.

    New minute keys are inserted, and a stored reading is replaced when a
    later batch brought other values of the ``compare`` columns.  Silver is
    stored by date, dates without a change keep their files, and a missing
    table counts as empty.
    """
    changes = update_partitions(spark, silver_path, silver_latest(bronze_readings(responses)), MERGE_KEY,
                                [*BATCH_ORDER, "UpdateTime"], compare, "date")
    affected = (F.col("num_inserted_rows") + F.col("num_updated_rows")).alias("num_affected_rows")
    return changes.select("*", affected, F.lit(0).cast("bigint").alias("num_deleted_rows"))


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """A silver table stored by date, columns in reading order."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(*READING_COLUMNS)


def silver_plain_merge(readings_with_position: DataFrame) -> DataFrame:
    """Silver after a plain insert-when-not-matched merge of every batch.

    A non-NULL key keeps all readings of the earliest batch holding it;
    duplicates inside that batch stay.  Re-landed copies share
    ``(response_id, position)``, so each reading of the winning reply is
    kept once.  NULL-key readings match nothing and are inserted by every
    batch, copies included.

    Copies of a reading are first counted (partial aggregation), so however
    often a reply was re-landed it is one row in the window over merge keys.
    NULL-key readings are windowed by ``(response_id, position)`` instead of
    meeting in one NULL partition, then re-expanded to all their copies.
    """
    counted = count_copies(readings_with_position.select(*READING_COLUMNS, POSITION))
    keyed = keys_present(MERGE_KEY)
    salt = [F.when(keyed, F.lit(0)).otherwise(F.col("response_id")).alias("_salt_reply"),
            F.when(keyed, F.lit(0)).otherwise(F.col(POSITION)).alias("_salt_position")]
    by_key = Window.partitionBy(*MERGE_KEY, "_salt_reply", "_salt_position")
    marked = counted.select("*", *salt).withColumn("_first", F.min(F.struct(*BATCH_ORDER)).over(by_key))
    kept = (marked.where(~keyed | (F.struct(*BATCH_ORDER) == F.col("_first")))
            .withColumn(COPIES, F.when(keyed, F.lit(1)).otherwise(F.col(COPIES))))
    return spread_copies(kept.select(*READING_COLUMNS, COPIES), READING_COLUMNS)


def counts_per_reply(responses: DataFrame, inserted: DataFrame) -> DataFrame:
    """Merge counts per distinct reply from the rows the merge inserted.

    Every landed reply gets a row, 0 when it added nothing; merges only
    insert, so affected equals inserted and nothing is updated or deleted.
    """
    per_reply = inserted.groupBy("response_id").agg(F.count(F.lit(1)).alias("inserted"))
    n = F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint")
    return (responses.select("response_id").distinct()
            .join(per_reply, "response_id", "left")
            .select("response_id", n.alias("num_inserted_rows"), n.alias("num_affected_rows"),
                    F.lit(0).cast("bigint").alias("num_deleted_rows"),
                    F.lit(0).cast("bigint").alias("num_updated_rows")))


def merge_counts(responses: DataFrame, readings: DataFrame) -> DataFrame:
    """Per distinct reply: rows the de-duplicating merge of all batches inserted for it
    (each key is credited to the first batch holding it)."""
    return counts_per_reply(responses, silver_first_arrival(readings))


def late_readings(silver: DataFrame, threshold_hours: float = 1.0) -> DataFrame:
    """Per feed: silver readings that first arrived more than ``threshold_hours``
    after their reading time, and the worst delay in hours."""
    delay_s = (F.unix_micros("fetched_at") - F.unix_micros("UpdateTime")) / 1_000_000
    return (silver.select("feed_code", delay_s.alias("delay_s"))
            .groupBy("feed_code")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count_if(F.col("delay_s") > threshold_hours * 3600).alias("n_late"),
                 (F.max("delay_s") / 3600.0).alias("max_delay_hours")))


def daily_coverage(silver: DataFrame) -> DataFrame:
    """Per feed and day: minute keys in silver and the first and last reading."""
    return (silver.groupBy("feed_code", "date")
            .agg(F.count(F.lit(1)).alias("n_minutes"),
                 F.min("UpdateTime").alias("first_reading"),
                 F.max("UpdateTime").alias("last_reading")))


def jam_episodes(silver: DataFrame, lowest_index: int = 50, longest_pause_minutes: int = 15) -> DataFrame:
    """Each feed's traffic jams: unbroken runs of readings with a high traffic index.

    A lower or NULL index ends a run, and so does a pause that is too long.
    Runs are found within each day of a feed, which has at most one reading a
    minute, and then joined across midnight.  That second step sees only the
    runs at the edges of a day, so even a feed that holds most readings never
    meets in one task.
    """
    rows = silver.select("feed_code", "date", "UpdateTime", "TrafficIndexLive", "JamsLength",
                         F.coalesce(F.col("TrafficIndexLive") >= lowest_index, F.lit(False)).alias("high"))
    in_reach = lambda since: F.coalesce(F.unix_micros("UpdateTime") - F.unix_micros(since) <= longest_pause_minutes * 60_000_000, F.lit(False))
    # What the day before ended with; one row per feed and day.
    days = rows.groupBy("feed_code", "date").agg(F.max(F.struct("UpdateTime", "high")).alias("last"))
    days = days.select("feed_code", "date", F.lag("last").over(Window.partitionBy("feed_code").orderBy("date")).alias("before"))
    day = Window.partitionBy("feed_code", "date").orderBy("UpdateTime")
    near = (rows.withColumns({"previous": F.lag(F.struct("UpdateTime", "high")).over(day), "is_last": F.lead("UpdateTime").over(day).isNull()})
            .join(days, ["feed_code", "date"]))
    joined = near.select("*", (F.col("previous.high") & in_reach("previous.UpdateTime")).alias("goes_on"),
                         (F.col("previous").isNull() & F.col("before.high") & in_reach("before.UpdateTime")).alias("from_before"))
    run = F.sum(F.when(F.coalesce("goes_on", F.lit(False)), 0).otherwise(1)).over(day)
    pieces = joined.withColumn("run", run).where("high").groupBy("feed_code", "date", "run").agg(
        F.min("UpdateTime").alias("started_at"), F.max("UpdateTime").alias("ended_at"), F.count(F.lit(1)).alias("n_readings"),
        F.max("TrafficIndexLive").alias("peak_index"), F.max("JamsLength").alias("max_jam_length_km"),
        F.max(F.coalesce("from_before", F.lit(False))).alias("from_before"), F.max("is_last").alias("is_last"))
    edge = F.col("from_before") | F.col("is_last")
    own_start = F.when(~F.col("from_before"), F.col("started_at"))
    in_order = Window.partitionBy("feed_code").orderBy("started_at")
    across = pieces.where(edge).withColumn("started_at", F.last(own_start, ignorenulls=True).over(in_order))
    return (across.unionByName(pieces.where(~edge)).groupBy("feed_code", "started_at")
            .agg(F.max("ended_at").alias("ended_at"), F.sum("n_readings").alias("n_readings"),
                 F.max("peak_index").alias("peak_index"), F.max("max_jam_length_km").alias("max_jam_length_km")))


def gold_hourly(silver: DataFrame) -> DataFrame:
    """Hour-of-day profile per feed, all dates pooled."""
    return (silver.groupBy("feed_code", "hour")
            .agg(F.avg("TravelTimeLive").alias("avg_time_per_km"),
                 F.avg("JamsLength").alias("avg_jam_length_km")))


def in_profile_order(gold: DataFrame) -> DataFrame:
    return gold.orderBy("feed_code", "hour")


def publish_catalog(spark: SparkSession, responses: DataFrame, namespace: str, bronze_path: str,
                    namespace_location: str | None = None) -> DataFrame:
    """Publish the three layers as catalog tables and return gold read back.

    Bronze is an external table at ``bronze_path`` (its files survive a
    ``DROP TABLE``), silver a managed table, and gold is replaced from the
    hourly-profile query.  Every write replaces, so a rerun gives the same
    tables.
    """
    tables.create_namespace(spark, namespace, namespace_location)
    bronze_table, silver_table, gold_table = (f"{namespace}.{t}" for t in
                                              ("traffic_bronze", "traffic_silver", "traffic_gold"))
    tables.overwrite_external(bronze_readings(responses), bronze_table, bronze_path)
    tables.overwrite_managed(silver_first_arrival(spark.table(bronze_table)), silver_table)
    tables.overwrite_managed(gold_hourly(spark.table(silver_table)), gold_table)
    return spark.table(gold_table)


# ---------------------------------------------------------------- jobs over an input folder

def _responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "traffic_responses")


def _silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver_first_arrival(bronze_readings(_responses(spark, sf_dir)))


def traffic_bronze_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append readings to a bronze folder and return them."""
    path = run_folder(spark, "traffic") + "/bronze"
    bronze_readings(_responses(spark, sf_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def traffic_silver_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all landed batches into an empty silver; record per-batch counts beside it."""
    root = run_folder(spark, "traffic")
    responses = _responses(spark, sf_dir)
    silver_first_arrival(bronze_readings(responses)).write.mode("append").parquet(f"{root}/silver")
    silver = spark.read.parquet(f"{root}/silver")
    counts_per_reply(responses, silver).write.mode("overwrite").parquet(f"{root}/silver_merge_counts")
    return silver


def traffic_merge_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    responses = _responses(spark, sf_dir)
    return merge_counts(responses, bronze_readings(responses))


def traffic_plain_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver_plain_merge(bronze_readings(_responses(spark, sf_dir), keep_position=True))


def traffic_silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all batches into silver, each reading with the batch that brought it last, and return silver."""
    path = run_folder(spark, "traffic") + "/silver_latest"
    everything = [c for c in READING_COLUMNS if c not in MERGE_KEY]
    update_silver(spark, _responses(spark, sf_dir), path, everything)
    return read_silver(spark, path)


def traffic_late_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return late_readings(_silver(spark, sf_dir))


def traffic_daily_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_coverage(_silver(spark, sf_dir))


def traffic_jam_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jam_episodes(_silver(spark, sf_dir))


def traffic_gold_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the managed gold table with the hourly profile; return it ordered."""
    root = run_folder(spark, "traffic")
    namespace = run_namespace(root, "traffic_layers")
    tables.create_namespace(spark, namespace, f"{root}/{namespace}.db")
    tables.overwrite_managed(gold_hourly(_silver(spark, sf_dir)), f"{namespace}.traffic_gold")
    return in_profile_order(spark.table(f"{namespace}.traffic_gold"))


def traffic_catalog_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish bronze, silver and gold as catalog tables in a namespace of this run."""
    root = run_folder(spark, "traffic")
    namespace = run_namespace(root, "traffic_layers")
    return publish_catalog(spark, _responses(spark, sf_dir), namespace, f"{root}/bronze_external",
                           f"{root}/{namespace}.db")
