"""Every value a traffic minute has had, and when it was the current one.

Polls repeat the readings of the last hour, often with revised values.  The
history holds one row per minute key and version.  It is stored by date, and
each version keeps the polls that showed it.  Polls can therefore be added
in any order and in any number of runs: a late poll that falls inside a
version splits it where it should.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.operators.merge import keys_present, last_per_key, partition_values, path_exists, read_partitions
from tierflow.plans.traffic import BATCH_ORDER, MERGE_KEY, READING_COLUMNS, RECORD_SCHEMA, SILVER_SCHEMA, bronze_readings
from tierflow.session import run_folder
from tierflow.tables import read_table

FIELDS = RECORD_SCHEMA.names
POLL = T.StructType([SILVER_SCHEMA[c] for c in BATCH_ORDER])
STATE_SCHEMA = T.StructType([SILVER_SCHEMA[c] for c in [*MERGE_KEY, *FIELDS]]).add("poll", POLL)
HISTORY_SCHEMA = T.StructType(
    [SILVER_SCHEMA[c] for c in MERGE_KEY]
    + [T.StructField("version", T.LongType()), T.StructField("change_type", T.StringType()),
       T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
    + [SILVER_SCHEMA[c] for c in FIELDS] + [T.StructField("polls", T.ArrayType(POLL))])


def polled_states(readings: DataFrame) -> DataFrame:
    """The reading that each poll shows for each minute key; repeated deliveries of a poll are one."""
    shown = last_per_key(readings.where(keys_present(MERGE_KEY)).select(*READING_COLUMNS), [*MERGE_KEY, *BATCH_ORDER], ["UpdateTime"])
    return shown.select(*MERGE_KEY, *FIELDS, F.struct(*BATCH_ORDER).alias("poll"))


def versions(states: DataFrame) -> DataFrame:
    """Number the runs of equal states of each minute key in the order of the polls.

    A run ends when any field changes (NULL equals NULL), also if an older
    value returns.  A window holds the polls of one minute of one feed.
    """
    in_order = Window.partitionBy(*MERGE_KEY).orderBy("poll")
    fields = F.struct(*FIELDS)
    marked = states.withColumn("_changed", (~fields.eqNullSafe(F.lag(fields).over(in_order))).cast("long"))
    numbered = marked.withColumn("version", F.sum("_changed").over(in_order))
    runs = numbered.groupBy(*MERGE_KEY, "version").agg(
        F.sort_array(F.collect_list("poll")).alias("polls"), F.first(fields).alias("_fields"))
    since = F.col("polls")[0]["fetched_at"]
    return runs.select(
        *MERGE_KEY, "version", F.when(F.col("version") == 1, "insert").otherwise("update").alias("change_type"),
        since.alias("valid_from"), F.lead(since).over(Window.partitionBy(*MERGE_KEY).orderBy("version")).alias("valid_to"),
        "_fields.*", "polls")


def extend_history(spark: SparkSession, responses: DataFrame, path: str) -> None:
    """Add landed polls to the history stored at ``path``; a missing table counts as empty.

    Polls that the history holds already change nothing.  Only dates with a
    new poll are rewritten.
    """
    scratch = run_folder(spark, "reading-history")
    polled_states(bronze_readings(responses)).write.parquet(scratch)
    states = spark.read.schema(STATE_SCHEMA).parquet(scratch)

    def stored(dates: list) -> DataFrame:
        rows = read_partitions(spark, path, HISTORY_SCHEMA, "date", dates)
        return rows.select(*MERGE_KEY, *FIELDS, F.explode("polls").alias("poll"))

    def new(dates: list) -> DataFrame:
        return states.where(F.col("date").isin(dates)).join(stored(dates), [*MERGE_KEY, "poll"], "left_anti")

    changed = partition_values(new(partition_values(states, "date")), "date")
    if changed or not path_exists(spark, path):
        (versions(stored(changed).unionByName(new(changed))).hint("rebalance", "date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history without the lists of polls."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*[c for c in HISTORY_SCHEMA.names if c != "polls"])


def traffic_reading_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the history of all landed polls and return it."""
    path = run_folder(spark, "traffic") + "/reading_history"
    extend_history(spark, read_table(spark, sf_dir, "traffic_responses"), path)
    return read_history(spark, path)
