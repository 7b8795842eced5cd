"""Hourly weather history: from requests over landed replies to one bronze table.

The history service answers for one location and one local day; a reply
lists its days, and each day its hours.  Replies overlap, arrive in any order
and are asked for again, so an hour may come in several replies with other
values.  The hour of the reply fetched last counts.

:func:`backfill_history` keeps the replies as fetched, puts those that cannot
be used into quarantine, and brings the stored hourly table up to date.
:func:`retry_list` names the requests that still lack a usable reply, and
:func:`fetch_missing` sends just those, so a stopped download goes on where
it stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.operators.merge import last_per_key, read_or_none, update_partitions
from tierflow.plans import weather
from tierflow.session import run_folder
from tierflow.sources import http
from tierflow.tables import read_table

D, L, S = T.DoubleType(), T.LongType(), T.StringType()
# Declared schema of the parts of a history reply that the hourly table needs.
HOUR_SCHEMA = (T.StructType().add("time_epoch", L).add("time", S).add("temp_c", D).add("humidity", L).add("precip_mm", D)
               .add("wind_kph", D).add("gust_kph", D).add("condition", T.StructType().add("text", S)))
DAY_SCHEMA = T.StructType().add("hour", T.ArrayType(HOUR_SCHEMA))
# A day as the service sends it; its nested values are stored as they are.
DAY_RECORD_SCHEMA = (T.StructType().add("date", S)
                     .add("day", T.StructType().add("maxtemp_c", D).add("mintemp_c", D).add("totalprecip_mm", D)
                          .add("condition", T.StructType().add("text", S).add("code", L)))
                     .add("astro", T.StructType().add("sunrise", S).add("sunset", S)).add("hour", T.ArrayType(HOUR_SCHEMA)))
ACCEPTED_PARTS = ("reply.location", "reply.forecast.forecastday")

HOUR_KEY = ["location_id", "observed_at"]
HOURLY_COLUMNS = [*HOUR_KEY, "local_time", "temp_c", "humidity", "precip_mm", "wind_kph", "gust_kph", "condition", "reply_id"]
#: Of several elements for one hour, the last one in this order counts.
ARRIVAL = ["fetched_at", "reply_id", "day_place", "hour_place"]
REPLY_SCHEMA = (T.StructType().add("reply_id", L).add("location_id", L).add("dt", T.DateType())
                .add("fetched_at", T.TimestampType()).add("http_status", T.IntegerType()).add("body", S))


def classify_history(replies: DataFrame, day_schema: T.StructType = DAY_SCHEMA) -> DataFrame:
    """Add the parsed ``reply`` and its ``outcome`` to landed history replies."""
    schema = (T.StructType().add("location", T.StructType().add("name", S))
              .add("forecast", T.StructType().add("forecastday", T.ArrayType(day_schema))))
    return weather.classify_replies(replies, schema, ACCEPTED_PARTS)


def hourly_rows(classified: DataFrame) -> DataFrame:
    """One row per location and hour found in the accepted replies, with its place in :data:`ARRIVAL`."""
    days = classified.where(F.col("outcome") == weather.ACCEPTED).select(
        "location_id", "fetched_at", "reply_id", F.posexplode("reply.forecast.forecastday").alias("day_place", "day"))
    hours = days.select("location_id", "fetched_at", "reply_id", "day_place", F.posexplode("day.hour").alias("hour_place", "h"))
    rows = hours.where(F.col("h.time_epoch").isNotNull()).select(
        "location_id", F.timestamp_seconds("h.time_epoch").alias("observed_at"), F.col("h.time").alias("local_time"),
        *[f"h.{c}" for c in ("temp_c", "humidity", "precip_mm", "wind_kph", "gust_kph")], F.col("h.condition.text").alias("condition"),
        *ARRIVAL)
    return last_per_key(rows, HOUR_KEY, ARRIVAL)


def backfill_history(spark: SparkSession, replies: DataFrame, root: str) -> DataFrame:
    """Bring the hourly table under ``root`` up to date with newly fetched replies; return it.

    Unusable replies are appended to ``<root>/rejected`` with the reason.  The
    table is stored by month, and only months with a new or revised hour are
    rewritten.  Replies may come in any number of runs, in any order and more
    than once: the table stays the same.
    """
    classified = (classify_history(replies).select("reply_id", "location_id", "dt", "fetched_at", "http_status", "outcome", "reply")
                  .persist(StorageLevel.DISK_ONLY))
    try:
        (classified.where(F.col("outcome") != weather.ACCEPTED)
         .select("reply_id", "location_id", "dt", "fetched_at", "http_status", F.col("outcome").alias("reason"))
         .write.mode("append").parquet(f"{root}/rejected"))
        rows = hourly_rows(classified).withColumn("month", F.trunc("observed_at", "month"))
        update_partitions(spark, f"{root}/hourly", rows, ["month", *HOUR_KEY], ARRIVAL, ARRIVAL, "month")
    finally:
        classified.unpersist()
    return spark.read.schema(rows.schema).parquet(f"{root}/hourly").select(*HOURLY_COLUMNS)


def retry_list(locations: DataFrame, replies: DataFrame, start: str = "2025-01-01", end: str = "2025-03-31") -> DataFrame:
    """The requests of a date range that have no usable reply, with what happened so far.

    ``n_failed`` counts the replies so far and ``last_status`` is the status
    of the last one; a request that was never sent has 0 and NULL.
    """
    in_range = replies.where(F.col("dt").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    # Copies of a reply agree in everything, so any of them will do.
    each = (classify_history(in_range).groupBy("location_id", "dt", "reply_id")
            .agg(F.max(F.col("outcome") == weather.ACCEPTED).alias("done"), F.max(F.struct("fetched_at", "reply_id", "http_status")).alias("last")))
    state = (each.groupBy("location_id", F.col("dt").alias("obs_date"))
             .agg(F.max("done").alias("done"), F.count(F.lit(1)).alias("n"), F.max("last").alias("last")))
    requests = weather.request_fanout(locations, start, end).select("location_id", "obs_date", "params")
    return (requests.join(state, ["location_id", "obs_date"], "left").where(~F.coalesce("done", F.lit(False)))
            .select("location_id", "obs_date", "params", F.coalesce("n", F.lit(0).cast("long")).alias("n_failed"),
                    F.col("last.http_status").alias("last_status")))


def fetch_missing(spark: SparkSession, locations: DataFrame, root: str, endpoint: str, start: str, end: str,
                  transport: http.Transport = http.urllib_transport, concurrency: int = 8, backoff_s: float = 1.0) -> DataFrame:
    """Send the requests that lack a usable reply and bring the hourly table up to date; return it.

    Replies are kept under ``<root>/replies``, one folder per run, before
    anything reads them.  A run that stops half-way can simply be repeated.
    A request without an answer has status 0.
    """
    known = read_or_none(spark, f"{root}/replies", REPLY_SCHEMA)
    todo = retry_list(locations, known if known is not None else spark.createDataFrame([], REPLY_SCHEMA), start, end)
    todo = todo.select("location_id", "obs_date", F.xxhash64("location_id", "obs_date").alias("request_id"),
                       F.concat(F.lit(f"{endpoint}?"), "params").alias("url"))
    requests = run_folder(spark, "history-requests")
    todo.write.parquet(requests)
    todo = spark.read.parquet(requests)
    fetched = http.fetch_json(todo, transport, backoff_s=backoff_s, concurrency=concurrency).withColumn("fetched_at", F.current_timestamp())
    landing = f"{root}/replies/run={requests.rsplit('-', 1)[-1]}"
    (fetched.join(todo.drop("url"), "request_id").select(
        F.xxhash64("request_id", "fetched_at").alias("reply_id"), "location_id", F.col("obs_date").alias("dt"), "fetched_at",
        F.coalesce("status", F.lit(0)).alias("http_status"), "body")
     .write.parquet(landing))
    return backfill_history(spark, spark.read.parquet(landing), root)


def hourly_series(live: DataFrame, history: DataFrame) -> DataFrame:
    """Mean temperature and humidity per location and UTC hour: live values where an hour has any, else history.

    ``live`` has ``last_updated`` and ``history`` has ``observed_at``.
    """
    def values(rows: DataFrame, time: str, source: str) -> DataFrame:
        return rows.where(F.col("temp_c").isNotNull()).select(
            "location_id", F.date_trunc("hour", time).alias("hour_start"), F.lit(source).alias("source"), "temp_c", "humidity")

    means = [F.count(F.lit(1)).alias("n_values"), F.avg("temp_c").alias("avg_temp_c"), F.avg("humidity").alias("avg_humidity")]
    per_source = (values(live, "last_updated", "live").unionByName(values(history, "observed_at", "history"))
                  .groupBy("location_id", "hour_start", "source").agg(*means))
    # "live" sorts after "history", so the greatest row of an hour is the live one if there is one.
    best = F.max(F.struct("source", "n_values", "avg_temp_c", "avg_humidity")).alias("best")
    return per_source.groupBy("location_id", "hour_start").agg(best).select("location_id", "hour_start", "best.*")


def store_day_records(spark: SparkSession, replies: DataFrame, path: str) -> DataFrame:
    """Bring the stored day records at ``path`` up to date with newly fetched replies; return them.

    One row per location and date, from the reply fetched last.  ``day``,
    ``astro`` and the list ``hour`` stay nested, so a reader of one field
    scans that field alone.
    """
    days = (classify_history(replies, DAY_RECORD_SCHEMA).where(F.col("outcome") == weather.ACCEPTED)
            .select("location_id", "fetched_at", "reply_id", F.posexplode("reply.forecast.forecastday").alias("day_place", "record"))
            .select("location_id", F.to_date(F.try_to_timestamp("record.date", F.lit("yyyy-MM-dd"))).alias("date"),
                    "record.day", "record.astro", "record.hour", *ARRIVAL[:3]))
    rows = last_per_key(days.where(F.col("date").isNotNull()), ["location_id", "date"], ARRIVAL[:3])
    rows = rows.withColumn("month", F.trunc("date", "month"))
    update_partitions(spark, path, rows, ["month", "location_id", "date"], ARRIVAL[:3], ARRIVAL[:3], "month")
    return spark.read.schema(rows.schema).parquet(path).select("location_id", "date", "day", "astro", "hour", "reply_id")


def monthly_climate(day_records: DataFrame) -> DataFrame:
    """Per location and month: temperature extremes, the hottest day, rainfall and wet days."""
    highest = F.when(F.col("day.maxtemp_c").isNotNull(), F.struct("day.maxtemp_c", -F.unix_date("date")))
    return (day_records.where(F.col("day").isNotNull())
            .groupBy("location_id", F.trunc("date", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.min("day.mintemp_c").alias("min_temp_c"), F.max(highest).alias("highest"),
                 F.sum("day.totalprecip_mm").alias("total_precip_mm"), F.count_if(F.col("day.totalprecip_mm") > 0).alias("wet_days"))
            .select("location_id", "month_start", "n_days", "min_temp_c", F.col("highest")["maxtemp_c"].alias("max_temp_c"),
                    F.date_from_unix_date(-F.col("highest")["col2"]).alias("hottest_date"), "total_precip_mm", "wet_days"))


# ---------------------------------------------------------------- jobs over an input folder

def weather_history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep all fetched replies and build the hourly bronze table from them."""
    root = run_folder(spark, "weather-history")
    read_table(spark, sf_dir, "weather_history_replies").write.parquet(f"{root}/replies")
    return backfill_history(spark, spark.read.parquet(f"{root}/replies"), root)


def weather_history_retry_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    return retry_list(read_table(spark, sf_dir, "weather_locations"), read_table(spark, sf_dir, "weather_history_replies"))


def weather_hourly_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    live = weather.observation_dedup(read_table(spark, sf_dir, "weather_responses"))
    return hourly_series(live, hourly_rows(classify_history(read_table(spark, sf_dir, "weather_history_replies"))))


def weather_history_day_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    replies = read_table(spark, sf_dir, "weather_history_replies")
    return store_day_records(spark, replies, run_folder(spark, "weather-history") + "/days")


def weather_monthly_climate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return monthly_climate(weather_history_day_records(spark, sf_dir))
