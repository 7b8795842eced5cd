"""Weather observations through bronze, silver and gold layers.

Landed replies of a current-weather API are parsed with a declared schema
and flattened to 39 leaf columns (bronze).  Silver gives the columns
readable names and keeps complete rows.  Gold publishes two 20-column
tables, one in metric and one in imperial units, with calendar parts of the
local time and a day-or-night label.

Each layer is a lazy DataFrame function, so analytic queries compose them
into one Spark job; the ``publish_*``/``land_*`` functions write a layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.conditional import day_or_night
from tierflow.functions.naming import display_name, gold_display_name, qcol, snake_name
from tierflow.functions.temporal import epoch_seconds_date, parse_wall_clock
from tierflow.operators import profiling
from tierflow.operators.fields import field_inventory
from tierflow.operators.flatten import is_well_formed, leaf_columns, leaf_paths, spread, with_parsed
from tierflow.session import run_folder
from tierflow.sinks import jdbc
from tierflow.tables import read_table

D, L, S = T.DoubleType(), T.LongType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


AIR_QUALITY_SCHEMA = _struct(
    ("co", D), ("no2", D), ("o3", D), ("so2", D), ("pm2_5", D), ("pm10", D),
    ("us-epa-index", L), ("gb-defra-index", L),
)

# Declared schema of one current-weather reply.
REPLY_SCHEMA = _struct(
    ("location", _struct(
        ("name", S), ("region", S), ("country", S), ("lat", D), ("lon", D), ("tz_id", S),
        ("localtime_epoch", L), ("localtime", S),
    )),
    ("current", _struct(
        ("last_updated_epoch", L), ("last_updated", S), ("temp_c", D), ("temp_f", D), ("is_day", L),
        ("condition", _struct(("text", S), ("icon", S), ("code", L))),
        ("wind_mph", D), ("wind_kph", D), ("wind_degree", L), ("wind_dir", S),
        ("pressure_mb", D), ("pressure_in", D), ("precip_mm", D), ("precip_in", D),
        ("humidity", L), ("cloud", L), ("feelslike_c", D), ("feelslike_f", D),
        ("windchill_c", D), ("windchill_f", D), ("heatindex_c", D), ("heatindex_f", D),
        ("dewpoint_c", D), ("dewpoint_f", D), ("vis_km", D), ("vis_miles", D), ("uv", D),
        ("gust_mph", D), ("gust_kph", D),
        ("air_quality", AIR_QUALITY_SCHEMA),
    )),
)

# Observation leaves only: air quality is kept out of bronze.
_OBSERVATION_SCHEMA = _struct(
    ("location", REPLY_SCHEMA["location"].dataType),
    ("current", T.StructType([f for f in REPLY_SCHEMA["current"].dataType.fields if f.name != "air_quality"])),
)
BRONZE_PATHS = [p for p, _ in leaf_paths(_OBSERVATION_SCHEMA)]
BRONZE_COLUMNS = [p.replace(".", "_") for p in BRONZE_PATHS]
AIR_QUALITY_COLUMNS = [f"current_air_quality_{f.name}" for f in AIR_QUALITY_SCHEMA.fields]

# Gold column order of the two published tables (storage names).
GOLD_SHARED_HEAD = ["location", "region", "country", "timezone_id", "localtime",
                    "year", "month", "day", "hour", "minute", "is_day_or_night", "condition"]
GOLD_METRIC_TAIL = ["temperature_c", "humidity_pct", "feelslike_c", "precipitation_mm",
                    "wind_speed_kph", "wind_pressure_mb", "gust_kph", "wind_direction"]
GOLD_IMPERIAL_TAIL = ["temperature_f", "humidity_pct", "feelslike_f", "precipitation_in",
                      "wind_speed_mph", "wind_pressure_in", "gust_mph", "wind_direction"]
METRIC_COLUMNS = GOLD_SHARED_HEAD + GOLD_METRIC_TAIL
IMPERIAL_COLUMNS = GOLD_SHARED_HEAD + GOLD_IMPERIAL_TAIL
CALENDAR_COLUMNS = ["year", "month", "day", "hour", "minute"]

ACCEPTED = "accepted"


# ---------------------------------------------------------------- naming

def silver_display_names() -> list[str]:
    return [display_name(p) for p in BRONZE_PATHS]


def silver_columns() -> list[str]:
    names = [snake_name(d) for d in silver_display_names()]
    if len(set(names)) != len(names):
        raise ValueError("two bronze columns map to one silver name")
    return names


def gold_name_of(silver_display: str) -> str:
    return snake_name(gold_display_name(silver_display))


def gold_display_names(columns: list[str]) -> list[str]:
    """Readable names of gold storage columns, used when publishing outside the lake."""
    by_snake = {gold_name_of(d): gold_display_name(d) for d in silver_display_names()}
    by_snake.update({c: f"{c}." for c in CALENDAR_COLUMNS})
    return [by_snake[c] for c in columns]


# ---------------------------------------------------------------- bronze

def classify_replies(responses: DataFrame, schema: T.StructType = REPLY_SCHEMA,
                     parts: Sequence[str] = ("reply.location", "reply.current")) -> DataFrame:
    """Add ``reply`` (parsed body) and ``outcome`` to landed replies.

    ``outcome`` is ``accepted`` for a 200 reply whose body is a JSON object
    holding all ``parts`` (by default a location object and a current
    object), else the reason it is rejected: ``status``, ``malformed`` or
    ``error_document``.
    """
    return with_parsed(spread(responses), "body", schema, "reply").withColumn(
        "outcome",
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(~is_well_formed("body", F.col("reply")), F.lit("malformed"))
        .when(reduce(or_, [F.col(part).isNull() for part in parts]), F.lit("error_document"))
        .otherwise(F.lit(ACCEPTED)),
    )


def accepted_replies(responses: DataFrame) -> DataFrame:
    """Accepted replies with their parsed body in ``reply``."""
    return classify_replies(responses).where(F.col("outcome") == ACCEPTED)


def bronze_frame(responses: DataFrame, with_air_quality: bool = False) -> DataFrame:
    """The 39 observation leaves of every accepted reply (copies stay)."""
    cols = leaf_columns(F.col("reply"), _OBSERVATION_SCHEMA)
    if with_air_quality:
        cols += [F.col("reply.current.air_quality").getField(f.name).alias(name)
                 for f, name in zip(AIR_QUALITY_SCHEMA.fields, AIR_QUALITY_COLUMNS)]
    return accepted_replies(responses).select(*cols)


def rejected_frame(responses: DataFrame) -> DataFrame:
    """Landed replies that cannot become observations, with the reason."""
    return (classify_replies(responses).where(F.col("outcome") != ACCEPTED)
            .select("response_id", "location_id", "http_status", "landed_at",
                    F.col("outcome").alias("reason")))


def reply_fields(responses: DataFrame) -> DataFrame:
    """Every field that accepted replies hold, how often, in which types, and whether bronze reads it.

    New, vanished and retyped fields of the service show up here.  Repeated
    deliveries of a reply count once.
    """
    bodies = accepted_replies(responses).groupBy("response_id").agg(F.max(F.struct("landed_at", "body")).alias("reply"))
    found = field_inventory(bodies.select("reply.*"), "body", "landed_at")
    return found.select("path", F.col("n_documents").alias("n_replies"), "n_null", "json_types", F.col("first_seen").alias("first_landed_at"),
                        F.col("last_seen").alias("last_landed_at"), F.col("path").isin(BRONZE_PATHS).alias("in_bronze"))


def land_bronze(responses: DataFrame, bronze_path: str, quarantine_path: str, mode: str = "append") -> None:
    """Append accepted observations to bronze and rejected replies to quarantine.

    Bodies are parsed once: the classified rows are kept on executor disk
    for the two writes (a lost block is recomputed from the source).  A
    caller that writes one folder per batch passes ``mode="overwrite"`` so
    a replayed batch replaces its own rows.
    """
    # Once classified, the raw body is not needed: keep only what the two writes read.
    classified = (classify_replies(responses)
                  .select("response_id", "location_id", "http_status", "landed_at", "outcome", "reply")
                  .persist(StorageLevel.DISK_ONLY))
    try:
        (classified.where(F.col("outcome") == ACCEPTED)
         .select(*leaf_columns(F.col("reply"), _OBSERVATION_SCHEMA))
         .write.mode(mode).parquet(bronze_path))
        (classified.where(F.col("outcome") != ACCEPTED)
         .select("response_id", "location_id", "http_status", "landed_at", F.col("outcome").alias("reason"))
         .write.mode(mode).parquet(quarantine_path))
    finally:
        classified.unpersist()


# ---------------------------------------------------------------- silver

def complete_row(columns: list[str], types: dict[str, T.DataType]) -> Column:
    """True when no column is NULL and no floating column is NaN."""
    checks = []
    for c in columns:
        checks.append(qcol(c).isNotNull())
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            checks.append(~F.isnan(qcol(c)))
    cond = checks[0]
    for check in checks[1:]:
        cond = cond & check
    return cond


def silver_frame(bronze: DataFrame) -> DataFrame:
    """Bronze rows renamed to silver names, keeping rows with no NULL or NaN."""
    types = {f.name: f.dataType for f in bronze.schema.fields}
    return (bronze.where(complete_row(list(bronze.columns), types))
            .toDF(*silver_columns()))


def publish_silver(bronze: DataFrame, silver_path: str) -> None:
    silver_frame(bronze).write.mode("overwrite").parquet(silver_path)


# ---------------------------------------------------------------- gold

def gold_base(silver: DataFrame) -> DataFrame:
    """All gold columns of both unit systems, unsorted."""
    renamed = [qcol(s).alias(gold_name_of(d)) for s, d in zip(silver_columns(), silver_display_names())
               if gold_name_of(d) in METRIC_COLUMNS or gold_name_of(d) in IMPERIAL_COLUMNS]
    base = silver.select(*renamed)
    local = parse_wall_clock(F.col("localtime"))
    return base.withColumns({
        "localtime": local,
        "year": F.year(local),
        "month": F.month(local),
        "day": F.dayofmonth(local),
        "hour": F.hour(local),
        "minute": F.minute(local),
        "is_day_or_night": day_or_night("is_day_or_night"),
    })


def gold_metric_frame(silver: DataFrame) -> DataFrame:
    return gold_base(silver).select(*METRIC_COLUMNS)


def gold_imperial_frame(silver: DataFrame) -> DataFrame:
    return gold_base(silver).select(*IMPERIAL_COLUMNS)


def publish_gold_table(gold: DataFrame, path: str) -> None:
    """Overwrite one gold dataset, range-ordered by local time.

    Sorted files carry tight local-time statistics, so readers that filter
    on a time range skip most of them.
    """
    in_local_time_order(gold).write.mode("overwrite").parquet(path)


def read_published_gold(spark: SparkSession, path: str) -> DataFrame:
    """A gold dataset written by :func:`publish_gold_table`, in its published order.

    File name and row position break ties, so rows of one local time keep
    their order and spread over tasks, however many files a task has written.
    """
    df = spark.read.parquet(path)
    return (df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
            .orderBy(F.col("localtime").asc_nulls_first(), "_file", "_row").select(*df.columns))


def publish_gold(silver: DataFrame, metric_path: str, imperial_path: str) -> None:
    """Overwrite both gold datasets from one pass over silver.

    The shared gold columns are kept on executor disk between the two
    writes (a lost block is recomputed from silver).
    """
    base = gold_base(silver).persist(StorageLevel.DISK_ONLY)
    try:
        publish_gold_table(base.select(*METRIC_COLUMNS), metric_path)
        publish_gold_table(base.select(*IMPERIAL_COLUMNS), imperial_path)
    finally:
        base.unpersist()


def refresh_weather_layers(spark: SparkSession, responses: DataFrame, root: str) -> dict[str, str]:
    """Run the whole layered weather job once over landed replies.

    Appends bronze (and the quarantine) under ``root``, then rebuilds silver
    from all of bronze and both gold tables from silver.  Each layer reads
    the previous layer as written, so a failed step can be rerun from there
    and no plan carries the lineage of the whole chain.  Returns the folder
    of each layer.
    """
    paths = {layer: f"{root}/{layer}" for layer in
             ("bronze", "bronze_rejected", "silver", "gold_metric", "gold_imperial")}
    land_bronze(responses, paths["bronze"], paths["bronze_rejected"])
    publish_silver(spark.read.parquet(paths["bronze"]), paths["silver"])
    publish_gold(spark.read.parquet(paths["silver"]), paths["gold_metric"], paths["gold_imperial"])
    return paths


def in_local_time_order(gold: DataFrame) -> DataFrame:
    """Ascending local time, NULLs first.

    A row number taken before the sort breaks ties.  The sort partitions by
    ranges of its keys, so even exact copies of a row spread over many tasks.
    """
    numbered = gold.withColumn("_row", F.monotonically_increasing_id())
    return numbered.orderBy(F.col("localtime").asc_nulls_first(), "_row").drop("_row")


# ---------------------------------------------------------------- analytics

def daily_summary(gold_metric: DataFrame) -> DataFrame:
    """Per location and local date: count and temperature, humidity, gust extremes."""
    return (gold_metric.where(F.col("localtime").isNotNull())
            .groupBy("location", F.to_date("localtime").alias("local_date"))
            .agg(F.count(F.lit(1)).alias("n_obs"),
                 F.min("temperature_c").alias("min_temp_c"),
                 F.max("temperature_c").alias("max_temp_c"),
                 F.avg("temperature_c").alias("avg_temp_c"),
                 F.avg("humidity_pct").alias("avg_humidity"),
                 F.max("gust_kph").alias("max_gust_kph")))


def hourly_profile(gold_metric: DataFrame) -> DataFrame:
    """Per location and local hour of day, pooled over dates: count and means."""
    return (gold_metric.where(F.col("localtime").isNotNull())
            .groupBy("location", "hour")
            .agg(F.count(F.lit(1)).alias("n_obs"),
                 F.avg("temperature_c").alias("avg_temp_c"),
                 F.avg("humidity_pct").alias("avg_humidity"))
            .orderBy("location", "hour"))


def _total_order(columns: list[str]) -> list[Column]:
    """localtime, then location, then every other column, ascending, NULLs first."""
    rest = [c for c in columns if c not in ("localtime", "location")]
    return [F.col(c).asc_nulls_first() for c in ["localtime", "location", *rest]]


def earliest_rows(gold_metric: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` timed rows in local-time order (a top-k, no full sort)."""
    return (gold_metric.where(F.col("localtime").isNotNull())
            .orderBy(*_total_order(gold_metric.columns)).limit(n))


def latest_rows(gold_metric: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` timed rows in local-time order, returned oldest first."""
    order = _total_order(gold_metric.columns)
    reverse = [F.col(c).desc_nulls_last() for c in ["localtime", "location"] +
               [c for c in gold_metric.columns if c not in ("localtime", "location")]]
    top = gold_metric.where(F.col("localtime").isNotNull()).orderBy(*reverse).limit(n)
    return top.orderBy(*order)


PLACE = ["location", "region", "country"]


def current_board(spark: SparkSession, gold_metric: DataFrame, path: str, hours: int = 24) -> DataFrame:
    """Replace the dashboard table at ``path``: each place's latest conditions and recent temperature range.

    The range covers the ``hours`` up to the place's own latest row, so a
    place that has been silent for long keeps its last day.  Rows are first
    reduced to one per place and minute, where partial aggregation absorbs
    repeated polls; no place is sorted.
    """
    rest = [c for c in gold_metric.columns if c not in ("localtime", *PLACE)]
    minutes = (gold_metric.where(F.col("localtime").isNotNull()).groupBy(*PLACE, "localtime")
               .agg(F.max(F.struct(*rest)).alias("row"), F.min("temperature_c").alias("low"), F.max("temperature_c").alias("high")))
    scratch = run_folder(spark, "weather-minutes")
    minutes.write.parquet(scratch)
    minutes = spark.read.parquet(scratch)
    latest = minutes.groupBy(*PLACE).agg(F.max(F.struct("localtime", "row")).alias("latest"))
    recent = F.col("localtime") > F.col("latest.localtime") - F.make_dt_interval(hours=F.lit(hours))
    (minutes.join(latest, PLACE).where(recent).groupBy(*PLACE)
     .agg(F.max("latest").alias("latest"), F.min("low").alias("min_temperature_c"), F.max("high").alias("max_temperature_c"))
     .select(*PLACE, "latest.localtime",
             *[f"latest.row.{c}" for c in ("is_day_or_night", "condition", "temperature_c", "humidity_pct", "wind_speed_kph")],
             "min_temperature_c", "max_temperature_c")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def observation_dedup(responses: DataFrame) -> DataFrame:
    """One row per (location, provider update time): the first landed reply.

    The earliest ``(landed_at, response_id)`` is found with a ``min`` over a
    struct, which aggregates partially before the shuffle.
    """
    obs = (accepted_replies(responses)
           .where(F.col("reply.current.last_updated_epoch").isNotNull())
           .select("location_id",
                   F.col("reply.current.last_updated_epoch").alias("epoch"),
                   F.struct(
                       F.col("landed_at"), F.col("response_id"),
                       F.col("reply.current.temp_c").alias("temp_c"),
                       F.col("reply.current.humidity").alias("humidity"),
                       F.col("reply.current.precip_mm").alias("precip_mm"),
                       F.col("reply.current.wind_kph").alias("wind_kph"),
                   ).alias("first")))
    return (obs.groupBy("location_id", "epoch")
            .agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n_replies"))
            .select("location_id", F.timestamp_seconds("epoch").alias("last_updated"),
                    "first.response_id", "first.landed_at", "first.temp_c", "first.humidity",
                    "first.precip_mm", "first.wind_kph", "n_replies"))


def air_quality_daily(responses: DataFrame) -> DataFrame:
    """Daily air quality per location, each reply once (re-landed copies ignored)."""
    aq = (accepted_replies(responses)
          .where(F.col("reply.current.air_quality").isNotNull())
          .select("location_id", "response_id",
                  epoch_seconds_date(F.col("reply.current.last_updated_epoch")).alias("obs_date"),
                  F.col("reply.current.air_quality.pm2_5").alias("pm2_5"),
                  F.col("reply.current.air_quality.pm10").alias("pm10"),
                  F.col("reply.current.air_quality").getField("us-epa-index").alias("epa")))
    # Copies share every value, so one row per reply keeps any of them.
    per_reply = (aq.groupBy("location_id", "obs_date", "response_id")
                 .agg(F.first("pm2_5").alias("pm2_5"), F.first("pm10").alias("pm10"), F.first("epa").alias("epa")))
    return (per_reply.groupBy("location_id", "obs_date")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.avg("pm2_5").alias("avg_pm2_5"),
                 F.avg("pm10").alias("avg_pm10"),
                 F.max("epa").alias("max_epa_index")))


def late_landings(responses: DataFrame, locations: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Per listed location: replies, late replies and worst delay in whole seconds.

    Replies are de-duplicated on ``response_id`` (a well-spread key), then
    counted per location with partial aggregation, so a location that
    receives a large share of replies does not load one task.
    """
    delay_us = F.unix_micros("landed_at") - F.unix_micros("requested_at")
    per_reply = (responses.select("location_id", "response_id", delay_us.alias("delay_us"))
                 .groupBy("location_id", "response_id").agg(F.max("delay_us").alias("delay_us")))
    per_location = (per_reply.groupBy("location_id")
                    .agg(F.count(F.lit(1)).alias("n_replies"),
                         F.count_if(F.col("delay_us") > threshold_s * 1_000_000).alias("n_late"),
                         F.max(F.floor(F.col("delay_us") / 1_000_000)).alias("max_delay_s")))
    return (locations.select("location_id", "city")
            .join(per_location, "location_id", "left")
            .select("location_id", "city",
                    F.coalesce("n_replies", F.lit(0)).cast("bigint").alias("n_replies"),
                    F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
                    F.col("max_delay_s").cast("bigint").alias("max_delay_s")))


def rejection_summary(responses: DataFrame) -> DataFrame:
    """Per UTC landing date and reason: rejected landed rows and distinct replies among them."""
    day = epoch_seconds_date(F.floor(F.unix_micros("landed_at") / 1_000_000))
    return (rejected_frame(responses).groupBy(day.alias("landed_date"), "reason")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("response_id").alias("n_replies")))


def observation_spans(responses: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per location: days with an accepted observation, first and last observation and longest gap in seconds.

    With ``start`` and ``end``, both inclusive UTC dates, only observations
    between them count.  Observations are first reduced to distinct provider
    update times per location (a partial aggregation), so the ordered window
    runs over at most one row per update slot of a location, however many
    replies repeat it.
    """
    times = (accepted_replies(responses)
             .select("location_id", F.col("reply.current.last_updated_epoch").alias("epoch"))
             .where(F.col("epoch").isNotNull())
             .distinct())
    day = epoch_seconds_date(F.col("epoch"))
    if start is not None and end is not None:
        times = times.where(day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    gap = F.col("epoch") - F.lag("epoch").over(Window.partitionBy("location_id").orderBy("epoch"))
    return (times.withColumn("gap_s", gap).groupBy("location_id")
            .agg(F.count_distinct(day).alias("n_days"), F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"),
                 F.max("gap_s").alias("max_gap_s")))


def location_coverage(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Per listed location: days with an accepted observation, first and last
    observation, and the longest gap between consecutive observations in hours."""
    return location_coverage_columns(locations, observation_spans(responses))


def location_coverage_columns(locations: DataFrame, spans: DataFrame) -> DataFrame:
    return (locations.select("location_id", "city").join(spans, "location_id", "left")
            .select("location_id", "city",
                    F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
                    F.timestamp_seconds("first_epoch").alias("first_observation"),
                    F.timestamp_seconds("last_epoch").alias("last_observation"),
                    (F.col("max_gap_s") / 3600.0).alias("max_gap_hours")))


def location_coverage_window(responses: DataFrame, locations: DataFrame, start: str = "2025-01-01",
                             end: str = "2025-03-31") -> DataFrame:
    """Per listed location: how many days of a date range have an observation, how many have none, and the longest gap."""
    covered = location_coverage_columns(locations, observation_spans(responses, start, end))
    n_days = F.date_diff(F.to_date(F.lit(end)), F.to_date(F.lit(start))).cast("bigint") + 1
    return covered.select("location_id", "city", F.col("n_days").alias("days_observed"), (n_days - F.col("n_days")).alias("days_missing"),
                          "first_observation", "last_observation", F.col("max_gap_hours").alias("longest_gap_hours"))


def request_fanout(locations: DataFrame, start: str = "2025-01-01", end: str = "2025-03-31") -> DataFrame:
    """One history request per location and day, with URL-encoded parameters.

    Days come from a per-row ``sequence`` generator, not a join.
    """
    q = F.regexp_replace(F.col("query"), r"^\s+|\s+$", "")
    days = F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY")))
    return (locations.select("location_id", q.alias("q"), days.alias("obs_date"))
            .select("location_id", "obs_date", "q",
                    F.concat(F.lit("q="), F.url_encode("q"), F.lit("&dt="),
                             F.date_format("obs_date", "yyyy-MM-dd")).alias("params")))


def publish_gold_to_database(spark: SparkSession, silver: DataFrame, url: str, metric_table: str,
                             imperial_table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the metric and imperial tables in a database; report rows per table.

    Database columns carry the readable gold names (``temperature (c).``).
    Both tables are written from one pass over silver, kept on executor disk
    between the two writes.
    """
    base = gold_base(silver).persist(StorageLevel.DISK_ONLY)
    try:
        metric, imperial = base.select(*METRIC_COLUMNS), base.select(*IMPERIAL_COLUMNS)
        frames = {"metric": (metric.toDF(*gold_display_names(metric.columns)), metric_table),
                  "imperial": (imperial.toDF(*gold_display_names(imperial.columns)), imperial_table)}
        for df, table in frames.values():
            jdbc.replace_table(df, url, table, properties)
    finally:
        base.unpersist()
    return jdbc.row_counts(spark, {kind: table for kind, (_, table) in frames.items()}, url, properties)


def load_raw_to_database(spark: SparkSession, responses: DataFrame, landing_path: str, url: str, table: str,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Append flattened replies with air quality to a database table.

    The flattened rows are landed once as Parquet and the load reads the
    landed copy, so a retried load sends the same rows the landing holds.
    """
    bronze_frame(responses, with_air_quality=True).write.mode("overwrite").parquet(landing_path)
    return jdbc.append_rows(spark.read.parquet(landing_path), url, table, properties)


# ---------------------------------------------------------------- jobs over an input folder
#
# Each job takes the session and the folder holding the input tables.  Jobs
# that publish a layer write it under a new run folder and return the
# layer read back; analytic jobs compose the lazy layers into one plan.


def _responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "weather_responses")


def _gold_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gold_metric_frame(silver_frame(bronze_frame(_responses(spark, sf_dir))))


def _bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bronze_frame(_responses(spark, sf_dir))


def _landed(spark: SparkSession, sf_dir: str) -> tuple[str, str]:
    """Land the replies under a new run folder; return (bronze, quarantine) paths."""
    root = run_folder(spark, "weather")
    bronze_path, quarantine_path = f"{root}/bronze", f"{root}/bronze_rejected"
    land_bronze(_responses(spark, sf_dir), bronze_path, quarantine_path)
    return bronze_path, quarantine_path


def weather_bronze_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land accepted replies as 39 flat columns (bronze) and return them."""
    bronze_path, _ = _landed(spark, sf_dir)
    return spark.read.parquet(bronze_path)


def weather_rejected_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land replies and return the quarantined ones with their reason."""
    _, quarantine_path = _landed(spark, sf_dir)
    return spark.read.parquet(quarantine_path)


def weather_silver_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite silver from bronze and return it."""
    silver_path = run_folder(spark, "weather") + "/silver"
    publish_silver(_bronze(spark, sf_dir), silver_path)
    return spark.read.parquet(silver_path)


def weather_gold_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the metric gold table; return it in local-time order."""
    path = run_folder(spark, "weather") + "/gold_metric"
    publish_gold_table(gold_metric_frame(silver_frame(_bronze(spark, sf_dir))), path)
    return read_published_gold(spark, path)


def weather_gold_imperial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the imperial gold table; return it in local-time order."""
    path = run_folder(spark, "weather") + "/gold_imperial"
    publish_gold_table(gold_imperial_frame(silver_frame(_bronze(spark, sf_dir))), path)
    return read_published_gold(spark, path)


def weather_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.completeness(_bronze(spark, sf_dir))


def weather_profile_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.distinct_counts(_bronze(spark, sf_dir))


def weather_profile_distinct_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(_bronze(spark, sf_dir))


def weather_profile_null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.null_counts(_bronze(spark, sf_dir))


def weather_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_summary(_gold_metric(spark, sf_dir))


def weather_hourly_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hourly_profile(_gold_metric(spark, sf_dir))


def weather_earliest_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return earliest_rows(_gold_metric(spark, sf_dir))


def weather_latest_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_rows(_gold_metric(spark, sf_dir))


def weather_current_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    return current_board(spark, _gold_metric(spark, sf_dir), run_folder(spark, "weather") + "/dashboard")


def weather_observation_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return observation_dedup(_responses(spark, sf_dir))


def weather_air_quality_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return air_quality_daily(_responses(spark, sf_dir))


def weather_late_landings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return late_landings(_responses(spark, sf_dir), read_table(spark, sf_dir, "weather_locations"))


def weather_rejection_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rejection_summary(_responses(spark, sf_dir))


def weather_location_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return location_coverage(_responses(spark, sf_dir), read_table(spark, sf_dir, "weather_locations"))


def weather_location_coverage_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    return location_coverage_window(_responses(spark, sf_dir), read_table(spark, sf_dir, "weather_locations"))


def weather_request_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    return request_fanout(read_table(spark, sf_dir, "weather_locations"))


def weather_field_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reply_fields(read_table(spark, sf_dir, "weather_responses"))
