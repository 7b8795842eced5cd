"""Monthly retail price extracts as a versioned dataset with a change history.

Extracts arrive one month after another.  Each is conformed by name to the
first extract's schema and appended as the next version; the dataset can be
read whole, as a change feed from a version, or traced for one premise and
item.  An audited load stamps a single extract with its load time and
replaces a catalog table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.temporal import iso_date_to_utc_midnight
from tierflow.operators import versioning as V
from tierflow.operators.copies import sort_rows
from tierflow.session import run_folder, run_namespace
from tierflow.sinks import tables
from tierflow.tables import read_table

# Columns and types of the first extract: every later extract is conformed to it.
PRICE_SCHEMA = T.StructType([
    T.StructField("date", T.TimestampType()), T.StructField("premise_code", T.LongType()),
    T.StructField("item_code", T.LongType()), T.StructField("price", T.DoubleType()),
])
BATCH_COLUMN = "extract_month"


def extract_rows(extracts: DataFrame) -> DataFrame:
    """Extract rows with ``date`` text, if the extract has it, turned into a timestamp at midnight UTC."""
    return extracts.withColumn("date", iso_date_to_utc_midnight("date")) if "date" in extracts.columns else extracts


def conformed_batches(extracts: DataFrame) -> DataFrame:
    """Every extract conformed to :data:`PRICE_SCHEMA`, keeping its month."""
    return V.conform(extract_rows(extracts), PRICE_SCHEMA, carry=[BATCH_COLUMN])


def load_versions(extracts: DataFrame, path: str, commit_time: dt.datetime, months: list[str] | None = None) -> None:
    """Append every extract as the next version; an extract loaded before replaces its own version.

    ``months`` names the extracts that are delivered.  One of them that has
    been stored before and now holds no rows leaves an empty version.
    """
    known = V.register_batches(extracts, BATCH_COLUMN, f"{path}_batches")
    batches = V.number_batches(conformed_batches(extracts), BATCH_COLUMN, commit_time, known).drop(BATCH_COLUMN)
    V.append_versions(batches, path)
    for month in set(months or []) & set(known):
        if extracts.where(F.col(BATCH_COLUMN) == month).isEmpty():
            V.clear_version(batches, path, known.index(month))


def periods(current_rows: DataFrame) -> DataFrame:
    """Distinct (year, month) of ``date``; NULL dates give one (NULL, NULL) row."""
    return current_rows.select(F.year("date").alias("year"), F.month("date").alias("month")).distinct()


def key_history(feed: DataFrame, premise_code: int = 3178, item_code: int = 1) -> DataFrame:
    """One premise and item across versions, in version order.

    Date and price break ties inside a version and exact copies are counted
    and chunked before sorting, so a frequent pair is range-partitioned over
    many sort tasks rather than one per version.
    """
    rows = feed.where((F.col("premise_code") == premise_code) & (F.col("item_code") == item_code))
    return sort_rows(rows, [F.col(V.VERSION), F.col("date").asc_nulls_first(), F.col("price").asc_nulls_first()])


def audited_extract(extracts: DataFrame, month: str, run_time: dt.datetime) -> DataFrame:
    """One extract with ``ETL_datetime``: the run time as ISO-8601 text."""
    rows = extract_rows(extracts.where(F.col(BATCH_COLUMN) == month))
    stamp = run_time.isoformat()
    return V.conform(rows.drop(BATCH_COLUMN), PRICE_SCHEMA).withColumn("ETL_datetime", F.lit(stamp))


def audited_load(spark: SparkSession, extracts: DataFrame, month: str, run_time: dt.datetime, namespace: str,
                 table: str = "prices", namespace_location: str | None = None) -> DataFrame:
    """Create the namespace if missing, drop the old prices table and write the stamped extract."""
    tables.create_namespace(spark, namespace, namespace_location)
    return tables.replace_table(spark, audited_extract(extracts, month, run_time), f"{namespace}.{table}")


def item_monthly_change(extracts: DataFrame) -> DataFrame:
    """Mean price per item and extract month, and its change from the item's
    previous extract month with rows.  The window runs over one row per
    (item, month), so even a dominant item is a handful of rows."""
    monthly = (extracts.groupBy("item_code", BATCH_COLUMN)
               .agg(F.count("price").alias("n_prices"), F.avg("price").alias("avg_price")))
    prev = F.lag("avg_price").over(Window.partitionBy("item_code").orderBy(BATCH_COLUMN))
    return (monthly.withColumn("prev_avg_price", prev)
            .withColumn("change", F.col("avg_price") - F.col("prev_avg_price"))
            .select("item_code", BATCH_COLUMN, "n_prices", "avg_price", "prev_avg_price", "change"))


def premise_index(extracts: DataFrame) -> DataFrame:
    """Each premise's prices relative to the mean price of the same item in the same month; 1 is average.

    Prices are summed per premise, item and month first.  These sums, joined
    to the short list of item means, give the index, so an item that most
    rows hold is spread over its premises.
    """
    item = ["item_code", BATCH_COLUMN]
    sums = extracts.groupBy("premise_code", *item).agg(F.sum("price").alias("total"), F.count("price").alias("n"))
    means = sums.groupBy(*item).agg(F.try_divide(F.sum("total"), F.sum("n")).alias("mean_price"))
    usable = F.col("mean_price") != 0
    n_prices = F.coalesce(F.sum(F.when(usable, F.col("n"))), F.lit(0).cast("long"))
    ratios = F.sum(F.when(usable, F.try_divide("total", "mean_price")))
    return (sums.join(means, item).groupBy("premise_code").agg(n_prices.alias("n_prices"), ratios.alias("ratios"))
            .select("premise_code", "n_prices", F.try_divide("ratios", "n_prices").alias("price_index")))


def inflation(extracts: DataFrame) -> DataFrame:
    """Monthly price changes of unchanged offers, and the price level they add up to (100 in the first month).

    An offer is one item at one premise; its price in a month is the mean of
    its finite prices above 0.  Each month is compared with the extract
    before it, over the offers that both have, so offers that come or go
    change nothing.  The windows run over one row per offer and month, and
    over one row per month.
    """
    offer = ["item_code", "premise_code"]
    usable = (F.col("price") > 0) & (F.col("price") < float("inf"))
    by_month = Window.orderBy(BATCH_COLUMN)
    months = extracts.select(BATCH_COLUMN).distinct().withColumn("month_before", F.lag(BATCH_COLUMN).over(by_month))
    prices = extracts.where(usable).groupBy(*offer, BATCH_COLUMN).agg(F.avg("price").alias("price"))
    last = F.lag(F.struct(BATCH_COLUMN, F.col("price"))).over(Window.partitionBy(*offer).orderBy(BATCH_COLUMN))
    steps = (prices.withColumn("last", last).where(F.col("last").isNotNull())
             .groupBy(BATCH_COLUMN, F.col(f"last.{BATCH_COLUMN}").alias("month_before"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg(F.ln("price") - F.ln("last.price")).alias("log_ratio")))
    level = 100 * F.exp(F.sum(F.coalesce("log_ratio", F.lit(0.0))).over(by_month))
    return (months.join(steps, [BATCH_COLUMN, "month_before"], "left")
            .select(BATCH_COLUMN, F.coalesce("n", F.lit(0).cast("long")).alias("n_offers"),
                    F.exp("log_ratio").alias("price_ratio"), level.alias("price_level")))


# ---------------------------------------------------------------- jobs over an input folder

def _extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "price_extracts")


def _loaded(spark: SparkSession, sf_dir: str) -> str:
    path = run_folder(spark, "prices") + "/prices_versioned"
    load_versions(_extracts(spark, sf_dir), path, dt.datetime.now(dt.timezone.utc))
    return path


def price_versioned_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.read_versions(spark, _loaded(spark, sf_dir))


def price_current_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.current(V.read_versions(spark, _loaded(spark, sf_dir)))


def price_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    return periods(V.current(V.read_versions(spark, _loaded(spark, sf_dir))))


def price_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.change_feed(V.read_versions(spark, _loaded(spark, sf_dir)), 0)


def price_key_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return key_history(V.change_feed(V.read_versions(spark, _loaded(spark, sf_dir)), 0))


def price_history_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all extracts as versions, write the period list, and return the default key's history."""
    root = run_folder(spark, "prices")
    path = f"{root}/prices_versioned"
    load_versions(_extracts(spark, sf_dir), path, dt.datetime.now(dt.timezone.utc))
    versions = V.read_versions(spark, path)
    periods(V.current(versions)).write.mode("overwrite").parquet(f"{root}/price_periods")
    return key_history(V.change_feed(versions, 0))


def price_audited_load(spark: SparkSession, sf_dir: str, month: str = "2025-03") -> DataFrame:
    root = run_folder(spark, "prices")
    namespace = run_namespace(root, "price_layers")
    return audited_load(spark, _extracts(spark, sf_dir), month, dt.datetime.now(dt.timezone.utc), namespace,
                        namespace_location=f"{root}/{namespace}.db")


def price_batch_conform(spark: SparkSession, sf_dir: str, month: str = "2025-02") -> DataFrame:
    batch = extract_rows(_extracts(spark, sf_dir).where(F.col(BATCH_COLUMN) == month)).drop(BATCH_COLUMN)
    return V.conform(batch, PRICE_SCHEMA)


def price_item_monthly_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    return item_monthly_change(_extracts(spark, sf_dir))


def price_premise_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    return premise_index(_extracts(spark, sf_dir))


def price_inflation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inflation(_extracts(spark, sf_dir))
