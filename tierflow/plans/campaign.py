"""Marketing campaign customers: tab-delimited delivery, dated snapshots and exports.

The campaign file is tab-delimited with a header.  A run copies it through
bronze, silver and gold snapshots dated by one run date, and an export
splits the customers into folders by marital status, education and
response for downstream readers that want one leaf.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.operators.merge import read_partitions, stored_values
from tierflow.session import run_folder
from tierflow.sinks.files import RUN_DATE, write_partitioned, write_snapshot
from tierflow.sources.files import read_delimited, read_leaf, read_merged, read_partitioned
from tierflow.tables import read_table

_I, _L, _S, _D = T.IntegerType(), T.LongType(), T.StringType(), T.DoubleType()
CAMPAIGN_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("ID", _L), ("Year_Birth", _I), ("Education", _S), ("Marital_Status", _S), ("Income", _D),
    ("Kidhome", _I), ("Teenhome", _I), ("Dt_Customer", _S), ("Recency", _I), ("MntWines", _I),
    ("MntFruits", _I), ("MntMeatProducts", _I), ("MntGoldProds", _I), ("NumWebPurchases", _I),
    ("NumStorePurchases", _I), ("AcceptedCmp1", _I), ("Complain", _I), ("Response", _I),
]])
SNAPSHOT_SCHEMA = T.StructType(CAMPAIGN_SCHEMA.fields + [T.StructField(RUN_DATE, T.DateType())])
EXPORT_COLUMNS = ["Marital_Status", "Education", "Response"]
LAYERS = ("bronze", "silver", "gold")


def read_campaign_file(spark: SparkSession, path: str) -> DataFrame:
    """The tab-delimited campaign file, typed by the declared schema."""
    return read_delimited(spark, path, CAMPAIGN_SCHEMA, sep="\t")


def identity(df: DataFrame) -> DataFrame:
    return df


def read_snapshot(spark: SparkSession, layer_path: str, run_date: dt.date) -> DataFrame:
    """One run date's snapshot of a layer (partition-pruned); empty if never written."""
    return read_partitioned(spark, layer_path, SNAPSHOT_SCHEMA).where(F.col(RUN_DATE) == F.lit(run_date))


def snapshot_layers(spark: SparkSession, source_path: str, root: str, run_date: dt.date,
                    clean: Callable[[DataFrame], DataFrame] = identity) -> DataFrame:
    """Copy the campaign file through dated bronze, silver and gold snapshots.

    Bronze is the file as read, silver applies ``clean`` to the bronze
    snapshot, gold copies the silver snapshot.  Returns the gold snapshot.
    """
    paths = {layer: f"{root}/{layer}" for layer in LAYERS}
    write_snapshot(read_campaign_file(spark, source_path), paths["bronze"], run_date)
    write_snapshot(clean(read_snapshot(spark, paths["bronze"], run_date).drop(RUN_DATE)), paths["silver"], run_date)
    write_snapshot(read_snapshot(spark, paths["silver"], run_date).drop(RUN_DATE), paths["gold"], run_date)
    return read_snapshot(spark, paths["gold"], run_date)


def export_partitioned(df: DataFrame, path: str) -> None:
    write_partitioned(df, path, EXPORT_COLUMNS)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The whole export, columns in the declared order (partition columns included)."""
    return read_partitioned(spark, path, CAMPAIGN_SCHEMA).select(*CAMPAIGN_SCHEMA.names)


def read_export_leaf(spark: SparkSession, path: str, marital_status: str = "Divorced",
                     education: str = "Graduation", response: int = 1) -> DataFrame:
    return read_leaf(spark, path, CAMPAIGN_SCHEMA,
                     {"Marital_Status": marital_status, "Education": education, "Response": response})


def read_with_merged_schema(spark: SparkSession, *paths: str) -> DataFrame:
    """Campaign files with differing columns as one table, in the declared column order."""
    merged = read_merged(spark, *paths)
    known = [c for c in CAMPAIGN_SCHEMA.names if c in merged.columns]
    return merged.select(*known, *[c for c in merged.columns if c not in known])


def distinct_ids(df: DataFrame) -> DataFrame:
    """Distinct IDs, all NULL IDs together counting as one value."""
    return df.agg((F.count_distinct("ID") + F.max(F.col("ID").isNull().cast("int")).cast("bigint"))
                  .alias("distinct_ids")).select(F.coalesce("distinct_ids", F.lit(0)).cast("bigint")
                                                 .alias("distinct_ids"))


def response_rates(df: DataFrame) -> DataFrame:
    """Customers, responders and response rate per education and marital status as delivered."""
    return (df.groupBy("Education", "Marital_Status")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("Response") == 1).alias("responders"))
            .withColumn("response_rate", F.col("responders") / F.col("customers")))


def complaining_customers(df: DataFrame) -> DataFrame:
    """IDs of the customers who have complained."""
    return df.where((F.col("Complain") == 1) & F.col("ID").isNotNull()).select("ID").distinct()


def erase_customers(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Delete every row of the customers in ``ids`` from all dated snapshots of all layers.

    Returns one row per layer and snapshot with what was there and what was
    erased.  Snapshots that hold none of the customers keep their files, and
    rows without an ID stay.  ``ids`` may have any length.  A run that was
    broken off is finished by running it again.
    """
    report_path = run_folder(spark, "erasure")
    ids.select("ID").dropna().distinct().write.parquet(f"{report_path}/ids")
    ids = spark.read.parquet(f"{report_path}/ids")
    reports = [_erasure_counts(spark, f"{root}/{layer}", ids).select(F.lit(layer).alias("layer"), "*") for layer in LAYERS]
    reduce(DataFrame.unionByName, reports).write.parquet(f"{report_path}/report")
    report = spark.read.parquet(f"{report_path}/report")
    touched = report.where(F.col("rows_erased") > 0).select("layer", RUN_DATE, "rows_after").collect()
    for layer in LAYERS:
        path, dates = f"{root}/{layer}", [r[RUN_DATE] for r in touched if r["layer"] == layer]
        if dates:
            rows = read_partitions(spark, path, SNAPSHOT_SCHEMA, RUN_DATE, dates)
            (rows.join(ids, "ID", "left_anti").select(*SNAPSHOT_SCHEMA.names)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN_DATE).parquet(path))
    # A snapshot that loses all of its rows gets no new file above, so its old ones would stay.
    for row in touched:
        if row["rows_after"] == 0:
            write_snapshot(spark.createDataFrame([], CAMPAIGN_SCHEMA), f"{root}/{row['layer']}", row[RUN_DATE])
    return report


def _erasure_counts(spark: SparkSession, layer_path: str, ids: DataFrame) -> DataFrame:
    """Rows and customers of each snapshot, and how many of them are to be erased.

    Rows are first counted per customer, so one ID on very many rows is a single row in the join.
    """
    dates = spark.createDataFrame([(dt.date.fromisoformat(v),) for v in stored_values(spark, layer_path, RUN_DATE)], f"{RUN_DATE} date")
    per_id = read_partitioned(spark, layer_path, SNAPSHOT_SCHEMA).groupBy(RUN_DATE, "ID").agg(F.count(F.lit(1)).alias("n"))
    marked = per_id.join(ids.withColumn("erase", F.lit(True)), "ID", "left")
    counts = marked.groupBy(RUN_DATE).agg(F.sum("n").alias("before"), F.sum(F.when(F.col("erase"), F.col("n"))).alias("erased"),
                                          F.count("erase").alias("customers"))
    before, erased, customers = (F.coalesce(c, F.lit(0).cast("long")) for c in ("before", "erased", "customers"))
    return dates.join(counts, RUN_DATE, "left").select(
        RUN_DATE, before.alias("rows_before"), erased.alias("rows_erased"), (before - erased).alias("rows_after"),
        customers.alias("customers_erased"))


# ---------------------------------------------------------------- jobs over an input folder

def _campaign(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "campaign_responses")


def _exported(spark: SparkSession, sf_dir: str) -> str:
    path = run_folder(spark, "campaign") + "/export"
    export_partitioned(_campaign(spark, sf_dir), path)
    return path


def campaign_partitioned_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_export(spark, _exported(spark, sf_dir))


def campaign_leaf_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_export_leaf(spark, _exported(spark, sf_dir))


def campaign_distinct_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return distinct_ids(_campaign(spark, sf_dir))


def campaign_response_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return response_rates(_campaign(spark, sf_dir))
