"""What a vehicle sells for, learned from the other sales.

The estimate starts from all sales and is refined by make, by make and age
group, and by make and model year.  Each level moves it towards the mean
logarithmic price of its group, and the more sales a group has, the further.
A vehicle's own sales are taken out of every sum first, so a resale or a
repeated row never gives the answer away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.text import clean_key
from tierflow.tables import read_table

#: From all sales to the closest group.
LEVELS = (("everything",), ("make_key",), ("make_key", "years"), ("make_key", "model_year"))
#: Logarithms are summed as whole numbers of this size, so taking a vehicle's sales out of a sum leaves no trace.
LOG_STEP = 1e-6


def price_estimates(sales: DataFrame, prior_sales: float = 1.0, group_years: int = 3) -> DataFrame:
    """Add ``estimated_price`` to every sale, with or without a price.

    A group counts as much as the level above it once it has ``prior_sales``
    sales of other vehicles.  The estimate is NULL only if no other vehicle
    has a price.  Sales without a VIN count as one vehicle.  Sales are first
    summed per vehicle and group, and the joins run over these sums.
    """
    keyed = sales.withColumns({
        "everything": F.lit(0), "vehicle": F.coalesce("vin", F.lit("")), "make_key": F.coalesce(clean_key("make"), F.lit("")),
        "model_year": F.coalesce("year", F.lit(0)), "years": F.floor(F.coalesce("year", F.lit(0)) / group_years)})
    log_price = F.when(F.col("sellingprice") > 0, F.round(F.ln("sellingprice") / LOG_STEP).cast("long"))
    groups = list(dict.fromkeys(c for level in LEVELS for c in level))
    vehicles = keyed.groupBy("vehicle", *groups).agg(F.count(log_price).alias("n"), F.coalesce(F.sum(log_price), F.lit(0)).alias("total"))
    sums = (F.sum("n").alias("n"), F.sum("total").alias("total"))
    estimated, estimate = vehicles.select("vehicle", *groups), None
    for level in LEVELS:
        own = vehicles.groupBy("vehicle", *level).agg(*sums)
        group = own.groupBy(*level).agg(*sums).select(*level, F.col("n").alias("group_n"), F.col("total").alias("group_total"))
        if level == LEVELS[0]:
            group = F.broadcast(group)  # a single row
        others = own.join(group, list(level)).select(
            "vehicle", *level, (F.col("group_n") - F.col("n")).alias("others"), (F.col("group_total") - F.col("total")).alias("others_total"))
        if estimate is None:
            estimate = F.try_divide("others_total", "others")
        else:
            estimate = (F.col("others_total") + prior_sales * F.col("estimate")) / (F.col("others") + prior_sales)
        estimated = estimated.join(others, ["vehicle", *level]).withColumn("estimate", estimate).drop("others", "others_total")
    found = estimated.select("vehicle", "make_key", "model_year", F.exp(F.col("estimate") * LOG_STEP).alias("estimated_price"))
    return keyed.join(found, ["vehicle", "make_key", "model_year"]).select(*[keyed[c] for c in sales.columns], "estimated_price")


def sales_price_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    found = price_estimates(read_table(spark, sf_dir, "car_sales"))
    return found.select("vin", "year", "make", "mmr", "sellingprice", "estimated_price")
