"""Hot groups of exact copies: sorted and re-expanded without loading one task."""

from pyspark.sql import functions as F

from tierflow.operators import copies
from tierflow.plans import traffic


def hot_table(spark):
    hot = spark.range(25_000).select(F.lit(5).alias("k"), F.lit("same").alias("v"))
    others = spark.range(2_000).select((F.col("id") % 10).alias("k"), F.col("id").cast("string").alias("v"))
    nulls = spark.range(3).select(F.lit(None).cast("long").alias("k"), F.lit(None).cast("string").alias("v"))
    return hot.unionByName(others).unionByName(nulls)


def test_sort_rows_keeps_order_and_rows(spark):
    df = hot_table(spark)
    order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got = [tuple(r) for r in copies.sort_rows(df, order, chunk=1_000).collect()]
    assert got == [tuple(r) for r in df.orderBy(*order).collect()]


def test_sort_rows_spreads_one_hot_row(spark):
    # The table is far smaller than one adaptive partition, so merging partitions is
    # switched off to see how the sort spreads the copies of the hot row.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = hot_table(spark)
        order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]
        per_task = (copies.sort_rows(df, order, chunk=1_000)
                    .where((F.col("k") == 5) & (F.col("v") == "same"))
                    .groupBy(F.spark_partition_id()).count().collect())
        plain = (df.orderBy(*order).where((F.col("k") == 5) & (F.col("v") == "same"))
                 .groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(plain) == 1
    assert len(per_task) >= 3 and max(r["count"] for r in per_task) <= 12_500


def test_spread_copies_restores_the_multiset(spark):
    df = hot_table(spark)
    counted = copies.count_copies(df)
    assert counted.count() == 2_000 + 1 + 1
    back = copies.spread_copies(counted, df.columns, chunk=777)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_plain_merge_parses_replies_once(spark, sf001):
    df = traffic.traffic_plain_merge(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
