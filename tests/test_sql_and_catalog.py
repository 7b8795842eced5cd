"""SQL and DataFrame forms agree; catalog tables behave as documented."""

import tempfile

from tierflow.plans import listings, traffic
from tierflow.sinks import tables
from tierflow.sources.files import read_delimited_inferred, write_delimited


def rows_of(values):
    return sorted(values, key=repr)


def rows(df):
    return rows_of(map(tuple, df.collect()))


def test_stolen_counts_in_sql_and_dataframe(spark, odd_dir):
    stolen = spark.read.parquet(f"{odd_dir}/stolen_vehicles.parquet")
    assert rows(listings.stolen_type_counts_sql(spark, stolen)) == rows(listings.stolen_type_counts_df(stolen))


def test_external_table_files_survive_a_drop_and_reruns_do_not_double(spark, sf001):
    root = tempfile.mkdtemp(prefix="catalog-")
    responses = spark.read.parquet(f"{sf001}/traffic_responses.parquet")
    first = rows(traffic.publish_catalog(spark, responses, "catalog_test", f"{root}/bronze", f"{root}/db"))
    assert rows(traffic.publish_catalog(spark, responses, "catalog_test", f"{root}/bronze", f"{root}/db")) == first
    assert first == rows(traffic.gold_hourly(traffic.silver_first_arrival(traffic.bronze_readings(responses))))
    n = spark.table("catalog_test.traffic_bronze").count()
    tables.drop_table(spark, "catalog_test.traffic_bronze")
    assert spark.read.parquet(f"{root}/bronze").count() == n


def test_catalog_selection(spark):
    assert "spark_catalog" in tables.list_catalogs(spark)
    tables.use_catalog(spark, "spark_catalog")
    assert spark.catalog.currentCatalog() == "spark_catalog"


def test_inferred_read_for_exploration(spark):
    path = tempfile.mkdtemp(prefix="infer-") + "/t"
    write_delimited(spark.createDataFrame([(1, 2.5, "x")], "a int, b double, c string"), path)
    inferred = read_delimited_inferred(spark, path)
    assert dict(inferred.dtypes) == {"a": "int", "b": "double", "c": "string"}


def test_delimited_view_over_a_path_with_a_quote(spark):
    from pyspark.sql import types as T

    from tierflow.sources.files import register_delimited_view

    path = tempfile.mkdtemp(prefix="it's-") + "/t"
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    write_delimited(spark.createDataFrame([("x", ""), ("y", None)], schema), path)
    register_delimited_view(spark, "quoted_path_view", path, schema)
    assert sorted(map(tuple, spark.sql("SELECT a, b FROM quoted_path_view").collect())) == [("x", ""), ("y", None)]
