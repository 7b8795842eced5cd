"""Catalog tables: namespaces, managed and external tables, replacement.

Tables are written with Spark's Parquet provider.  A namespace may be
given a location so its managed tables live in shared storage chosen by
the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a namespace (schema) if it does not exist yet."""
    quoted = location.replace("\\", "\\\\").replace("'", "\\'") if location else None
    where = f" LOCATION '{quoted}'" if quoted else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quoted(namespace)}{where}")


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists; a managed table's data goes with it."""
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(table)}")


def list_catalogs(spark: SparkSession) -> list[str]:
    return [c.name for c in spark.catalog.listCatalogs()]


def use_catalog(spark: SparkSession, catalog: str) -> None:
    """Make ``catalog`` the current catalog (``SET CATALOG``)."""
    spark.catalog.setCurrentCatalog(catalog)


def append_managed(df: DataFrame, table: str) -> None:
    """Create a managed table or append to it."""
    df.write.mode("append").format("parquet").saveAsTable(_quoted(table))


def overwrite_managed(df: DataFrame, table: str) -> None:
    """Replace a managed table's contents (the table is created if missing)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(_quoted(table))


def overwrite_external(df: DataFrame, table: str, path: str) -> None:
    """Write a table whose files live at ``path``; dropping the table keeps them."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(_quoted(table))


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Drop the old table and write ``df`` as its replacement; return the new table."""
    drop_table(spark, table)
    df.write.format("parquet").saveAsTable(_quoted(table))
    return spark.table(_quoted(table))
