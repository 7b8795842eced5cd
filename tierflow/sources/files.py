"""File sources: delimited text, Parquet leaves, merged schemas and SQL views.

Production reads declare their schema: inference scans the data first and
lets one batch's types drift from the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Delimited text conventions shared by reader and writer: '"' quotes and
# escapes quotes (RFC 4180) and no white space is trimmed.  NULL is an empty
# unquoted field and empty text a quoted empty field ("").
_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On write, NULL prints as nothing and empty text as "".
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}
# On read, Spark maps a field equal to ``nullValue`` to NULL.  With the
# marker \N an empty unquoted field (or a literal \N) reads as NULL while a
# quoted "" stays empty text; an empty ``nullValue`` would turn both into NULL.
READ_OPTIONS = {**_COMMON, "nullValue": "\\N", "emptyValue": ""}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Delimited text with a header line, typed by a declared schema.

    Malformed lines fail the read rather than silently becoming NULLs.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS, sep=sep, mode="FAILFAST").csv(path)


def read_delimited_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited text with types inferred from the values, for exploring a new file.

    Inference reads the data an extra time and can type one delivery
    differently from the next, so pipelines declare their schema instead.
    """
    return spark.read.options(**READ_OPTIONS, sep=sep, inferSchema="true").csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Delimited text with a header that :func:`read_delimited` reads back unchanged."""
    df.write.mode(mode).options(**WRITE_OPTIONS, sep=sep).csv(path)


def register_delimited_view(spark: SparkSession, view: str, path: str, schema: T.StructType,
                            sep: str = ",") -> None:
    """Expose a delimited file to SQL as a temporary view named ``view``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    sep_sql = sep.replace("\\", "\\\\").replace("'", "\\'").replace("\t", "\\t")
    path_sql = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{view}` ({columns}) USING csv "
        f"OPTIONS (path '{path_sql}', header 'true', sep '{sep_sql}', quote '\"', escape '\"', "
        f"nullValue '\\\\N', emptyValue '', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned Parquet folder with its partition columns typed by ``schema``
    (no type inference from folder names, so '007' stays text)."""
    return spark.read.schema(schema).parquet(path)


def read_leaf(spark: SparkSession, path: str, schema: T.StructType, values: dict[str, object]) -> DataFrame:
    """One leaf of a partitioned folder, without its partition columns.

    Reading the root and filtering on the partition columns prunes to the
    leaf's files and handles escaped folder names.
    """
    cond: Column = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return read_partitioned(spark, path, schema).where(cond).drop(*values)


def read_merged(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet files whose columns differ, unified; absent columns read as NULL."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)
