"""Inputs and intermediate tables of the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.session import run_folder
from tierflow.tables import read_table

#: Arrow batches handed to Python hold about this much text, so a run of very long rows stays small in memory.
BATCH_BYTES = 2 << 20
#: Spark setting: delete the shuffle files of a query when it ends, not when the driver next collects garbage.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table whose long texts go to Python in batches of bounded size."""
    bound_batches(spark)
    return read_table(spark, folder, name)


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The table cuts the lineage: what follows survives the loss of executors
    without repeating the work above, and may read the rows several times.
    The shuffle files of the work above are deleted once the table is written.
    """
    path, conf = run_folder(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES)
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(RELEASE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
