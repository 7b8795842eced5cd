"""Column profiles computed in one pass over a table.

Counts (NULLs, completeness, describe) are one aggregation holding one
expression per column, unpivoted to one row per column.  Distinct-value
profiles first turn every value into a narrow ``(column, value)`` pair and
aggregate those by column, which keeps generated code and per-row state
small for wide tables.  Partial aggregation runs before every shuffle, and
each profile reads the table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.naming import qcol


def _unpivot(one_row: DataFrame, names: list[str], value_cols: dict[str, list[str]]) -> DataFrame:
    """Turn one wide row into one row per profiled column.

    ``value_cols`` maps each output measure to the wide column holding it
    for each profiled column, in ``names`` order.
    """
    measures = list(value_cols)
    entries = []
    for i, name in enumerate(names):
        entries.append(F.struct(F.lit(name).alias("column_name"),
                                *[F.col(value_cols[m][i]).alias(m) for m in measures]))
    return one_row.select(F.inline(F.array(*entries)))


def _as_text(field: T.StructField) -> Column:
    """A text form of a value that keeps distinct values distinct.

    -0.0 and 0.0 are one value (as in grouping); NaN is one value; binary
    values use hex and nested values JSON.
    """
    c = qcol(field.name)
    t = field.dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")).cast("string")
    if isinstance(t, T.BinaryType):
        return F.hex(c)
    if isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(F.struct(c))
    return c.cast("string")


def _pairs(df: DataFrame) -> DataFrame:
    """Every value as a narrow ``(i, v)`` row: column position and text form."""
    fields = df.schema.fields
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), _as_text(f).alias("v")) for i, f in enumerate(fields)])
    return df.select(F.inline(pairs))


def _per_column(df: DataFrame, measure: DataFrame, name: str, empty) -> DataFrame:
    """Attach column names to per-position results; columns without a row get ``empty``."""
    names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(df.schema.fields)],
                                            "i int, column_name string")
    return names.join(measure, "i", "left").select("column_name", F.coalesce(name, F.lit(empty)).alias(name))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct values per column; NULL and NaN each count as one value.

    Rows are unpivoted to narrow ``(column, value)`` pairs and de-duplicated
    in one aggregation (partial per task, then shuffled on the pair), instead
    of one distinct aggregate per column over full-width expanded rows.
    """
    counts = _pairs(df).distinct().groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count"))
    return _per_column(df, counts, "distinct_count", 0).withColumn(
        "distinct_count", F.col("distinct_count").cast("bigint"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column.

    One fixed-size sketch per column, keyed by column position over the
    narrow pairs, so the cost stays one scan with small per-task state
    however wide or large the table is.  The default relative standard
    deviation of 2% (a few KB per column) keeps every column well inside a
    15% error bound; three standard deviations are 6%.
    """
    estimates = (_pairs(df).groupBy("i")
                 .agg(F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct")))
    return _per_column(df, estimates, "approx_distinct", 0.0)


def null_counts(df: DataFrame) -> DataFrame:
    """NULL and non-NULL counts per column (NaN counts as present); 0 on no rows."""
    names = df.columns
    aggs = []
    for i, c in enumerate(names):
        aggs.append(F.count_if(qcol(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count(qcol(c)).alias(f"p{i}"))
    return _unpivot(df.agg(*aggs), names, {
        "null_count": [f"n{i}" for i in range(len(names))],
        "present_count": [f"p{i}" for i in range(len(names))],
    })


def _no_missing(df: DataFrame) -> Column:
    cond = F.lit(True)
    for f in df.schema.fields:
        cond = cond & qcol(f.name).isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(qcol(f.name))
    return cond


def completeness(df: DataFrame) -> DataFrame:
    """Rows with no NULL or NaN against all rows, in one pass."""
    return (df.agg(F.count_if(_no_missing(df)).alias("complete_rows"),
                   F.count(F.lit(1)).alias("total_rows"))
            .select("complete_rows", "total_rows",
                    F.when(F.col("total_rows") > 0, F.col("complete_rows") / F.col("total_rows"))
                    .alias("completeness")))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample standard deviation, min and max per column, typed."""
    aggs = []
    for i, c in enumerate(columns):
        x = qcol(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    r = range(len(columns))
    return _unpivot(df.agg(*aggs), columns, {
        "count": [f"c{i}" for i in r], "mean": [f"m{i}" for i in r], "stddev": [f"s{i}" for i in r],
        "min": [f"lo{i}" for i in r], "max": [f"hi{i}" for i in r],
    })


def schema_report(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, name, Spark SQL type name) for each column."""
    return [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)]
