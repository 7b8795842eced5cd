"""Exact copies of a row as counts, so hot groups of copies never load one task.

Identical rows share every grouping, window and sort key, so no tie-breaking
column can spread them.  Instead they are collapsed into one row with a copy
count (a partial aggregation, so each task sends one row per distinct row),
large counts are split into numbered chunks that do differ, and the copies
are re-expanded after the shuffle.  The result is the same multiset of rows.

Grouping compares floating-point values as Spark does: NaN equals NaN and
-0.0 is stored as 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
CHUNK = "_chunk"
CHUNK_COPIES = "_chunk_copies"
DEFAULT_CHUNK = 10_000


def count_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row, with ``_copies`` (its number of copies)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def split_counts(counted: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Replace ``_copies`` by ``_chunk`` (0, 1, ...) and ``_chunk_copies`` (at most ``chunk``)."""
    n = F.col(COPIES)
    index = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))).alias(CHUNK)
    return (counted.select("*", index)
            .withColumn(CHUNK_COPIES, F.least(F.lit(chunk).cast("long"), n - F.col(CHUNK) * chunk))
            .drop(COPIES))


def expand(chunked: DataFrame, columns: Sequence[str], count_col: str = CHUNK_COPIES) -> DataFrame:
    """Emit each row ``count_col`` times (a narrow step that keeps row order)."""
    repeat = F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int")))
    return chunked.select(*columns, repeat.alias("_repeat")).select(*columns)


def _dealt(counted: DataFrame, chunk: int) -> DataFrame:
    """Chunked counts dealt evenly over as many tasks as adaptive execution finds right for their size."""
    return split_counts(counted, chunk).hint("rebalance")


def sort_rows(df: DataFrame, order: Sequence[Column], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """A global sort that stays balanced when many rows are exact copies.

    Copies are counted, large counts are split into numbered chunks dealt
    over all cores, and each task re-expands its chunks with the chunk number
    attached.  The sort then ranges over real rows whose last key, the chunk
    number, differs between chunks of one row, so even a row copied millions
    of times spreads over many tasks, and adaptive execution sizes the sort's
    partitions by the rows it really moves.
    """
    columns = df.columns
    rows = expand(_dealt(count_copies(df), chunk), [*columns, CHUNK])
    return rows.orderBy(*order, F.col(CHUNK)).select(*columns)


def spread_copies(counted: DataFrame, columns: Sequence[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Re-expand counted rows with their chunks dealt round-robin over all cores first."""
    return expand(_dealt(counted, chunk), columns)
