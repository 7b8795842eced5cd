"""JSON documents to flat columns.

A landed reply is parsed once with a declared schema (no inference, which
would scan the data and drift between batches).  Nested objects become
leaf columns named by their path, and record lists become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_json(text: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text into ``schema`` plus a ``_corrupt_record`` field.

    Keys match case-sensitively; missing keys and JSON nulls give NULL.
    ``_corrupt_record`` is NULL only when the text parsed cleanly: it is well-formed
    and every value has the declared type.
    """
    return unwrapped(parse_wrapped(text, schema), schema)


#: Field that marks both ends of a wrapped text.
MARK = "_mark"


def wrapped(text: Column | str) -> Column:
    """The text as the middle one of three list elements.

    Its neighbours hold the text's own size.  Whatever follows the end of the
    text's first value, be it junk, more keys or closing brackets, breaks the
    list or moves the marks apart.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.concat(F.lit(f'{{"{MARK}":'), F.octet_length(text).cast("string"), F.lit("}"))
    return F.concat(F.lit('{"v":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}"))


def parse_wrapped(text: Column | str, schema: T.StructType) -> Column:
    element = T.StructType([T.StructField(MARK, T.LongType()), *schema.fields])
    outer = with_corrupt_field(T.StructType([T.StructField("v", T.ArrayType(element))]))
    return F.from_json(wrapped(text), outer, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def unwrapped(parsed: Column, schema: T.StructType) -> Column:
    first, value, last = (F.get(parsed["v"], F.lit(i)) for i in range(3))
    intact = (F.size(parsed["v"]) == 3) & (first[MARK] == last[MARK])
    corrupt = F.when(parsed[CORRUPT].isNull() & ~F.coalesce(intact, F.lit(False)), F.lit("")).otherwise(parsed[CORRUPT])
    fields = [value[f.name].alias(f.name) for f in schema.fields]
    return F.when(parsed.isNotNull(), F.struct(*fields, corrupt.alias(CORRUPT)))


def with_parsed(df: DataFrame, text: str, schema: T.StructType, alias: str) -> DataFrame:
    """Add ``alias``: the JSON column ``text`` parsed once per row.

    The parse sits in a one-element generator.  Filters on the parsed value
    then stay above it; through a plain projection the optimizer would copy
    the parse into every pushed-down condition and parse each body several
    times.
    """
    parsed = df.select("*", F.explode(F.array(parse_wrapped(text, schema))).alias("_parsed"))
    return parsed.select(*df.columns, unwrapped(F.col("_parsed"), schema).alias(alias))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small input over every core before expensive per-row work.

    A table stored in a few large row groups scans as a few tasks; parsing
    is then limited to that many cores.  Inputs that already have at least
    as many partitions as the cluster has cores (any large table) pass
    through unchanged, with no shuffle, as do streams (their micro-batches
    are spread when a batch body calls this on them).
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    # The partition count comes from the planned scan; no rows pass through the RDD API.
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def is_well_formed(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` is well-formed JSON.

    Cleanly parsed text is well-formed; only texts flagged as corrupt are
    parsed a second time to tell a type mismatch from broken JSON.
    """
    again = F.try_parse_json(wrapped(text))
    first, last = (F.try_variant_get(again, f"$.v[{i}].{MARK}", "bigint") for i in (0, 2))
    return (
        F.when(parsed.isNull(), F.lit(False))
        .when(parsed[CORRUPT].isNull(), F.lit(True))
        .otherwise(F.coalesce(first == last, F.lit(False)))
    )


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Dotted paths of the non-struct leaves of ``schema``, in schema order."""
    out: list[tuple[str, T.DataType]] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path + "."))
        else:
            out.append((path, field.dataType))
    return out


def leaf_columns(struct_col: Column, schema: T.StructType, sep: str = "_",
                 skip: frozenset[str] = frozenset()) -> list[Column]:
    """One column per leaf of a parsed struct, named by its path joined with ``sep``.

    Top-level fields named in ``skip`` are left out.
    """
    cols = []
    for path, _ in leaf_paths(schema):
        if path.split(".")[0] in skip:
            continue
        expr = struct_col
        for part in path.split("."):
            expr = expr.getField(part)
        cols.append(expr.alias(path.replace(".", sep)))
    return cols


def explode_records(df: DataFrame, array_col: Column, keep: list[str]) -> DataFrame:
    """One row per element of ``array_col`` (an array of structs) with ``keep`` columns.

    Rows whose array is NULL or empty give no rows.
    """
    return df.select(*keep, F.inline(array_col))
