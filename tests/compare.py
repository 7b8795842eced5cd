"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tierflow.tables import INPUT_TABLES, table_path


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    # A zone other than UTC, so reference SQL that silently depended on the session zone fails here.
    con.execute("SET TimeZone = 'America/Los_Angeles'")
    for name in (*INPUT_TABLES, "weather_history_replies"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("num", "nan")
        return ("num", float(f"{f:.9g}"))
    if v is None:
        return ("null", "")
    return ("str", str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, base_dir: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(sql, base_dir)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = normalise(got), normalise(expected)
        assert len(a) == len(b), (len(a), len(b))
        diff = [(x, y) for x, y in zip(a, b) if x != y]
        assert not diff, diff[:3]
