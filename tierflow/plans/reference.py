"""Reference SQL texts that state what some jobs return.

Each ``sql/<name>.sql`` file is DuckDB SQL over the input tables registered
as views under their table names.  Tests run it beside the Spark job and
compare the two results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
