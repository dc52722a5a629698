"""The named jobs: each is a function of (spark, data_dir) returning a DataFrame.

Where a job's result can be stated in plain SQL, the statement sits in
``sql/<job>.sql`` beside the code; the test suite runs it on DuckDB over
the same tables and compares.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def sql_statement(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when it has none."""
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
