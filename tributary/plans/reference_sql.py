"""Reference SQL of the jobs, for DuckDB over the same tables.

Each ``sql/<job>.sql`` file states in plain SQL what the job of that name
returns; the tests compare every job with its statement.  Tables are views
named after the Parquet files.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql(folder: Path = SQL_DIR) -> dict[str, str]:
    """Job name to its reference SQL."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(folder.glob("*.sql"))}
