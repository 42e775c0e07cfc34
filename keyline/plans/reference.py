"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes what the job of the same name returns,
over the tables registered as views under their own names (DuckDB dialect).
Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
