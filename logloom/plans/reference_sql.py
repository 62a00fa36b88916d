"""SQL statements of what some jobs compute, kept beside the jobs as plain
``.sql`` files. They are written for DuckDB over views named after the input
tables and serve as independent checks of the Spark jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
