"""Reference SQL of the queries whose result SQL can state exactly.

Each ``plans/sql/<query>.sql`` file computes, in plain SQL over the delivered
tables (registered as views under their table names), the rows its query
returns. The tests run these files with DuckDB and compare them with the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "plans" / "sql"


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
