"""Independent DuckDB statements of what some jobs return, for tests.

Each ``operators/sql/<job>.sql`` file states a job's result over the stored
tables (registered as views under their table names) with the jobs' default
parameters (report date 2024-12-30).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
