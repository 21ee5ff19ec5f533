"""Expected-result SQL for the queries whose result plain SQL can state.

Each ``jobs/sql/<query>.sql`` file is DuckDB SQL over the input tables registered as
views under their own names.  The statements share no decoding logic with the Spark
jobs, so comparing the two checks both.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "jobs" / "sql"


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_sql()
