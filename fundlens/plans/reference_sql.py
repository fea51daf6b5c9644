"""Reference SQL (DuckDB dialect) stating the result of the jobs that plain SQL can state.

Each ``sql/<job>.sql`` file reads the input tables registered as views under their names; the
tests compare every such job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
