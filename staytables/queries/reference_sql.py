"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``sql/{name}.sql`` file computes what the job of the same name returns,
over views named after the input tables. Tests run the file in DuckDB and
compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
