"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` holds the final SELECT of one job; the definitions
they share (parsing, validation, history, live log, holder sets) are in
``sql/shared.sql``. The statements read views named after the tables
(``card_txn``, ``txn_lines``, ``txn_messages``, ``holder_requests``) and use
the report day 2016-06-15. They are used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "shared")


def with_shared(body: str) -> str:
    """A final SELECT preceded by the shared definitions."""
    shared = (SQL_DIR / "shared.sql").read_text()
    return f"WITH\n{shared}\n{body}"


def reference_sql(name: str) -> str:
    """Full statement for one job: the shared definitions, then its SELECT."""
    return with_shared((SQL_DIR / f"{name}.sql").read_text())
