"""Reference SQL (DuckDB dialect) stating what some jobs return, as brute-force formulations.

Each ``sql/<job>.sql`` reads the tables as views named after them (``frames``,
``stored_summaries``, ``api_requests``, ``recording_files``) and uses the jobs' representative
parameters. Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """The reference SQL of one job."""
    return (_SQL_DIR / f"{job}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
