"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is a DuckDB query over the site's tables
registered as views under their own names; tests compare the Spark job with
it.  Jobs whose result depends on a sequential rule, a sketch or a write are
checked by other means (brute-force replays, round trips).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
