"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file in this folder computes the result of the job of the
same name over the tables registered as views under their names. The tests
compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Reference SQL of each job that has it, by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
