"""DuckDB SQL that states the result of a job independently of Spark.

Each ``<job>.sql`` file computes the same table as the job of that name over
the raw tables registered as views under their table names.  The test suite
runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every job that has a SQL statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
