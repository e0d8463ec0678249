"""Reference SQL: DuckDB statements that state what some queries return.

Each ``sql/<query>.sql`` file computes, over the same tables registered as views
under their own names, exactly the rows of the query of that name.  They serve
as an independent check of the Spark plans and are never run by the jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its DuckDB statement, for every query that has one."""
    folder = resources.files("tessera.operators") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
