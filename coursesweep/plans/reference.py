"""Reference SQL for the queries, in DuckDB's dialect, one ``.sql`` file per query.

Each file states what its query returns over the extract tables registered as
views under their own names, written in a different form from the Spark plan
(correlated subqueries, ``NOT IN``, ``DISTINCT`` over joins) so that the two
check each other. Parameters are the queries' defaults.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    folder = resources.files("coursesweep.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
