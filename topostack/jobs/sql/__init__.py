"""Reference implementations of selected jobs in DuckDB SQL over the input tables.

Each file is named after its job, and the tests compare their results.
"""

from __future__ import annotations

from importlib import resources


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name."""
    entries = sorted(
        resources.files(__package__).iterdir(), key=lambda entry: entry.name
    )
    return {
        f.name.removesuffix(".sql"): f.read_text()
        for f in entries
        if f.name.endswith(".sql")
    }
