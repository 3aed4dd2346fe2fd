"""Reference SQL for reports whose result plain SQL can state.

Each ``sql/<report>.sql`` file is DuckDB SQL over the input tables
registered as views under their table names.  The test suite runs each one
next to the Spark report and compares the results row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL text."""
    folder = resources.files("keytally.plans") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in folder.iterdir() if f.name.endswith(".sql")}
