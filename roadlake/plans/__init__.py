"""Jobs: each takes a session and the folder holding the lake tables and returns a DataFrame.

The ``.sql`` files beside the jobs state, in DuckDB SQL over the same tables, what a job
returns; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str | None:
    """The DuckDB statement that states job ``name``'s result, if there is one."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
