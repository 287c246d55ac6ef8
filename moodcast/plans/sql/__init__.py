"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each file is named after the job it checks and reads the landed tables as
views named after them. The test suite runs a job in Spark and its file in
DuckDB over the same tables and compares the rows.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
