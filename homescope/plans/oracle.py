"""Reference SQL for the jobs, as DuckDB text over views named like the tables.

Each statement states what a job returns in plain SQL. The test suite runs
them with DuckDB over the same Parquet files and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``."""
    return resources.files("homescope.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all jobs with a reference statement."""
    folder = resources.files("homescope.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
