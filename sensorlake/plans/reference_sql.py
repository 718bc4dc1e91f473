"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each ``sql/<job>.sql`` states what the job of that name returns in plain
SQL, with each table registered as a view under its own name.  The tests
run it on DuckDB and compare the rows with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
