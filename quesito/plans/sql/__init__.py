"""Reference SQL for the registered reports and jobs, one file per query.

Each ``<name>.sql`` states in plain SQL what the query of that name returns,
over the warehouse tables registered as views under their own names.  The
test suite runs it with DuckDB and compares the result with the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
