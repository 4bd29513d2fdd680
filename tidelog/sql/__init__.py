"""Reference SQL (DuckDB dialect) stating what the reconciliation and report jobs return.

Each file is named for the job it restates and reads the input tables
registered as views under their table names. Tests run these files on the
same Parquet tables and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
