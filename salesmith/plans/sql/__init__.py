"""DuckDB statements that state what a query returns, one file per query.

Each file is named for the query it checks and runs over the stored tables
registered as views under their own names.  The test suite compares the Spark
job with the statement; the files are not used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
