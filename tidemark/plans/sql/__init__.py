"""DuckDB reference SQL for queries whose result can be stated exactly.

Each ``<name>.sql`` computes, straight from the landed tables (registered as
views under their own names), what the Spark query of the same name returns.
Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
