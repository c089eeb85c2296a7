"""Flight analyses and the queries that run them over a folder of tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns, from ``<name>.sql`` beside it."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
