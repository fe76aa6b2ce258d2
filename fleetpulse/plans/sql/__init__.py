"""Plain SQL statements of what several jobs return, for checking the Spark
plans on another engine (DuckDB) over the same tables, each table registered
as a view under its own name."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
