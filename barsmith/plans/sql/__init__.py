"""DuckDB SQL stating the results of the queries that SQL can express, one
file per query, named after it. Tests compare each query with its SQL over the
same tables (registered as views under their names)."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """The SQL of every query that has one, by name."""
    return {p.name[:-4]: p.read_text() for p in resources.files(__package__).iterdir()
            if p.name.endswith(".sql")}
