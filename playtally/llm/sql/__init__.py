"""Reference DuckDB SQL for the corpus queries, using algorithms independent of the operators."""

from __future__ import annotations

from importlib.resources import files


def get_statement(name: str) -> str:
    """Load the named SQL statement, which expects views named after the corpus tables."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
