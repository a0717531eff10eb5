"""Plain-SQL statements of what the reports and some raw-archive checks return.

Each file states one query's result over the input tables (``case_metadata``,
``archive_lines``, ``api_pages``) in DuckDB SQL, so the DataFrame
implementation can be checked against an independent engine.  They are test
oracles, not the implementation.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of all stored statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
