"""DuckDB reference SQL for verifying the results of the built-in queries with a second engine.

Each file in ``sql/`` is one SELECT over the export's tables, named for what it computes. It may reference other
files by name, as if they were tables.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    paths = (files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in paths
        if file.name.endswith(".sql")
    }


def cross_check_names() -> list[str]:
    return sorted(_load_statements())


def cross_check_sql(name: str) -> str:
    """Return the named query as a single statement, with its dependencies as common table expressions."""
    statements = _load_statements()
    ordered_statements: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        if query_name not in ordered_statements:
            for dependency in re.findall(
                r"\b(?:FROM|JOIN)\s+(\w+)", statements[query_name]
            ):
                if dependency in statements:
                    add_with_dependencies(dependency)
            ordered_statements[query_name] = statements[query_name]

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{select})"
        for table, select in ordered_statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
