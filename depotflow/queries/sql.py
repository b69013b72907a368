"""DuckDB reference SQL for the queries, written for clarity rather than scale.

Each ``<query>.sql`` is stored next to the query's code, and ``views/<name>.sql`` defines a view shared
by several statements. The tests run both engines over the same tables and compare the results.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

from depotflow.queries.catalog import QUERY_MODULES


@cache
def _read_sql_statements(package: str, *folder: str) -> dict[str, str]:
    entries = [
        entry
        for entry in files(package).joinpath(*folder).iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8").strip()
        for entry in entries
    }


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return the shared views a statement depends on, directly or transitively, in dependency order."""
    views = _read_sql_statements(__package__, "views")
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement, re.IGNORECASE):
        if name in views:
            dependencies |= _resolve_view_dependencies(views[name]) | {
                name: views[name]
            }
    return dependencies


def with_views(statement: str) -> str:
    """Make a statement self-contained by prepending the shared views it references as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{view}\n)"
        for name, view in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def get_equivalent_sql() -> dict[str, str]:
    """Map each query name to self-contained SQL that expects tables registered under their own names."""
    return {
        name: with_views(sql)
        for module in QUERY_MODULES
        for name, sql in sorted(_read_sql_statements(module.__name__).items())
    }
