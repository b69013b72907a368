"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from depotflow.queries import (
    feed_audits,
    field_steps,
    loads,
    models,
    reports,
    sheet_steps,
    streams,
    table_steps,
    workbooks,
)

QUERY_MODULES = (
    loads,
    workbooks,
    feed_audits,
    reports,
    models,
    streams,
    table_steps,
    sheet_steps,
    field_steps,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
