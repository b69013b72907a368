"""Load dispatch workbooks into the table of operator assignments by bus and block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from depotflow.functions.labels import ROUTE_NAMES
from depotflow.layouts import dispatch
from depotflow.operators.constraints import refuse, split_on_reason
from depotflow.operators.keyed import union_batches
from depotflow.operators.sheets import ROW_KEY
from depotflow.schemas import CELLS, OPERATORS, Schema
from depotflow.session import checkpoint, stage_to_parquet
from depotflow.sinks.warehouse import Warehouse
from depotflow.sources.workbooks import (
    drop_markers,
    scan_files,
    scan_workbook_cells,
    get_unreadable_files,
)

LOAD_NAME = "dispatch"

# Records each appended row along with its source position in the workbook.
RECEIPTS_SCHEMA = Schema(
    "dispatch_rows",
    {**{name: CELLS.columns[name] for name in ROW_KEY}, **OPERATORS.columns},
)


def load_operator_assignments(
    warehouse: Warehouse,
    path: str,
    routes: Sequence[str] = ROUTE_NAMES,
    strict: bool = False,
    fail_on_repeats: bool = False,
) -> None:
    """Append assignments from a workbook or a folder (non-recursive). Existing rows are never updated.

    The first row for each new key is loaded. Duplicates, existing keys, invalid rows and unreadable
    files are quarantined. A row appended by an earlier run is skipped as long as its file name,
    position and values are unchanged. Reruns are therefore idempotent for both the table and the
    quarantine, and a workbook redelivered with one more day adds only that day.

    With ``fail_on_repeats``, a duplicate or existing key fails the load instead, even on a rerun.
    With ``strict``, any rejected input fails the load. In both cases nothing is written.
    """
    files = scan_files(warehouse.spark, path)
    decoded = stage_to_parquet(
        scan_workbook_cells(
            files, dispatch.DATED_SHEET_PATTERN, width=len(dispatch.CELL_COLUMNS)
        )
    )
    valid, invalid = split_on_reason(
        checkpoint(dispatch.parse_assignments(drop_markers(decoded), routes))
    )

    def quarantine_rejects(duplicates: DataFrame) -> None:
        if fail_on_repeats:
            refuse(duplicates)
        conflicts = (
            duplicates if strict else duplicates.filter("NOT appended_before")
        ).drop("appended_before")
        warehouse.set_aside(
            LOAD_NAME,
            union_batches([invalid, conflicts, get_unreadable_files(decoded)]),
            strict,
        )

    warehouse.table(OPERATORS).append_strict(
        valid, ROW_KEY, quarantine_rejects, warehouse.journal(RECEIPTS_SCHEMA.name)
    )
