"""Load ferry trip logs into the table of ridership by route and day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from depotflow.layouts import ferry
from depotflow.operators.constraints import ValidationResult
from depotflow.operators.keyed import union_batches
from depotflow.schemas import FERRY_RIDERS
from depotflow.session import checkpoint, stage_to_parquet
from depotflow.sinks.warehouse import Warehouse
from depotflow.sources.workbooks import (
    drop_markers,
    scan_files,
    scan_workbook_cells,
    get_unreadable_files,
)

LOAD = "ferry"


def read_ferry_logs(
    files: DataFrame, measure: str = ferry.BOARDINGS_HEADER
) -> ValidationResult:
    """Return daily totals per log, plus the rejects: unreadable files, sheets without dates and rows with bad dates."""
    decoded = stage_to_parquet(scan_workbook_cells(ferry.filter_route_files(files)))
    cells = drop_markers(decoded)
    trips, bad_date_rows = ferry.split_bad_dates(
        checkpoint(ferry.extract_trip_rows(cells, measure))
    )
    rejected = union_batches(
        [
            bad_date_rows,
            ferry.find_sheets_without_dates(cells),
            get_unreadable_files(decoded),
        ]
    )
    return ValidationResult(checkpoint(ferry.sum_daily_boardings(trips)), rejected)


def load_ferry_ridership(
    warehouse: Warehouse,
    path: str,
    measure: str = ferry.BOARDINGS_HEADER,
    strict: bool = False,
) -> None:
    """Upsert daily totals from a ferry log or a folder of logs (non-recursive). Other files are ignored.

    ``measure`` is the header of the column to sum. With ``strict``, unreadable or invalid input
    fails the load instead of being quarantined.
    """
    file_totals, rejected = read_ferry_logs(
        scan_files(warehouse.spark, path, "HC*.xlsx"), measure
    )
    totals, overflows = ferry.split_overflows(ferry.first_file_wins(file_totals))
    warehouse.set_aside(LOAD, union_batches([rejected, overflows]), strict)
    warehouse.table(FERRY_RIDERS).upsert(totals.select(*FERRY_RIDERS.columns))
