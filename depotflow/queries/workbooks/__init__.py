"""Queries on delivered workbook files and on workbooks provided as exported cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.layouts import dispatch, ferry, grids
from depotflow.queries.inputs import (
    read_dispatch_cells,
    read_ferry_cells,
    read_grid_cells,
)
from depotflow.reports import workbook_audit
from depotflow.schemas import DELIVERIES, OPERATORS
from depotflow.session import repartition_evenly
from depotflow.sources.tables import scan_table
from depotflow.sources.workbooks import (
    drop_markers,
    scan_workbook_cells,
    get_unreadable_files,
)


def _read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_evenly(
        scan_table(spark, data_dir, DELIVERIES).filter(
            F.col("file_path").endswith(".xlsx")
        )
    )


def decode_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every delivered workbook into typed cells. See ``unreadable_workbooks`` for failures."""
    return drop_markers(
        scan_workbook_cells(
            _read_workbooks(spark, data_dir).select("delivery_id", "file_bytes")
        )
    )


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``.xlsx`` deliveries that fail to open, with their errors, so they can be requested again."""
    return get_unreadable_files(
        scan_workbook_cells(_read_workbooks(spark, data_dir).drop("delivered_at"))
    )


def workbook_inbox_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox path's target load, delivery count and whether its latest version is readable."""
    return workbook_audit.workbook_inbox_manifest(
        repartition_evenly(scan_table(spark, data_dir, DELIVERIES))
    )


def grid_sheet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ridership sheet loads, fails date header validation, or is skipped after such a failure."""
    return grids.require_date_header(read_grid_cells(spark, data_dir))


def grid_unpivot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the ridership grids into one record per route, block and day, each with its source cell."""
    return grids.extract_grid_records(read_grid_cells(spark, data_dir))


def grid_overwritten_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hand counts that have multiple versions, and the version the load keeps."""
    return workbook_audit.grid_overwritten_counts(read_grid_cells(spark, data_dir))


def grid_dropped_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that the grid load drops because their column is too sparse."""
    return workbook_audit.grid_dropped_days(read_grid_cells(spark, data_dir))


def grid_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the subtotals in the grids against the block rows above them."""
    return workbook_audit.grid_subtotal_check(read_grid_cells(spark, data_dir))


def dispatch_normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staffed dispatch row with its normalized bus, block and shift, and any reject reason."""
    return dispatch.parse_assignments(
        read_dispatch_cells(spark, data_dir)
    ).withColumnRenamed("reason", "reject_reason")


def dispatch_append_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispatch keys that are duplicated or already stored, which would fail a strict append."""
    operators = scan_table(spark, data_dir, OPERATORS)
    return workbook_audit.dispatch_append_clashes(
        read_dispatch_cells(spark, data_dir), operators
    )


def ferry_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ferry logs into clean trip rows, keeping unparseable dates so they can be corrected."""
    return ferry.extract_trip_rows(read_ferry_cells(spark, data_dir))


def ferry_daily_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total riders per ferry route and day."""
    return ferry.compute_daily_riders(read_ferry_cells(spark, data_dir))


def ferry_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ferry totals discarded because an earlier file has the same route and day."""
    return workbook_audit.ferry_file_conflicts(read_ferry_cells(spark, data_dir))


def ferry_unread_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ferry trips that the load skips because they appear below a blank date."""
    return workbook_audit.ferry_unread_trips(read_ferry_cells(spark, data_dir))


def ferry_series_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ferry totals as one day-to-riders map per route."""
    return ferry.build_daily_series_map(ferry_daily_riders(spark, data_dir))
