"""Individual steps of the workbook loads, for debugging where a cell was dropped or changed.

Each query is named after the operator it runs and returns the intermediate result after that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.layouts import dispatch, ferry, grids
from depotflow.layouts.grids import LABEL_COLUMNS, MONTHLY_GRID
from depotflow.operators import sheets
from depotflow.plans.grid_load import read_processed_grid_files
from depotflow.queries.inputs import (
    read_delivered_cells,
    read_dispatch_cells,
    read_ferry_cells,
    read_grid_cells,
    landed_workbooks,
    rehearsal,
)
from depotflow.schemas import BLOCK_RIDERS, DELIVERIES
from depotflow.sources import workbooks
from depotflow.sources.tables import scan_table
from depotflow.streaming.workbooks import start_grid_ingest


def _flatten_cell_structs(df: DataFrame) -> DataFrame:
    """Flatten each ``<name>_cell`` struct into ``<name>_kind`` and ``<name>_text`` columns."""
    for column in (name for name in df.columns if name.endswith("_cell")):
        name = column.removesuffix("_cell")
        df = df.withColumns(
            {
                f"{name}_kind": F.col(column)["kind"],
                f"{name}_text": F.col(column)["val"],
            }
        )
        df = df.drop(column)
    return df


def _count_cells_per_sheet(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*sheets.SHEET_KEY, "sheet_name").agg(
        F.count("*").alias("cells")
    )


def scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the dispatch input folder, including empty and corrupt ones."""
    files = workbooks.scan_files(spark, landed_workbooks(spark, data_dir, "dispatch"))
    size = F.length("file_bytes").cast("bigint")
    return files.select(
        "file_path", size.alias("size_bytes"), F.sha2("file_bytes", 256).alias("sha256")
    )


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells decoded from the workbooks in the ferry input folder."""
    return workbooks.drop_markers(read_delivered_cells(spark, data_dir, "ferry"))


def ingest_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grid file stream and return the fully ingested files, which will not be reprocessed."""
    warehouse = rehearsal(spark, data_dir, BLOCK_RIDERS)
    folder = landed_workbooks(spark, data_dir, "grids")
    start_grid_ingest(
        warehouse, workbooks.watch_files(spark, folder)
    ).awaitTermination()
    return read_processed_grid_files(warehouse)


def exclude_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell count of each grid sheet that is not excluded by name."""
    return _count_cells_per_sheet(
        sheets.exclude_sheets(
            read_grid_cells(spark, data_dir), MONTHLY_GRID.skipped_sheets
        )
    )


def trim_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells between the banner and footer, each flagged as header or body."""
    return grids.trim_grids(read_grid_cells(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells that remain after dropping sparse columns."""
    return sheets.drop_sparse_columns(
        trim_sheet(spark, data_dir), MONTHLY_GRID.min_column_cells
    )


def label_leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid row with its route and block labels, before forward-filling."""
    return (
        grids.label_cells(read_grid_cells(spark, data_dir))
        .select(*sheets.ROW_KEY, *LABEL_COLUMNS)
        .distinct()
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid row with blank route and block labels forward-filled."""
    return sheets.forward_fill(label_leading_columns(spark, data_dir), LABEL_COLUMNS)


def drop_subtotal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block-level grid rows, excluding subtotals."""
    return grids.drop_subtotal_rows(forward_fill(spark, data_dir))


def unpivot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block row cell with its column's header date, including text cells and row totals."""
    return sheets.unpivot_dates(
        grids.extract_block_cells(read_grid_cells(spark, data_dir))
    )


def keep_measure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells that are treated as counts, with their raw values."""
    return grids.filter_measure_cells(unpivot_dates(spark, data_dir))


def require_date_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date header validation status of each sheet in the delivered ridership workbooks."""
    return grids.require_date_header(read_delivered_cells(spark, data_dir, "grids"))


def keep_dated_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell count of each dispatch sheet whose name looks like a date."""
    return _count_cells_per_sheet(
        dispatch.filter_dated_sheets(read_dispatch_cells(spark, data_dir))
    )


def bind_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bus, block and operator cells of every dispatch row."""
    return _flatten_cell_structs(
        dispatch.dispatch_rows(read_dispatch_cells(spark, data_dir))
    )


def keep_bus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispatch rows that have a bus, with or without an operator."""
    return _flatten_cell_structs(
        dispatch.filter_bus_rows(
            dispatch.dispatch_rows(read_dispatch_cells(spark, data_dir))
        )
    )


def keep_staffed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispatch rows that have an operator, with or without a bus."""
    return _flatten_cell_structs(
        dispatch.filter_staffed_rows(
            dispatch.dispatch_rows(read_dispatch_cells(spark, data_dir))
        )
    )


def keep_route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries, in any folder, whose file name matches a monthly ferry route log."""
    return ferry.filter_route_files(scan_table(spark, data_dir, DELIVERIES)).drop(
        "file_bytes"
    )


def bind_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and boardings cells of every ferry log row."""
    return _flatten_cell_structs(
        ferry.extract_log_rows(read_ferry_cells(spark, data_dir))
    )


def take_until_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ferry log rows above each sheet's first blank date."""
    return _flatten_cell_structs(
        sheets.take_until_blank(
            ferry.extract_log_rows(read_ferry_cells(spark, data_dir)), "date_cell"
        )
    )


def split_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ferry trips rejected because their date cannot be parsed."""
    return ferry.split_bad_dates(
        ferry.extract_trip_rows(read_ferry_cells(spark, data_dir))
    ).rejected.drop("service_date")


def sum_daily_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily boarding totals per ferry log, before deduplication across files."""
    return ferry.sum_daily_boardings(
        ferry.extract_trip_rows(read_ferry_cells(spark, data_dir))
    )


def first_file_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ferry total per route and day, with its source file."""
    return ferry.compute_daily_riders(read_delivered_cells(spark, data_dir, "ferry"))


def daily_series_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ferry totals into one map per route, then flatten them back into rows for loading."""
    return ferry.flatten_series_map(
        ferry.build_daily_series_map(
            ferry.compute_daily_riders(read_ferry_cells(spark, data_dir))
        )
    )
