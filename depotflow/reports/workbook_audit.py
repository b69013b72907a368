"""Audit reports that trace data the workbook loaders would skip, overwrite or reject to its source files and cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.labels import route_id_from_path
from depotflow.layouts import dispatch, ferry, grids
from depotflow.layouts.grids import MONTHLY_GRID, GridLayout
from depotflow.operators import sheets
from depotflow.operators.constraints import split_on_reason
from depotflow.operators.keyed import find_key_conflicts
from depotflow.schemas import BLOCK_RIDERS, OPERATORS
from depotflow.sources.inbox import loader_for_path
from depotflow.sources.workbooks import scan_workbook_cells


def workbook_inbox_manifest(deliveries: DataFrame) -> DataFrame:
    """Summarize each inbox path: its delivery count, its loader, and whether its latest version is readable.

    ``sheets`` is null for a file that is not a readable workbook.
    """
    files = deliveries.select(
        "file_path",
        "delivery_id",
        F.length("file_bytes").cast("bigint").alias("size_bytes"),
        F.sha2("file_bytes", 256).alias("sha256"),
        "file_bytes",
    )
    sheet_markers = scan_workbook_cells(files, width=0)
    sheet_idx = F.col("sheet_idx")
    delivery_metadata = F.struct(
        "delivery_id",
        "size_bytes",
        "sha256",
        F.when(sheet_idx >= 0, sheet_idx + 1).alias("sheets"),
    )
    path_stats = sheet_markers.groupBy("file_path").agg(
        F.count_if(sheet_idx <= 0).alias("deliveries"),
        F.count_distinct("sha256").alias("versions"),
        F.max(delivery_metadata).alias("latest"),
    )
    loader = loader_for_path(F.col("file_path"))
    return path_stats.select(
        "file_path",
        "deliveries",
        "versions",
        "latest.delivery_id",
        "latest.size_bytes",
        "latest.sha256",
        loader.alias("loader"),
        F.when(loader == "ferry", route_id_from_path("file_path")).alias("route_id"),
        "latest.sheets",
    )


def grid_overwritten_counts(
    cells: DataFrame, layout: GridLayout = MONTHLY_GRID
) -> DataFrame:
    """Find manual counts overwritten by a later row, correction sheet or revised workbook, with their final values."""
    versions = grids.extract_grid_records(cells, layout).dropna(
        subset=list(BLOCK_RIDERS.columns)
    )
    cell_position = F.struct(*sheets.CELL_KEY)
    return (
        versions.groupBy(*BLOCK_RIDERS.keys)
        .agg(
            F.count("*").alias("versions"),
            F.min_by("riders", cell_position).alias("first_riders"),
            F.max_by("riders", cell_position).alias("final_riders"),
            F.max("file_path").alias("final_path"),
        )
        .filter(F.col("versions") > 1)
    )


def grid_dropped_days(cells: DataFrame, layout: GridLayout = MONTHLY_GRID) -> DataFrame:
    """Find days that the grid loader silently drops because their column has too few populated cells."""
    return (
        sheets.profile_columns(grids.trim_grids(cells, layout))
        .filter(
            F.col("service_date").isNotNull()
            & (F.col("body_cells") < layout.min_column_cells)
        )
        .select(*sheets.COLUMN_KEY, "service_date", "body_cells", "number_cells")
    )


def grid_subtotal_check(
    cells: DataFrame, layout: GridLayout = MONTHLY_GRID
) -> DataFrame:
    """Compare each subtotal in a grid with the sum of the block rows above it.

    The loader discards subtotals, but a mismatch suggests a mistyped count.
    """
    preceding_rows_window = (
        Window.partitionBy(*sheets.SHEET_KEY)
        .orderBy("row_idx")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cells_with_section = (
        grids.label_cells(cells, layout)
        .withColumn(
            "is_subtotal", F.col("block_text").eqNullSafe(layout.subtotal_label)
        )
        .withColumn("section", F.count_if("is_subtotal").over(preceding_rows_window))
    )
    block_sum = F.sum(F.when(F.col("is_subtotal"), 0).otherwise(F.col("stated")))
    computed_subtotal = block_sum.over(
        Window.partitionBy(*sheets.COLUMN_KEY, "section")
    ).try_cast("decimal(20,4)")
    return (
        grids.filter_measure_cells(sheets.unpivot_dates(cells_with_section))
        .withColumn("stated", F.col("val").try_cast("decimal(20,4)"))
        .withColumn("computed", computed_subtotal)
        .filter("is_subtotal")
        .select(*sheets.CELL_KEY, "service_date", "stated", "computed")
        .withColumn("agrees", F.col("stated") == F.col("computed"))
    )


def dispatch_append_clashes(cells: DataFrame, operators: DataFrame) -> DataFrame:
    """Return the conflicting keys that would fail a strict append, with the position of each key's first row."""
    valid_assignments = split_on_reason(dispatch.parse_assignments(cells)).good
    return find_key_conflicts(
        valid_assignments, operators, OPERATORS.keys, sheets.ROW_KEY
    )


def ferry_file_conflicts(cells: DataFrame) -> DataFrame:
    """Return the daily totals dropped as duplicates because an earlier file contains the same route and day."""
    file_totals = ferry.sum_daily_boardings(ferry.extract_trip_rows(cells))
    deduplicated_totals = ferry.first_file_wins(file_totals).withColumnsRenamed(
        {"file_path": "kept_path", "riders": "kept_riders"}
    )
    return (
        file_totals.join(deduplicated_totals, list(ferry.ROUTE_DAY_KEY))
        .filter(F.col("file_path") != F.col("kept_path"))
        .select(*ferry.ROUTE_DAY_KEY, "file_path", "riders", "kept_path", "kept_riders")
    )


def ferry_unread_trips(cells: DataFrame) -> DataFrame:
    """Count the dated trips and riders per sheet that the loader skips because it stops at the first blank date."""
    skipped_rows = sheets.mark_until_blank(
        ferry.extract_log_rows(cells), "date_cell"
    ).filter(~F.col("above_blank"))
    return (
        ferry.parse_trips(skipped_rows)
        .filter(F.col("service_date").isNotNull())
        .groupBy(*sheets.SHEET_KEY)
        .agg(
            F.min("row_idx").alias("first_row_idx"),
            F.count("*").alias("trips"),
            F.sum("boardings").alias("riders"),
        )
    )
