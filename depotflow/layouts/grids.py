"""Parse ridership grids: manual counts with one row per route and block and one column per day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.counts import truncate_count
from depotflow.functions.labels import block_number
from depotflow.operators import sheets
from depotflow.operators.constraints import ValidationResult, check_constraints
from depotflow.operators.keyed import union_batches
from depotflow.operators.sheets import CELL_KEY, SHEET_KEY
from depotflow.schemas import BLOCK_RIDERS

LABEL_COLUMNS = ("route", "block_text")


@dataclass(frozen=True)
class GridLayout:
    """Layout settings for a grid sheet. The defaults match the depots' monthly template."""

    banner_rows: int = 7
    footer_rows: int = 2
    min_column_cells: int = 4
    subtotal_label: str = "Total"
    skipped_sheets: tuple[str, ...] = ("summary", "sheet")

    @property
    def sheet_pattern(self) -> str:
        """A regex matching the names of sheets that contain counts."""
        return f"^(?!{sheets.prefix_pattern(self.skipped_sheets)})"


MONTHLY_GRID = GridLayout()


def trim_grids(cells: DataFrame, layout: GridLayout = MONTHLY_GRID) -> DataFrame:
    """Return the header and body cells of sheets that contain counts."""
    grid_cells = sheets.exclude_sheets(cells, layout.skipped_sheets)
    return sheets.trim_sheet(grid_cells, layout.banner_rows, layout.footer_rows)


def label_cells(cells: DataFrame, layout: GridLayout = MONTHLY_GRID) -> DataFrame:
    """Annotate body cells with their column's date and their row's ``route`` and ``block_text``."""
    dense_cells = sheets.drop_sparse_columns(
        trim_grids(cells, layout), layout.min_column_cells
    )
    return sheets.label_leading_columns(dense_cells, LABEL_COLUMNS)


def drop_subtotal_rows(df: DataFrame, layout: GridLayout = MONTHLY_GRID) -> DataFrame:
    """Drop subtotal rows and rows whose block is still null after forward-filling."""
    return df.filter(F.col("block_text") != layout.subtotal_label)


def extract_block_cells(
    cells: DataFrame, layout: GridLayout = MONTHLY_GRID
) -> DataFrame:
    """Return the cells of block rows. Labels are forward-filled because a route appears only on its first row."""
    return drop_subtotal_rows(
        sheets.forward_fill(label_cells(cells, layout), LABEL_COLUMNS), layout
    )


def filter_measure_cells(cells: DataFrame) -> DataFrame:
    """Keep numeric cells in date columns, including zeros and negatives; drop text cells and total columns."""
    return cells.filter(F.col("service_date").isNotNull() & (F.col("kind") == "number"))


def extract_grid_records(
    cells: DataFrame, layout: GridLayout = MONTHLY_GRID
) -> DataFrame:
    """Unpivot to one record per route, block and day, with its cell position. Does not validate or deduplicate."""
    return filter_measure_cells(
        sheets.unpivot_dates(extract_block_cells(cells, layout))
    ).select(
        *CELL_KEY,
        "service_date",
        *LABEL_COLUMNS,
        block_number("block_text").alias("block_number"),
        truncate_count("val").alias("riders"),
    )


def require_date_header(
    cells: DataFrame, layout: GridLayout = MONTHLY_GRID
) -> DataFrame:
    """Return ``kept_columns``, ``date_columns`` and ``status`` for each sheet.

    A sheet without a date column is marked ``failed``. This means the file does not match the
    expected template, so later sheets are marked ``not_read``, while earlier ones remain ``loaded``.
    Sheets excluded by name are marked ``skipped``.
    """
    profile_df = sheets.profile_columns(
        sheets.mark_zones(cells, layout.banner_rows, layout.footer_rows)
    )
    is_dense = F.col("body_cells") >= layout.min_column_cells
    ranked_df = profile_df.withColumn(
        "place",
        F.count_if(is_dense).over(Window.partitionBy(*SHEET_KEY).orderBy("col_idx")),
    )
    is_date_column = (
        is_dense
        & (F.col("place") > len(LABEL_COLUMNS))
        & F.col("service_date").isNotNull()
    )
    counts_df = ranked_df.groupBy(*SHEET_KEY, "sheet_name").agg(
        F.count_if(is_dense).cast("int").alias("kept_columns"),
        F.count_if(is_date_column).cast("int").alias("date_columns"),
    )

    is_skipped = ~F.col("sheet_name").rlike(layout.sheet_pattern)
    has_no_dates = F.col("date_columns") == 0
    first_failed_idx = F.min(
        F.when(~is_skipped & has_no_dates, F.col("sheet_idx"))
    ).over(Window.partitionBy("file_path"))
    status = (
        F.when(is_skipped, "skipped")
        .when(F.col("sheet_idx") > first_failed_idx, "not_read")
        .when(has_no_dates, "failed")
    )
    return counts_df.withColumn("status", status.otherwise("loaded"))


def check_grid_records(records: DataFrame) -> ValidationResult:
    """Reject records that violate the table's constraints or whose count overflows."""
    valid_df, rejected_df = check_constraints(records, BLOCK_RIDERS)
    in_range = F.col("riders").isNotNull()
    overflow_df = valid_df.filter(~in_range).withColumns(
        {"bad_column": F.lit("riders"), "reason": F.lit("overflow")}
    )
    return ValidationResult(
        valid_df.filter(in_range), union_batches([rejected_df, overflow_df])
    )
