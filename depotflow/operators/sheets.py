"""Spreadsheet cleaning transforms on the cell table, applied to all sheets of all workbooks at once.

Every window and grouping key starts with the sheet key, so chained transforms need only one
shuffle. The largest group is a sheet, whose size is bounded by the workbook format.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SHEET_KEY = ("file_path", "sheet_idx")
ROW_KEY = (*SHEET_KEY, "row_idx")
COLUMN_KEY = (*SHEET_KEY, "col_idx")
CELL_KEY = (*ROW_KEY, "col_idx")


def _cell() -> Column:
    return F.struct("kind", "val")


def _in_zone(zone: str) -> Column:
    return F.col("zone") == zone


def _sheet_window(order_by: str) -> WindowSpec:
    """Return a window over a whole sheet. Pass the ordering that the next step needs to avoid a second sort."""
    return (
        Window.partitionBy(*SHEET_KEY)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _header_date() -> Column:
    """Return the date of a datetime header cell. Dates stored as text are ignored."""
    return F.when(
        _in_zone("header") & (F.col("kind") == "datetime"),
        F.substring("val", 1, 10).try_cast("date"),
    )


def prefix_pattern(prefixes: Sequence[str]) -> str:
    """Build a case-insensitive regex that matches text starting with any of ``prefixes``."""
    return f"^(?i:{'|'.join(map(re.escape, prefixes))})" if prefixes else "(?!)"


def exclude_sheets(cells_df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Drop sheets whose name starts with any of ``prefixes``, ignoring case."""
    return cells_df.filter(~F.col("sheet_name").rlike(prefix_pattern(prefixes)))


def mark_zones(
    cells_df: DataFrame, skip_rows: int = 0, footer_rows: int = 0
) -> DataFrame:
    """Add each cell's ``zone``: banner (first ``skip_rows``), header (next row), body or footer (last ``footer_rows``)."""
    row_idx = F.col("row_idx")
    zone = F.when(row_idx < skip_rows, "banner").when(row_idx == skip_rows, "header")
    if footer_rows:
        zone = zone.when(
            row_idx > F.max(row_idx).over(_sheet_window("col_idx")) - footer_rows,
            "footer",
        )
    return cells_df.withColumn("zone", zone.otherwise("body"))


def trim_sheet(
    cells_df: DataFrame, skip_rows: int = 0, footer_rows: int = 0
) -> DataFrame:
    """Keep each sheet's header and body cells, labelled by ``zone``. The transforms below build on this output."""
    return mark_zones(cells_df, skip_rows, footer_rows).filter(
        F.col("zone").isin("header", "body")
    )


def profile_columns(cells_df: DataFrame) -> DataFrame:
    """Return each sheet column's header ``service_date`` and its counts of ``body_cells`` and body ``number_cells``."""
    return cells_df.groupBy(*COLUMN_KEY, "sheet_name").agg(
        F.max(_header_date()).alias("service_date"),
        F.count_if(_in_zone("body")).cast("int").alias("body_cells"),
        F.count_if(_in_zone("body") & (F.col("kind") == "number"))
        .cast("int")
        .alias("number_cells"),
    )


def drop_sparse_columns(cells_df: DataFrame, min_values: int) -> DataFrame:
    """Drop columns with fewer than ``min_values`` body cells, such as margin notes."""
    body_cell_count = F.count_if(_in_zone("body")).over(Window.partitionBy(*COLUMN_KEY))
    return (
        cells_df.withColumn("dense", body_cell_count >= min_values)
        .filter("dense")
        .drop("dense")
    )


def label_leading_columns(cells_df: DataFrame, label_names: Sequence[str]) -> DataFrame:
    """Add to each body cell its row's values from the sheet's first remaining columns, as ``label_names``.

    Also adds ``service_date`` from the cell's column header, or null if the header is not a date.
    ``is_label`` flags the cells in the label columns.
    """
    service_date = F.max(_header_date()).over(Window.partitionBy(*COLUMN_KEY))
    column_rank = F.dense_rank().over(Window.partitionBy(*SHEET_KEY).orderBy("col_idx"))
    body_df = cells_df.withColumns(
        {"service_date": service_date, "place": column_rank}
    ).filter(_in_zone("body"))
    labels = {
        name: F.max(F.when(F.col("place") == position, F.col("val"))).over(
            Window.partitionBy(*ROW_KEY)
        )
        for position, name in enumerate(label_names, 1)
    }
    is_label = (F.col("place") <= len(label_names)).alias("is_label")
    return body_df.withColumns(labels).select(
        *ROW_KEY, *label_names, "col_idx", "kind", "val", "service_date", is_label
    )


def unpivot_dates(labelled_df: DataFrame) -> DataFrame:
    """Drop the label cells, leaving a sheet with one column per day in long format: one row per value cell."""
    return labelled_df.filter(~F.col("is_label")).drop("is_label")


def forward_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls in each of ``columns`` independently, within each sheet."""
    fill_window = (
        Window.partitionBy(*SHEET_KEY)
        .orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(fill_window) for name in columns}
    )


def bind_by_position(cells_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Pivot body cells into rows, mapping columns 0, 1, ... to ``column_names`` as ``(kind, val)`` structs.

    Any extra columns are dropped before the shuffle, regardless of the sheet's width.
    """
    col_idx = F.col("col_idx")
    pivot_exprs = [
        F.max(F.when(col_idx == position, _cell())).alias(name)
        for position, name in enumerate(column_names)
    ]
    return (
        cells_df.filter(_in_zone("body") & (col_idx < len(column_names)))
        .groupBy(*ROW_KEY, "sheet_name")
        .agg(*pivot_exprs)
    )


def bind_by_header(
    cells_df: DataFrame, required: Mapping[str, str], optional: Mapping[str, str]
) -> DataFrame:
    """Pivot body cells into rows, selecting columns by header as ``(kind, val)`` structs.

    Both mappings go from column name to exact header text. For duplicate headers, the leftmost is
    used. A sheet missing a required header produces no rows; a missing optional header produces nulls.
    """
    headers = {**required, **optional}
    col_idx = F.col("col_idx")
    sheet_window = _sheet_window("row_idx")
    indexed_df = cells_df.withColumns(
        {
            name: F.min(
                F.when(_in_zone("header") & (F.col("val") == header_text), col_idx)
            ).over(sheet_window)
            for name, header_text in headers.items()
        }
    )
    selected_df = indexed_df.dropna(subset=list(required)).filter(
        _in_zone("body") & col_idx.isin(*map(F.col, headers))
    )
    return selected_df.groupBy(*ROW_KEY).agg(
        *(
            F.max(F.when(col_idx == F.col(name), _cell())).alias(name)
            for name in headers
        )
    )


def mark_until_blank(df: DataFrame, column: str, first_row: int = 1) -> DataFrame:
    """Keep rows with a non-null ``column`` and add ``above_blank``, true until the first blank from ``first_row`` on.

    Completely empty rows are absent from the cell table, so blanks are detected as gaps in the row index.
    """
    preceding_row_count = (
        F.row_number().over(Window.partitionBy(*SHEET_KEY).orderBy("row_idx")) - 1
    )
    return df.filter(F.col(column).isNotNull()).withColumn(
        "above_blank", preceding_row_count == F.col("row_idx") - first_row
    )


def take_until_blank(df: DataFrame, column: str, first_row: int = 1) -> DataFrame:
    """Keep each sheet's rows from ``first_row`` up to the first row where ``column`` is blank."""
    return (
        mark_until_blank(df, column, first_row)
        .filter("above_blank")
        .drop("above_blank")
    )
