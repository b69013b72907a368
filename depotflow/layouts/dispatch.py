"""Parse dispatch workbooks, which have one sheet per day listing bus, block and operator as free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions import labels
from depotflow.functions.dates import sheet_date
from depotflow.operators import sheets
from depotflow.schemas import OPERATORS

# Daily sheet names start with a date such as 3.4.24. Only the first three columns are used.
DATED_SHEET_PATTERN = r"^\d{1,2}\.\d{1,2}\.\d{2,4}"
CELL_COLUMNS = ("bus_cell", "block_cell", "operator_cell")


def filter_dated_sheets(cells: DataFrame) -> DataFrame:
    """Keep sheets whose name starts with a date, which excludes templates and notes."""
    return cells.filter(F.col("sheet_name").rlike(DATED_SHEET_PATTERN))


def dispatch_rows(cells: DataFrame) -> DataFrame:
    """Return the rows below each daily sheet's header, with their bus, block and operator cells."""
    return sheets.bind_by_position(
        sheets.trim_sheet(filter_dated_sheets(cells)), CELL_COLUMNS
    )


def filter_bus_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose bus cell is text containing a fleet number. Numeric cells are excluded."""
    return df.filter(
        (F.col("bus_cell.kind") == "text")
        & F.col("bus_cell.val").rlike(labels.FLEET_NUMBER_PATTERN)
    )


def filter_staffed_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose operator cell contains any text, even if it is only whitespace."""
    return df.filter(F.col("operator_cell.kind") == "text")


def parse_assignments(
    cells: DataFrame, routes: Sequence[str] = labels.ROUTE_NAMES
) -> DataFrame:
    """Map each staffed bus row to the operators table schema, keeping its source position.

    ``reason`` is null for valid rows, otherwise ``bad_date``, ``bad_block`` or ``too_long``.
    """
    bus = F.col("bus_cell.val")
    block = F.col("block_cell.val")
    assignments_df = filter_staffed_rows(filter_bus_rows(dispatch_rows(cells))).select(
        *sheets.ROW_KEY,
        labels.bus_id(bus).alias("bus"),
        labels.vehicle_label(bus).alias("vehicle"),
        labels.route_name(block, routes).alias("route"),
        labels.block_code(block, routes).alias("block"),
        F.col("operator_cell.val").alias("operator_name"),
        sheet_date("sheet_name").alias("service_date"),
        labels.shift_of_day(block).alias("time_of_day"),
    )
    reason = (
        F.when(F.col("service_date").isNull(), "bad_date")
        .when(F.col("block").isNull(), "bad_block")
        .when(
            F.length("operator_name") > OPERATORS.max_lengths["operator_name"],
            "too_long",
        )
    )
    return assignments_df.withColumn("reason", reason)
