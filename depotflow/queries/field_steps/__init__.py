"""Profile how manually entered workbook values are parsed, to help spot parsing errors.

Each query is named after the parsing function it profiles. It returns every distinct raw value
with its occurrence count and parsed result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions import counts, dates, labels
from depotflow.queries import sheet_steps
from depotflow.schemas import DELIVERIES
from depotflow.sources.tables import scan_table


def _profile_parsed_values(
    df: DataFrame, parser: Callable[..., Column], *raw_columns: str
) -> DataFrame:
    return (
        df.groupBy(*raw_columns)
        .agg(F.count("*").alias("occurrences"))
        .withColumn("read_as", parser(*raw_columns))
    )


def block_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse grid block labels into block numbers."""
    return _profile_parsed_values(
        sheet_steps.drop_subtotal_rows(spark, data_dir),
        labels.block_number,
        "block_text",
    )


def truncate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate numeric grid values to integer rider counts."""
    return _profile_parsed_values(
        sheet_steps.keep_measure_cells(spark, data_dir), counts.truncate_count, "val"
    )


def bus_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dispatch bus labels into tracker bus IDs."""
    return _profile_parsed_values(
        sheet_steps.keep_bus_rows(spark, data_dir), labels.bus_id, "bus_text"
    )


def vehicle_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dispatch bus labels into rider-facing vehicle numbers."""
    return _profile_parsed_values(
        sheet_steps.keep_bus_rows(spark, data_dir), labels.vehicle_label, "bus_text"
    )


def route_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dispatch block labels into route names."""
    return _profile_parsed_values(
        sheet_steps.keep_bus_rows(spark, data_dir), labels.route_name, "block_text"
    )


def block_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dispatch block labels into block codes."""
    return _profile_parsed_values(
        sheet_steps.keep_bus_rows(spark, data_dir), labels.block_code, "block_text"
    )


def shift_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dispatch block labels into morning or afternoon shifts."""
    return _profile_parsed_values(
        sheet_steps.keep_bus_rows(spark, data_dir), labels.shift_of_day, "block_text"
    )


def sheet_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dispatch sheet names into dates."""
    return _profile_parsed_values(
        sheet_steps.keep_dated_sheets(spark, data_dir), dates.sheet_date, "sheet_name"
    )


def route_id_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ferry route IDs from inbox file paths."""
    return _profile_parsed_values(
        scan_table(spark, data_dir, DELIVERIES), labels.route_id_from_path, "file_path"
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ferry log date strings into dates."""
    return _profile_parsed_values(
        sheet_steps.take_until_blank(spark, data_dir), dates.parse_date, "date_text"
    )


def lenient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ferry log boarding values into counts."""
    return _profile_parsed_values(
        sheet_steps.take_until_blank(spark, data_dir),
        counts.lenient_count,
        "count_kind",
        "count_text",
    )
