"""Parse ferry logs, which have one workbook per route and month and one row per trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.counts import lenient_count
from depotflow.functions.dates import parse_date
from depotflow.functions.labels import route_id_from_path
from depotflow.operators import sheets
from depotflow.operators.constraints import ValidationResult, split_on_reason

DATE_HEADER = "Date"
BOARDINGS_HEADER = "Boardings"
ROUTE_DAY_KEY = ("route_id", "service_date")


def filter_route_files(df: DataFrame) -> DataFrame:
    """Keep file or cell rows whose ``file_path`` matches the monthly route log naming pattern."""
    return df.filter(route_id_from_path("file_path").isNotNull())


def extract_log_rows(cells: DataFrame, measure: str = BOARDINGS_HEADER) -> DataFrame:
    """Return rows from sheets that have a date column, with their ``date_cell`` and ``count_cell``."""
    return sheets.bind_by_header(
        sheets.trim_sheet(cells), {"date_cell": DATE_HEADER}, {"count_cell": measure}
    )


def find_sheets_without_dates(cells: DataFrame) -> DataFrame:
    """Return the sheets that ``extract_log_rows`` skips, with ``reason`` set to ``no_date_column``."""
    is_date_header = (F.col("row_idx") == 0) & (F.col("val") == DATE_HEADER)
    sheets_df = cells.groupBy(*sheets.SHEET_KEY).agg(
        F.bool_or(is_date_header).alias("found")
    )
    return sheets_df.filter(~F.col("found")).select(
        *sheets.SHEET_KEY, F.lit("no_date_column").alias("reason")
    )


def parse_trips(df: DataFrame) -> DataFrame:
    """Parse log rows into trips. Invalid dates give a null ``service_date``; ``date_text`` is kept for correction."""
    return df.select(
        *sheets.ROW_KEY,
        route_id_from_path("file_path").alias("route_id"),
        F.col("date_cell.val").alias("date_text"),
        parse_date("date_cell.val").alias("service_date"),
        lenient_count("count_cell.kind", "count_cell.val").alias("boardings"),
    )


def extract_trip_rows(cells: DataFrame, measure: str = BOARDINGS_HEADER) -> DataFrame:
    """Return one row per trip up to each sheet's first blank date. Later rows are assumed to be notes and totals."""
    return parse_trips(
        sheets.take_until_blank(extract_log_rows(cells, measure), "date_cell")
    )


def split_bad_dates(trips: DataFrame) -> ValidationResult:
    """Reject trips with an unparseable date, such as a totals row."""
    return split_on_reason(
        trips.withColumn("reason", F.when(F.col("service_date").isNull(), "bad_date"))
    )


def sum_daily_boardings(trips: DataFrame) -> DataFrame:
    """Sum boardings into ``riders`` per file and day, across all sheets. Trips without a date are excluded."""
    daily_df = trips.groupBy(*ROUTE_DAY_KEY, "file_path").agg(
        F.sum("boardings").alias("riders"), F.count("service_date").alias("dated_trips")
    )
    # Filter on the count so Spark does not parse each date twice, for the filter and for the grouping.
    return daily_df.filter(F.col("dated_trips") > 0).drop("dated_trips")


def first_file_wins(daily_df: DataFrame) -> DataFrame:
    """Keep one total per route and day. Overlapping files are duplicates, so the lowest file path is used."""
    first_record = F.min(F.struct("file_path", "riders")).alias("first")
    return (
        daily_df.groupBy(*ROUTE_DAY_KEY)
        .agg(first_record)
        .select(*ROUTE_DAY_KEY, "first.riders", "first.file_path")
    )


def compute_daily_riders(
    cells: DataFrame, measure: str = BOARDINGS_HEADER
) -> DataFrame:
    """Compute ridership per route and day, along with the source file path."""
    return first_file_wins(sum_daily_boardings(extract_trip_rows(cells, measure)))


def split_overflows(daily_df: DataFrame) -> ValidationResult:
    """Reject totals that overflow the table's int column."""
    return split_on_reason(
        daily_df.withColumn(
            "reason", F.when(F.col("riders").try_cast("int").isNull(), "overflow")
        )
    )


def build_daily_series_map(daily_df: DataFrame) -> DataFrame:
    """Aggregate to one row per route with a ``riders_by_day`` map, whose size is bounded by the number of days."""
    entries = F.sort_array(F.collect_list(F.struct("service_date", "riders")))
    return daily_df.groupBy("route_id").agg(
        F.map_from_entries(entries).alias("riders_by_day"),
        F.count("*").cast("int").alias("days"),
        F.sum("riders").alias("total_riders"),
    )


def flatten_series_map(series_df: DataFrame) -> DataFrame:
    """Explode the output of ``build_daily_series_map`` into one row per route and day, ready to upsert."""
    return series_df.select(
        "route_id", F.explode("riders_by_day").alias("service_date", "riders")
    )
