"""Individual steps of the feed loads and table writers, for debugging unexpected rows.

Each query is named after the operator it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions import dates
from depotflow.layouts import dispatch, feeds, ferry, grids
from depotflow.layouts.feeds import FEEDS, RUNTIME_FEED
from depotflow.operators import constraints, days, keyed
from depotflow.operators.sheets import CELL_KEY, ROW_KEY
from depotflow.queries.inputs import (
    LAST_REPORT_DAY,
    read_dispatch_cells,
    read_ferry_cells,
    read_grid_cells,
    rehearsal,
)
from depotflow.schemas import (
    ARRIVAL_LINES,
    ARRIVALS,
    BLOCK_RIDERS,
    FERRY_RIDERS,
    LINE_KEY,
    OPERATORS,
    RIDERSHIP_LINES,
    RUNTIME_LINES,
    RUNTIMES,
    STOP_COUNTS,
)
from depotflow.session import checkpoint
from depotflow.sinks.database import Database, DatabaseTable
from depotflow.sources import extracts, tables


def loaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates present in the stop counts table."""
    return days.loaded_dates(
        tables.scan_table(spark, data_dir, STOP_COUNTS), STOP_COUNTS.day_column
    )


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates missing from the runtimes table."""
    return days.find_missing_dates(
        tables.scan_table(spark, data_dir, RUNTIMES),
        RUNTIMES.day_column,
        end=LAST_REPORT_DAY,
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date in the load range with its number of stored arrivals."""
    arrivals_by_day = tables.scan_table(spark, data_dir, ARRIVALS).groupBy(
        F.col("service_date").alias("day")
    )
    spine = days.date_spine(spark, end=LAST_REPORT_DAY)
    return spine.join(
        arrivals_by_day.agg(F.count("*").alias("arrivals")), "day", "left"
    ).fillna({"arrivals": 0})


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival report dates with their backfill order, newest first."""
    return days.with_load_order(
        days.loaded_dates(
            tables.scan_table(spark, data_dir, ARRIVAL_LINES), "report_date"
        )
    )


def calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runtime line with the date it is stored under, which may differ from its report date."""
    lines = tables.scan_table(spark, data_dir, RUNTIME_LINES)
    return lines.select(
        *LINE_KEY, "start_time", dates.as_date_column(lines, "start_time").alias("day")
    )


def scan_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runtime lines that the next load will read."""
    days_to_load = days.collect_days(missing_dates(spark, data_dir))
    return extracts.scan_daily_feed(
        spark, tables.export_path(data_dir, RUNTIME_LINES), RUNTIME_LINES, days_to_load
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the lines of all three feeds, to trace a bus across them. Runtime lines have no stop."""

    def select_common_columns(feed: feeds.Feed) -> DataFrame:
        columns = [
            name
            for name in (*LINE_KEY, "vehicle", "route", "stop")
            if name in feed.lines.columns
        ]
        return tables.scan_table(spark, data_dir, feed.lines).select(
            F.lit(feed.name).alias("feed"), *columns
        )

    return keyed.union_batches(map(select_common_columns, FEEDS))


def missing_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival line's actual times and vehicle, with exported NaT and NaN replaced by null."""
    columns = ["actualarrivaltime", "actualdeparturetime", "vehicle"]
    return feeds.missing_to_null(
        tables.scan_table(spark, data_dir, ARRIVAL_LINES).select(*LINE_KEY, *columns),
        columns,
    )


def project_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every arrival line onto the arrivals schema, before validation."""
    return feeds.project_arrivals(tables.scan_table(spark, data_dir, ARRIVAL_LINES))


def project_runtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every runtime line onto the runtimes schema, before validation."""
    return feeds.project_runtimes(tables.scan_table(spark, data_dir, RUNTIME_LINES))


def project_stop_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every door count line onto the stop counts schema, before validation."""
    return feeds.project_stop_ridership(
        tables.scan_table(spark, data_dir, RIDERSHIP_LINES)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported grid records that violate the hand count table's key or length constraints."""
    return constraints.check_constraints(
        grids.extract_grid_records(read_grid_cells(spark, data_dir)), BLOCK_RIDERS
    ).rejected


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid runtime lines, keeping the last write for each bus run."""
    return RUNTIME_FEED.winners(
        RUNTIME_FEED.check(tables.scan_table(spark, data_dir, RUNTIME_LINES)).good
    )


def _read_exported_hand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_records = grids.check_grid_records(
        grids.extract_grid_records(read_grid_cells(spark, data_dir))
    ).good
    return keyed.last_write_wins(valid_records, BLOCK_RIDERS.keys, CELL_KEY).select(
        *BLOCK_RIDERS.columns
    )


def merge_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hand count table with the exported grids merged in, as a dry run."""
    stored = tables.scan_table(spark, data_dir, BLOCK_RIDERS)
    return keyed.merge_by_key(
        stored, _read_exported_hand_counts(spark, data_dir), BLOCK_RIDERS.keys
    )


def jdbc_upsert(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Upsert the exported grids into a database copy of the hand count table and read it back."""
    table = DatabaseTable(
        spark, BLOCK_RIDERS, Database(url) if url else Database.embedded(spark)
    )
    table.ensure()
    table.upsert(tables.scan_table(spark, data_dir, BLOCK_RIDERS))
    table.upsert(_read_exported_hand_counts(spark, data_dir))
    return table.read()


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported ferry logs into a copy of the ferry table and read it back."""
    table = rehearsal(spark, data_dir, FERRY_RIDERS).table(FERRY_RIDERS)
    totals = ferry.split_overflows(
        ferry.compute_daily_riders(read_ferry_cells(spark, data_dir))
    ).good
    table.upsert(checkpoint(totals.drop("file_path")))
    return table.read()


def append_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the exported dispatch rows to a copy of the operators table, quarantining key conflicts."""
    warehouse = rehearsal(spark, data_dir, OPERATORS)
    valid_rows = constraints.split_on_reason(
        dispatch.parse_assignments(read_dispatch_cells(spark, data_dir))
    ).good
    warehouse.table(OPERATORS).append_strict(
        checkpoint(valid_rows), ROW_KEY, on_repeats=warehouse.quarantine("dispatch").add
    )
    return warehouse.table(OPERATORS).read()


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a warehouse seeded with only hand counts and return each table's row count."""
    return keyed.union_batches(
        table.read().agg(
            F.lit(table.spec.name).alias("table_name"),
            F.count("*").alias("stored_rows"),
        )
        for table in rehearsal(spark, data_dir, BLOCK_RIDERS).ensure_tables()
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the stored bus runs. Column pruning limits the scan to those two columns."""
    return tables.scan_table(spark, data_dir, RUNTIMES).select(*RUNTIMES.keys)
