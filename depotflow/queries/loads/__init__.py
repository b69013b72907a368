"""End-to-end load queries. Unless stated otherwise, each returns its target table, read back after the load.

Keyword ``options`` are forwarded to the load: ``start``, ``end`` and ``force`` for feeds, ``strict`` for any load.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.layouts.feeds import (
    ARRIVAL_FEED,
    FEEDS,
    RIDERSHIP_FEED,
    RUNTIME_FEED,
    Feed,
)
from depotflow.operators.days import collect_days, find_missing_dates
from depotflow.operators.keyed import union_batches
from depotflow.operators.ranks import build_range_filters
from depotflow.plans.backfill import Backfill
from depotflow.plans.grid_load import load_grid_deliveries
from depotflow.plans.nightly import TABLE_BY_LOAD, WORKBOOK_LOADS, NightlyRun
from depotflow.plans.scorecard import METRIC_COLUMNS, SCORECARD, refresh_scorecard
from depotflow.queries.inputs import LAST_REPORT_DAY, landed_workbooks, rehearsal
from depotflow.schemas import (
    ARRIVAL_LINES,
    ARRIVALS,
    BLOCK_RIDERS,
    DELIVERIES,
    RIDERSHIP_LINES,
    RUNTIME_LINES,
    RUNTIMES,
    STOP_COUNTS,
    TABLES,
)
from depotflow.session import run_concurrently, new_scratch_path
from depotflow.sinks.database import Database
from depotflow.sinks.warehouse import Warehouse
from depotflow.sources.extracts import land_daily_extracts, scan_daily_feed
from depotflow.sources.inbox import (
    filter_deliveries_for_loader,
    land_files,
    to_numbered_names,
)
from depotflow.sources.tables import export_path, scan_table


def _load_workbooks(
    spark: SparkSession, data_dir: str, load: str, **options
) -> DataFrame:
    spec = TABLE_BY_LOAD[load]
    warehouse, folder = run_concurrently(
        spark,
        partial(rehearsal, spark, data_dir, spec),
        partial(landed_workbooks, spark, data_dir, load),
    )
    WORKBOOK_LOADS[load](warehouse, folder, **options)
    return warehouse.table(spec).read()


def resume_stopped_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty stop counts table, stop halfway and resume. Returns a summary of each report."""
    warehouse = rehearsal(spark, data_dir)
    lines = scan_table(spark, data_dir, RIDERSHIP_LINES)
    interrupted = Backfill(warehouse, RIDERSHIP_FEED, lines)
    batch_size = max(math.ceil(len(interrupted.reports) / 2), 1)
    interrupted.run(stop_after=batch_size, reports_per_commit=batch_size)

    resumed = Backfill(warehouse, RIDERSHIP_FEED, lines)
    resumed.run(reports_per_commit=batch_size)
    return resumed.account()


def scan_daily_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the arrival reports as daily CSV extracts. Returns the rows for dates not yet loaded."""
    root = new_scratch_path(spark, "extracts")
    land_daily_extracts(scan_table(spark, data_dir, ARRIVAL_LINES), root)
    missing_dates = find_missing_dates(
        scan_table(spark, data_dir, ARRIVALS), ARRIVALS.day_column, end=LAST_REPORT_DAY
    )
    return scan_daily_feed(
        spark, root, ARRIVAL_LINES, collect_days(missing_dates), "csv"
    )


def load_ridership_grids(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the monthly ridership workbooks into the table of ridership by day, route and block."""
    return _load_workbooks(spark, data_dir, "grids", **options)


def load_operator_assignments(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Append the dispatch workbooks to the table of operator assignments by bus and block."""
    return _load_workbooks(spark, data_dir, "dispatch", **options)


def load_ferry_ridership(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the ferry trip logs into the table of ridership by route and day."""
    return _load_workbooks(spark, data_dir, "ferry", **options)


def ingest_grid_folder_once(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Land and ingest all grid deliveries in order, in ``runs`` batches. Returns each delivery's outcome."""
    warehouse = rehearsal(spark, data_dir, BLOCK_RIDERS)
    folder = new_scratch_path(spark, "grids")
    deliveries = to_numbered_names(
        filter_deliveries_for_loader(scan_table(spark, data_dir, DELIVERIES), "grids")
    )
    outcomes = []
    for batch_filter in build_range_filters(deliveries, "delivery_id", runs):
        land_files(deliveries.filter(batch_filter), folder)
        outcomes.append(load_grid_deliveries(warehouse, folder).filter(batch_filter))
    inbox_path = F.concat(F.lit("grids/"), "file_name").alias("file_path")
    return union_batches(outcomes).select(
        "delivery_id", inbox_path, "sha256", "outcome", "keys_written"
    )


def _prepare_nightly_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, dict[str, str]]:
    landing_tasks = [
        partial(landed_workbooks, spark, data_dir, load) for load in WORKBOOK_LOADS
    ]
    warehouse, *folders = run_concurrently(
        spark, partial(rehearsal, spark, data_dir, *TABLES), *landing_tasks
    )
    feed_paths = {feed.name: export_path(data_dir, feed.lines) for feed in FEEDS}
    return warehouse, feed_paths | dict(zip(WORKBOOK_LOADS, folders))


def nightly_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six loads against one warehouse. Returns a summary of each table."""
    warehouse, inputs = _prepare_nightly_inputs(spark, data_dir)
    return NightlyRun(warehouse, end=LAST_REPORT_DAY).run(inputs)


def refresh_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the scorecard, refreshed after all loads (arrivals forced), with each date's change status."""
    warehouse, inputs = _prepare_nightly_inputs(spark, data_dir)
    refresh_scorecard(warehouse)
    before = (
        warehouse.table(SCORECARD)
        .read()
        .select("service_date", F.struct(*METRIC_COLUMNS).alias("before"))
    )
    NightlyRun(
        warehouse, end=LAST_REPORT_DAY, options={ARRIVAL_FEED.name: {"force": True}}
    ).run(inputs)
    refresh_scorecard(warehouse)
    day_state = (
        F.when(F.isnull("before"), "new")
        .when(F.col("before") != F.struct(*METRIC_COLUMNS), "changed")
        .otherwise("same")
    )
    after = warehouse.table(SCORECARD).read().join(before, "service_date", "left")
    return after.select(*SCORECARD.columns, day_state.alias("day_state"))
