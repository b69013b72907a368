"""Helpers that prepare query inputs from a folder of tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.schemas import CELLS, DELIVERIES, TableSpec
from depotflow.session import run_concurrently, new_scratch_path
from depotflow.sinks.warehouse import Warehouse
from depotflow.sources.inbox import (
    LOADER_PATH_PATTERNS,
    filter_deliveries_for_loader,
    land_files,
    get_latest_deliveries,
)
from depotflow.sources.tables import scan_table
from depotflow.sources.workbooks import filter_readable, scan_files, scan_workbook_cells

# Queries load up to a fixed date instead of yesterday so that results do not depend on when they run.
LAST_REPORT_DAY = date(2024, 12, 31)


def rehearsal(spark: SparkSession, data_dir: str, *specs: TableSpec) -> Warehouse:
    """Create a scratch warehouse seeded with physical copies of the given tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))

    def copy_table(spec: TableSpec) -> None:
        warehouse.parquet_table(spec).overwrite(scan_table(spark, data_dir, spec))

    run_concurrently(spark, *(partial(copy_table, spec) for spec in specs))
    return warehouse


def landed_workbooks(spark: SparkSession, data_dir: str, loader: str) -> str:
    """Land the latest delivery of each file for ``loader`` in a scratch folder and return its path."""
    folder = new_scratch_path(spark, loader)
    latest = get_latest_deliveries(
        filter_deliveries_for_loader(scan_table(spark, data_dir, DELIVERIES), loader)
    )
    land_files(latest, folder)
    return folder


def read_delivered_cells(spark: SparkSession, data_dir: str, loader: str) -> DataFrame:
    """Read cells and sheet markers from the latest workbooks for ``loader``, skipping unreadable files."""
    return filter_readable(
        scan_workbook_cells(
            scan_files(spark, landed_workbooks(spark, data_dir, loader))
        )
    )


def read_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, CELLS).filter(
        F.col("file_path").startswith("grids/")
    )


def read_dispatch_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, CELLS).filter(
        F.col("file_path").startswith("dispatch/")
    )


def read_ferry_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    path = F.col("file_path")
    return scan_table(spark, data_dir, CELLS).filter(
        path.startswith("ferry/") & path.rlike(LOADER_PATH_PATTERNS["ferry"])
    )
