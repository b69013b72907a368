"""Streaming ingestion of ridership grid workbooks from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from depotflow.layouts.grids import MONTHLY_GRID, GridLayout
from depotflow.plans.grid_load import with_file_order_by_name, ingest_files_once
from depotflow.sinks.warehouse import Warehouse
from depotflow.streaming.runner import start_stream


def start_grid_ingest(
    warehouse: Warehouse,
    files: DataFrame,
    every: str | None = None,
    layout: GridLayout = MONTHLY_GRID,
) -> StreamingQuery:
    """Ingest each grid workbook from a ``watch_files`` stream.

    Spark tracks files by path, so run ``load_ridership_grids`` to pick up a workbook that overwrites
    one with the same name. Both jobs share a ledger, so no file version is loaded twice.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        ingest_files_once(warehouse, with_file_order_by_name(batch), layout)

    return start_stream(warehouse, "grid_ingest", files, process_batch, every)
