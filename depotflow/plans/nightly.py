"""The nightly job: create the tables, run the loads concurrently and summarize each table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.folder import AppendOnlyFolder
from depotflow.layouts.feeds import FEEDS
from depotflow.operators.days import FIRST_REPORT_DAY
from depotflow.operators.keyed import union_batches
from depotflow.plans import dispatch_load, ferry_load, grid_load
from depotflow.plans.feed_load import load_feed
from depotflow.schemas import BLOCK_RIDERS, FERRY_RIDERS, OPERATORS
from depotflow.session import run_concurrently
from depotflow.sinks.table import KeyedTable
from depotflow.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

FEED_LOADS = {feed.name: feed for feed in FEEDS}
WORKBOOK_LOADS = {
    grid_load.LOAD: grid_load.load_ridership_grids,
    dispatch_load.LOAD_NAME: dispatch_load.load_operator_assignments,
    ferry_load.LOAD: ferry_load.load_ferry_ridership,
}
TABLE_BY_LOAD = {
    **{feed.name: feed.table for feed in FEEDS},
    grid_load.LOAD: BLOCK_RIDERS,
    dispatch_load.LOAD_NAME: OPERATORS,
    ferry_load.LOAD: FERRY_RIDERS,
}


@dataclass(frozen=True)
class NightlyRun:
    """A resumable run of some or all of the six loads.

    ``start``, ``end``, ``force`` and ``file_format`` apply to the three feeds. ``options`` maps a
    load name to keyword arguments that override the run-level settings: date range, ``force``,
    report reader options, ``fail_on_repeats`` and so on. Restarting a run with the same
    ``run_id`` skips the loads that already finished.
    """

    warehouse: Warehouse
    start: date = FIRST_REPORT_DAY
    end: date | None = None
    force: bool = False
    strict: bool = False
    file_format: str = "parquet"
    options: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def run(self, inputs: Mapping[str, str]) -> DataFrame:
        """Run each load in ``inputs``, a mapping of load name to input path.

        Returns each table's row counts before and after, number of loaded days and latest date.
        """
        unknown_loads = {*inputs, *self.options} - TABLE_BY_LOAD.keys()
        if unknown_loads or not inputs:
            raise ValueError(
                f"name one or more of the loads {list(TABLE_BY_LOAD)}, not {sorted(unknown_loads)}"
            )
        log.info("run %s: loading %s", self.run_id, ", ".join(inputs))
        self.warehouse.ensure_tables()
        tasks = [
            partial(self._run_once, load_name, path)
            for load_name, path in inputs.items()
        ]
        return union_batches(run_concurrently(self.warehouse.spark, *tasks))

    def _run_once(self, load_name: str, path: str) -> DataFrame:
        table = self.warehouse.table(TABLE_BY_LOAD[load_name])
        run_state = AppendOnlyFolder(
            self.warehouse.spark, f"{self.warehouse.root}/runs/{self.run_id}"
        )
        started_marker = f"{load_name}.started"
        finished_marker = f"{load_name}.finished"
        if not run_state.has(started_marker):
            run_state.create_text(started_marker, str(table.read().count()))
        if run_state.has(finished_marker):
            log.info("%s: already finished in run %s", load_name, self.run_id)
        else:
            self._load(load_name, path)
            run_state.create_text(finished_marker, path)
            log.info("%s: finished", load_name)
        return _summarize_table(
            table, rows_before=int(run_state.read_text(started_marker))
        )

    def _load(self, load_name: str, path: str) -> None:
        options = {"strict": self.strict, **self.options.get(load_name, {})}
        if load_name in WORKBOOK_LOADS:
            WORKBOOK_LOADS[load_name](self.warehouse, path, **options)
        else:
            feed_defaults = {
                "start": self.start,
                "end": self.end,
                "force": self.force,
                "file_format": self.file_format,
            }
            load_feed(
                self.warehouse, FEED_LOADS[load_name], path, **(feed_defaults | options)
            )


def _summarize_table(table: KeyedTable, rows_before: int) -> DataFrame:
    # Count rows and days separately so that a Parquet table does not have to decode any column.
    row_count = table.read().agg(F.count("*").alias("rows"))
    return union_batches([row_count, table.loaded_dates()]).agg(
        F.lit(table.spec.name).alias("table_name"),
        F.lit(rows_before).cast("bigint").alias("rows_before"),
        F.sum("rows").alias("rows_after"),
        F.count("day").alias("days_after"),
        F.max("day").alias("last_day"),
    )
