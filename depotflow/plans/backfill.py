"""Resumable backfill with per-report row count reconciliation."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.layouts.feeds import WRITE_ORDER, Feed, with_write_order
from depotflow.operators.days import collect_days, loaded_dates, build_day_filter
from depotflow.operators.keyed import union_batches
from depotflow.schemas import LINE_KEY, Schema
from depotflow.sinks.journal import Journal
from depotflow.sinks.parquet import ParquetTable
from depotflow.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = Schema(
    "backfill",
    {
        "report_date": "date",
        "run_no": "int",
        "lines_read": "bigint",
        "lines_rejected": "bigint",
    },
)


@dataclass(frozen=True)
class Backfill:
    """Loads all reports in ``lines``, newest first, so that recent data is available soonest.

    Reports also contain late-arriving rows for earlier days, so progress is tracked in a journal
    rather than inferred from the table's dates. Each table row records its source report line, so the
    earliest report takes precedence regardless of which run loads it.
    """

    warehouse: Warehouse
    feed: Feed
    lines: DataFrame

    @property
    def table(self) -> ParquetTable:
        return self.warehouse.parquet_table(self.feed.traced_table)

    @property
    def progress(self) -> Journal:
        return self.warehouse.journal(f"{self.feed.name}_{PROGRESS_SCHEMA.name}")

    @cached_property
    def reports(self) -> list[date]:
        return collect_days(loaded_dates(self.lines, "report_date"))

    def run(
        self, stop_after: int | None = None, reports_per_commit: int = 31
    ) -> list[date]:
        """Load all pending reports, or only the newest ``stop_after`` of them.

        A crash loses the work on at most ``reports_per_commit`` reports. Returns the loaded report dates.
        """
        completed_reports = dict(
            self.progress.read(PROGRESS_SCHEMA)
            .select("report_date", "run_no")
            .collect()
        )
        run_no = max(completed_reports.values(), default=0) + 1
        pending_dates = [
            day for day in reversed(self.reports) if day not in completed_reports
        ][:stop_after]
        for offset in range(0, len(pending_dates), reports_per_commit):
            self._commit(pending_dates[offset : offset + reports_per_commit], run_no)
        return pending_dates

    def account(self) -> DataFrame:
        """Return each completed report's run number, lines read, lines rejected and rows remaining in the table."""
        row_counts_df = (
            self.table.read()
            .groupBy("report_date")
            .agg(F.count("*").alias("rows_kept"))
        )
        return (
            self.progress.read(PROGRESS_SCHEMA)
            .join(row_counts_df, "report_date", "left")
            .fillna({"rows_kept": 0})
        )

    def _commit(self, report_dates: list[date], run_no: int) -> None:
        log.info(
            "%s: backfilling %s back to %s",
            self.feed.name,
            report_dates[0],
            report_dates[-1],
        )
        valid_df, rejected_df = self.feed.check(
            self.lines.filter(build_day_filter("report_date", report_dates)),
            staged=True,
        )
        self.table.upsert(with_write_order(valid_df), WRITE_ORDER, keep_later=True)
        self.warehouse.set_aside(self.feed.name, rejected_df, day_column="report_date")

        # Count distinct lines with 64-bit bitmaps, so duplicates count once without needing one group per line.
        processed_df = union_batches(
            [valid_df.select(*LINE_KEY), rejected_df.select(*LINE_KEY, "reason")]
        )
        bitmap_counts_df = processed_df.groupBy(
            "report_date", "reason", F.shiftright("seq", 6)
        ).agg(
            F.expr(
                "bit_count(bit_or(shiftleft(1L, int(coalesce(seq, 0) & 63)))) AS lines"
            )
        )
        progress_df = bitmap_counts_df.groupBy("report_date").agg(
            F.lit(run_no).alias("run_no"),
            F.sum("lines").alias("lines_read"),
            F.sum(F.expr("IF(reason IS NULL, 0, lines)")).alias("lines_rejected"),
        )
        # Write progress after the data, and as a single file, so the reports are marked complete atomically.
        self.progress.add(progress_df.repartition(1))
