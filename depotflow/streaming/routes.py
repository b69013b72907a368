"""Streaming aggregations per route: hourly boardings and late-route alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotflow.functions.clock import (
    add_seconds,
    clock_seconds,
    clock_time,
    truncate_to_hour,
)
from depotflow.functions.counts import clean_count
from depotflow.functions.labels import RATED_STATUSES, LATE, normalize_arrival_status
from depotflow.layouts.feeds import RIDERSHIP_FEED
from depotflow.operators.keyed import last_write_wins
from depotflow.schemas import (
    LINE_COLUMNS,
    LINE_KEY,
    STOP_COUNTS,
    DatedSchema,
    TableSpec,
)
from depotflow.session import run_concurrently
from depotflow.sinks.warehouse import Warehouse
from depotflow.streaming.runner import start_stream

COUNT_COLUMNS = ("boardings", "alightings")

REPORTED_COUNTS = DatedSchema(
    "reported_counts",
    {
        **LINE_COLUMNS,
        **{
            name: STOP_COUNTS.columns[name]
            for name in (*STOP_COUNTS.keys, *COUNT_COLUMNS)
        },
    },
    day_column="counted_at",
)

HOURLY_BOARDINGS = TableSpec(
    "hourly_boardings",
    {
        "route": "string",
        "hour_start": "timestamp_ntz",
        "visits": "bigint",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    },
    keys=("route", "hour_start"),
    day_column="hour_start",
)

ARRIVAL_STATUS_LINES = DatedSchema(
    "judged_arrival_lines",
    {
        **LINE_COLUMNS,
        "due_at": "timestamp_ntz",
        "route": "string",
        "is_late": "boolean",
    },
    day_column="due_at",
)

LATE_ROUTE_ALERTS = TableSpec(
    "late_route_alerts",
    {
        "route": "string",
        "window_start": "timestamp_ntz",
        "lines": "bigint",
        "late_lines": "bigint",
    },
    keys=("route", "window_start"),
    day_column="window_start",
)


def hourly_boardings(reported_counts: DataFrame) -> DataFrame:
    """Aggregate counts by route and hour, using only the latest version of each count."""
    latest_counts = last_write_wins(reported_counts, STOP_COUNTS.keys, LINE_KEY)
    return latest_counts.groupBy(
        "route", truncate_to_hour("counted_at").alias("hour_start")
    ).agg(
        F.count("*").alias("visits"),
        *(F.sum(clean_count(name)).alias(name) for name in COUNT_COLUMNS),
    )


def start_hourly_boardings(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY_BOARDINGS`` from a stream of door count lines. Corrections replace earlier values."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = RIDERSHIP_FEED.check(batch, staged=True)
        count_log = warehouse.day_log(REPORTED_COUNTS)
        quarantine = warehouse.quarantine(RIDERSHIP_FEED.name)
        entry_id = f"{HOURLY_BOARDINGS.name}-{batch_id}"
        writes = partial(count_log.add, valid, "route"), partial(
            quarantine.add_new, rejected, "report_date", entry_id
        )
        affected, _ = run_concurrently(warehouse.spark, *writes)
        warehouse.parquet_table(HOURLY_BOARDINGS).replace_groups(
            hourly_boardings(count_log.read(affected)), affected
        )

    return start_stream(warehouse, HOURLY_BOARDINGS.name, lines, process_batch, every)


def get_arrival_status_lines(lines: DataFrame) -> DataFrame:
    """Return arrival lines that have a route and a rated status, with the scheduled time ``due_at`` and ``is_late``."""
    status = normalize_arrival_status("ontimestatus")
    due_at = add_seconds(
        "service_date", clock_seconds(clock_time("scheduledarrivaltime"))
    )
    return lines.filter(
        F.col("route").isNotNull() & status.isin(*RATED_STATUSES)
    ).select(
        *LINE_KEY, due_at.alias("due_at"), "route", (status == LATE).alias("is_late")
    )


def late_route_alerts(status_lines: DataFrame, min_lines: int) -> DataFrame:
    """Return one-hour windows (15-minute slide) in which a route has at least ``min_lines`` lines, over half late."""
    return (
        status_lines.distinct()
        .groupBy("route", F.window("due_at", "60 minutes", "15 minutes"))
        .agg(F.count("*").alias("lines"), F.count_if("is_late").alias("late_lines"))
        .filter(
            (F.col("lines") >= min_lines) & (2 * F.col("late_lines") > F.col("lines"))
        )
        .select(
            "route", F.col("window.start").alias("window_start"), "lines", "late_lines"
        )
    )


def start_late_route_alerts(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None, min_lines: int = 5
) -> StreamingQuery:
    """Maintain ``LATE_ROUTE_ALERTS``. An alert is retracted if new data brings the late share down to half or less."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        status_log = warehouse.day_log(ARRIVAL_STATUS_LINES)
        # A window that starts just before midnight also covers the first lines of the next day.
        affected = status_log.add(batch, "route").shifted(-1, 0)
        alerts = late_route_alerts(status_log.read(affected.shifted(0, 1)), min_lines)
        warehouse.parquet_table(LATE_ROUTE_ALERTS).replace_groups(alerts, affected)

    return start_stream(
        warehouse,
        LATE_ROUTE_ALERTS.name,
        get_arrival_status_lines(lines),
        process_batch,
        every,
    )
