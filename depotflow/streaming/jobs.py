"""Registry of streaming jobs and their input schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from depotflow.layouts.feeds import FEEDS
from depotflow.schemas import (
    ARRIVAL_LINES,
    DELIVERIES,
    RIDERSHIP_LINES,
    RUNTIME_LINES,
    WORKBOOKS,
    Schema,
)
from depotflow.sources.workbooks import watch_files
from depotflow.streaming import routes, upserts, vehicles, workbooks
from depotflow.streaming.runner import watch_folder


class StreamJob(NamedTuple):
    """A streaming job. ``start`` takes a warehouse, one stream per input and an optional trigger interval ``every``."""

    start: Callable[..., StreamingQuery]
    inputs: list[Schema]


STREAM_JOBS = {
    **{
        f"{feed.name}_upsert": StreamJob(
            partial(upserts.start_feed_upsert, feed=feed), [feed.lines]
        )
        for feed in FEEDS
    },
    "ferry_upsert": StreamJob(upserts.start_ferry_upsert, [DELIVERIES]),
    "grid_ingest": StreamJob(workbooks.start_grid_ingest, [WORKBOOKS]),
    "hourly_boardings": StreamJob(routes.start_hourly_boardings, [RIDERSHIP_LINES]),
    "late_route_alerts": StreamJob(routes.start_late_route_alerts, [ARRIVAL_LINES]),
    "vehicle_sessions": StreamJob(vehicles.start_vehicle_sessions, [RIDERSHIP_LINES]),
    "last_positions": StreamJob(vehicles.start_last_positions, [RIDERSHIP_LINES]),
    "counts_in_runs": StreamJob(
        vehicles.start_counts_in_runs, [RIDERSHIP_LINES, RUNTIME_LINES]
    ),
}

# Tables maintained by the streaming jobs, in addition to the target tables of the batch loads.
STREAM_TABLES = (
    routes.HOURLY_BOARDINGS,
    routes.LATE_ROUTE_ALERTS,
    vehicles.DAILY_SESSIONS,
    vehicles.LAST_POSITIONS,
    vehicles.COUNTS_IN_RUNS,
)


def watch_input(
    spark: SparkSession, folder: str, schema: Schema, file_format: str = "parquet"
) -> DataFrame:
    """Read a job's input as a stream. Workbooks are read as binary files, and all other inputs as ``file_format``."""
    return (
        watch_files(spark, folder)
        if schema is WORKBOOKS
        else watch_folder(spark, folder, schema.ddl, file_format)
    )
