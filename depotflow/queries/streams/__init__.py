"""Queries that replay a full feed through a streaming job, restarting it per batch, and return the final table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from depotflow.queries.inputs import rehearsal
from depotflow.schemas import ARRIVALS, FERRY_RIDERS, TableSpec
from depotflow.sinks.warehouse import Warehouse
from depotflow.sources.tables import scan_tables
from depotflow.streaming import routes, upserts, vehicles
from depotflow.streaming.jobs import STREAM_JOBS
from depotflow.streaming.runner import replay


def _replay_stream_job(
    spark: SparkSession,
    data_dir: str,
    job: str,
    *stored: TableSpec,
    order: str = "report_date",
) -> Warehouse:
    warehouse, (start_job, input_specs) = (
        rehearsal(spark, data_dir, *stored),
        STREAM_JOBS[job],
    )
    replay(
        scan_tables(spark, data_dir, *input_specs), order, partial(start_job, warehouse)
    )
    return warehouse


def stream_arrivals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrivals table after streaming upserts, where later corrections overwrite earlier values."""
    return (
        _replay_stream_job(spark, data_dir, "arrivals_upsert", ARRIVALS)
        .table(ARRIVALS)
        .read()
    )


def stream_ferry_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ferry riders, upserted as each log is delivered, with each row's source delivery."""
    warehouse = _replay_stream_job(
        spark, data_dir, "ferry_upsert", FERRY_RIDERS, order="delivery_id"
    )
    return warehouse.table(upserts.DELIVERED_FERRY_RIDERS).read()


def stream_hourly_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly boardings per route, where a corrected count replaces the earlier value."""
    return (
        _replay_stream_job(spark, data_dir, "hourly_boardings")
        .table(routes.HOURLY_BOARDINGS)
        .read()
    )


def stream_late_route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each one-hour sliding window in which most of a route's arrivals are late."""
    return (
        _replay_stream_job(spark, data_dir, "late_route_alerts")
        .table(routes.LATE_ROUTE_ALERTS)
        .read()
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's activity sessions, derived from door counts rather than sign-ons."""
    return vehicles.read_vehicle_sessions(
        _replay_stream_job(spark, data_dir, "vehicle_sessions")
    )


def stream_counts_in_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each door count to the run during which it was recorded, to verify the signed-on route."""
    return (
        _replay_stream_job(spark, data_dir, "counts_in_runs")
        .table(vehicles.COUNTS_IN_RUNS)
        .read()
    )


def stream_vehicle_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's last known position, handling late and out-of-order door counts."""
    return (
        _replay_stream_job(spark, data_dir, "last_positions")
        .table(vehicles.LAST_POSITIONS)
        .read()
    )
