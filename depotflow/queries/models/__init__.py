"""Statistical models and forecasts built on the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.models import (
    demand_clusters,
    dwell,
    forecast,
    lateness,
    origin_destination,
    uncounted,
)
from depotflow.schemas import ARRIVALS, BLOCK_RIDERS, STOP_COUNTS
from depotflow.sources.tables import scan_table, scan_tables


def dwell_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seconds of dwell time added by each boarding or alighting, per route."""
    return dwell.dwell_time_regression(
        *scan_tables(spark, data_dir, ARRIVALS, STOP_COUNTS)
    )


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-arrival probability for the most recent days, using features known before each arrival."""
    return lateness.late_arrival_classifier(scan_table(spark, data_dir, ARRIVALS))


def ridership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily ridership per bus route for the most recent days."""
    return forecast.ridership_forecast(scan_table(spark, data_dir, BLOCK_RIDERS))


def stop_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops by their time-of-day boarding profile."""
    return demand_clusters.stop_demand_clusters(
        scan_table(spark, data_dir, STOP_COUNTS)
    )


def impute_uncounted_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate boardings for every bus-day so that totals include buses without a door counter."""
    return uncounted.impute_uncounted_boardings(
        *scan_tables(spark, data_dir, ARRIVALS, STOP_COUNTS)
    )


def origin_destination_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ridership for each origin-destination pair of stops on a route."""
    return origin_destination.origin_destination_fit(
        scan_table(spark, data_dir, STOP_COUNTS)
    )
