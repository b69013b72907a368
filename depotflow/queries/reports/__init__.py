"""Reporting queries over the six loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.reports import (
    crew,
    door_counts,
    fleet,
    network,
    punctuality,
    ridership,
    stops,
    trips,
)
from depotflow.schemas import (
    ARRIVALS,
    BLOCK_RIDERS,
    FERRY_RIDERS,
    OPERATORS,
    RUNTIMES,
    STOP_COUNTS,
)
from depotflow.sources.tables import scan_table, scan_tables


def on_time_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time percentage by route and month, with route and network totals."""
    return punctuality.on_time_percentage(scan_table(spark, data_dir, ARRIVALS))


def status_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the tracker's on-time statuses against its own arrival times."""
    return punctuality.status_vs_delay(scan_table(spark, data_dir, ARRIVALS))


def stop_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival delay percentiles by route and stop."""
    return punctuality.stop_delay_percentiles(scan_table(spark, data_dir, ARRIVALS))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay quantiles by hour of day, per route and network-wide."""
    return punctuality.approx_delay_quantiles(scan_table(spark, data_dir, ARRIVALS))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean headway, bunching and expected wait time at each stop."""
    return punctuality.headway_regularity(scan_table(spark, data_dir, ARRIVALS))


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and scheduled running times between consecutive stops, to adjust the timetable."""
    return punctuality.segment_travel_times(scan_table(spark, data_dir, ARRIVALS))


def missed_stop_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive stops that a block missed or did not report."""
    return punctuality.missed_stop_streaks(scan_table(spark, data_dir, ARRIVALS))


def vehicle_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duties taken over by another bus, with the service lost during the swap."""
    return punctuality.vehicle_swaps(scan_table(spark, data_dir, ARRIVALS))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait times for transfers between routes at the same stop."""
    return network.transfer_waits(scan_table(spark, data_dir, ARRIVALS))


def fastest_ride_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest scheduled ride time from the hub to every reachable stop."""
    return network.fastest_ride_from_hub(scan_table(spark, data_dir, ARRIVALS))


def route_stop_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each route's regular stops in service order."""
    return trips.route_stop_order(scan_table(spark, data_dir, ARRIVALS))


def reconstruct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each duty into trips, tolerating detours and missing rows."""
    return trips.reconstruct_trips(scan_table(spark, data_dir, ARRIVALS))


def vehicle_service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily service hours per bus, merging overlapping sign-on intervals."""
    return fleet.vehicle_service_hours(scan_table(spark, data_dir, RUNTIMES))


def peak_fleet_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of buses concurrently in service, to size the fleet."""
    return fleet.peak_fleet_in_service(scan_table(spark, data_dir, RUNTIMES))


def riders_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ridership per bus run from the door counts recorded during the run."""
    return fleet.riders_per_run(*scan_tables(spark, data_dir, RUNTIMES, STOP_COUNTS))


def route_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute boardings per bus hour by route and month."""
    return fleet.route_productivity(
        *scan_tables(spark, data_dir, RUNTIMES, STOP_COUNTS)
    )


def dispatch_vs_runtime_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buses that ran without a dispatched operator, and dispatched buses that never signed on."""
    return fleet.dispatch_vs_runtime_audit(
        *scan_tables(spark, data_dir, OPERATORS, RUNTIMES)
    )


def ride_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 5% sample of runs, stratified by route and month, to verify the door counters."""
    return fleet.ride_check_sample(scan_table(spark, data_dir, RUNTIMES))


def operator_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operators assigned to two or more buses in the same half-day shift."""
    return crew.operator_double_booking(scan_table(spark, data_dir, OPERATORS))


def operator_work_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's workload and longest streak of consecutive working days."""
    return crew.operator_work_streaks(scan_table(spark, data_dir, OPERATORS))


def operator_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's monthly on-time percentage."""
    return crew.operator_punctuality(*scan_tables(spark, data_dir, OPERATORS, ARRIVALS))


def operator_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants of manually entered operator names to one canonical name per person."""
    return crew.operator_name_clusters(scan_table(spark, data_dir, OPERATORS))


def block_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each duty's punctuality, manual rider count and operators."""
    return crew.block_day_summary(
        *scan_tables(spark, data_dir, ARRIVALS, BLOCK_RIDERS, OPERATORS)
    )


def ridership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate boardings and alightings by route, weekday and hour, with all subtotals."""
    return ridership.ridership_cube(scan_table(spark, data_dir, STOP_COUNTS))


def busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stops by boardings for each route and month."""
    return ridership.busiest_stops(scan_table(spark, data_dir, STOP_COUNTS))


def system_monthly_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ridership of buses and ferries, with the change from the month before."""
    return ridership.system_monthly_ridership(
        *scan_tables(spark, data_dir, BLOCK_RIDERS, STOP_COUNTS, FERRY_RIDERS)
    )


def rolling_ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily series for each bus and ferry route, with 7-day and 28-day rolling means."""
    return ridership.rolling_ridership_trend(
        *scan_tables(spark, data_dir, BLOCK_RIDERS, FERRY_RIDERS)
    )


def ridership_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers against each route's day-of-week baseline, such as data entry errors, storms and events."""
    return ridership.ridership_anomaly_days(
        *scan_tables(spark, data_dir, BLOCK_RIDERS, FERRY_RIDERS)
    )


def manual_vs_counted_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile manual counts with door counts by route and day."""
    return ridership.manual_vs_counted_riders(
        *scan_tables(spark, data_dir, BLOCK_RIDERS, STOP_COUNTS)
    )


def onboard_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bus's passenger load after every stop, to identify crowding."""
    return door_counts.onboard_load_profile(scan_table(spark, data_dir, STOP_COUNTS))


def passenger_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle and passenger kilometres by route and day."""
    return door_counts.passenger_distance(scan_table(spark, data_dir, STOP_COUNTS))


def counter_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect faulty door counters from each bus's monthly imbalance between boardings and alightings."""
    return door_counts.counter_imbalance(scan_table(spark, data_dir, STOP_COUNTS))


def match_counts_to_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observed arrival to the door count with the nearest timestamp."""
    return door_counts.match_counts_to_arrivals(
        *scan_tables(spark, data_dir, ARRIVALS, STOP_COUNTS)
    )


def stop_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stop's position from noisy GPS fixes and count the outliers."""
    return stops.stop_positions(scan_table(spark, data_dir, STOP_COUNTS))


def merge_stop_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stop names that refer to the same location under one canonical name."""
    return stops.merge_stop_aliases(scan_table(spark, data_dir, STOP_COUNTS))
