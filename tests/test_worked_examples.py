"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from depotflow.models.dwell import dwell_time_regression
from depotflow.reports.door_counts import onboard_load_profile, passenger_distance
from depotflow.reports.fleet import (
    peak_fleet_in_service,
    riders_per_run,
    vehicle_service_hours,
)
from depotflow.reports.network import fastest_ride_from_hub, transfer_waits
from depotflow.reports.punctuality import headway_regularity
from depotflow.reports.ridership import ridership_anomaly_days
from depotflow.schemas import (
    ARRIVALS,
    BLOCK_RIDERS,
    FERRY_RIDERS,
    RUNTIMES,
    STOP_COUNTS,
)
from tests.frames import create_dataframe, collect_sorted_rows

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def at(time_str, day=MONDAY):
    return datetime.fromisoformat(f"{day} {time_str}")


def call(route, stop, arrival_time, due=None, left=None, day=MONDAY, block="1"):
    return (
        day,
        route,
        stop,
        block,
        due or arrival_time,
        arrival_time,
        None,
        left,
        None,
        "CC1",
    )


def count(time_str, boardings, alightings, latitude=None, route="A", day=MONDAY):
    return (
        "CC1",
        route,
        "Hub",
        latitude and Decimal(latitude),
        Decimal(10),
        at(time_str, day),
        boardings,
        alightings,
    )


def test_transfer_wait_must_be_between_one_minute_and_one_hour(spark):
    connection_times = {
        "59": "08:00:59",
        "60": "08:01:00",
        "3600": "09:00:00",
        "3601": "09:00:01",
    }
    calls = [call("A", stop, "08:00:00", block=stop) for stop in connection_times]
    calls += [call("B", stop, time_str) for stop, time_str in connection_times.items()]
    assert collect_sorted_rows(
        transfer_waits(create_dataframe(spark, ARRIVALS, calls)).filter("route = 'A'")
    ) == [
        ("3600", "A", 1, 1, 3600.0, 3600),
        ("3601", "A", 1, 0, None, None),
        ("59", "A", 1, 0, None, None),
        ("60", "A", 1, 1, 60.0, 60),
    ]


def test_transfers_exclude_same_route_and_span_midnight(spark):
    calls = [call("A", "Hub", "23:50:00"), call("A", "Hub", "23:55:00")]
    calls += [
        call(route, "Hub", f"00:0{minute}:00", day=TUESDAY)
        for route, minute in (("A", 5), ("B", 5), ("A", 7))
    ]
    actual = collect_sorted_rows(
        transfer_waits(create_dataframe(spark, ARRIVALS, calls))
    )
    assert actual == [("Hub", "A", 4, 2, 750.0, 900), ("Hub", "B", 1, 1, 120.0, 120)]


def test_headways_span_midnight_but_exclude_service_breaks(spark):
    # The second bus is scheduled before midnight but arrives after it. The gaps are 720, 120, 7200 and 7201 seconds.
    calls = [call("A", "Hub", "23:50:00"), call("A", "Hub", "00:02:00", due="23:58:00")]
    calls.append(call("A", "Hub", None, due="23:59:00"))
    calls += [
        call("A", "Hub", time_str, day=TUESDAY)
        for time_str in ("00:04:00", "02:04:00", "04:04:01")
    ]
    expected_wait = pytest.approx(52_372_800 / 16_080)
    assert collect_sorted_rows(
        headway_regularity(create_dataframe(spark, ARRIVALS, calls))
    ) == [("A", "Hub", 3, 2680.0, 1, expected_wait)]


def test_adjacent_runs_do_not_overlap_and_each_bus_is_counted_once(spark):
    intervals = [
        ("a", "06:00", "08:00"),
        ("b", "08:00", "10:00"),
        ("b", "09:00", "11:00"),
        ("e", "11:00", "07:00"),
    ]
    runs = [(bus_id, None, at(start), at(end)) for bus_id, start, end in intervals]
    runs += [
        ("c", None, at("10:30"), at("01:00", TUESDAY)),
        ("d", None, at("10:00"), None),
    ]
    runs = create_dataframe(spark, RUNTIMES, runs)
    assert collect_sorted_rows(peak_fleet_in_service(runs)) == [
        (MONDAY, 3, 2, at("10:30")),
        (TUESDAY, 1, 1, at("00:00", TUESDAY)),
    ]
    assert collect_sorted_rows(vehicle_service_hours(runs)) == [
        ("a", MONDAY, 1, 2.0, 2.0),
        ("b", MONDAY, 2, 4.0, 3.0),
        ("c", MONDAY, 1, 13.5, 13.5),
        ("c", TUESDAY, 1, 1.0, 1.0),
    ]


def test_counts_are_assigned_to_enclosing_run_after_nested_run_ends(spark):
    intervals = [
        (at("06:00"), at("12:00")),
        (at("07:00"), at("08:00")),
        (at("09:00"), None),
    ]
    runs = [("CC1", None, start, end) for start, end in intervals]
    counts = [count("06:00", 1, None), count("07:00", 2, -1), count("08:00", 4, 3)]
    counts += [count("09:30", 8, 0), count("12:00", 16, 0)]
    result_df = riders_per_run(
        create_dataframe(spark, RUNTIMES, runs),
        create_dataframe(spark, STOP_COUNTS, counts),
    )
    assert [row[4:] for row in collect_sorted_rows(result_df)] == [
        (3, 13, 3),
        (1, 2, 0),
        (0, 0, 0),
    ]


def test_onboard_load_is_clamped_at_zero_and_resets_daily(spark):
    counts = [
        count("07:00", 5, None),
        count("07:59", -3, 7),
        count("08:01", 4, 1, route="B"),
        count("23:59", 0, 1),
    ]
    counts.append(count("00:01", 1, 2, day=TUESDAY))
    load_profile_df = onboard_load_profile(create_dataframe(spark, STOP_COUNTS, counts))
    actual = collect_sorted_rows(
        load_profile_df, "counted_at", "on_board", "unexplained_exits"
    )
    assert [row[1:] for row in actual] == [(5, 0), (0, 2), (3, 0), (2, 0), (0, 1)]


def test_leg_requires_two_gps_fixes_on_same_route_within_30_minutes(spark):
    counts = [
        count("07:45:00", 3, 0, "50"),
        count("08:15:00", 2, 0, "50.01"),
        count("08:45:01", 0, 0, "50.02"),
    ]
    counts += [
        count("08:50:00", 5, 0),
        count("08:55:00", 0, 0, "50.03"),
        count("09:05:00", 0, 0, "50.05"),
    ]
    counts.append(count("09:10:00", 0, 0, "50.06", route="B"))
    step_km = 6371 * math.radians(0.01)
    expected = (
        "A",
        MONDAY,
        2,
        pytest.approx(3 * step_km),
        pytest.approx((3 * 1 + 10 * 2) * step_km),
    )
    assert collect_sorted_rows(
        passenger_distance(create_dataframe(spark, STOP_COUNTS, counts))
    ) == [expected]


def test_dwell_time_is_regressed_on_boardings_and_alightings(spark):
    # Dwell is 10 s + 3 s per boarding + 2 s per alighting, with residuals of +/-1 s. The last two visits are outliers: a layover and a count spike.
    visits = [
        (0, 0, "00:11"),
        (2, 0, "00:15"),
        (0, 2, "00:13"),
        (2, 2, "00:21"),
        (1, 1, "10:01"),
        (101, 0, "00:30"),
    ]
    calls = [
        call("A", "Hub", f"0{hour}:00:00", left=f"0{hour}:{dwell}")
        for hour, (_, _, dwell) in enumerate(visits)
    ]
    counts = [
        count(f"0{hour}:05:00", boardings, alightings)
        for hour, (boardings, alightings, _) in enumerate(visits)
    ]
    calls.append(call("B", "Hub", "12:00:00", left="12:00:20"))
    counts.append(count("12:00:00", 1, 1, route="B"))
    assert collect_sorted_rows(
        dwell_time_regression(
            create_dataframe(spark, ARRIVALS, calls),
            create_dataframe(spark, STOP_COUNTS, counts),
        )
    ) == [
        ("A", 4, *map(pytest.approx, (10, 3, 2, 1))),
        ("B", 1, None, None, None, None),
    ]


def test_anomaly_must_exceed_both_thresholds_from_weekday_baseline(spark):
    mondays = [MONDAY + timedelta(weeks=week) for week in range(6)]
    bus_rows = [
        (day, "A", 1, riders)
        for day, riders in zip(mondays, (98, 100, 100, 102, 120, 121))
    ]
    ferry_rows = [(7, day, riders) for day, riders in zip(mondays, (10, 10, 900, -1))]
    result_df = ridership_anomaly_days(
        create_dataframe(spark, BLOCK_RIDERS, bus_rows),
        create_dataframe(spark, FERRY_RIDERS, ferry_rows),
    )
    assert collect_sorted_rows(
        result_df, "mode", "riders", "usual_riders", "spread", "anomaly"
    ) == [
        *(("bus", riders, 100, 2, False) for riders in (98, 100, 100, 102, 120)),
        ("bus", 121, 100, 2, True),
        *(("ferry", riders, 10, 0, False) for riders in (10, 10, 900)),
    ]


def test_fastest_ride_allows_transfers_and_breaks_ties_by_fewest_links(spark):
    calls = [
        call("A", stop, f"08:{minute}:00")
        for stop, minute in (("Hub", "00"), ("Park", "05"), ("Pier", "20"))
    ]
    calls += [
        call("B", stop, f"09:{minute}:00")
        for stop, minute in (("Hub", "00"), ("Mill", "02"), ("Park", "05"))
    ]
    calls += [
        call("C", "Mill", "10:00:00"),
        call("C", "Pier", "10:04:00"),
        call("C", "Far", "11:04:01"),
    ]
    actual = collect_sorted_rows(
        fastest_ride_from_hub(create_dataframe(spark, ARRIVALS, calls))
    )
    assert actual == [
        ("Hub", 0, 0),
        ("Mill", 120, 1),
        ("Park", 300, 1),
        ("Pier", 360, 2),
    ]
