"""Tests for stop order and trip reconstruction, using a synthetic timetable with known trips."""

from datetime import date, datetime, timedelta
from itertools import groupby, product
from random import Random
from statistics import fmean

import pytest

from depotflow.queries import reports
from depotflow.reports.calls import CALL_KEY
from depotflow.reports.trips import (
    OPERATING_DUTY_KEY,
    reconstruct_trips,
    route_stop_order,
)
from depotflow.schemas import ARRIVALS
from depotflow.sources.tables import scan_table
from tests.frames import create_dataframe, collect_sorted_rows

ROUTE_STOPS = {
    "Green": ["Hub", "Quay", "Mill", "Park", "Arch", "Zoo"],
    "Red": ["Zoo", "Hub", "Fort", "Dock", "Bank"],
}
LEG_MINUTES = 5
LOOP_MINUTES = 40
TRIPS_PER_DUTY = 8


def generate_stop_calls(corruption_rate):
    """Generate stop calls labeled with their ground-truth trip in ``true_trip``.

    About ``corruption_rate`` of the calls are dropped or have their stop name replaced by null
    or a detour notice. Each route has a morning block and a block that runs past midnight.
    """
    rng, calls = Random(1), []
    for route, day, start_hour, trip_idx in product(
        ROUTE_STOPS, range(1, 6), (6, 21), range(TRIPS_PER_DUTY)
    ):
        for stop_idx, stop in enumerate(ROUTE_STOPS[route]):
            scheduled_at = datetime(2024, 3, day, start_hour, 7) + timedelta(
                minutes=trip_idx * LOOP_MINUTES + stop_idx * LEG_MINUTES
            )
            key = dict(
                zip(
                    CALL_KEY,
                    (
                        scheduled_at.date(),
                        route,
                        f"B_{start_hour}",
                        str(scheduled_at.time()),
                    ),
                )
            )
            stop_names = (
                rng.choice([[], [None], [f"Detour {scheduled_at}"]])
                if rng.random() < corruption_rate
                else [stop]
            )
            calls += [
                {**key, "stop": name, "true_trip": (date(2024, 3, day), trip_idx + 1)}
                for name in stop_names
            ]
    return calls


@pytest.mark.parametrize("spoilt_share", [0, 0.2])
def test_reconstructs_stop_order_and_trips(spark, spoilt_share):
    calls = generate_stop_calls(spoilt_share)
    arrivals_df = create_dataframe(spark, ARRIVALS, calls)
    assert collect_sorted_rows(
        route_stop_order(arrivals_df), "route", "stop_order", "stop"
    ) == [
        (route, *numbered_stop)
        for route, stops in ROUTE_STOPS.items()
        for numbered_stop in enumerate(stops, 1)
    ]

    trip_rows = collect_sorted_rows(
        reconstruct_trips(arrivals_df),
        *CALL_KEY,
        "operating_day",
        "trip_no",
        "trip_complete",
    )
    assert [row[:-1] for row in trip_rows] == sorted(
        (*map(call.get, CALL_KEY), *call["true_trip"]) for call in calls
    )
    assert {row[-1] for row in trip_rows} == ({True, False} if spoilt_share else {True})


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_each_call_belongs_to_one_trip_with_increasing_stop_order(
    spark, data_dirs, tables
):
    trips_df = reports.reconstruct_trips(spark, data_dirs[tables])
    assert collect_sorted_rows(trips_df, *CALL_KEY) == collect_sorted_rows(
        scan_table(spark, data_dirs[tables], ARRIVALS), *CALL_KEY
    )
    calls = collect_sorted_rows(
        trips_df,
        *OPERATING_DUTY_KEY,
        "trip_no",
        "call_no",
        "stop_order",
        "trip_complete",
    )
    for _, trip_calls in groupby(calls, key=lambda call: call[:4]):
        *_, call_numbers, stop_orders, _ = zip(*trip_calls)
        non_null_orders = [order for order in stop_orders if order is not None]
        assert call_numbers == tuple(
            range(1, len(call_numbers) + 1)
        ) and non_null_orders == sorted(set(non_null_orders))
    if tables == "sample":
        assert fmean(call[-1] for call in calls) > 0.85
