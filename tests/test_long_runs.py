"""Tests for arbitrarily long runs, including the 9999-12-31 end date that some trackers use for open runs."""

import random
from datetime import date, datetime, timedelta

import pytest

from depotflow.operators.intervals import join_latest_covering_span
from depotflow.reports import fleet
from depotflow.schemas import OPERATORS, RUNTIMES, STOP_COUNTS
from tests.frames import create_dataframe, collect_sorted_rows
from tests.shuffles import shuffled_rows

START = datetime(2024, 3, 1, 6)
OPEN = datetime(9999, 12, 31)


def counts(spark, *timestamps):
    return create_dataframe(
        spark,
        STOP_COUNTS,
        [{"vehicle": "CC1", "counted_at": ts, "boardings": 2} for ts in timestamps],
    )


@pytest.mark.parametrize("slice_s", [1, 3600])
def test_each_point_joins_to_latest_covering_span(spark, slice_s):
    rng = random.Random(slice_s)

    def random_ts():
        seconds = rng.choice([-1, 1]) * min(
            rng.randrange(4) * 64 ** rng.randrange(6) * slice_s, 6 * 10**10
        )
        return datetime(1970, 1, 1) + timedelta(
            seconds=seconds + rng.choice([-slice_s, -0.5, 0, 0, 0.5, slice_s])
        )

    keys = [*map(str, range(30)), None]
    spans = [
        (
            rng.choice(keys),
            random_ts(),
            rng.choice([random_ts(), random_ts(), random_ts(), None]),
        )
        for _ in range(300)
    ]
    points = [
        (point_id, rng.choice(keys), random_ts() if point_id else None)
        for point_id in range(1500)
    ]
    actual = join_latest_covering_span(
        create_dataframe(spark, "number int, bus string, at timestamp_ntz", points),
        create_dataframe(
            spark, "bus string, since timestamp_ntz, until timestamp_ntz", spans
        ),
        *("bus", "at", "since", "until", slice_s),
    )
    assert collect_sorted_rows(actual, "number", "since") == [
        (
            point_id,
            max(
                (
                    start
                    for key, start, end in spans
                    if bus and ts and end and key == bus and start <= ts < end
                ),
                default=None,
            ),
        )
        for point_id, bus, ts in points
    ]


def test_open_run_joins_to_counts_with_bounded_shuffle(spark):
    later = START + timedelta(days=40)
    runs = create_dataframe(
        spark,
        RUNTIMES,
        [
            ("CC1", "Green", START, OPEN),
            ("CC1", "Red", later, later + timedelta(hours=2)),
        ],
    )
    timestamps = [
        START - timedelta(seconds=1),
        START,
        later,
        later + timedelta(hours=2),
        datetime(5000, 1, 1),
        OPEN,
    ]
    riders = fleet.riders_per_run(runs, counts(spark, *timestamps))
    assert collect_sorted_rows(riders, "route", "visits", "boardings") == [
        ("Green", 3, 6),
        ("Red", 1, 2),
    ]
    assert shuffled_rows(riders) < 500


def test_daily_reports_cover_every_day_of_multi_decade_run(spark):
    end = datetime(2099, 12, 31)
    runs = create_dataframe(spark, RUNTIMES, [("CC1", "Green", START, end)])
    num_days = (end.date() - START.date()).days
    for report in (fleet.vehicle_service_hours, fleet.peak_fleet_in_service):
        assert collect_sorted_rows(
            report(runs).selectExpr("count(*)", "max(service_date)")
        ) == [(num_days, date(2099, 12, 30))]
    assert (
        fleet.dispatch_vs_runtime_audit(
            create_dataframe(spark, OPERATORS, []), runs
        ).count()
        == 2 * num_days
    )
    hours = fleet.route_productivity(runs, counts(spark)).selectExpr("sum(bus_hours)")
    assert collect_sorted_rows(hours) == [((end - START) / timedelta(hours=1),)]
