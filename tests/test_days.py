"""Tests for selecting the dates an incremental load should process."""

from datetime import date, datetime, timedelta

import pytest

from depotflow.operators import days
from tests.frames import create_dataframe, collect_sorted_rows


def make_march_dates(*days_of_month):
    return [date(2024, 3, day) for day in days_of_month]


@pytest.fixture
def stored(spark):
    timestamps = [
        datetime(2024, 3, 2, 23, 59, 59),
        datetime(2024, 3, 2),
        datetime(2024, 3, 4),
        datetime(2019, 1, 1),
    ]
    return create_dataframe(
        spark,
        "at timestamp_ntz, day date, text string",
        [(ts, ts.date(), str(ts)) for ts in timestamps],
    )


@pytest.mark.parametrize("column", ["at", "day"])
def test_single_row_marks_date_as_loaded(stored, column):
    assert days.collect_days(
        days.find_missing_dates(stored, column, *make_march_dates(1, 5))
    ) == make_march_dates(1, 3, 5)


def test_force_returns_all_dates_in_range(stored):
    assert days.collect_days(
        days.find_missing_dates(stored, "at", *make_march_dates(1, 4), force=True)
    ) == make_march_dates(1, 2, 3, 4)


@pytest.mark.parametrize("force", [False, True])
def test_end_before_start_returns_no_dates(stored, force):
    assert (
        days.collect_days(
            days.find_missing_dates(stored, "at", *make_march_dates(5, 1), force=force)
        )
        == []
    )


@pytest.mark.parametrize("force", [False, True])
def test_rejects_string_column(stored, force):
    with pytest.raises(TypeError):
        days.find_missing_dates(stored, "text", force=force)


def test_default_range_spans_first_report_date_to_yesterday(spark):
    spine_dates = days.collect_days(days.date_spine(spark))
    assert days.contiguous_day_ranges(spine_dates) == [
        (date(2020, 3, 1), date.today() - timedelta(days=1))
    ]


def test_latest_date_is_loaded_first(stored):
    load_plan_df = days.with_load_order(
        days.find_missing_dates(stored, "at", *make_march_dates(1, 5))
    )
    assert collect_sorted_rows(load_plan_df) == list(
        zip(make_march_dates(1, 3, 5), [3, 2, 1])
    )


def test_day_filter_matches_all_timestamps_within_each_day(stored):
    assert (
        stored.filter(days.build_day_filter("at", make_march_dates(2, 3))).count() == 2
    )
    assert stored.filter(days.build_day_filter("at", [])).count() == 0


def test_day_filter_handles_years_of_non_contiguous_dates(spark):
    spine_df = days.date_spine(spark, date(2020, 1, 1), date(2024, 12, 31))
    alternate_dates = days.collect_days(spine_df)[::2]
    assert (
        days.collect_days(
            spine_df.filter(days.build_day_filter("day", alternate_dates))
        )
        == alternate_dates
    )


def test_shift_days_drops_out_of_range_dates():
    assert days.shift_days([date.min, date.max], -1, 1) == {
        date(1, 1, 2),
        date(9999, 12, 30),
    }
