"""Tests for loading daily reports from landed extracts into the target and quarantine tables."""

import math
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from depotflow.layouts.feeds import FEEDS, RIDERSHIP_FEED, RUNTIME_FEED
from depotflow.plans.backfill import Backfill
from depotflow.schemas import (
    ARRIVAL_LINES,
    LINE_KEY,
    RIDERSHIP_LINES,
    RUNTIME_LINES,
    RUNTIMES,
)
from depotflow.sinks.journal import Journal
from depotflow.sources.extracts import land_daily_extracts, scan_daily_feed
from depotflow.sources.tables import export_path, scan_table
from tests import awkward
from tests.frames import create_dataframe, collect_sorted_rows

FIRST, SECOND, THIRD, FOURTH = (date(2024, 3, day) for day in (1, 2, 3, 4))

RUNTIME_REPORT_ROWS = [
    (FIRST, 1, "CC1", "first report, first line", datetime(2024, 3, 1, 6), None),
    (FIRST, 9, "CC1", "first report, last line", datetime(2024, 3, 1, 6), None),
    (SECOND, 1, "CC1", "second report", datetime(2024, 3, 1, 6), None),
    (SECOND, 2, "CC2", "on its day", datetime(2024, 3, 2, 6), None),
    (SECOND, 2, "CC2", "on its day", datetime(2024, 3, 2, 6), None),
    (SECOND, 3, None, "no bus", datetime(2024, 3, 2, 7), None),
    (THIRD, 1, "CC3", "late", datetime(2024, 3, 1, 8), None),
    (THIRD, 2, "CC345678901", "long bus", datetime(2024, 3, 3, 8), None),
]
EXPECTED_ROUTES = [
    ("CC1", "first report, last line"),
    ("CC2", "on its day"),
    ("CC3", "late"),
]


@pytest.fixture(scope="module")
def run_lines(spark):
    return create_dataframe(spark, RUNTIME_LINES, RUNTIME_REPORT_ROWS)


@pytest.fixture(scope="module")
def extracts(run_lines, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("extracts"))
    land_daily_extracts(run_lines, root)
    return root


def read_stored_routes(warehouse):
    return collect_sorted_rows(warehouse.table(RUNTIMES).read(), "busid", "route")


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_every_input_line_is_either_valid_or_rejected(spark, data_dirs, feed):
    lines = scan_table(spark, data_dirs["awkward"], feed.lines)
    valid, rejected = (collect_sorted_rows(df, *LINE_KEY) for df in feed.check(lines))
    assert (
        valid
        and rejected
        and sorted(valid + rejected) == collect_sorted_rows(lines, *LINE_KEY)
    )


def test_coordinates_are_rounded_to_six_decimals_or_set_to_null(spark):
    degrees = [39.0000005, -76.0000005, math.nan, 39000000.0]
    lines = create_dataframe(
        spark,
        RIDERSHIP_LINES,
        [{"seq": seq, "latitude": value} for seq, value in enumerate(degrees)],
    )
    actual = [
        latitude
        for _, latitude in collect_sorted_rows(
            RIDERSHIP_FEED.project(lines), "seq", "latitude"
        )
    ]
    assert actual == [Decimal("39.000001"), Decimal("-76.000001"), None, None]


def test_csv_extracts_round_trip_special_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NaT",
        "NaN",
        "null",
        '"',
        "\r",
        "\n",
        "\0",
        "\ufeff",
        "Café \U0001f68c",
        *awkward.SPECIAL_STRINGS,
    ]
    rows = [
        {"report_date": FIRST, "seq": seq, "stop": text, "vehicle": text}
        for seq, text in enumerate(texts)
    ]
    lines = create_dataframe(spark, ARRIVAL_LINES, rows * 2)
    land_daily_extracts(lines, str(tmp_path))
    assert collect_sorted_rows(
        scan_daily_feed(spark, str(tmp_path), ARRIVAL_LINES, [FIRST], "csv")
    ) == collect_sorted_rows(lines)


def test_csv_extracts_round_trip_timestamps_and_coordinates(spark, tmp_path):
    row = (
        FIRST,
        1,
        "CC1",
        "Green",
        "Hub",
        39.123456789,
        -math.inf,
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        -1,
        None,
    )
    land_daily_extracts(create_dataframe(spark, RIDERSHIP_LINES, [row]), str(tmp_path))
    assert collect_sorted_rows(
        scan_daily_feed(spark, str(tmp_path), RIDERSHIP_LINES, [FIRST], "csv")
    ) == [row]


def test_scan_reads_only_requested_date_partitions(spark, extracts):
    lines = scan_daily_feed(spark, extracts, RUNTIME_LINES, [SECOND, FOURTH], "csv")
    assert {path.split("/")[-2] for path in lines.inputFiles()} == {
        f"report_date={SECOND}"
    }
    assert (
        scan_daily_feed(spark, extracts, RUNTIME_LINES, [FOURTH], "csv").collect() == []
    )


def test_extract_with_reordered_columns_is_rejected(spark, tmp_path):
    partition_dir = tmp_path / f"report_date={FIRST}"
    partition_dir.mkdir()
    (partition_dir / "runs.csv").write_text(
        "seq,route,vehicle,start_time,end_time\n1,Green,CC1,2024-03-01 06:00:00,\n"
    )
    with pytest.raises(Exception, match="header"):
        scan_daily_feed(spark, str(tmp_path), RUNTIME_LINES, [FIRST], "csv").collect()


def test_resumed_backfill_matches_uninterrupted_run(warehouse, run_lines):
    assert Backfill(warehouse, RUNTIME_FEED, run_lines).run(
        stop_after=2, reports_per_commit=1
    ) == [THIRD, SECOND]
    resumed = Backfill(warehouse, RUNTIME_FEED, run_lines)
    assert resumed.run() == [FIRST]
    assert resumed.run() == []
    assert read_stored_routes(warehouse) == EXPECTED_ROUTES
    assert collect_sorted_rows(resumed.account()) == [
        (FIRST, 2, 2, 0, 1),
        (SECOND, 1, 3, 1, 1),
        (THIRD, 1, 2, 1, 1),
    ]


def test_backfill_counts_duplicate_lines_once_for_any_sequence_number(spark, warehouse):
    seq_numbers = [-(2**63), -65, -1, 0, 1, 63, 64, 127, 2**40, 2**63 - 1]
    lines = [
        (FIRST, seq, "CC1" if seq % 2 else None, None, datetime(2024, 3, 1, 6), None)
        for seq in seq_numbers
    ]
    backfill = Backfill(
        warehouse, RUNTIME_FEED, create_dataframe(spark, RUNTIME_LINES, lines * 2)
    )
    backfill.run()
    assert collect_sorted_rows(backfill.account()) == [(FIRST, 1, 10, 4, 1)]


def test_backfill_replays_idempotently_after_crash_before_recording_progress(
    warehouse, run_lines, monkeypatch
):
    backfill = Backfill(warehouse, RUNTIME_FEED, run_lines)
    original_add = Journal.add

    def fail_on_progress_write(journal, *args):
        if journal == backfill.progress:
            raise SystemExit
        return original_add(journal, *args)

    monkeypatch.setattr(Journal, "add", fail_on_progress_write)
    with pytest.raises(SystemExit):
        backfill.run()
    assert read_stored_routes(warehouse) == EXPECTED_ROUTES

    monkeypatch.undo()
    assert backfill.run() == [THIRD, SECOND, FIRST]
    assert read_stored_routes(warehouse) == EXPECTED_ROUTES
    assert collect_sorted_rows(warehouse.quarantine("runtimes").read(), *LINE_KEY) == [
        (SECOND, 3),
        (THIRD, 2),
    ]


def test_report_landed_after_backfill_does_not_overwrite_older_reports(
    warehouse, run_lines
):
    Backfill(
        warehouse, RUNTIME_FEED, run_lines.filter(run_lines.report_date == FIRST)
    ).run()
    assert Backfill(warehouse, RUNTIME_FEED, run_lines).run() == [THIRD, SECOND]
    assert read_stored_routes(warehouse) == EXPECTED_ROUTES
