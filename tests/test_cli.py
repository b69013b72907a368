"""Tests for the CLI and the nightly run it invokes."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from depotflow.cli import build_parser, main
from depotflow.errors import RejectedRowsError
from depotflow.layouts.feeds import FEEDS, RUNTIME_FEED
from depotflow.plans.backfill import Backfill
from depotflow.plans.nightly import WORKBOOK_LOADS, NightlyRun
from depotflow.plans.scorecard import SCORECARD
from depotflow.queries.catalog import get_all_queries
from depotflow.queries.inputs import landed_workbooks
from depotflow.schemas import FERRY_RIDERS, RUNTIME_LINES, RUNTIMES, TABLES
from depotflow.sinks.database import Database, DatabaseTable
from depotflow.sources.extracts import land_daily_extracts
from depotflow.sources.tables import export_path
from depotflow.streaming.jobs import STREAM_JOBS, watch_input
from tests.frames import create_dataframe, collect_sorted_rows
from tests.workbooks import build_workbook

DAY = date(2024, 3, 1)
RUNTIME_ROW = ("CC1", "Green", datetime(2024, 3, 1, 6), datetime(2024, 3, 1, 9))
FERRY_WORKBOOK = build_workbook({"Trips": [["Date", "Boardings"], [DAY, 40]]})


@pytest.fixture
def run_reports(spark, tmp_path):
    path = str(tmp_path / "runs")
    create_dataframe(spark, RUNTIME_LINES, [(DAY, 1, *RUNTIME_ROW)]).write.partitionBy(
        "report_date"
    ).parquet(path)
    return path


def test_parses_load_options_and_defaults():
    command = ["load", "--warehouse", "w", "--arrivals", "a"]
    default_args = build_parser().parse_args(command)
    assert (
        default_args.start,
        default_args.end,
        default_args.force,
        default_args.period,
    ) == (date(2020, 3, 1), None, False, "day")
    explicit_args = build_parser().parse_args(
        [*command, "--start", "2024-03-01", "--end", "2024-03-01", "--force"]
    )
    assert (explicit_args.start, explicit_args.end, explicit_args.force) == (
        DAY,
        DAY,
        True,
    )


@pytest.mark.parametrize(
    "command",
    [
        "load --warehouse w",
        "stream counts_in_runs one_folder --warehouse w",
        "query nothing tables",
    ],
)
def test_invalid_commands_exit_with_usage_error(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


def test_list_prints_every_query(capsys):
    main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_all_queries())


def test_export_and_query_read_loaded_warehouse(
    spark, warehouse, run_reports, tmp_path
):
    workbook_path = tmp_path / "HC2 03.2024.xlsx"
    workbook_path.write_bytes(FERRY_WORKBOOK)
    main(
        [
            "load",
            "--warehouse",
            warehouse.root,
            "--runtimes",
            run_reports,
            "--ferry",
            str(workbook_path),
        ]
    )

    main(
        [
            "export",
            FERRY_RIDERS.name,
            warehouse.root,
            str(tmp_path / "ferry"),
            "--format",
            "csv",
        ]
    )
    (csv_path,) = tmp_path.glob("ferry/*.csv")
    assert csv_path.read_text() == f"route_id,service_date,riders\n2,{DAY},40\n"

    main(
        [
            "query",
            "vehicle_service_hours",
            warehouse.root,
            "--output",
            str(tmp_path / "hours"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "hours"))) == [
        ("CC1", DAY, 1, 3.0, 3.0)
    ]


@pytest.mark.parametrize("step", [1, -1], ids=["backfill first", "stream first"])
def test_backfill_load_and_stream_write_to_same_table(spark, warehouse, tmp_path, step):
    extracts_dir = str(tmp_path / "extracts")
    land_daily_extracts(
        create_dataframe(spark, RUNTIME_LINES, [(DAY, 1, *RUNTIME_ROW)]), extracts_dir
    )
    for command in [
        "backfill runtimes",
        "load --force --runtimes",
        "stream runtimes_upsert",
    ][::step]:
        main(
            [
                *command.split(),
                extracts_dir,
                "--format",
                "csv",
                "--warehouse",
                warehouse.root,
            ]
        )
        assert collect_sorted_rows(warehouse.table(RUNTIMES).read()) == [RUNTIME_ROW]
    main(["scorecard", warehouse.root])
    assert collect_sorted_rows(
        warehouse.table(SCORECARD).read(), "service_date", "buses"
    ) == [(DAY, 1)]


def test_applies_per_load_options(warehouse, tmp_path):
    report_path = tmp_path / "runs" / f"report_date={DAY}" / "runs.csv"
    report_path.parent.mkdir(parents=True)
    report_path.write_text(
        "seq;vehicle;route;start_time;end_time\n1;CC1;Green;2024-03-01 06:00:00;2024-03-01 09:00:00\n"
    )
    feed_options = " ".join(
        f"--feed-option runtimes {option}"
        for option in ("file_format csv", "sep ;", f"end {DAY}")
    ).split()
    main(
        [
            "load",
            "--warehouse",
            warehouse.root,
            "--end",
            "2020-03-01",
            "--runtimes",
            str(tmp_path / "runs"),
            *feed_options,
        ]
    )
    assert collect_sorted_rows(warehouse.table(RUNTIMES).read()) == [RUNTIME_ROW]

    # Synthetic sheet with one invalid row, which must not fail the load on its own.
    sheet = [
        ["Bus", "Block", "Operator"],
        ["CC1211", "Purple 1", "Ann"],
        ["CC1212", "Relief", "Bo"],
    ]
    (tmp_path / "week.xlsx").write_bytes(build_workbook({"3.1.24": sheet}))
    command = [
        "load",
        "--warehouse",
        warehouse.root,
        "--dispatch",
        str(tmp_path / "week.xlsx"),
        "--fail-on-repeats",
    ]
    main(command)
    with pytest.raises(RejectedRowsError, match="already_stored"):
        main(command)


def test_configured_database_is_never_silently_ignored(
    spark, warehouse, run_reports, tmp_path
):
    database = Database.embedded(spark)
    with pytest.raises(LookupError, match=RUNTIMES.name):
        main(["copy-database", database.url, warehouse.root, "--table", RUNTIMES.name])
    main(
        [
            "load",
            "--warehouse",
            str(tmp_path / "state"),
            "--database-url",
            database.url,
            "--runtimes",
            run_reports,
        ]
    )

    main(["export", RUNTIMES.name, database.url, str(tmp_path / "exported")])
    main(
        [
            "query",
            "vehicle_service_hours",
            database.url,
            "--output",
            str(tmp_path / "hours"),
        ]
    )
    for _ in range(2):
        main(["copy-database", database.url, warehouse.root, "--table", RUNTIMES.name])
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "exported")))
        == collect_sorted_rows(warehouse.table(RUNTIMES).read())
        == [RUNTIME_ROW]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "hours"))) == [
        ("CC1", DAY, 1, 3.0, 3.0)
    ]

    database_warehouse = replace(warehouse, database=database)
    with pytest.raises(ValueError, match="kept in the database"):
        Backfill(
            database_warehouse, RUNTIME_FEED, spark.read.parquet(run_reports)
        ).run()
    with pytest.raises(ValueError, match="kept in the database"):
        STREAM_JOBS["runtimes_upsert"].start(
            database_warehouse, watch_input(spark, run_reports, RUNTIME_LINES)
        )


def test_resumed_run_skips_completed_loads(warehouse, run_reports, tmp_path):
    workbook_path = tmp_path / "HC2 03.2024.xlsx"
    inputs = {"runtimes": run_reports, "ferry": str(workbook_path)}
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        NightlyRun(warehouse, force=True, run_id="monday").run(inputs)
    dirs_before_resume = warehouse.table(RUNTIMES).folders()

    workbook_path.write_bytes(FERRY_WORKBOOK)
    state_df = NightlyRun(warehouse, force=True, run_id="monday").run(inputs)
    assert collect_sorted_rows(state_df) == [
        ("stored_ferry_riders", 0, 1, 1, DAY),
        ("stored_runtimes", 0, 1, 1, DAY),
    ]
    assert warehouse.table(RUNTIMES).folders() == dirs_before_resume


def test_all_loads_write_same_rows_to_database_and_parquet(spark, warehouse, data_dirs):
    data_dir = data_dirs["awkward"]
    inputs = {feed.name: export_path(data_dir, feed.lines) for feed in FEEDS}
    inputs |= {
        load_name: landed_workbooks(spark, data_dir, load_name)
        for load_name in WORKBOOK_LOADS
    }
    NightlyRun(warehouse).run(inputs)

    database = replace(Database.embedded(spark), names={"stored_runtimes": "bus_runs"})
    options = [f"--{load_name}={path}" for load_name, path in inputs.items()]
    options += [
        "--database-url",
        database.url,
        "--database-name",
        "stored_runtimes",
        "bus_runs",
    ]
    main(["load", "--warehouse", f"{warehouse.root}-with-database", *options])
    for spec in TABLES:
        assert (
            collect_sorted_rows(DatabaseTable(spark, spec, database).read())
            == collect_sorted_rows(warehouse.table(spec).read())
            != []
        )


def test_rejects_unknown_load_name(warehouse):
    with pytest.raises(ValueError, match="trams"):
        NightlyRun(warehouse).run({"trams": "anywhere"})
