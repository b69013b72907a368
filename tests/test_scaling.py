"""Tests for the physical plan properties that determine whether a job scales to 1000x the data volume."""

import io
import re
import zipfile
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles

from depotflow.queries.catalog import get_all_queries
from depotflow.reports.door_counts import onboard_load_profile, passenger_distance
from depotflow.reports.fleet import riders_per_run
from depotflow.reports.network import transfer_waits
from depotflow.schemas import ARRIVALS, RUNTIMES, STOP_COUNTS
from depotflow.session import (
    checkpoint,
    get_shared_folder,
    ship_library,
    stage_to_parquet,
)
from depotflow.sources.tables import scan_tables
from depotflow.task_files import TaskFolder
from tests.compare import assert_matches_relation, connect, get_expected_result
from tests.frames import read_records, write_tables

# Maximum number of shuffles allowed per query. None of these queries needs Python on the executors.
SHUFFLE_BUDGETS = {
    "project_arrivals": 0,
    "last_write_wins": 1,
    "grid_unpivot_days": 1,
    "grid_subtotal_check": 1,
    "dispatch_normalize_rows": 1,
    "ferry_trip_rows": 1,
    "missed_stop_streaks": 1,
    "vehicle_service_hours": 1,
    "match_counts_to_arrivals": 1,
    "manual_vs_counted_riders": 1,
    "approx_delay_quantiles": 1,
    "on_time_percentage": 2,
    "headway_regularity": 2,
    "stop_delay_percentiles": 2,
    "dwell_time_regression": 2,
    "ferry_daily_riders": 3,
    "reload_change_log": 3,
    "peak_fleet_in_service": 4,
    "onboard_load_profile": 4,
    "riders_per_run": 4,
    "transfer_waits": 4,
}


@pytest.fixture
def plan_of(spark, data_dirs):
    def explain_query(name, mode="simple"):
        with redirect_stdout(io.StringIO()) as output:
            get_all_queries()[name](spark, data_dirs["sample"]).explain(mode)
        return output.getvalue()

    return explain_query


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_query_runs_in_jvm_within_shuffle_budget(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert plan.count("Exchange hashpartitioning") <= SHUFFLE_BUDGETS[name]


def test_duplicate_keys_are_dropped_before_shuffle(plan_of):
    before_shuffle = plan_of("last_write_wins").split("Exchange")[-1]
    assert re.search("WindowGroupLimit .* 1, Partial", before_shuffle)


@pytest.mark.parametrize(
    "name", ["headway_regularity", "transfer_waits", "match_counts_to_arrivals"]
)
def test_windows_are_partitioned_by_time_slice(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name, "formatted")
    )
    assert windows and all("slice#" in window for window in windows)


@pytest.mark.parametrize("slice_s", [61, 200_000])
@pytest.mark.parametrize(
    ("report", "tables"),
    [
        (onboard_load_profile, [STOP_COUNTS]),
        (passenger_distance, [STOP_COUNTS]),
        (riders_per_run, [RUNTIMES, STOP_COUNTS]),
        (transfer_waits, [ARRIVALS]),
    ],
)
def test_results_are_independent_of_slice_length(
    spark, data_dirs, report, tables, slice_s
):
    data_dir = data_dirs["awkward"]
    actual = report(*scan_tables(spark, data_dir, *tables), slice_s=slice_s)
    with connect(data_dir) as connection:
        assert_matches_relation(
            actual, get_expected_result(connection, data_dir, report.__name__)
        )


@pytest.fixture(scope="module")
def lopsided(data_dirs, tmp_path_factory):
    """Write a skewed copy of the sample tables, with every other row assigned to one hot stop and bus."""

    def build_skewed_rows(spec):
        hot_keys = {
            name: "Hot" for name in ("stop", "vehicle", "busid") if name in spec.columns
        }
        rows = [
            row | hot_keys if i % 2 else row
            for i, row in enumerate(read_records(data_dirs["sample"], spec))
        ]
        return list({tuple(map(row.get, spec.keys)): row for row in rows}.values())

    tables = {
        spec.name: build_skewed_rows(spec) for spec in (ARRIVALS, RUNTIMES, STOP_COUNTS)
    }
    return write_tables(tmp_path_factory.mktemp("lopsided"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "riders_per_run",
        "transfer_waits",
        "stop_positions",
        "fastest_ride_from_hub",
        "onboard_load_profile",
    ],
)
def test_queries_match_sql_on_skewed_data(spark, lopsided, name):
    with connect(lopsided) as connection:
        assert_matches_relation(
            get_all_queries()[name](spark, lopsided),
            get_expected_result(connection, lopsided, name),
        )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(report_date",
        plan_of("scan_daily_feed", "formatted"),
    )
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(file_path,ferry/",
        plan_of("ferry_trip_rows", "formatted"),
    )
    assert "struct<service_date:date,route:string,on_time_status:string>" in plan_of(
        "on_time_percentage", "formatted"
    )


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        "ReliableCheckpointRDD"
        in checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )
    assert all(
        checkpoint_dir in path
        for path in (
            get_shared_folder(spark),
            *stage_to_parquet(spark.range(3)).inputFiles(),
        )
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_library_is_shipped_to_executors_once(spark):
    for _ in range(2):
        ship_library(spark)
    (archive,) = [path.rpartition("/")[2] for path in spark.sparkContext.listFiles]
    assert (
        "depotflow/operators/joins.py"
        in zipfile.ZipFile(SparkFiles.get(archive)).namelist()
    )


def test_executor_folder_round_trips_files_and_fails_fast_if_unreachable(
    spark, tmp_path
):
    folder = TaskFolder.at(spark, str(tmp_path))
    folder.write("note", b"written whole")
    assert folder.open("note").read_at(5, 8) == b"whole" and [
        path.name for path in tmp_path.iterdir()
    ] == ["note"]
    with pytest.raises(ValueError, match="cannot reach"):
        TaskFolder.at(spark, "http://example.org/shared")
