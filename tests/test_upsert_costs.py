"""Tests that write cost scales with batch size, not the size of the affected partitions. All data is synthetic."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from depotflow.operators.days import DayGroups
from depotflow.schemas import RUNTIMES, DatedSchema
from depotflow.sinks.parquet import ParquetTable
from depotflow.sinks.partitions import PartitionPeriod, read_partitions
from depotflow.sources.workbooks import scan_files
from tests.frames import create_dataframe, collect_sorted_rows
from tests.shuffles import broadcasts, shuffles_of_writes

DAYS, ROWS_PER_DAY = 3, 2000
FIRST_START_TIME = datetime(2024, 3, 1, 6)
NUMBERED_RUNS_SCHEMA = RUNTIMES.with_columns(line="int")

# SQL expressions for generating rows of any feed, keyed by column name. Unlisted columns are null.
FEED_COLUMN_EXPRESSIONS = {
    **dict.fromkeys(
        ["report_date", "service_date", "start_time", "counted_at"],
        f"DATE'2024-3-1' + int(id % {DAYS})",
    ),
    **dict.fromkeys(["seq", "vehicle", "blockid", "entries"], "id"),
    **dict.fromkeys(["route", "stop"], "'Green'"),
    "scheduledarrivaltime": "'8:05:00'",
    "latitude": "39",
}

pytestmark = pytest.mark.usefixtures("no_broadcasts_by_size")


def generate_feed_df(spark, feed, num_rows):
    select_exprs = (
        f"CAST({FEED_COLUMN_EXPRESSIONS.get(name, 'NULL')} AS {dtype}) {name}"
        for name, dtype in feed.lines.columns.items()
    )
    return spark.range(num_rows).selectExpr(*select_exprs)


def make_run_rows(day_offset, bus_ids, route, line=0):
    return [
        (str(bus_id), route, FIRST_START_TIME + timedelta(day_offset), None, line)
        for bus_id in bus_ids
    ]


def create_populated_table(warehouse, **options):
    table = ParquetTable(
        warehouse.spark,
        NUMBERED_RUNS_SCHEMA,
        warehouse.root,
        warehouse.period,
        **options,
    )
    initial_rows = [
        row
        for day in range(DAYS)
        for row in make_run_rows(day, range(ROWS_PER_DAY), "old")
    ]
    table.overwrite(
        create_dataframe(warehouse.spark, NUMBERED_RUNS_SCHEMA, initial_rows)
    )
    return table, {(row[0], row[2]): row for row in initial_rows}


@pytest.mark.parametrize("keep_later", [False, True])
@pytest.mark.parametrize(
    ("broadcast_bytes", "is_sparing"),
    [(1 << 20, True), (1000, True), (0, False)],
    ids=["keys", "sieve", "full sieve"],
)
def test_upsert_prefilters_stored_rows_when_keys_exceed_broadcast_limit(
    spark, warehouse, broadcast_bytes, is_sparing, keep_later
):
    table, rows_by_key = create_populated_table(
        warehouse, broadcast_bytes=broadcast_bytes
    )
    batch = [
        row
        for day, num_buses in enumerate([2, 50, 3, 4])
        for row in make_run_rows(day, range(-1, num_buses), "new", 1)
    ]
    with shuffles_of_writes() as shuffle_row_counts:
        table.upsert(
            create_dataframe(spark, NUMBERED_RUNS_SCHEMA, batch), ["line"], keep_later
        )
    assert collect_sorted_rows(table.read()) == sorted(
        (rows_by_key | {(row[0], row[2]): row for row in batch}).values()
    )
    assert (
        len(batch) < sum(shuffle_row_counts)
        and (sum(shuffle_row_counts) < 8 * len(batch)) == is_sparing
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_replace_groups_preserves_other_rows_without_shuffling_them(
    spark, warehouse, broadcast_bytes
):
    table, rows_by_key = create_populated_table(
        warehouse, broadcast_bytes=broadcast_bytes
    )
    replacement_rows = [("7", "new", FIRST_START_TIME + timedelta(hours=1), None, 1)]
    replacement_df = create_dataframe(spark, NUMBERED_RUNS_SCHEMA, replacement_rows)
    with shuffles_of_writes() as shuffle_row_counts:
        table.replace_groups(
            replacement_df, DayGroups.of(replacement_df, "busid", "starttime")
        )
    assert sum(shuffle_row_counts) < 10
    assert collect_sorted_rows(table.read()) == sorted(
        (rows_by_key | {("7", FIRST_START_TIME): replacement_rows[0]}).values()
    )


@pytest.mark.parametrize("period", list(PartitionPeriod))
def test_file_count_stays_bounded_across_upserts(spark, warehouse, period):
    table, rows_by_key = create_populated_table(replace(warehouse, period=period))
    for i in range(1, 9):
        table.upsert(
            create_dataframe(
                spark,
                NUMBERED_RUNS_SCHEMA,
                [row for day in range(DAYS) for row in make_run_rows(day, [-i], "new")],
            )
        )
        assert len(table.read().inputFiles()) <= 2 * DAYS
    assert table.read().count() == len(rows_by_key) + 8 * DAYS


def test_large_partition_is_rewritten_by_multiple_tasks(spark, warehouse):
    table = warehouse.parquet_table(NUMBERED_RUNS_SCHEMA)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 500)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        table.overwrite(
            create_dataframe(
                spark,
                NUMBERED_RUNS_SCHEMA,
                make_run_rows(0, range(ROWS_PER_DAY), "old"),
            )
        )
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
        table.upsert(
            create_dataframe(spark, NUMBERED_RUNS_SCHEMA, make_run_rows(0, [1], "new"))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(table.read().inputFiles()) > 3


def count_rows_per_file(table):
    return [
        count
        for _, count in table.read().groupBy("_metadata.file_path").count().collect()
    ]


@pytest.mark.parametrize("keep_later", [False, True])
def test_upsert_shuffles_batch_and_matched_rows_once(spark, warehouse, keep_later):
    table, rows_by_key = create_populated_table(warehouse)
    batch = make_run_rows(0, range(100), "new", 1) + make_run_rows(
        DAYS, range(500), "new", 1
    )
    with shuffles_of_writes() as shuffle_row_counts:
        table.upsert(
            create_dataframe(spark, NUMBERED_RUNS_SCHEMA, batch), ["line"], keep_later
        )
    assert shuffle_row_counts == [len(batch) + 100]
    assert collect_sorted_rows(table.read()) == sorted(
        (rows_by_key | {(row[0], row[2]): row for row in batch}).values()
    )


@pytest.mark.parametrize("buses", [600, 3000])
def test_skewed_partition_is_split_into_tasks_of_bounded_size(spark, warehouse, buses):
    table = ParquetTable(spark, NUMBERED_RUNS_SCHEMA, warehouse.root, rows_per_task=300)
    batch = (
        make_run_rows(0, range(5), "new")
        + make_run_rows(1, range(buses), "new")
        + make_run_rows(2, range(5), "new")
    )
    table.upsert(
        create_dataframe(spark, NUMBERED_RUNS_SCHEMA, batch), ["line"], keep_later=True
    )
    rows_per_file = count_rows_per_file(table)
    assert len(rows_per_file) == buses // 300 + 2 and max(rows_per_file) < 360
    assert collect_sorted_rows(table.read()) == sorted(batch)


def test_hot_key_is_deduplicated_before_shuffle(spark, warehouse):
    table = ParquetTable(spark, NUMBERED_RUNS_SCHEMA, warehouse.root, rows_per_task=300)
    hot_key_rows = [
        row for line in range(1000) for row in make_run_rows(0, [7], "new", line)
    ]
    other_rows = make_run_rows(1, range(5), "new")
    with shuffles_of_writes() as shuffle_row_counts:
        table.upsert(
            create_dataframe(spark, NUMBERED_RUNS_SCHEMA, hot_key_rows + other_rows),
            ["line"],
        )
    assert sum(shuffle_row_counts) < 20
    assert collect_sorted_rows(table.read()) == sorted([hot_key_rows[-1], *other_rows])


@pytest.mark.parametrize("chosen", [None, "7"])
def test_partition_discovery_uses_default_parallelism_unless_configured(
    spark, tmp_path, chosen
):
    session = spark.newSession()
    sc = spark.sparkContext
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    session.conf.set(f"{conf_prefix}.threshold", 32)
    if chosen:
        session.conf.set(f"{conf_prefix}.parallelism", chosen)
    partition_dirs = [tmp_path / str(i) for i in range(50)]
    for partition_dir in partition_dirs:
        partition_dir.mkdir()
    sc.setLocalProperty("spark.jobGroup.id", f"listing {chosen}")
    try:
        read_partitions(session, RUNTIMES, partition_dirs)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(f"listing {chosen}")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == int(
        chosen or sc.defaultParallelism
    )
    assert session.conf.get(f"{conf_prefix}.parallelism", None) == chosen


def test_small_workbooks_are_partitioned_by_size_not_file_count(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.xlsx").write_bytes(bytes([i]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        files_df = scan_files(spark, str(tmp_path))
        partition_ids = set(files_df.selectExpr("spark_partition_id()").collect())
        assert len(partition_ids) == 2 * spark.sparkContext.defaultParallelism
        assert collect_sorted_rows(files_df) == sorted(
            (f"{i}.xlsx", bytes([i])) for i in range(40)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def list_paths_recursively(directory):
    return sorted(Path(directory).rglob("*"))


def test_journal_read_days_prunes_entries_by_date_range(spark, warehouse):
    notes_schema = DatedSchema("notes", {"day": "date"}, day_column="day")
    journal = warehouse.journal("notes")
    for entry_name, days_of_month in {
        "early": (1, 2),
        "around": (2, 9),
        "between": (5,),
        "late": (7, 8),
        "undated": (3,),
    }.items():
        days = [date(2024, 3, day) for day in days_of_month]
        journal.add(
            create_dataframe(spark, notes_schema, list(zip(days))),
            entry_name,
            () if entry_name == "undated" else days,
        )
    result_df = journal.read_days(notes_schema, [date(2024, 3, 7), date(2024, 3, 3)])
    assert collect_sorted_rows(result_df) == [(date(2024, 3, 3),), (date(2024, 3, 7),)]
    assert {Path(file).parent.stem for file in result_df.inputFiles()} == {
        "around",
        "late",
        "undated",
    }


def test_append_strict_with_receipts_is_idempotent(spark, warehouse):
    table = warehouse.parquet_table(RUNTIMES)
    receipts = warehouse.journal("receipts")
    appended_before_flags = []
    batch_df = create_dataframe(
        spark,
        NUMBERED_RUNS_SCHEMA,
        make_run_rows(0, [1], "new", 1) + make_run_rows(1, [1], "new", 2),
    )

    def append_and_list_paths(df):
        table.append_strict(
            df,
            ["line"],
            lambda duplicates_df: appended_before_flags.append(
                collect_sorted_rows(duplicates_df, "appended_before")
            ),
            receipts,
        )
        return list_paths_recursively(warehouse.root)

    assert (
        append_and_list_paths(batch_df.filter("line = 1"))
        != append_and_list_paths(batch_df)
        == append_and_list_paths(batch_df)
    )
    assert (
        appended_before_flags == [[], [(True,)], [(True,), (True,)]]
        and table.read().count() == 2
    )
