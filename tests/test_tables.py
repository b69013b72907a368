"""Tests for keyed tables: consistent Parquet and database behavior, and recovery from failed writes."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from depotflow.errors import ConcurrentWriteError, RejectedRowsError
from depotflow.schemas import ARRIVALS, RUNTIMES, STOP_COUNTS, TABLES, Schema
from depotflow.sinks import parquet
from depotflow.sinks.database import Database, DatabaseTable
from depotflow.sinks.partitions import PartitionPeriod
from depotflow.sources.tables import scan_table
from tests.frames import create_dataframe, collect_sorted_rows

FEBRUARY = datetime(2024, 2, 29, 23, 59)
MARCH = datetime(2024, 3, 1, 6)
LATER_IN_MARCH = datetime(2024, 3, 20, 6)
NUMBERED_RUNS_SCHEMA = RUNTIMES.with_columns(line="int")


@pytest.fixture(params=["day", "month", "database"])
def any_warehouse(request, warehouse):
    if request.param == "database":
        return replace(warehouse, database=Database.embedded(warehouse.spark))
    return replace(warehouse, period=PartitionPeriod(request.param))


@pytest.fixture(params=list(PartitionPeriod))
def parquet_warehouse(request, warehouse):
    return replace(warehouse, period=request.param)


def create_runs_df(spark, *rows):
    """Create a DataFrame of runs with a null ``endtime`` from ``(busid, route, starttime[, line])`` tuples."""
    return create_dataframe(
        spark,
        NUMBERED_RUNS_SCHEMA if len(rows[0]) > 3 else RUNTIMES,
        [(*row[:3], None, *row[3:]) for row in rows],
    )


def read_table_rows(table, days=None):
    return collect_sorted_rows(table.read(days), "busid", "route", "starttime")


def test_upsert_inserts_overwrites_with_null_and_never_deletes(spark, any_warehouse):
    table = any_warehouse.table(RUNTIMES)
    table.upsert(
        create_runs_df(
            spark,
            ("a", "Green", FEBRUARY),
            ("a", "Green", MARCH),
            ("b", "Green", MARCH),
        )
    )
    for _ in range(2):
        table.upsert(
            create_runs_df(spark, ("a", None, MARCH), ("c", "Red", LATER_IN_MARCH))
        )
        assert read_table_rows(table) == [
            ("a", None, MARCH),
            ("a", "Green", FEBRUARY),
            ("b", "Green", MARCH),
            ("c", "Red", LATER_IN_MARCH),
        ]
    assert collect_sorted_rows(table.loaded_dates()) == [
        (FEBRUARY.date(),),
        (MARCH.date(),),
        (LATER_IN_MARCH.date(),),
    ]
    assert read_table_rows(table, [LATER_IN_MARCH.date(), date.max]) == [
        ("c", "Red", LATER_IN_MARCH)
    ]


def test_upsert_keeps_latest_row_per_key_and_preserves_omitted_columns(
    spark, any_warehouse
):
    table = any_warehouse.table(RUNTIMES)
    table.upsert(
        create_dataframe(spark, RUNTIMES, [("a", "Green", MARCH, LATER_IN_MARCH)])
    )
    batch_df = create_runs_df(
        spark,
        ("a", "second", MARCH, 2),
        ("a", "first", MARCH, 1),
        ("b", "new", MARCH, 3),
    )
    table.upsert(batch_df.drop("endtime"), order=["line"])
    table.upsert(batch_df.select(*RUNTIMES.keys).distinct())
    assert collect_sorted_rows(table.read()) == [
        ("a", "second", MARCH, LATER_IN_MARCH),
        ("b", "new", MARCH, None),
    ]
    with pytest.raises(ValueError, match="no columns"):
        table.upsert(batch_df)


def test_values_round_trip_and_keys_match_exactly(spark, any_warehouse):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 30),
        datetime(2024, 11, 3, 1, 30, 0, 1),
    ]
    bus_ids = ["", "CC1", "CC1 ", "cc1", "\U0001f68c" * 15]
    rows = [
        (bus_id, "it's", "Café", Decimal("-39.000001"), None, ts, -1, None)
        for bus_id in bus_ids
        for ts in timestamps
    ]
    table = any_warehouse.table(STOP_COUNTS)
    table.upsert(create_dataframe(spark, STOP_COUNTS, rows))
    assert collect_sorted_rows(table.read()) == rows


def test_ensure_tables_creates_missing_tables_and_preserves_existing_ones(
    spark, any_warehouse
):
    any_warehouse.table(RUNTIMES).upsert(create_runs_df(spark, ("a", "Green", MARCH)))
    tables = any_warehouse.ensure_tables()
    assert [dict(table.read().dtypes) for table in tables] == [
        spec.columns for spec in TABLES
    ]
    assert [table.spec for table in tables if not table.read().isEmpty()] == [RUNTIMES]


def test_append_strict_rejects_duplicates_or_passes_them_to_callback(
    spark, any_warehouse
):
    table = any_warehouse.table(RUNTIMES)
    table.upsert(create_runs_df(spark, ("a", "stored", MARCH)))
    batch_df = create_runs_df(
        spark,
        ("a", "again", MARCH, 1),
        ("b", "first", MARCH, 2),
        ("b", "second", MARCH, 3),
    )
    with pytest.raises(RejectedRowsError):
        table.append_strict(batch_df, ["line"])
    assert read_table_rows(table) == [("a", "stored", MARCH)]

    duplicate_dfs = []
    table.append_strict(batch_df, ["line"], on_repeats=duplicate_dfs.append)
    assert read_table_rows(table) == [("a", "stored", MARCH), ("b", "first", MARCH)]
    assert collect_sorted_rows(duplicate_dfs[0], "line", "reason") == [
        (1, "already_stored"),
        (3, "repeated_key"),
    ]


def test_task_failure_leaves_table_unchanged(spark, any_warehouse):
    table = any_warehouse.table(RUNTIMES)
    table.upsert(create_runs_df(spark, ("a", "stored", MARCH)))
    failing_expr = F.when(
        F.col("busid") == "b", F.raise_error("lost executor")
    ).otherwise("changed")
    batch_df = (
        create_runs_df(spark, ("a", None, MARCH), ("b", None, MARCH))
        .repartition(2)
        .withColumn("route", failing_expr)
    )
    with pytest.raises(Exception, match="lost executor"):
        table.upsert(batch_df)
    assert read_table_rows(table) == [("a", "stored", MARCH)]


def test_upsert_rejects_null_key(spark, any_warehouse):
    table = any_warehouse.table(RUNTIMES)
    with pytest.raises(
        Exception, match="(?i)null key column busid|'busid' +cannot accept a null"
    ):
        table.upsert(create_runs_df(spark, ("a", None, MARCH), (None, None, MARCH)))
    assert read_table_rows(table) == []


def inject_before_next_commit(monkeypatch, callback):
    """Run ``callback`` once, after the next write has written its data files but before it commits."""
    original_write = parquet.write_partitions

    def write_with_callback(*args):
        monkeypatch.undo()
        original_write(*args)
        callback()

    monkeypatch.setattr(parquet, "write_partitions", write_with_callback)


def test_write_interrupted_before_commit_can_be_retried(spark, warehouse, monkeypatch):
    def simulate_crash():
        raise SystemExit

    warehouse.table(RUNTIMES).upsert(
        create_runs_df(spark, ("a", "old", MARCH), ("b", "old", MARCH))
    )
    inject_before_next_commit(monkeypatch, simulate_crash)
    with pytest.raises(SystemExit):
        warehouse.table(RUNTIMES).upsert(create_runs_df(spark, ("a", "new", MARCH)))
    assert read_table_rows(warehouse.table(RUNTIMES)) == [
        ("a", "old", MARCH),
        ("b", "old", MARCH),
    ]

    warehouse.table(RUNTIMES).upsert(create_runs_df(spark, ("a", "new", MARCH)))
    assert read_table_rows(warehouse.table(RUNTIMES)) == [
        ("a", "new", MARCH),
        ("b", "old", MARCH),
    ]


def test_conflicting_write_fails_and_preserves_concurrent_commit(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(RUNTIMES)
    inject_before_next_commit(
        monkeypatch, lambda: table.upsert(create_runs_df(spark, ("fast", None, MARCH)))
    )
    with pytest.raises(ConcurrentWriteError):
        table.upsert(create_runs_df(spark, ("slow", None, MARCH)))
    assert read_table_rows(table) == [("fast", None, MARCH)]


def test_upsert_rewrites_only_affected_partitions(spark, parquet_warehouse):
    table = parquet_warehouse.table(RUNTIMES)
    table.upsert(create_runs_df(spark, ("a", "old", FEBRUARY), ("a", "old", MARCH)))
    (february_dir, march_dir), snapshot_df = table.folders(), table.read()
    table.upsert(create_runs_df(spark, ("a", "new", MARCH)))
    assert february_dir in table.folders() and march_dir not in table.folders()
    assert collect_sorted_rows(snapshot_df, "route") == [("old",), ("old",)]
    assert collect_sorted_rows(
        spark.read.parquet(*table.folders())
    ) == collect_sorted_rows(scan_table(spark, parquet_warehouse.root, RUNTIMES))


def test_upsert_with_keep_later_handles_out_of_order_batches(spark, warehouse):
    warehouse.table(RUNTIMES).upsert(create_runs_df(spark, ("a", "unnumbered", MARCH)))
    table = warehouse.table(NUMBERED_RUNS_SCHEMA)
    for line in (-2, 3, 1):
        table.upsert(
            create_runs_df(spark, ("a", f"line {line}", MARCH, line)),
            ["line"],
            keep_later=True,
        )
    assert read_table_rows(table) == [("a", "line 3", MARCH)]


def test_replace_days_overwrites_only_specified_days(spark, parquet_warehouse):
    table = parquet_warehouse.table(RUNTIMES)
    table.overwrite(
        create_runs_df(
            spark, *[("old", None, ts) for ts in (FEBRUARY, MARCH, LATER_IN_MARCH)]
        )
    )
    replacement_df = create_runs_df(
        spark, ("new", None, MARCH), ("new", None, LATER_IN_MARCH)
    )
    table.replace_days(replacement_df, [FEBRUARY.date(), MARCH.date()])
    assert read_table_rows(table) == [
        ("new", None, MARCH),
        ("old", None, LATER_IN_MARCH),
    ]


def test_reopened_table_keeps_partition_period_and_rejects_key_change(spark, warehouse):
    replace(warehouse, period=PartitionPeriod.MONTH).table(RUNTIMES)
    reopened_table = replace(warehouse, period=PartitionPeriod.DAY).table(RUNTIMES)
    reopened_table.overwrite(create_runs_df(spark, ("a", None, LATER_IN_MARCH)))
    assert [folder.rpartition("/")[2] for folder in reopened_table.folders()] == [
        "month=2024-03-01"
    ]
    with pytest.raises(ValueError, match="has the key"):
        warehouse.table(replace(RUNTIMES, keys=("route", "starttime"))).read()


def test_read_requires_only_latest_version_file(spark, warehouse, tmp_path):
    warehouse = replace(warehouse, root=str(tmp_path / "odd [name]"))
    for month in range(1, 11):
        warehouse.table(RUNTIMES).overwrite(
            create_runs_df(spark, ("a", None, datetime(2024, month, 1)))
        )
    for old_version_file in sorted(tmp_path.glob("*/*/versions/[0-9]*.json"))[:-1]:
        old_version_file.unlink()
    assert read_table_rows(warehouse.table(RUNTIMES)) == [
        ("a", None, datetime(2024, 10, 1))
    ]


def test_journal_add_is_idempotent_for_named_entries(spark, warehouse):
    notes_schema = Schema("notes", {"note": "string"})
    journal = warehouse.journal(notes_schema.name)
    notes_df = create_dataframe(spark, notes_schema, [("seen",)])
    assert collect_sorted_rows(journal.read(notes_schema)) == []
    for entry_name in ("batch-0", "batch-0", None):
        journal.add(notes_df, entry_name)
    assert collect_sorted_rows(journal.read()) == [("seen",), ("seen",)]


def test_day_log_reads_only_requested_groups(spark, parquet_warehouse):
    log = parquet_warehouse.day_log(RUNTIMES)
    runs_df = create_runs_df(
        spark,
        ("a", None, MARCH),
        ("b", None, MARCH),
        ("a", None, LATER_IN_MARCH),
        ("undated", None, None),
    )
    assert log.add(runs_df, "busid").days == {MARCH.date(), LATER_IN_MARCH.date()}
    affected_groups = log.add(create_runs_df(spark, ("a", None, MARCH)), "busid")
    assert collect_sorted_rows(
        log.read(affected_groups.shifted(-1, 0)), "busid", "starttime"
    ) == [("a", MARCH), ("a", MARCH)]


def test_upsert_preserves_stored_columns_missing_from_writer_schema(
    spark, parquet_warehouse
):
    parquet_warehouse.table(NUMBERED_RUNS_SCHEMA).upsert(
        create_runs_df(spark, ("a", "old", MARCH, 1), ("b", "old", MARCH, 2))
    )
    for _ in range(2):
        parquet_warehouse.table(RUNTIMES).upsert(
            create_runs_df(spark, ("b", "new", MARCH), ("c", "new", MARCH))
        )
    stored_rows = collect_sorted_rows(
        parquet_warehouse.table(NUMBERED_RUNS_SCHEMA).read(), "busid", "route", "line"
    )
    assert stored_rows == [("a", "old", 1), ("b", "new", 2), ("c", "new", None)]


@pytest.mark.parametrize("keep_later", [False, True])
def test_upsert_avoids_full_outer_join_and_skips_join_for_new_partitions(
    spark, warehouse, monkeypatch, keep_later
):
    plans = []
    original_write = parquet.write_partitions

    def capture_plan(df, *args):
        plans.append(
            df.unionByName(args[-1])._jdf.queryExecution().executedPlan().toString()
        )
        original_write(df, *args)

    monkeypatch.setattr(parquet, "write_partitions", capture_plan)
    for line in (1, 2):
        warehouse.table(NUMBERED_RUNS_SCHEMA).upsert(
            create_runs_df(spark, ("a", None, MARCH, line)), ["line"], keep_later
        )
    assert (
        "Join" not in plans[0]
        and "LeftAnti" in plans[1]
        and "FullOuter" not in plans[1]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_embedded_database_is_rejected_on_cluster(master):
    with pytest.raises(RuntimeError, match="connection string"):
        Database.embedded(SimpleNamespace(sparkContext=SimpleNamespace(master=master)))


def test_database_rejects_oversized_text_instead_of_truncating(spark, warehouse):
    table = replace(warehouse, database=Database.embedded(spark)).table(RUNTIMES)
    max_length_text = "x" * table.database.dialect.longest_text
    table.upsert(create_runs_df(spark, ("a", max_length_text, MARCH)))
    with pytest.raises(Exception, match="route is too long"):
        table.upsert(create_runs_df(spark, ("a", f"y{max_length_text}", MARCH)))
    assert read_table_rows(table) == [("a", max_length_text, MARCH)]


def test_merge_deduplicates_rows_staged_twice_by_task_retry(spark):
    table = DatabaseTable(spark, RUNTIMES, Database.embedded(spark))
    table.ensure()
    table.upsert(create_runs_df(spark, ("a", "Green", MARCH), ("a", "Green", MARCH)))
    assert read_table_rows(table) == [("a", "Green", MARCH)]


@pytest.mark.parametrize(
    ("spec", "row", "own_types"),
    [
        (
            RUNTIMES,
            ("CC1", "Green", MARCH, None),
            ["VARCHAR(10)", "VARCHAR(99)", "TIMESTAMP", "TIMESTAMP"],
        ),
        (
            ARRIVALS,
            (
                MARCH.date(),
                "Green",
                "Hub",
                "G_1",
                "08:05:00",
                "08:06:30",
                "08:05:00",
                None,
                "Late",
                "CC1",
            ),
            ["DATE", *["VARCHAR(50)"] * 3, *["TIME"] * 4, "VARCHAR(10)", "VARCHAR(20)"],
        ),
    ],
    ids=["runs", "arrivals"],
)
def test_upsert_into_existing_table_with_custom_names_and_types(
    spark, warehouse, spec, row, own_types
):
    column_mapping = {name: f"OWN_{name.upper()}" for name in spec.columns}
    name_overrides = {
        spec.name: "OLD_TABLE",
        **{f"{spec.name}.{name}": column_mapping[name] for name in column_mapping},
    }
    database = replace(Database.embedded(spark), names=name_overrides)
    columns_ddl = ", ".join(map(" ".join, zip(column_mapping.values(), own_types)))
    database.execute(
        spark,
        f"CREATE TABLE OLD_TABLE ({columns_ddl}, PRIMARY KEY ({', '.join(map(column_mapping.get, spec.keys))}))",
    )

    table = replace(warehouse, database=database).table(spec)
    for _ in range(2):
        table.upsert(create_dataframe(spark, spec, [row]))
    assert collect_sorted_rows(table.read()) == [row] and not database.has(
        spark, spec.name
    )


@pytest.mark.parametrize(
    ("url", "key_definition", "merge_end"),
    [
        ("jdbc:postgresql:transit", '"starttime" TIMESTAMP NOT NULL', ")"),
        ("jdbc:sqlserver:transit", '"starttime" DATETIME2(6) NOT NULL', ");"),
    ],
)
def test_sql_statements_use_dialect_from_jdbc_url(
    spark, url, key_definition, merge_end
):
    table = DatabaseTable(spark, RUNTIMES, Database(url))
    assert key_definition in table.create_statement()
    assert 'PRIMARY KEY ("starttime", "busid"' in table.create_statement()
    assert table.merge_statement("batch", list(RUNTIMES.columns)).endswith(merge_end)
