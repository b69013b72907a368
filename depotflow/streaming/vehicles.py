"""Streaming vehicle tables derived from door counts: last positions, activity sessions and counts joined to runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotflow.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    add_seconds,
    epoch_seconds,
)
from depotflow.functions.geo import is_valid_gps_fix
from depotflow.operators.keyed import union_batches
from depotflow.schemas import (
    LINE_COLUMNS,
    LINE_KEY,
    RUNTIME_LINES,
    DatedSchema,
    TableSpec,
)
from depotflow.session import run_concurrently
from depotflow.sinks.warehouse import Warehouse
from depotflow.streaming.runner import start_stream

# Inactivity timeout: a longer gap between a vehicle's door counts ends its session.
SESSION_GAP_S = 1800

LAST_POSITIONS = TableSpec(
    "vehicle_last_position",
    {
        "vehicle": "string",
        "route": "string",
        "stop": "string",
        "latitude": "double",
        "longitude": "double",
        "counted_at": "timestamp_ntz",
    },
    keys=("vehicle",),
    day_column="counted_at",
)

VISITS = DatedSchema(
    "vehicle_visits",
    {"vehicle": "string", "counted_at": "timestamp_ntz"},
    day_column="counted_at",
)

DAILY_SESSIONS = TableSpec(
    "vehicle_daily_sessions",
    {
        "vehicle": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "visits": "bigint",
    },
    keys=("vehicle", "session_start"),
    day_column="session_start",
)

COUNT_LINES = DatedSchema(
    "count_lines",
    {
        **LINE_COLUMNS,
        "vehicle": "string",
        "route": "string",
        "counted_at": "timestamp_ntz",
        "entries": "int",
    },
    day_column="counted_at",
)

RUN_LINES = DatedSchema("run_lines", RUNTIME_LINES.columns, day_column="start_time")

COUNTS_IN_RUNS = TableSpec(
    "counts_in_runs",
    {
        "count_report_date": "date",
        "count_seq": "bigint",
        "run_report_date": "date",
        "run_seq": "bigint",
        "vehicle": "string",
        "counted_at": "timestamp_ntz",
        "entries": "int",
        "same_route": "boolean",
    },
    keys=("count_report_date", "count_seq", "run_report_date", "run_seq"),
    day_column="counted_at",
)


def start_last_positions(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LAST_POSITIONS`` with each vehicle's latest valid GPS fix. Late-arriving older fixes are ignored.

    State is bounded at one row per vehicle, so it is kept in Spark's state store.
    """
    valid_fixes = lines.dropna(subset=["vehicle", "counted_at"]).filter(
        is_valid_gps_fix()
    )
    latest_fix = F.max_by(
        F.struct(*LAST_POSITIONS.columns), F.struct("counted_at", *LINE_KEY)
    )
    positions = (
        valid_fixes.groupBy("vehicle")
        .agg(latest_fix.alias("latest"))
        .select("latest.*")
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.parquet_table(LAST_POSITIONS).overwrite(batch)

    return start_stream(
        warehouse,
        LAST_POSITIONS.name,
        positions,
        process_batch,
        every,
        output_mode="complete",
    )


def build_daily_sessions(visits: DataFrame) -> DataFrame:
    """Sessionize visits by vehicle and day. Counts with the same timestamp are deduplicated into one visit.

    Sessions are built per hour first, so that even a high-volume day is never sorted in a single task.
    """
    ts = F.col("counted_at")
    start = F.col("session_start")
    events = visits.distinct().withColumns(
        {"session_start": ts, "session_end": ts, "visits": F.lit(1)}
    )
    hourly = _merge_sessions(
        events.withColumn("hour", F.floor(epoch_seconds(ts) / SECONDS_PER_HOUR)),
        "vehicle",
        "hour",
    )
    return _merge_sessions(
        hourly.withColumn("day", start.cast("date")), "vehicle", "day"
    )


def start_vehicle_sessions(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each vehicle's daily sessions; ``read_vehicle_sessions`` merges them across days.

    A late-arriving count can extend a session or merge two sessions.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        visit_log = warehouse.day_log(VISITS)
        affected = visit_log.add(batch, "vehicle")
        warehouse.parquet_table(DAILY_SESSIONS).replace_groups(
            build_daily_sessions(visit_log.read(affected)), affected
        )

    return start_stream(
        warehouse,
        DAILY_SESSIONS.name,
        lines.select(*VISITS.columns).dropna(),
        process_batch,
        every,
    )


def read_vehicle_sessions(warehouse: Warehouse) -> DataFrame:
    """Read sessions, merging those that span midnight. The session gap limits a vehicle to 48 rows per day."""
    return _merge_sessions(warehouse.parquet_table(DAILY_SESSIONS).read(), "vehicle")


def _merge_sessions(sessions: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("session_start")
    is_new_session = F.col("session_start") > add_seconds(
        F.lag("session_end").over(window), SESSION_GAP_S
    )
    return (
        sessions.withColumn("after_gap", is_new_session)
        .withColumn("session_no", F.count_if("after_gap").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("visits").alias("visits"),
        )
        .select(*DAILY_SESSIONS.columns)
    )


def start_counts_in_runs(
    warehouse: Warehouse,
    count_lines: DataFrame,
    run_lines: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``COUNTS_IN_RUNS`` by joining each door count to its vehicle's active runs of up to 24 hours.

    ``same_route`` is false when the door counter and the sign-on report different routes. Counts and
    runs are matched no matter how late either one arrives.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    valid_runs = run_lines.filter(
        (end > start) & (end <= add_seconds(start, SECONDS_PER_DAY))
    )
    combined = union_batches(
        [count_lines.select(*COUNT_LINES.columns), valid_runs]
    ).filter(F.col("vehicle").isNotNull())

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        count_log, run_log = logs = warehouse.day_log(COUNT_LINES), warehouse.day_log(
            RUN_LINES
        )
        count_groups, run_groups = run_concurrently(
            warehouse.spark, *(partial(log.add, batch, "vehicle") for log in logs)
        )
        # A run can extend past midnight into the next day.
        affected = count_groups | run_groups.shifted(0, 1)
        joined = join_counts_to_runs(
            count_log.read(affected).distinct(),
            run_log.read(affected.shifted(-1, 0)).distinct(),
        )
        warehouse.parquet_table(COUNTS_IN_RUNS).replace_groups(joined, affected)

    return start_stream(warehouse, COUNTS_IN_RUNS.name, combined, process_batch, every)


def join_counts_to_runs(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Range-join each count to its vehicle's runs that contain it. Hourly buckets limit the candidate pairs."""

    def hour_bucket(timestamp_col: str) -> Column:
        return F.floor(epoch_seconds(timestamp_col) / SECONDS_PER_HOUR)

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in (*LINE_KEY, "route")}
        )

    counts = prefix_columns(counts, "count").withColumn(
        "hour_no", hour_bucket("counted_at")
    )
    run_buckets = F.sequence(hour_bucket("start_time"), hour_bucket("end_time"))
    runs = prefix_columns(runs, "run").withColumn("hour_no", F.explode(run_buckets))
    return (
        counts.join(runs, ["vehicle", "hour_no"])
        .filter(
            (F.col("start_time") <= F.col("counted_at"))
            & (F.col("counted_at") < F.col("end_time"))
        )
        .withColumn("same_route", F.col("count_route") == F.col("run_route"))
        .select(*COUNTS_IN_RUNS.columns)
    )
