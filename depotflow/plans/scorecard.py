"""A materialized daily scorecard, refreshed incrementally by recomputing only the dates in changed partitions."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.folder import AppendOnlyFolder
from depotflow.functions.counts import clean_count
from depotflow.functions.labels import ON_TIME, normalize_arrival_status
from depotflow.operators.keyed import union_batches
from depotflow.schemas import (
    ARRIVALS,
    BLOCK_RIDERS,
    FERRY_RIDERS,
    OPERATORS,
    RUNTIMES,
    STOP_COUNTS,
    TABLES,
    TableSpec,
)
from depotflow.sinks.partitions import partition_days
from depotflow.sinks.warehouse import Warehouse

METRIC_COLUMNS = (
    "scheduled",
    "on_time",
    "buses",
    "drivers",
    "boardings",
    "hand_counted",
    "ferry_riders",
)

SCORECARD = TableSpec(
    "daily_scorecard",
    {"service_date": "date", **dict.fromkeys(METRIC_COLUMNS, "bigint")},
    keys=("service_date",),
    day_column="service_date",
)


def build_daily_scorecard(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Aggregate metrics for every date in any of the six tables. Metrics with no source rows default to 0."""
    sources = [
        (
            ARRIVALS,
            {
                "scheduled": F.count("*"),
                "on_time": F.count_if(
                    normalize_arrival_status("on_time_status") == ON_TIME
                ),
            },
        ),
        (RUNTIMES, {"buses": F.count_distinct("busid")}),
        (OPERATORS, {"drivers": F.count_distinct("operator_name")}),
        (STOP_COUNTS, {"boardings": F.sum(clean_count("boardings"))}),
        (BLOCK_RIDERS, {"hand_counted": F.sum(clean_count("riders"))}),
        (FERRY_RIDERS, {"ferry_riders": F.sum(clean_count("riders"))}),
    ]
    table_metrics = [
        read_table(spec)
        .groupBy(F.col(spec.day_column).cast("date").alias("service_date"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        for spec, metrics in sources
    ]
    totals = (F.sum(name).alias(name) for name in METRIC_COLUMNS)
    return union_batches(table_metrics).groupBy("service_date").agg(*totals).fillna(0)


def refresh_scorecard(warehouse: Warehouse) -> list[date]:
    """Incrementally refresh ``SCORECARD``, or build it if it does not exist. Returns the recomputed dates.

    Recomputes the dates in every partition rewritten by any job since the last refresh. Changes are
    detected from the source tables themselves, so a failure before or during a refresh loses none.
    """
    tables = {spec.name: warehouse.parquet_table(spec) for spec in TABLES}
    current_writes = {
        (name, *write)
        for name, table in tables.items()
        for write in table.writes().items()
    }
    refresh_log = AppendOnlyFolder(
        warehouse.spark, f"{warehouse.root}/{SCORECARD.name}/refreshes"
    )
    last_entry = refresh_log.last_name("*.json")
    processed_writes = (
        set(map(tuple, json.loads(refresh_log.read_text(last_entry))))
        if last_entry
        else set()
    )

    changed_dates = sorted(
        {
            day
            for _, partition, _ in current_writes ^ processed_writes
            for day in partition_days(partition)
        }
    )
    if changed_dates:
        metrics = build_daily_scorecard(
            lambda spec: tables[spec.name].read(changed_dates)
        )
        warehouse.parquet_table(SCORECARD).replace_days(metrics, changed_dates)
        next_version = int(last_entry.removesuffix(".json")) + 1 if last_entry else 1
        refresh_log.create_text(
            f"{next_version:010}.json", json.dumps(sorted(current_writes))
        )
    return changed_dates
