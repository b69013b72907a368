"""Streaming upserts into the load tables. Each row records its source, so the latest source always wins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotflow.layouts.feeds import Feed, with_write_order
from depotflow.layouts.ferry import split_overflows
from depotflow.operators.constraints import ValidationResult
from depotflow.operators.keyed import union_batches
from depotflow.plans import ferry_load
from depotflow.schemas import FERRY_RIDERS, LINE_KEY, TableSpec
from depotflow.session import run_concurrently, repartition_evenly
from depotflow.sinks.warehouse import Warehouse
from depotflow.sources.inbox import filter_deliveries_for_loader
from depotflow.streaming.runner import start_stream

DELIVERED_FERRY_RIDERS = FERRY_RIDERS.with_columns(delivery_id="bigint")


def start_feed_upsert(
    warehouse: Warehouse, lines: DataFrame, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of feed lines into the feed's table, keeping the last line of the latest report per key."""

    def validate(batch: DataFrame) -> ValidationResult:
        valid, rejected = feed.check(batch, staged=True)
        return ValidationResult(with_write_order(valid), rejected)

    return _start_upsert(
        warehouse,
        feed.name,
        lines,
        validate,
        feed.traced_table,
        LINE_KEY,
        every,
        "report_date",
    )


def start_ferry_upsert(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert ferry ridership as logs are delivered. Days missing from a newer or corrupt log keep their values."""
    logs = filter_deliveries_for_loader(deliveries, ferry_load.LOAD)
    order_by = ["delivery_id"]
    return _start_upsert(
        warehouse,
        ferry_load.LOAD,
        logs,
        _validate_ferry_totals,
        DELIVERED_FERRY_RIDERS,
        order_by,
        every,
    )


def _validate_ferry_totals(deliveries: DataFrame) -> ValidationResult:
    # Prefix each path with its delivery ID to distinguish multiple deliveries of the same file.
    unique_path = F.concat_ws("/", "delivery_id", "file_path").alias("file_path")
    file_totals, read_errors = ferry_load.read_ferry_logs(
        repartition_evenly(deliveries).select(unique_path, "file_bytes")
    )
    delivery_totals = file_totals.withColumn(
        "delivery_id", F.substring_index("file_path", "/", 1).cast("bigint")
    )
    totals, overflows = split_overflows(delivery_totals)
    # Identify rejects by file name, as the batch load does, so that a redelivered log does not duplicate them.
    rejected = union_batches([read_errors, overflows]).withColumn(
        "file_path", F.substring_index("file_path", "/", -1)
    )
    return ValidationResult(totals.drop("file_path"), rejected.distinct())


def _start_upsert(
    warehouse: Warehouse,
    load_name: str,
    stream: DataFrame,
    validate: Callable[[DataFrame], ValidationResult],
    spec: TableSpec,
    order_by: Sequence[str],
    every: str | None,
    reject_date_col: str | None = None,
) -> StreamingQuery:
    job_name = f"{load_name}_upsert"
    table = warehouse.parquet_table(spec)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = validate(batch)
        # The writes can run concurrently because the whole batch is replayed if either one fails.
        run_concurrently(
            warehouse.spark,
            lambda: table.upsert(valid, order_by, keep_later=True),
            lambda: warehouse.quarantine(load_name).add_new(
                rejected, reject_date_col, f"{job_name}-{batch_id}"
            ),
        )

    return start_stream(warehouse, job_name, stream, process_batch, every)
