"""Incrementally load the monthly ridership grids, ingesting each workbook version once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.layouts.grids import (
    MONTHLY_GRID,
    GridLayout,
    check_grid_records,
    extract_grid_records,
    require_date_header,
)
from depotflow.operators.keyed import union_batches
from depotflow.schemas import BLOCK_RIDERS, Schema
from depotflow.session import run_concurrently, stage_to_parquet
from depotflow.sinks.warehouse import Warehouse
from depotflow.sources.inbox import parse_numbered_names
from depotflow.sources.workbooks import (
    FILE_METADATA_COLUMNS,
    get_decoded_files,
    filter_files,
    filter_readable,
    scan_files_with_metadata,
    scan_workbook_cells,
)

LOAD = "grids"

# A workbook version is keyed by name and content hash, so a corrected file with the same name counts as new.
# The processed-files journal also stores the metadata of every copy of a version to avoid rehashing it.
FILE_VERSION_KEY = ["file_name", "sha256"]
PROCESSED_FILES_SCHEMA = Schema(
    "grid_files", dict.fromkeys(FILE_VERSION_KEY, "string") | FILE_METADATA_COLUMNS
)

# Tracks files loaded only up to a failed sheet. Rewriting their earlier sheets would undo later corrections.
PARTIAL_LOADS_SCHEMA = Schema(
    "grid_failures", {"file_path": "string", "sha256": "string", "failed_sheet": "int"}
)

WRITE_ORDER = ("file_order", "sheet_idx", "row_idx", "col_idx")


def load_ridership_grids(
    warehouse: Warehouse,
    path: str,
    layout: GridLayout = MONTHLY_GRID,
    strict: bool = False,
) -> DataFrame:
    """Load a workbook or a folder (non-recursive) into the table of ridership by day, route and block.

    On key conflicts, the workbook whose name sorts last takes precedence. Returns the status of each
    file, as described in ``ingest_files_once``.
    """
    files = with_file_order_by_name(scan_files_with_metadata(warehouse.spark, path))
    return ingest_files_once(warehouse, files, layout, strict).drop(
        "file_name", "file_order"
    )


def load_grid_deliveries(
    warehouse: Warehouse, folder: str, layout: GridLayout = MONTHLY_GRID
) -> DataFrame:
    """Load a folder that stores every delivery under a numbered name (see ``to_numbered_names``).

    Deliveries are applied in delivery ID order, so loading several deliveries of the same workbook
    in one run is equivalent to loading them one at a time.
    """
    deliveries = parse_numbered_names(scan_files_with_metadata(warehouse.spark, folder))
    status = ingest_files_once(
        warehouse, deliveries.withColumnRenamed("delivery_id", "file_order"), layout
    )
    return status.withColumnRenamed("file_order", "delivery_id")


def read_processed_grid_files(warehouse: Warehouse) -> DataFrame:
    """Return the name and content hash of each fully loaded workbook."""
    return (
        warehouse.journal(PROCESSED_FILES_SCHEMA.name)
        .read(PROCESSED_FILES_SCHEMA)
        .select(*FILE_VERSION_KEY)
        .distinct()
    )


def with_file_order_by_name(files: DataFrame) -> DataFrame:
    """Add the columns ``ingest_files_once`` needs to one folder's files, giving precedence to names that sort later."""
    return files.withColumns(
        {"file_name": F.col("file_path"), "file_order": F.col("file_path")}
    )


def ingest_files_once(
    warehouse: Warehouse,
    files: DataFrame,
    layout: GridLayout = MONTHLY_GRID,
    strict: bool = False,
) -> DataFrame:
    """Upsert counts from the workbooks that are not yet in the processed-files journal.

    ``files`` must have the file metadata columns, ``file_name`` and ``file_order``. Only files with new
    metadata are read, once each. Duplicate keys resolve to the last count by file order, sheet, row and column.

    Returns each file's ``sha256``, ``keys_written`` and ``outcome``: ``skipped`` if the same version
    was already loaded, ``unreadable``, ``failed`` if a sheet failed validation (earlier sheets are
    kept) or ``loaded``. Only loaded files are marked as processed, so the others are retried.
    """
    processed_journal = warehouse.journal(PROCESSED_FILES_SCHEMA.name)
    known_hashes = (
        processed_journal.read(PROCESSED_FILES_SCHEMA)
        .groupBy(*FILE_METADATA_COLUMNS)
        .agg(F.max("sha256").alias("sha256"))
    )
    listing = stage_to_parquet(
        files.drop("file_bytes").join(known_hashes, list(FILE_METADATA_COLUMNS), "left")
    )
    hashed, decoded = _decode_unprocessed_files(
        filter_files(files, listing.filter("sha256 IS NULL")),
        read_processed_grid_files(warehouse),
        layout,
    )

    outcomes, records = run_concurrently(
        warehouse.spark,
        lambda: stage_to_parquet(
            _drop_duplicate_loaded_files(_get_file_outcomes(decoded, layout))
        ),
        lambda: stage_to_parquet(
            extract_grid_records(filter_readable(decoded), layout)
        ),
    )
    before_failure = F.col("failed_sheet").isNull() | (
        F.col("sheet_idx") < F.col("failed_sheet")
    )
    valid, rejected = check_grid_records(
        records.join(outcomes, "file_path").filter(before_failure)
    )
    rejected_records = rejected.select(*records.columns, "bad_column", "reason")
    warehouse.set_aside(
        LOAD, union_batches([rejected_records, _get_failures(outcomes)]), strict
    )
    _write_records(warehouse, valid, outcomes)
    loaded_versions = (
        outcomes.filter(F.col("outcome") == "loaded")
        .select(*FILE_VERSION_KEY)
        .union(read_processed_grid_files(warehouse))
    )
    processed_journal.add(
        hashed.join(loaded_versions, FILE_VERSION_KEY, "left_semi").select(
            *PROCESSED_FILES_SCHEMA.columns
        )
    )

    keys_written = valid.groupBy("file_path").agg(
        F.count_distinct(*BLOCK_RIDERS.keys).alias("keys_written")
    )
    return (
        union_batches([listing.filter("sha256 IS NOT NULL"), hashed])
        .select("file_path", "file_order", *FILE_VERSION_KEY)
        .join(outcomes.select("file_path", "outcome"), "file_path", "left")
        .join(keys_written, "file_path", "left")
        .fillna({"outcome": "skipped", "keys_written": 0})
    )


def _decode_unprocessed_files(
    files: DataFrame, processed: DataFrame, layout: GridLayout
) -> tuple[DataFrame, DataFrame]:
    """Return each file's metadata and version, and the cells of versions not in ``processed``, in a single scan.

    Processed versions are passed to the decoder with empty content, so they yield only a file marker row.
    """
    hashed = files.withColumn("sha256", F.sha2("file_bytes", 256)).select(
        "file_order", *PROCESSED_FILES_SCHEMA.columns, "file_bytes"
    )
    flagged = hashed.join(
        processed.withColumn("is_processed", F.lit(True)), FILE_VERSION_KEY, "left"
    )
    flagged = flagged.withColumn(
        "file_bytes", F.expr("IF(is_processed, X'', file_bytes)")
    )
    cells = stage_to_parquet(scan_workbook_cells(flagged, layout.sheet_pattern))
    unprocessed_cells = cells.filter("is_processed IS NULL").drop(
        "is_processed", "size_bytes", "modified_at"
    )
    return (
        get_decoded_files(cells).select("file_order", *PROCESSED_FILES_SCHEMA.columns),
        unprocessed_cells,
    )


def _write_records(
    warehouse: Warehouse, records: DataFrame, outcomes: DataFrame
) -> None:
    """Upsert the records, and record partially loaded files only after the upsert succeeds."""
    partial_loads = warehouse.journal(PARTIAL_LOADS_SCHEMA.name)
    failure_key = list(PARTIAL_LOADS_SCHEMA.columns)
    new_records = records.join(
        partial_loads.read(PARTIAL_LOADS_SCHEMA), failure_key, "left_anti"
    )
    warehouse.table(BLOCK_RIDERS).upsert(
        new_records.select(*BLOCK_RIDERS.columns, *WRITE_ORDER), WRITE_ORDER
    )
    partial_loads.add(
        outcomes.filter(F.col("outcome") == "failed").select(*failure_key)
    )


def _get_file_outcomes(decoded: DataFrame, layout: GridLayout) -> DataFrame:
    """Determine each decoded file's ``outcome`` independently, with its ``failed_sheet`` or error ``detail``."""
    failures = require_date_header(filter_readable(decoded), layout).filter(
        F.col("status") == "failed"
    )
    failed_sheets = failures.select(
        "file_path", F.col("sheet_idx").alias("failed_sheet")
    )
    outcome = F.when(F.isnotnull("detail"), "unreadable").when(
        F.isnotnull("failed_sheet"), "failed"
    )
    files = get_decoded_files(decoded).join(failed_sheets, "file_path", "left")
    return files.withColumn("outcome", outcome.otherwise("loaded"))


def _drop_duplicate_loaded_files(outcomes: DataFrame) -> DataFrame:
    """Deduplicate loaded files by version, keeping the first copy. Failed and unreadable copies are all kept."""
    failed_file_path = F.when(F.col("outcome") != "loaded", F.col("file_path"))
    first = F.min_by(F.struct("*"), "file_order").alias("first")
    return (
        outcomes.groupBy(*FILE_VERSION_KEY, failed_file_path)
        .agg(first)
        .select("first.*")
    )


def _get_failures(outcomes: DataFrame) -> DataFrame:
    reason = F.when(F.col("outcome") == "failed", "no_dates").otherwise(
        F.col("outcome")
    )
    failed = outcomes.filter(F.col("outcome") != "loaded")
    return failed.select(
        "file_path",
        F.col("failed_sheet").alias("sheet_idx"),
        reason.alias("reason"),
        "detail",
    )
