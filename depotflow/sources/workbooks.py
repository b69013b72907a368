"""Read workbooks into a DataFrame of typed cells. Tasks run in parallel, each decoding one file at a time."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from depotflow.folder import AppendOnlyFolder, literal_path
from depotflow.functions.clock import SECONDS_PER_DAY, add_seconds
from depotflow.sinks.partitions import estimate_scan_tasks
from depotflow.sources import xlsx

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Manually entered placeholders that are treated as missing values.
NA_VALUES = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

# The epoch and the exclusive maximum serial number (end of year 9999) for each Excel date system.
DATE_SYSTEMS = {
    "serial_1900": ("1899-12-30", 2_958_466),
    "serial_1904": ("1904-01-01", 2_957_004),
}

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Safe names are valid on every file system and not hidden by Spark. Other names are escaped and prefixed.
SAFE_NAME_PATTERN = r"^(?![_.])[\w .()$&+,@~-]+\z"
ESCAPE_PREFIX = "%%"

# File listing metadata used for change detection. A file is assumed unchanged if all of these match.
FILE_METADATA_COLUMNS = {
    "file_path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}

# Number of hash slots for file names, which bounds the list that ``filter_files`` collects to the driver.
_NUM_SLOTS = 1 << 18

# Spark packs only about 30 files into a task, however small they are. This many bytes take seconds to decode.
_BYTES_PER_TASK = 4 << 20


def escape_file_name(name: Column) -> Column:
    """Escape a file name if Spark would hide it or a file system might reject it."""
    return F.when(name.rlike(SAFE_NAME_PATTERN), name).otherwise(
        F.concat(F.lit(ESCAPE_PREFIX), F.url_encode(name))
    )


def scan_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Read one file, or a folder's top-level files, as ``file_path`` (the file name) and ``file_bytes``.

    As elsewhere in Spark, names that start with ``_`` or ``.`` are ignored. Names escaped by
    ``escape_file_name`` are unescaped.
    """
    return scan_files_with_metadata(spark, path, glob).select("file_path", "file_bytes")


def scan_files_with_metadata(
    spark: SparkSession, path: str, glob: str = "*.xlsx"
) -> DataFrame:
    """Like ``scan_files``, plus ``FILE_METADATA_COLUMNS`` and ``slot``. Files are opened only if their bytes are used."""
    scan = _load_binary_files(spark.read, path, glob)
    files = _select_file_columns(
        scan.where(_is_direct_child(spark, path, "_metadata.file_path")),
        "_metadata.file_name",
    )
    files = files.coalesce(
        max(
            estimate_scan_tasks(scan, _BYTES_PER_TASK),
            2 * spark.sparkContext.defaultParallelism,
        )
    )

    # The scan skips empty files, but empty deliveries must be reported, so recover them from the file listing.
    listing = (
        _list_input_files(scan)
        .where(_is_direct_child(spark, path, "value"))
        .selectExpr(
            "url_decode(replace(value, '+', '%2B')) AS path",
            "NULL AS modificationTime",
            "0L AS length",
            "X'' AS content",
        )
    )
    return files.unionByName(
        _select_file_columns(listing, "path").join(
            files.select("file_path"), "file_path", "left_anti"
        )
    )


def watch_files(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Streaming version of ``scan_files_with_metadata``. Each name is emitted once, when its file is first non-empty."""
    stream = _load_binary_files(spark.readStream, folder, glob)
    return _select_file_columns(
        stream.where(_is_direct_child(spark, folder, "_metadata.file_path")),
        "_metadata.file_name",
    )


def filter_files(files: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Filter ``files``, as read by ``scan_files_with_metadata``, to those in ``selected_files``.

    A join alone would read every file first. Filtering on ``slot`` prunes the file listing, so an
    unselected file is opened only in the rare case of a hash collision with a selected one.
    """
    slots = ", ".join(
        map(
            str,
            [
                -1,
                *selected_files.select("slot").distinct().toArrow()["slot"].to_pylist(),
            ],
        )
    )
    return files.where(f"slot IN ({slots})").join(
        selected_files.select("file_path"), "file_path", "left_semi"
    )


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, path: str, glob: str
) -> DataFrame:
    # Only recursive lookup disables partition discovery; ``_is_direct_child`` prunes nested files before they are read.
    reader = reader.schema(BINARY_FILE_SCHEMA).options(
        pathGlobFilter=glob, recursiveFileLookup=True
    )
    return reader.load(literal_path(path), "binaryFile")


def _list_input_files(scan: DataFrame) -> DataFrame:
    """Return the URIs of a scan's input files in a ``value`` column, without transferring them to Python."""
    spark = scan.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def _is_direct_child(spark: SparkSession, path: str, uri_col: str) -> Column:
    return F.regexp_count(uri_col, F.lit("/+")) <= len(
        re.split("/+", AppendOnlyFolder(spark, path).uri)
    )


def _select_file_columns(files: DataFrame, hash_col: str) -> DataFrame:
    name = F.substring_index("path", "/", -1)
    unescaped = F.when(
        name.startswith(ESCAPE_PREFIX),
        F.try_url_decode(F.substr(name, F.lit(len(ESCAPE_PREFIX) + 1))),
    )
    return files.select(
        F.coalesce(unescaped, name).alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.hash(hash_col).bitwiseAND(_NUM_SLOTS - 1).alias("slot"),
        F.col("content").alias("file_bytes"),
    )


def scan_workbook_cells(
    files: DataFrame,
    sheet_pattern: str = "",
    width: int = xlsx.ALL_COLUMNS,
    na_values: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Decode ``file_bytes`` into one row per non-empty cell, keeping the other columns of ``files``.

    ``kind`` is ``text``, ``number``, ``datetime``, ``time`` or ``bool``. Formulas use their cached
    result; error cells and ``na_values`` are treated as empty. A marker row is also emitted for every
    sheet, including empty ones, and for every unreadable file; ``drop_markers`` removes these rows.

    Spark cannot push filters down into the decoder, so use ``sheet_pattern`` (matched at the start
    of the sheet name) and ``width`` (the number of leading columns) to limit the cells it emits.
    """
    schema = StructType(
        files.drop("file_bytes").schema.fields
        + from_arrow_schema(xlsx.RAW_CELL_SCHEMA).fields
    )
    raw_cells = files.mapInArrow(
        partial(xlsx.decode_files, sheet_pattern=sheet_pattern, width=width), schema
    )
    return _normalize_cell_types(
        raw_cells.where((F.col("kind") != "text") | ~F.col("val").isin("", *na_values))
    )


def _normalize_cell_types(raw_cells: DataFrame) -> DataFrame:
    """Convert serial and ISO dates to ``datetime`` or ``time`` strings, and booleans to TRUE or FALSE."""
    kind, val = F.col("kind"), F.col("val")
    serial = val.try_cast("double")
    # Excel's 1900 date system includes the nonexistent 1900-02-29, so serials below 60 need a one-day offset.
    days = serial + ((kind == "serial_1900") & (serial < 60)).cast("int")
    seconds = F.floor(days * SECONDS_PER_DAY + 0.5)

    timestamp = F.when(
        kind == "iso_date",
        F.regexp_replace(val, r"^(?=\d\d:)", "1970-01-01T").try_cast("timestamp_ntz"),
    )
    for system, (epoch, limit) in DATE_SYSTEMS.items():
        timestamp = timestamp.when(
            (kind == system) & (F.abs(serial) < limit),
            add_seconds(F.lit(epoch), seconds),
        )
    parsed_cells = raw_cells.withColumn(
        "stamp", F.substring_index(timestamp.cast("string"), ".", 1)
    )

    timestamp_str = F.col("stamp")
    is_time = timestamp_str.isNotNull() & F.coalesce(serial < 1, val.rlike(r"^\d\d:"))
    return parsed_cells.withColumns(
        {
            "kind": F.when(is_time, "time")
            .when(timestamp_str.isNotNull(), "datetime")
            .when(kind.isin(*DATE_SYSTEMS), "number")
            .when(kind == "iso_date", "text")
            .otherwise(kind),
            "val": F.when(is_time, F.substring(timestamp_str, -8, 8))
            .when(
                kind == "bool", F.when(val.isin("1", "true"), "TRUE").otherwise("FALSE")
            )
            .otherwise(F.coalesce(timestamp_str, val)),
        }
    ).drop("stamp")


def drop_markers(cells: DataFrame) -> DataFrame:
    """Drop the marker rows for sheets and unreadable files."""
    return cells.where(F.col("row_idx") >= 0)


def filter_readable(cells: DataFrame) -> DataFrame:
    """Return the cells and sheet markers of readable files."""
    return cells.where(F.col("kind") != xlsx.UNREADABLE_MARKER)


def get_decoded_files(cells: DataFrame) -> DataFrame:
    """Return one row per file. ``detail`` holds the error message for unreadable files and is null otherwise."""
    first_markers = cells.where((F.col("row_idx") < 0) & (F.col("sheet_idx") <= 0))
    detail = F.when(F.col("kind") == xlsx.UNREADABLE_MARKER, F.col("val"))
    return first_markers.withColumn("detail", detail).drop(*xlsx.RAW_CELL_SCHEMA.names)


def get_unreadable_files(cells: DataFrame) -> DataFrame:
    """Return the unreadable files, with the error message in ``detail`` and ``reason`` set to ``unreadable``."""
    return (
        get_decoded_files(cells)
        .where(F.isnotnull("detail"))
        .withColumn("reason", F.lit(xlsx.UNREADABLE_MARKER))
    )
