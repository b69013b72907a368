"""Route delivered files to loaders, select their latest versions and write them to a landing folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from depotflow.folder import AppendOnlyFolder
from depotflow.functions.labels import FERRY_FILE_NAME_PATTERN
from depotflow.operators.keyed import last_write_wins
from depotflow.sources.workbooks import escape_file_name
from depotflow.task_files import TaskFolder

# Regex for the inbox-relative paths that each workbook loader handles.
LOADER_PATH_PATTERNS = {
    "grids": r"^grids/[^/]*\.xlsx\z",
    "dispatch": r"^dispatch/[^/]*\.xlsx\z",
    "ferry": rf"^ferry/{FERRY_FILE_NAME_PATTERN}\z",
}


def loader_for_path(path: Column) -> Column:
    """Return the name of the loader that handles an inbox path, or null if none matches."""
    return F.coalesce(
        *(
            F.when(path.rlike(pattern), loader)
            for loader, pattern in LOADER_PATH_PATTERNS.items()
        )
    )


def filter_deliveries_for_loader(deliveries: DataFrame, loader: str) -> DataFrame:
    """Return the deliveries handled by ``loader``. The prefix filter lets the scan skip other loaders' rows."""
    path = F.col("file_path")
    return deliveries.filter(
        path.startswith(f"{loader}/") & path.rlike(LOADER_PATH_PATTERNS[loader])
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the delivery with the highest ``delivery_id`` for each path."""
    return last_write_wins(deliveries, ["file_path"], ["delivery_id"])


def to_numbered_names(deliveries: DataFrame) -> DataFrame:
    """Rename each file to ``<delivery_id>+<name>`` so that deliveries with the same name do not collide."""
    file_name = F.substring_index("file_path", "/", -1)
    return deliveries.withColumn(
        "file_path", F.concat_ws("+", "delivery_id", file_name)
    )


def parse_numbered_names(files: DataFrame) -> DataFrame:
    """Keep files named ``<delivery_id>+<name>`` and extract their ``delivery_id`` and ``file_name``."""
    pattern = r"(?s)^(-?\d+)\+(.*)"
    delivery_id, file_name = (
        F.regexp_extract("file_path", pattern, group) for group in (1, 2)
    )
    numbered_files = files.filter(F.col("file_path").rlike(pattern))
    return numbered_files.withColumns(
        {"delivery_id": delivery_id.try_cast("bigint"), "file_name": file_name}
    )


def land_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_bytes`` to ``folder`` from the executors, using the file name in ``file_path``.

    File names must be unique, which makes task retries idempotent.
    """
    AppendOnlyFolder(files.sparkSession, folder).create()
    target = TaskFolder.at(files.sparkSession, folder)
    file_system = target.file_system
    root = target.root

    def write_partition(rows: Iterable[Row]) -> None:
        for row in rows:
            with file_system.open_output_stream(
                f"{root}/{row.name}", compression=None
            ) as stream:
                stream.write(row.file_bytes)

    file_name = escape_file_name(F.substring_index("file_path", "/", -1))
    files.select(file_name.alias("name"), "file_bytes").foreachPartition(
        write_partition
    )
