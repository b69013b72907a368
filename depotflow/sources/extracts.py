"""Daily reports as landed extracts: one ``report_date=yyyy-MM-dd`` folder per day."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depotflow.folder import AppendOnlyFolder, literal_path
from depotflow.operators.days import build_day_filter
from depotflow.schemas import Schema

# Preserves quotes, line breaks and surrounding whitespace. Null is an empty field; an empty string is "".
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's default format would truncate timestamps to milliseconds.
CSV_WRITE_OPTIONS = {**CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def get_read_options(file_format: str) -> dict[str, str]:
    """Return reader options that fail fast when a CSV header or value does not match the schema."""
    if file_format != "csv":
        return {}
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    # With the default nullValue, the reader would also convert quoted empty strings to null.
    return {**CSV_DIALECT, **strict_options, "nullValue": uuid.uuid4().hex}


def land_daily_extracts(lines: DataFrame, root: str) -> None:
    """Append feed lines to ``root`` as CSV extracts, partitioned by ``report_date``.

    Multiline CSV is not splittable, so large partitions are written as several files.
    """
    writer = lines.hint("rebalance", "report_date").write.partitionBy("report_date")
    writer.options(**CSV_WRITE_OPTIONS).csv(root, mode="append")


def scan_daily_feed(
    spark: SparkSession,
    root: str,
    schema: Schema,
    days: Iterable[date],
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the reports for ``days`` with an explicit schema. Days without a report return no rows.

    Other partitions are neither listed nor read. If ``root`` is not partitioned, its files must
    contain a ``report_date`` column, and the date filter is pushed down to the scan.
    ``options`` are passed to the Spark reader.
    """
    reader = (
        spark.read.format(file_format)
        .schema(schema.ddl)
        .options(**(get_read_options(file_format) | options))
    )
    partitions = {
        name
        for name in AppendOnlyFolder(spark, root).names()
        if name.startswith("report_date=")
    }
    if not partitions:
        return reader.load(literal_path(root)).filter(
            build_day_filter("report_date", days)
        )

    paths = [
        literal_path(f"{root}/{name}")
        for name in sorted(partitions & {f"report_date={day}" for day in days})
    ]
    return (
        reader.option("basePath", root).load(paths).select(*schema.columns)
        if paths
        else schema.no_rows(spark)
    )
