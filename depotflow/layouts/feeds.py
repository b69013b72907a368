"""Definitions of the tracker's three daily report feeds and their mappings to target tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow import schemas
from depotflow.functions.clock import clock_time
from depotflow.operators.constraints import (
    ValidationResult,
    flag_constraint_violations,
    split_on_reason,
)
from depotflow.operators.keyed import last_write_wins
from depotflow.schemas import LINE_COLUMNS, LINE_KEY, Schema, TableSpec
from depotflow.session import stage_to_parquet

# Source-to-target column mappings, for the names that differ.
ARRIVAL_COLUMN_MAP = {
    "blockid": "block_id",
    "scheduledarrivaltime": "scheduled_arrival_time",
    "actualarrivaltime": "actual_arrival_time",
    "scheduleddeparturetime": "scheduled_departure_time",
    "actualdeparturetime": "actual_departure_time",
    "ontimestatus": "on_time_status",
}
RUNTIME_COLUMN_MAP = {
    "vehicle": "busid",
    "start_time": "starttime",
    "end_time": "endtime",
}
RIDERSHIP_COLUMN_MAP = {"entries": "boardings", "exits": "alightings"}

# Reports are loaded newest first, each in line order, with last-write-wins semantics per key.
WRITE_ORDER = ("report_age", "seq")


def with_write_order(lines: DataFrame) -> DataFrame:
    """Add the ``report_age`` column used by ``WRITE_ORDER``. Older reports have higher values."""
    return lines.withColumn("report_age", -F.unix_date("report_date"))


def missing_to_null(
    df: DataFrame, columns: Sequence[str], markers: Sequence[str] = ("NaT", "NaN")
) -> DataFrame:
    """Replace missing-value sentinels with null: NaN in numeric columns, ``markers`` in string columns."""
    dtypes = dict(df.dtypes)

    def is_missing(name: str) -> Column:
        return F.col(name).isin(*markers) if dtypes[name] == "string" else F.isnan(name)

    return df.withColumns(
        {name: F.when(~is_missing(name), F.col(name)) for name in columns}
    )


def project_arrivals(lines: DataFrame) -> DataFrame:
    """Map arrival lines to the table's columns and zero-pad times. The tracker's status is unchanged."""
    df = missing_to_null(lines, ["vehicle"], markers=["NaN"]).withColumnsRenamed(
        ARRIVAL_COLUMN_MAP
    )
    return df.withColumns(
        {
            name: clock_time(name)
            for name in ARRIVAL_COLUMN_MAP.values()
            if name.endswith("_time")
        }
    )


def project_runtimes(lines: DataFrame) -> DataFrame:
    """Map bus run lines to the table's columns. Unfinished and negative-duration runs are kept as reported."""
    df = lines.withColumnsRenamed(RUNTIME_COLUMN_MAP)
    return df.withColumns(
        {
            name: F.col(name).try_cast("timestamp_ntz")
            for name in ("starttime", "endtime")
        }
    )


def project_stop_ridership(lines: DataFrame) -> DataFrame:
    """Map door count lines to the table's columns. Coordinates that are NaN or overflow become null."""
    dtypes = schemas.STOP_COUNTS.columns
    cast_columns = {
        name: F.col(name).try_cast(dtypes[name])
        for name in ("latitude", "longitude", "counted_at")
    }
    return lines.withColumnsRenamed(RIDERSHIP_COLUMN_MAP).withColumns(cast_columns)


@dataclass(frozen=True)
class Feed:
    """A daily report feed and its target table."""

    name: str
    lines: Schema
    table: TableSpec
    names: Mapping[str, str]
    project: Callable[[DataFrame], DataFrame]

    @property
    def traced_table(self) -> TableSpec:
        """The table spec with lineage columns identifying the source line that last wrote each row.

        These columns let loads, backfills and streams share the table.
        """
        return self.table.with_columns(**LINE_COLUMNS, report_age="int")

    def check(self, lines: DataFrame, staged: bool = False) -> ValidationResult:
        """Split lines into valid table rows, which retain ``report_date`` and ``seq``, and rejected lines.

        Rejected lines keep all their raw values, and ``bad_column`` uses the source column names.
        If ``staged``, validation is materialized eagerly, so reusing either output does not recompute it.
        """
        flagged_df = flag_constraint_violations(
            self.project(lines.withColumn("line", F.struct("*"))), self.table
        )
        if staged:
            flagged_df = stage_to_parquet(
                flagged_df.withColumn(
                    "line", F.when(F.isnotnull("reason"), F.col("line"))
                )
            )
        valid_df, rejected_df = split_on_reason(flagged_df)
        target_to_source = {target: source for source, target in self.names.items()}
        return ValidationResult(
            valid_df.select(*LINE_KEY, *self.table.columns),
            rejected_df.select("line.*", "bad_column", "reason").replace(
                target_to_source, subset="bad_column"
            ),
        )

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key in write order, keeping the last line of the earliest report with that key."""
        return last_write_wins(
            with_write_order(df), self.table.keys, WRITE_ORDER
        ).select(*df.columns)


ARRIVAL_FEED = Feed(
    "arrivals",
    schemas.ARRIVAL_LINES,
    schemas.ARRIVALS,
    ARRIVAL_COLUMN_MAP,
    project_arrivals,
)
RUNTIME_FEED = Feed(
    "runtimes",
    schemas.RUNTIME_LINES,
    schemas.RUNTIMES,
    RUNTIME_COLUMN_MAP,
    project_runtimes,
)
RIDERSHIP_FEED = Feed(
    "ridership",
    schemas.RIDERSHIP_LINES,
    schemas.STOP_COUNTS,
    RIDERSHIP_COLUMN_MAP,
    project_stop_ridership,
)
FEEDS = (ARRIVAL_FEED, RUNTIME_FEED, RIDERSHIP_FEED)
