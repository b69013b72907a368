"""Schema definitions for the raw inputs and the six keyed tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Schema:
    """A named schema that maps column names to Spark SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, using ``LIMIT 0`` so the optimizer can prune it."""
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")


@dataclass(frozen=True)
class DatedSchema(Schema):
    """A schema whose ``day_column``, a date or timestamp, determines each row's calendar day."""

    day_column: str


@dataclass(frozen=True)
class TableSpec(DatedSchema):
    """A table schema with a primary key. ``max_lengths`` maps string columns to their maximum length in characters."""

    keys: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def with_columns(self, **columns: str) -> TableSpec:
        """Return a copy of this spec with additional nullable columns, such as lineage metadata."""
        return replace(self, columns={**self.columns, **columns})


# A feed line is keyed by its report date and its sequence number within that report.
LINE_COLUMNS = {"report_date": "date", "seq": "bigint"}
LINE_KEY = tuple(LINE_COLUMNS)

ARRIVAL_LINES = Schema(
    "arrival_feed",
    {
        **LINE_COLUMNS,
        "service_date": "date",
        "route": "string",
        "stop": "string",
        "blockid": "string",
        "scheduledarrivaltime": "string",
        "actualarrivaltime": "string",
        "scheduleddeparturetime": "string",
        "actualdeparturetime": "string",
        "ontimestatus": "string",
        "vehicle": "string",
    },
)

RUNTIME_LINES = Schema(
    "runtime_feed",
    {
        **LINE_COLUMNS,
        "vehicle": "string",
        "route": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
    },
)

RIDERSHIP_LINES = Schema(
    "ridership_feed",
    {
        **LINE_COLUMNS,
        "vehicle": "string",
        "route": "string",
        "stop": "string",
        "latitude": "double",
        "longitude": "double",
        "counted_at": "timestamp_ntz",
        "entries": "int",
        "exits": "int",
    },
)

DELIVERIES = Schema(
    "workbook_files",
    {
        "delivery_id": "bigint",
        "file_path": "string",
        "delivered_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
)

WORKBOOKS = Schema("workbooks", {"file_path": "string", "file_bytes": "binary"})

# One row per non-empty cell. DataFrames are unordered, so zero-based positions are stored as columns.
CELLS = Schema(
    "workbook_cells",
    {
        "file_path": "string",
        "sheet_idx": "int",
        "sheet_name": "string",
        "row_idx": "int",
        "col_idx": "int",
        "kind": "string",
        "val": "string",
    },
)

ARRIVALS = TableSpec(
    "stored_arrivals",
    {
        "service_date": "date",
        "route": "string",
        "stop": "string",
        "block_id": "string",
        "scheduled_arrival_time": "string",
        "actual_arrival_time": "string",
        "scheduled_departure_time": "string",
        "actual_departure_time": "string",
        "on_time_status": "string",
        "vehicle": "string",
    },
    keys=("service_date", "route", "block_id", "scheduled_arrival_time"),
    day_column="service_date",
    max_lengths={"route": 50, "block_id": 100, "on_time_status": 10, "vehicle": 20},
)

RUNTIMES = TableSpec(
    "stored_runtimes",
    {
        "busid": "string",
        "route": "string",
        "starttime": "timestamp_ntz",
        "endtime": "timestamp_ntz",
    },
    keys=("busid", "starttime"),
    day_column="starttime",
    max_lengths={"busid": 10},
)

STOP_COUNTS = TableSpec(
    "stored_stop_counts",
    {
        "vehicle": "string",
        "route": "string",
        "stop": "string",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "counted_at": "timestamp_ntz",
        "boardings": "int",
        "alightings": "int",
    },
    keys=("vehicle", "route", "stop", "counted_at"),
    day_column="counted_at",
    max_lengths={"vehicle": 15, "route": 20, "stop": 70},
)

BLOCK_RIDERS = TableSpec(
    "stored_block_riders",
    {
        "service_date": "date",
        "route": "string",
        "block_number": "bigint",
        "riders": "int",
    },
    keys=("service_date", "route", "block_number"),
    day_column="service_date",
    max_lengths={"route": 10},
)

OPERATORS = TableSpec(
    "stored_operators",
    {
        "bus": "string",
        "vehicle": "string",
        "route": "string",
        "block": "string",
        "operator_name": "string",
        "service_date": "date",
        "time_of_day": "string",
    },
    keys=("bus", "block", "operator_name", "service_date", "time_of_day"),
    day_column="service_date",
    max_lengths={
        "bus": 10,
        "vehicle": 10,
        "route": 15,
        "block": 15,
        "operator_name": 50,
        "time_of_day": 2,
    },
)

FERRY_RIDERS = TableSpec(
    "stored_ferry_riders",
    {"route_id": "bigint", "service_date": "date", "riders": "int"},
    keys=("route_id", "service_date"),
    day_column="service_date",
)

TABLES = (ARRIVALS, RUNTIMES, STOP_COUNTS, BLOCK_RIDERS, OPERATORS, FERRY_RIDERS)
INPUTS = (ARRIVAL_LINES, RUNTIME_LINES, RIDERSHIP_LINES, DELIVERIES, CELLS, *TABLES)
