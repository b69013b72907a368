"""Keyed tables in a relational database, chosen by JDBC connection string.

Executors write a batch to a staging table in parallel, and one ``MERGE`` statement applies it in
a single transaction. Timestamps cross JDBC as text, because ``java.sql.Timestamp`` would move a
wall-clock value by the time zone of the JVM that handles it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.days import collect_days, contiguous_day_ranges
from depotflow.schemas import TableSpec
from depotflow.sinks.table import KeyedTable

TIMESTAMP_TEXT = "VARCHAR(26)"

# Primary key columns need a maximum length, even if the table spec declares none.
DEFAULT_KEY_LENGTH = 50


@dataclass(frozen=True)
class Dialect:
    """Database-specific deviations from standard SQL."""

    sized_text: str = "VARCHAR({})"
    unlimited_text: str = "VARCHAR"
    timestamp: str = "TIMESTAMP"
    longest_text: int | None = None
    ignores_trailing_spaces: bool = False
    merge_end: str = ""


# Keyed by JDBC subprotocol. Derby's native timestamps cannot hold times in the JVM's daylight-saving gap.
DIALECTS = {
    "derby": Dialect(
        timestamp=TIMESTAMP_TEXT, longest_text=32_672, ignores_trailing_spaces=True
    ),
    "sqlserver": Dialect(
        "NVARCHAR({})",
        "NVARCHAR(MAX)",
        "DATETIME2(6)",
        ignores_trailing_spaces=True,
        merge_end=";",
    ),
}


@dataclass(frozen=True)
class Database:
    """A JDBC connection string, to be used over at most ``connections`` connections per table.

    ``names`` is for a database that already has the tables under other names. It maps a table, as
    in ``stored_arrivals``, or a column, as in ``stored_arrivals.service_date``, to its name there.
    """

    url: str = field(repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory database. Requires local mode, since it is visible only to this process."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "each executor would get its own empty database; give a connection string instead"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:depotflow{uuid.uuid4().hex};create=true")

    @property
    def dialect(self) -> Dialect:
        return DIALECTS.get(self.url.split(":")[1], Dialect())

    def execute(self, spark: SparkSession, statement: str) -> None:
        with self._connect(spark) as connection:
            connection.createStatement().executeUpdate(statement)

    def has(self, spark: SparkSession, table: str, column: str = "%") -> bool:
        """Return whether the table exists and, if ``column`` is given, contains that column."""
        with self._connect(spark) as connection:
            return (
                connection.getMetaData()
                .getColumns(None, connection.getSchema(), table, column)
                .next()
            )

    def _connect(self, spark: SparkSession):
        return closing(spark._jvm.java.sql.DriverManager.getConnection(self.url))


class DatabaseTable(KeyedTable):
    """A database table with a primary key.

    If the database treats ``'CC1'`` and ``'CC1 '`` as equal, tables created by this class add a
    ``<name>_length`` column to the primary key for each string key, so keys still compare exactly.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, database: Database):
        super().__init__(spark, spec)
        self.database = database
        self.name = database.names.get(spec.name, spec.name)
        string_keys = [key for key in spec.keys if spec.columns[key] == "string"]
        self._length_of = {
            f"{key}_length": key
            for key in string_keys
            if database.dialect.ignores_trailing_spaces
        }
        # Put the day column first so the primary key index also supports date range scans.
        self._primary_key = list(
            dict.fromkeys([spec.day_column, *spec.keys, *self._length_of])
        )

    def exists(self) -> bool:
        return self.database.has(self.spark, self.name)

    def ensure(self) -> None:
        if not self.exists():
            self.database.execute(self.spark, self.create_statement())

    def loaded_dates(self) -> DataFrame:
        query = f'SELECT DISTINCT CAST({self._column(self.spec.day_column)} AS DATE) AS "day" FROM "{self.name}"'
        return self.spark.read.jdbc(self.database.url, f"({query}) q")

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table in parallel, splitting the days across JDBC connections."""
        days = collect_days(self.loaded_dates()) if days is None else sorted(set(days))
        chunk_size = max(math.ceil(len(days) / self.database.connections), 1)
        predicates = [
            self._on_days(days[i : i + chunk_size])
            for i in range(0, len(days), chunk_size)
        ]

        def cast_column(name: str, sql_type: str) -> str:
            return f'CAST({self._column(name)} AS {sql_type}) AS "{name}"'

        overrides = {
            name: TIMESTAMP_TEXT
            for name, dtype in self.spec.columns.items()
            if dtype == "timestamp_ntz"
        }
        columns = ", ".join(
            cast_column(name, overrides.get(name, self._type(name)))
            for name in self.spec.columns
        )
        query = f'(SELECT {self._column(self.spec.day_column)} AS filed_at, {columns} FROM "{self.name}") q'
        df = self.spark.read.jdbc(
            self.database.url, query, predicates=predicates or ["1 = 0"]
        )
        return self.conform(df.drop("filed_at"))

    def upsert(self, batch_df: DataFrame, order: Sequence[str] = ()) -> None:
        spark, database = self.spark, self.database
        df = self._for_transfer(self._winners(batch_df, order))
        staging_table, deduped_table = (f"staged_{uuid.uuid4().hex}" for _ in range(2))
        try:
            df.repartition(database.connections).write.jdbc(
                database.url, f'"{staging_table}"'
            )
            # Deduplicate first: a task retried after committing writes its rows twice, which MERGE would reject.
            casts = ", ".join(
                f'CAST("{name}" AS {self._type(name)})' for name in df.columns
            )
            database.execute(
                spark,
                f'CREATE TABLE "{deduped_table}" ({self._definitions(df.columns)})',
            )
            database.execute(
                spark,
                f'INSERT INTO "{deduped_table}" SELECT DISTINCT {casts} FROM "{staging_table}"',
            )
            database.execute(spark, self.merge_statement(deduped_table, df.columns))
        finally:
            for table in (staging_table, deduped_table):
                if database.has(spark, table):
                    database.execute(spark, f'DROP TABLE "{table}"')

    def create_statement(self) -> str:
        """Build the ``CREATE TABLE`` statement that ``ensure`` runs."""
        definitions = self._definitions([*self.spec.columns, *self._length_of])
        primary_key = ", ".join(map(self._column, self._primary_key))
        return (
            f'CREATE TABLE "{self.name}" ({definitions}, PRIMARY KEY ({primary_key}))'
        )

    def merge_statement(self, source_table: str, columns: Sequence[str]) -> str:
        """Build the ``MERGE`` statement that upserts ``columns`` from ``source_table``."""
        keys = [self._column(name) for name in columns if name in self._primary_key]
        values = [
            self._column(name) for name in columns if name not in self._primary_key
        ]
        merge_condition = " AND ".join(f"t.{key} = s.{key}" for key in keys)
        updates = ", ".join(f"{value} = s.{value}" for value in values)
        insert_values = ", ".join(f"s.{column}" for column in keys + values)
        return (
            f'MERGE INTO "{self.name}" t USING "{source_table}" s ON {merge_condition}'
            + (f" WHEN MATCHED THEN UPDATE SET {updates}" if updates else "")
            + f" WHEN NOT MATCHED THEN INSERT ({', '.join(keys + values)}) VALUES ({insert_values})"
            + self.database.dialect.merge_end
        )

    def _for_transfer(self, df: DataFrame) -> DataFrame:
        """Add key length columns, cast timestamps to strings, and fail on text that would be silently truncated."""
        length_columns = [
            name
            for name in self._length_of
            if self.database.has(self.spark, self.name, name)
        ]
        columns = {name: F.length(self._length_of[name]) for name in length_columns}
        for name, sql_type in df.dtypes:
            if sql_type == "timestamp_ntz":
                columns[name] = F.col(name).cast("string")
            elif sql_type == "string" and (size := self._text_size(name)):
                too_long = F.octet_length(F.encode(name, "UTF-16BE")) > 2 * size
                columns[name] = F.when(
                    too_long, F.raise_error(f"{name} is too long to store")
                ).otherwise(F.col(name))
        return df.withColumns(columns)

    def _column(self, name: str) -> str:
        physical_name = self.database.names.get(f"{self.spec.name}.{name}", name)
        return f'"{physical_name}"'

    def _type(self, name: str) -> str:
        if name in self._length_of:
            return "INT"
        sql_type = self.spec.columns[name]
        dialect = self.database.dialect
        if sql_type == "string":
            size = self._text_size(name)
            return dialect.sized_text.format(size) if size else dialect.unlimited_text
        return dialect.timestamp if sql_type == "timestamp_ntz" else sql_type.upper()

    def _text_size(self, name: str) -> int | None:
        """Return a string column's capacity in UTF-16 code units. One character can take two units."""
        max_chars = self.spec.max_lengths.get(
            name, DEFAULT_KEY_LENGTH if name in self.spec.keys else None
        )
        return 2 * max_chars if max_chars else self.database.dialect.longest_text

    def _definitions(self, names: Iterable[str]) -> str:
        constraints = dict.fromkeys(self._primary_key, " NOT NULL")
        return ", ".join(
            f"{self._column(name)} {self._type(name)}{constraints.get(name, '')}"
            for name in names
        )

    def _on_days(self, days: Iterable[date]) -> str:
        midnight = (
            "" if self.spec.columns[self.spec.day_column] == "date" else " 00:00:00"
        )

        def build_range_predicate(start: date, end: date) -> str:
            upper_bound = (
                f" AND filed_at < '{end + timedelta(days=1)}{midnight}'"
                if end < date.max
                else ""
            )
            return f"(filed_at >= '{start}{midnight}'{upper_bound})"

        return " OR ".join(
            build_range_predicate(start, end)
            for start, end in contiguous_day_ranges(days)
        )
