"""Entry point for a deployment's tables, quarantined records and streaming checkpoints."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators.constraints import refuse
from depotflow.schemas import TABLES, DatedSchema, TableSpec
from depotflow.sinks.database import Database, DatabaseTable
from depotflow.sinks.journal import DayPartitionedLog, Journal
from depotflow.sinks.parquet import ParquetTable
from depotflow.sinks.partitions import PartitionPeriod
from depotflow.sinks.table import KeyedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Storage under a shared root directory. If ``database`` is set, load target tables are stored there instead.

    New Parquet tables are partitioned by ``period``. The object is stateless, so a restarted
    job depends only on persisted data.
    """

    spark: SparkSession
    root: str
    period: PartitionPeriod = PartitionPeriod.DAY
    database: Database | None = None

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return the table, creating it if it does not exist."""
        if self.database is None:
            return self.parquet_table(spec)
        table = DatabaseTable(self.spark, spec, self.database)
        table.ensure()
        return table

    def parquet_table(self, spec: TableSpec) -> ParquetTable:
        """Like ``table``, for jobs that require Parquet. Raise ``ValueError`` if the table belongs in the database."""
        if self.database is not None and any(
            spec.name == table_spec.name for table_spec in TABLES
        ):
            raise ValueError(
                f"{spec.name} is kept in the database, but this job works only on Parquet tables"
            )
        table = ParquetTable(self.spark, spec, f"{self.root}/{spec.name}", self.period)
        table.ensure()
        return table

    def ensure_tables(self, specs: Iterable[TableSpec] = TABLES) -> list[KeyedTable]:
        """Create any missing tables, leaving existing ones unchanged."""
        return [self.table(spec) for spec in specs]

    def journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/journals/{name}")

    def day_log(self, schema: DatedSchema) -> DayPartitionedLog:
        return DayPartitionedLog(
            self.spark,
            schema,
            f"{self.root}/logs/{schema.name}",
            PartitionPeriod(self.period),
        )

    def quarantine(self, load_name: str) -> Journal:
        """Return the journal of a load's rejected records, with one entry per run."""
        return Journal(self.spark, f"{self.root}/quarantine/{load_name}")

    def set_aside(
        self,
        load_name: str,
        rejected_df: DataFrame,
        strict: bool = False,
        day_column: str | None = None,
    ) -> DataFrame:
        """Quarantine and return rejected rows not recorded by an earlier run. If ``strict``, raise on any reject."""
        if strict:
            refuse(rejected_df)
            return rejected_df.limit(0)
        quarantined_df = self.quarantine(load_name).add_new(rejected_df, day_column)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s: %d new rejects written to %s",
                load_name,
                quarantined_df.count(),
                self.quarantine(load_name).path,
            )
        return quarantined_df

    def stream_progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/streams/{stream_name}"
