"""Append-only Parquet logs for rejected input, completed work, and records ingested by streams."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depotflow.folder import AppendOnlyFolder, literal_path
from depotflow.operators.days import (
    DayGroups,
    collect_days,
    loaded_dates,
    build_day_filter,
)
from depotflow.schemas import DatedSchema, Schema
from depotflow.session import run_concurrently
from depotflow.sinks.partitions import (
    PartitionPeriod,
    read_partitions,
    write_partitions,
)

_DATED_ENTRY_PATTERN = re.compile(r".*\.from-(\d{4}-\d\d-\d\d)-to-(\d{4}-\d\d-\d\d)")


@dataclass(frozen=True)
class Journal:
    """An append-only log stored as one subdirectory per entry.

    An entry's name may end with the date range of its rows. Reads of specific days use that range to
    prune entries, so they scan only relevant data no matter how many runs or micro-batches came before.
    """

    spark: SparkSession
    path: str

    def add(
        self, df: DataFrame, entry_name: str | None = None, days: Collection[date] = ()
    ) -> DataFrame:
        """Write ``df`` as an entry and read it back. Writes to a named entry are idempotent.

        If given, ``days`` must include the day of every row.
        """
        range_suffix = f".from-{min(days)}-to-{max(days)}" if days else ""
        entry_path = f"{self.path}/{entry_name or uuid.uuid4().hex}{range_suffix}"
        if not AppendOnlyFolder(self.spark, entry_path).has("_SUCCESS"):
            df.write.parquet(entry_path, mode="append")
        return self.spark.read.schema(df.schema).parquet(literal_path(entry_path))

    def add_new(
        self,
        df: DataFrame,
        day_column: str | None = None,
        entry_name: str | None = None,
    ) -> DataFrame:
        """Like ``add``, but skip rows already in the journal. Duplicates count separately, as in ``EXCEPT ALL``.

        If ``day_column`` is given, it must not contain nulls. Only history for the days in ``df`` is then
        compared, and an empty ``df`` adds no entry to an existing journal.
        """
        if not self.exists():
            return self.add(df, entry_name)
        if day_column is None:
            return self.add(
                df.exceptAll(self.read(Schema(self.path, dict(df.dtypes)))), entry_name
            )
        if not (days := collect_days(loaded_dates(df, day_column))):
            return df.limit(0)
        history_df = self.read_days(
            DatedSchema(self.path, dict(df.dtypes), day_column=day_column), days
        )
        return self.add(df.exceptAll(history_df), entry_name, days)

    def exists(self) -> bool:
        return AppendOnlyFolder(self.spark, self.path).exists()

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read all entries. If ``schema`` is given, a missing journal returns an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(
                literal_path(self.path), recursiveFileLookup=True, mergeSchema=True
            )
        return read_partitions(self.spark, schema, [self.path] if self.exists() else [])

    def read_days(self, schema: DatedSchema, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days``, pruning entries whose date range includes none of them."""
        sorted_days = sorted(map(date.isoformat, days))
        paths = [
            f"{self.path}/{name}"
            for name in AppendOnlyFolder(self.spark, self.path).names()
            if _may_contain_days(name, sorted_days)
        ]
        return read_partitions(self.spark, schema, paths).filter(
            build_day_filter(schema.day_column, days)
        )


def _may_contain_days(entry_name: str, sorted_days: Sequence[str]) -> bool:
    match = _DATED_ENTRY_PATTERN.fullmatch(entry_name)
    return match is None or bisect_left(sorted_days, match[1]) < bisect_right(
        sorted_days, match[2]
    )


@dataclass(frozen=True)
class DayPartitionedLog:
    """An append-only log partitioned by row date, so specific days can be read without a full scan.

    Data is never rewritten. A batch added twice is stored twice, so readers must deduplicate.
    """

    spark: SparkSession
    schema: DatedSchema
    path: str
    period: PartitionPeriod = PartitionPeriod.DAY

    def add(self, df: DataFrame, key: str) -> DayGroups:
        """Append the schema's columns for rows with a non-null day, and return the affected (``key``, day) groups."""
        day_column = self.schema.day_column
        dated_df = df.select(*self.schema.columns).dropna(subset=[day_column])
        groups, _ = run_concurrently(
            self.spark,
            lambda: DayGroups.of(dated_df, key, day_column),
            lambda: write_partitions(dated_df, day_column, self.period, self.path),
        )
        return groups

    def read(self, groups: DayGroups) -> DataFrame:
        """Read the full history of ``groups``."""
        partitions = {
            name
            for period in PartitionPeriod
            for name in period.partitions(groups.days)
        }
        paths = [
            f"{self.path}/{name}"
            for name in AppendOnlyFolder(self.spark, self.path).names()
            if name in partitions
        ]
        return groups.inside(
            read_partitions(self.spark, self.schema, paths), self.schema.day_column
        )
