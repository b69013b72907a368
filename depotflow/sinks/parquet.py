"""Keyed tables stored as partitioned Parquet directories.

Overwriting partitions in place loses rows if a job fails between deleting the old files and moving
in the new ones. Instead, Spark writes changed partitions to a new directory, ``data/<write id>``,
and a small manifest, ``versions/<number>.json``, then maps each partition to its write ID. Until
that manifest is committed, readers see the previous version.

Most rows in a rewritten partition are unchanged. These *carried* rows are selected by a broadcast
anti join against the changed keys and written without a shuffle. Only the batch and the rows it may
replace are shuffled, and only once: the task that deduplicates a key also writes it.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.errors import ConcurrentWriteError
from depotflow.folder import AppendOnlyFolder
from depotflow.operators.days import (
    DayGroups,
    days_between,
    loaded_dates,
    build_day_filter,
)
from depotflow.operators.joins import split_by_bloom_filter
from depotflow.operators.keyed import last_write_wins, split_by_key, union_batches
from depotflow.operators.shares import DailyBatchStats, repartition_by_day
from depotflow.schemas import TableSpec
from depotflow.sinks.partitions import (
    PartitionPeriod,
    estimate_scan_tasks,
    read_partitions,
    write_partitions,
)
from depotflow.sinks.table import KeyedTable

# A task writes one file for each partition it handles, regardless of row count.
_PARTITIONS_PER_TASK = 4


class _TableVersion(NamedTuple):
    number: int
    period: PartitionPeriod
    write_of_partition: dict[str, str]
    # The declared columns plus any additional columns stored by earlier writers.
    spec: TableSpec


class _StoredPartitions(NamedTuple):
    """Existing rows in the partitions affected by a write."""

    # Rows that match a batch key, plus any Bloom filter false positives.
    suspects: DataFrame
    # The remaining rows, which are not shuffled.
    carried: DataFrame
    # The false positives in ``suspects``, identified by an exact join.
    cleared: DataFrame


class ParquetTable(KeyedTable):
    """A single-writer keyed table. Each write rewrites only the affected partitions.

    ``period`` applies only at creation; an existing table keeps its partitioning. Columns stored
    by other writers are preserved even if ``spec`` does not list them.

    A write broadcasts at most ``broadcast_bytes`` of keys, starting with the partitions that receive the
    fewest. Keys for the remaining partitions go into a Bloom filter of the same size, which holds about
    30 times as many, and only existing rows that pass the filter are shuffled against those keys.

    Each upsert task handles at most about ``rows_per_task`` batch rows, plus the matching existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        period: PartitionPeriod = PartitionPeriod.DAY,
        broadcast_bytes: int = 64 << 20,
        rows_per_task: int = 250_000,
    ):
        super().__init__(spark, spec)
        self.path = path
        self.broadcast_bytes = broadcast_bytes
        self.rows_per_task = rows_per_task
        self._period = PartitionPeriod(period)
        self._versions = AppendOnlyFolder(spark, f"{path}/versions")

    def exists(self) -> bool:
        return self._versions.last_name("*.json") is not None

    def ensure(self) -> None:
        if not self.exists():
            self._publish(_TableVersion(1, self._period, {}, self.spec))

    def loaded_dates(self) -> DataFrame:
        version = self._current()
        if version.period is not PartitionPeriod.DAY:
            return loaded_dates(self.read(), self.spec.day_column)
        days = [
            date.fromisoformat(name.removeprefix("day="))
            for name in version.write_of_partition
        ]
        return self.spark.createDataFrame(
            pa.table({"day": pa.array(days, pa.date32())})
        )

    def missing_days(self, start: date, end: date | None) -> list[date]:
        version = self._current()
        if version.period is not PartitionPeriod.DAY:
            return super().missing_days(start, end)
        return [
            day
            for day in days_between(start, end)
            if PartitionPeriod.DAY.partition(day) not in version.write_of_partition
        ]

    def folders(self) -> list[str]:
        """Return the current version's Parquet directories. Any others under ``data`` are historical."""
        version = self._current()
        return self._folders(version, version.write_of_partition)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        version = self._current()
        partitions = (
            version.write_of_partition
            if days is None
            else version.period.partitions(days)
        )
        df = read_partitions(self.spark, self.spec, self._folders(version, partitions))
        return (
            df
            if days is None
            else df.filter(build_day_filter(self.spec.day_column, days))
        )

    def writes(self) -> dict[str, str]:
        """Return each partition's write ID, which changes if and only if the partition does."""
        return self._current().write_of_partition

    def upsert(
        self, batch_df: DataFrame, order: Sequence[str] = (), keep_later: bool = False
    ) -> None:
        """See ``KeyedTable.upsert``.

        With ``keep_later``, the table must store the ``order`` columns, and an existing row is kept if
        it is newer than the incoming one. Batches can then be applied in any order.
        """
        self.prepare_upsert(batch_df, order, keep_later)()

    def prepare_upsert(
        self, batch_df: DataFrame, order: Sequence[str] = (), keep_later: bool = False
    ) -> Callable[[], None]:
        """Write the data files for an ``upsert`` and return a commit function. The table is unchanged until commit."""
        version = self._current()
        keys_df = self.conform(batch_df.select(*self.spec.keys))
        if keep_later and (missing_columns := set(order) - self.spec.columns.keys()):
            raise ValueError(
                f"{self.spec.name} has no columns {sorted(missing_columns)}"
            )
        updates_df, order_columns = self._ranked(batch_df, order)
        stats = DailyBatchStats.of(keys_df, self.spec.day_column)
        if version.write_of_partition and not stats.rows:
            return lambda: None

        # Deduplicate skewed days map-side first, since a hot key has more duplicates than one task should receive.
        if order and (
            skewed_days := [
                day
                for day, count in stats.repeats.items()
                if count > self.rows_per_task
            ]
        ):
            is_skewed = build_day_filter(self.spec.day_column, skewed_days).eqNullSafe(
                True
            )
            updates_df = updates_df.filter(~is_skewed).union(
                last_write_wins(
                    updates_df.filter(is_skewed), self.spec.keys, order_columns
                )
            )

        existing = self._split(version, keys_df, self.spec.day_column, stats.key_bytes)
        precedence = (
            [*order_columns, "_is_new"] if keep_later else ["_is_new", *order_columns]
        )
        merged_df = self._settle(existing.suspects, updates_df, precedence, stats.rows)
        affected_partitions = version.period.partitions(stats.rows)
        new_version = self._write(
            version, merged_df, affected_partitions, existing.carried, shared_out=True
        )
        return partial(self._publish, new_version)

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite ``days`` with the matching rows of ``df``. Other days are unchanged."""
        version = self._current()
        if affected_partitions := version.period.partitions(days):
            is_replaced = build_day_filter(self.spec.day_column, days)
            unchanged_df = self._carry(
                version,
                () if version.period is PartitionPeriod.DAY else affected_partitions,
            ).filter(~is_replaced)
            self._publish(
                self._write(
                    version,
                    self.conform(df).filter(is_replaced),
                    affected_partitions,
                    unchanged_df,
                )
            )

    def replace_groups(self, df: DataFrame, groups: DayGroups) -> None:
        """Overwrite ``groups`` with the matching rows of ``df``. Other groups are unchanged."""
        version = self._current()
        day_column = self.spec.day_column
        if affected_partitions := version.period.partitions(groups.days):
            existing = self._split(version, groups.pairs, "day", groups.sizes)
            updates_df = groups.inside(self.conform(df), day_column)
            self._publish(
                self._write(
                    version,
                    union_batches([updates_df, existing.cleared]),
                    affected_partitions,
                    existing.carried,
                )
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must have one row per key."""
        version = self._current()
        self._publish(
            self._write(version, self.conform(df), replaced=version.write_of_partition)
        )

    def _current(self) -> _TableVersion:
        filename = self._versions.last_name("*.json")
        if filename is None:
            return _TableVersion(0, self._period, {}, self.spec)
        manifest = json.loads(self._versions.read_text(filename))
        if manifest["keys"] != list(self.spec.keys):
            raise ValueError(
                f"the table at {self.path} has the key {manifest['keys']}, not {list(self.spec.keys)}"
            )
        stored_columns = re.findall(r"`([^`]+)` (.+?)(?=, `|$)", manifest["columns"])
        spec = self.spec.with_columns(
            **{
                column: dtype
                for column, dtype in stored_columns
                if column not in self.spec.columns
            }
        )
        return _TableVersion(
            int(filename.removesuffix(".json")),
            PartitionPeriod(manifest["period"]),
            manifest["partitions"],
            spec,
        )

    def _folders(self, version: _TableVersion, partitions: Iterable[str]) -> list[str]:
        write_ids = version.write_of_partition
        return [
            f"{self.path}/data/{write_ids[name]}/{name}"
            for name in sorted(partitions)
            if name in write_ids
        ]

    def _read(self, version: _TableVersion, partitions: Iterable[str]) -> DataFrame:
        return read_partitions(
            self.spark, version.spec, self._folders(version, partitions)
        )

    def _carry(self, version: _TableVersion, partitions: Collection[str]) -> DataFrame:
        """Read partitions, coalescing independently of the file count so small files do not accumulate."""
        df = self._read(version, partitions)
        return df.coalesce(
            max(estimate_scan_tasks(df), len(partitions) // _PARTITIONS_PER_TASK)
        )

    def _ranked(
        self, batch_df: DataFrame, order: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return the batch cast to the table's types and its ``order`` columns, aliasing any not in the table."""
        aliases = {
            name: f"_rank{i}"
            for i, name in enumerate(order)
            if name not in self.spec.columns
        }
        cast_exprs = (
            f"CAST(`{name}` AS {dtype})"
            for name, dtype in self.conform(batch_df.drop(*aliases)).dtypes
        )
        alias_exprs = (f"`{name}` AS {alias}" for name, alias in aliases.items())
        return batch_df.selectExpr(*cast_exprs, *alias_exprs), [
            aliases.get(name, name) for name in order
        ]

    def _settle(
        self,
        existing_df: DataFrame,
        updates_df: DataFrame,
        precedence: Sequence[str],
        row_counts: Mapping[date, int],
    ) -> DataFrame:
        """Return the latest row per key by ``precedence``, already partitioned for writing."""
        keys = self.spec.keys
        combined_df = union_batches(
            [existing_df, updates_df.withColumn("_is_new", F.lit(True))]
        )
        combined_df = repartition_by_day(
            combined_df, keys, self.spec.day_column, row_counts, self.rows_per_task
        )
        # A selective leading column speeds up the sort. Omitting the last key clusters similar rows for compression.
        combined_df = combined_df.withColumn("_lead", F.xxhash64(*keys[:-1], "_task"))
        group_columns = ["_lead", "_task", *keys]
        key_window = Window.partitionBy(*group_columns).orderBy(
            *map(F.desc, precedence)
        )
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preserved_columns = {
            name: F.first(name, True).over(full_window)
            for name in existing_df.columns
            if name not in updates_df.columns
        }
        return last_write_wins(
            combined_df.withColumns(preserved_columns), group_columns, precedence
        ).select(*existing_df.columns)

    def _split(
        self,
        version: _TableVersion,
        keys: DataFrame,
        day_column: str,
        key_bytes: Mapping[date, int],
    ) -> _StoredPartitions:
        """Split the affected partitions' rows by whether they match ``keys``, whose size per day is ``key_bytes``."""

        def get_join_inputs(partitions: set[str]) -> tuple[DataFrame, DataFrame]:
            day_expr = F.col(self.spec.day_column).cast(
                keys.schema[day_column].dataType
            )
            days = [
                day for day in key_bytes if version.period.partition(day) in partitions
            ]
            return self._carry(version, partitions).withColumn(
                day_column, day_expr
            ), keys.filter(build_day_filter(day_column, days))

        empty_df = version.spec.no_rows(self.spark)
        splits = []
        broadcast_partitions, bloom_partitions = self._by_weight(version, key_bytes)
        if broadcast_partitions:
            existing_df, keys_df = get_join_inputs(broadcast_partitions)
            # Spark would infer this filter for only one of the two joins, preventing broadcast reuse.
            keys_df = keys_df.filter(
                " AND ".join(f"`{name}` IS NOT NULL" for name in keys_df.columns)
            )
            unchanged_df, matched_df = split_by_key(existing_df, F.broadcast(keys_df))
            splits.append(_StoredPartitions(matched_df, unchanged_df, empty_df))
        if bloom_partitions:
            existing_df, keys_df = get_join_inputs(bloom_partitions)
            unchanged_df, candidates_df = split_by_bloom_filter(
                existing_df, keys_df, words=self.broadcast_bytes // 16 + 1
            )
            false_positives_df, _ = split_by_key(candidates_df, keys_df.distinct())
            splits.append(
                _StoredPartitions(candidates_df, unchanged_df, false_positives_df)
            )
        combined_dfs = (
            union_batches(dfs).select(*version.spec.columns) for dfs in zip(*splits)
        )
        return (
            _StoredPartitions(*combined_dfs)
            if splits
            else _StoredPartitions(empty_df, empty_df, empty_df)
        )

    def _by_weight(
        self, version: _TableVersion, key_bytes: Mapping[date, int]
    ) -> tuple[set[str], set[str]]:
        """Split affected existing partitions into those whose keys fit one broadcast (smallest first) and the rest."""
        partition_bytes = Counter()
        for day, size in key_bytes.items():
            partition_bytes[version.period.partition(day)] += size
        names = sorted(
            partition_bytes.keys() & version.write_of_partition.keys(),
            key=lambda name: (partition_bytes[name], name),
        )
        num_broadcast = sum(
            total <= self.broadcast_bytes
            for total in accumulate(map(partition_bytes.get, names))
        )
        return set(names[:num_broadcast]), set(names[num_broadcast:])

    def _write(
        self,
        base_version: _TableVersion,
        df: DataFrame,
        replaced: Collection[str],
        unchanged_df: DataFrame | None = None,
        shared_out: bool = False,
    ) -> _TableVersion:
        write_id = uuid.uuid4().hex
        input_columns = df.columns
        write_path = f"{self.path}/data/{write_id}"
        exprs = {name: f"`{name}`" for name in input_columns}
        exprs |= {
            key: f"coalesce(`{key}`, raise_error('null key column {key}'))"
            for key in self.spec.keys
        }
        columns = (
            f"CAST({exprs.get(name, 'NULL')} AS {dtype}) `{name}`"
            for name, dtype in base_version.spec.columns.items()
        )
        write_partitions(
            df.selectExpr(*columns),
            self.spec.day_column,
            base_version.period,
            write_path,
            shared_out,
            unchanged_df,
        )

        new_partitions = {
            name: write_id
            for name in AppendOnlyFolder(self.spark, write_path).names()
            if name.startswith(base_version.period)
        }
        retained_partitions = {
            name: old_id
            for name, old_id in base_version.write_of_partition.items()
            if name not in replaced
        }
        if retained_partitions.keys() & new_partitions.keys():
            raise ConcurrentWriteError(
                f"the batch for {self.path} changed while it was being written"
            )
        return _TableVersion(
            base_version.number + 1,
            base_version.period,
            retained_partitions | new_partitions,
            base_version.spec,
        )

    def _publish(self, version: _TableVersion) -> None:
        manifest = {
            "columns": version.spec.ddl,
            "keys": self.spec.keys,
            "period": version.period,
            "partitions": version.write_of_partition,
        }
        if not self._versions.create_text(
            f"{version.number:010}.json", json.dumps(manifest, indent=1, sort_keys=True)
        ):
            raise ConcurrentWriteError(
                f"another writer made version {version.number} of {self.path}"
            )
