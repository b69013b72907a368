"""Storage-independent interface for the keyed tables that loads write to."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.constraints import refuse, split_on_reason
from depotflow.operators.days import (
    collect_days,
    loaded_dates,
    find_missing_dates,
    build_day_filter,
)
from depotflow.operators.keyed import flag_duplicates, last_write_wins
from depotflow.schemas import DatedSchema, TableSpec
from depotflow.session import checkpoint
from depotflow.sinks.journal import Journal


class KeyedTable(ABC):
    """A table with one row per key and atomic writes."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def ensure(self) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def loaded_dates(self) -> DataFrame:
        """Return the distinct dates in the table as a ``day`` column."""

    def missing_days(self, start: date, end: date | None) -> list[date]:
        """Return the days with no rows from ``start`` to ``end``, or to yesterday if ``end`` is ``None``."""
        return collect_days(find_missing_dates(self.loaded_dates(), "day", start, end))

    @abstractmethod
    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``days``."""

    @abstractmethod
    def upsert(self, batch_df: DataFrame, order: Sequence[str] = ()) -> None:
        """Insert new keys and update the supplied columns of existing keys, even with nulls.

        The batch must have passed ``check_constraints`` and may omit non-key columns. Duplicate keys
        resolve to the latest row by the ``order`` columns; without ``order``, the batch must have
        one row per key. The operation is idempotent.
        """

    def append_strict(
        self,
        batch_df: DataFrame,
        order_columns: Sequence[str],
        on_repeats: Callable[[DataFrame], object] = refuse,
        audit_log: Journal | None = None,
    ) -> None:
        """Append the first row of each new key by the unique ``order_columns``. Existing rows are never updated.

        Duplicates are passed to ``on_repeats`` before the write. By default, any duplicate raises and aborts it.

        ``audit_log`` records the ``order_columns`` and values of each appended row. Duplicates then get an
        ``appended_before`` flag for that exact row, which distinguishes a rerun from a real key conflict.
        """
        days = self.days_of(batch_df)
        flagged_df = checkpoint(
            flag_duplicates(batch_df, self.read(days), self.spec.keys, order_columns)
        )
        new_df, duplicates_df = split_on_reason(flagged_df)
        audit_df = new_df.select(
            *order_columns,
            *(name for name in self.spec.columns if name not in order_columns),
        )
        if audit_log is not None:
            audit_schema = DatedSchema(
                audit_log.path, dict(audit_df.dtypes), day_column=self.spec.day_column
            )
            duplicates_df = _flag_previously_appended(
                duplicates_df, audit_log.read_days(audit_schema, days)
            )
        on_repeats(duplicates_df)
        if not (new_days := self.days_of(new_df)):
            return
        # Write the audit log first: an orphaned record is harmless, since only duplicates are looked up.
        if audit_log is not None:
            audit_log.add(audit_df, days=new_days)
        self.upsert(new_df.select(*self.spec.columns))

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's column types. Raise ``ValueError`` on unknown columns."""
        column_types = self.spec.columns
        input_columns = df.columns
        unknown_columns = set(input_columns) - column_types.keys()
        if unknown_columns:
            raise ValueError(
                f"{self.spec.name} has no columns {sorted(unknown_columns)}"
            )
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {column_types[name]})"
                for name in column_types
                if name in input_columns
            )
        )

    def days_of(self, batch_df: DataFrame) -> list[date]:
        """Return the distinct dates in the batch's day column."""
        return collect_days(loaded_dates(batch_df, self.spec.day_column))

    def _winners(self, batch_df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Keep the latest row per key, drop columns used only for ordering, and cast to the table's types."""
        latest_df = (
            last_write_wins(batch_df, self.spec.keys, order) if order else batch_df
        )
        return self.conform(
            latest_df.drop(*(name for name in order if name not in self.spec.columns))
        )


def _flag_previously_appended(
    duplicates_df: DataFrame, audit_df: DataFrame
) -> DataFrame:
    join_key = F.struct(*audit_df.columns).alias("receipt")
    appended_df = audit_df.select(
        join_key, F.lit(True).alias("appended_before")
    ).distinct()
    flagged_df = duplicates_df.select("*", join_key).join(
        appended_df, "receipt", "left"
    )
    return flagged_df.select(*duplicates_df.columns, "appended_before").fillna(
        False, "appended_before"
    )
