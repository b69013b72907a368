"""Date utilities: find a table's loaded and missing dates, and build date filters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.dates import as_date_column
from depotflow.session import checkpoint

# The first day for which the tracker has reports.
FIRST_REPORT_DAY = date(2020, 3, 1)


def days_between(start: date = FIRST_REPORT_DAY, end: date | None = None) -> list[date]:
    """Return the dates from ``start`` to ``end`` (default: yesterday) inclusive; empty if ``end`` is earlier."""
    end = end or date.today() - timedelta(days=1)
    return list(map(date.fromordinal, range(start.toordinal(), end.toordinal() + 1)))


def date_spine(
    spark: SparkSession, start: date = FIRST_REPORT_DAY, end: date | None = None
) -> DataFrame:
    """Return the dates from ``days_between`` as a DataFrame with a single ``day`` column."""
    offsets_df = spark.range(0, len(days_between(start, end)), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )


def loaded_dates(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null dates of a date or timestamp column as ``day``."""
    return df.select(as_date_column(df, column).alias("day")).dropna().distinct()


def find_missing_dates(
    df: DataFrame,
    column: str,
    start: date = FIRST_REPORT_DAY,
    end: date | None = None,
    force: bool = False,
) -> DataFrame:
    """Return each ``day`` in the range that has no rows in ``df``, or the whole range if ``force`` is set.

    A single row marks a day as loaded, so a partially loaded day is only completed by a forced load.
    """
    loaded_df = loaded_dates(df, column)
    expected_df = date_spine(df.sparkSession, start, end)
    return expected_df if force else expected_df.join(loaded_df, "day", "left_anti")


def with_load_order(days_df: DataFrame) -> DataFrame:
    """Add ``load_order`` to distinct days, 1 being the newest. The unpartitioned window has only one row per day."""
    return days_df.withColumn(
        "load_order", F.row_number().over(Window.orderBy(F.desc("day")))
    )


def collect_days(days_df: DataFrame) -> list[date]:
    """Collect distinct days into a sorted list. Its size depends on the date range, not the data volume."""
    return sorted(row.day for row in days_df.select("day").collect())


def estimate_join_bytes(keys_df: DataFrame) -> Column:
    """Return an upper bound on a row's size in a join, in bytes. ``keys_df`` must have no nested columns."""
    size_exprs = (
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in keys_df.dtypes
        if dtype in ("string", "binary")
    )
    return F.expr(" + ".join([f"{16 * (len(keys_df.columns) + 1)}L", *size_exprs]))


def estimate_bytes_per_day(keys_df: DataFrame, day_column: str) -> Counter[date]:
    """Sum ``estimate_join_bytes`` over the rows of ``keys_df`` for each day."""
    sizes_df = keys_df.groupBy(as_date_column(keys_df, day_column).alias("day")).agg(
        F.sum(estimate_join_bytes(keys_df))
    )
    return Counter(dict(sizes_df.dropna().collect()))


def shift_days(days: Iterable[date], *offsets: int) -> set[date]:
    """Shift each of ``days`` by each of ``offsets``, dropping results outside the supported date range."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def contiguous_day_ranges(days: Iterable[date]) -> list[tuple[date, date]]:
    """Return the first and last date of each run of consecutive ``days``."""
    indexed_days = enumerate(sorted(set(days)))
    runs = (
        list(group)
        for _, group in groupby(
            indexed_days, lambda item: item[1].toordinal() - item[0]
        )
    )
    return [(run[0][1], run[-1][1]) for run in runs]


def build_day_filter(column: str, days: Iterable[date]) -> Column:
    """Filter a date or timestamp column to ``days``, using ranges to allow partition and row group pruning."""
    predicates = (
        f"CAST(`{column}` AS DATE) BETWEEN DATE'{first}' AND DATE'{last}'"
        for first, last in contiguous_day_ranges(days)
    )
    return F.expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class DayGroups:
    """A set of (key, ``day``) ``pairs``, such as a route on a day, with their estimated byte ``sizes`` per day."""

    pairs: DataFrame
    sizes: Counter[date]

    @classmethod
    def of(cls, df: DataFrame, key: str, day_column: str) -> DayGroups:
        """Build the groups from the distinct non-null (key, day) pairs in ``df``."""
        pairs = checkpoint(
            df.select(key, as_date_column(df, day_column).alias("day"))
            .dropna()
            .distinct()
        )
        return cls(pairs, estimate_bytes_per_day(pairs, "day"))

    @property
    def days(self) -> set[date]:
        return set(self.sizes)

    def __or__(self, other: DayGroups) -> DayGroups:
        return DayGroups(self.pairs.unionByName(other.pairs), self.sizes + other.sizes)

    def shifted(self, *offsets: int) -> DayGroups:
        """Return groups with the same keys and each day shifted by each of ``offsets``."""
        shifted_day = F.explode(
            F.array(*(F.date_add("day", offset) for offset in offsets))
        )
        sizes = Counter()
        for day, size in self.sizes.items():
            sizes.update(dict.fromkeys(shift_days([day], *offsets), size))
        return DayGroups(self.pairs.withColumn("day", shifted_day), sizes)

    def inside(self, df: DataFrame, day_column: str) -> DataFrame:
        return self._join(df, day_column, "left_semi")

    def outside(self, df: DataFrame, day_column: str) -> DataFrame:
        return self._join(df, day_column, "left_anti")

    def _join(self, df: DataFrame, day_column: str, how: str) -> DataFrame:
        dated_df = df.withColumn("day", as_date_column(df, day_column))
        return dated_df.join(self.pairs, self.pairs.columns, how).select(*df.columns)
