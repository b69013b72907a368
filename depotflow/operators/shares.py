"""Repartition dated, keyed data by row count, so larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
Neither bounds the memory of a task that sorts its rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.dates import as_date_column
from depotflow.operators.days import estimate_join_bytes

# Number of hash slots for counting each day's keys. This detects hot keys without a per-key count.
_NUM_SLOTS = 64


class DailyBatchStats(NamedTuple):
    """Per-day batch statistics: ``rows``, estimated join ``key_bytes`` and an upper bound on any key's ``repeats``."""

    rows: Counter[date]
    key_bytes: Counter[date]
    repeats: Counter[date]

    @classmethod
    def of(cls, keys_df: DataFrame, day_column: str) -> DailyBatchStats:
        hash_slot = F.hash(*keys_df.columns).bitwiseAND(_NUM_SLOTS - 1)
        slot_stats_df = keys_df.groupBy(
            as_date_column(keys_df, day_column).alias("day"), hash_slot
        ).agg(
            F.count("*").alias("rows"),
            F.sum(estimate_join_bytes(keys_df)).alias("bytes"),
        )
        daily_stats = (
            slot_stats_df.groupBy("day")
            .agg(F.sum("rows"), F.sum("bytes"), F.max("rows"))
            .collect()
        )
        return cls(
            *(
                Counter({row.day: row[index] for row in daily_stats if row.day})
                for index in (1, 2, 3)
            )
        )


def repartition_by_day(
    df: DataFrame,
    keys: Sequence[str],
    day_column: str,
    daily_counts: Mapping[date, int],
    rows_per_task: int,
) -> DataFrame:
    """Repartition ``df`` based on its ``daily_counts``, adding the partition ID as ``_task``.

    Days with more than ``rows_per_task`` rows are split by key hash. Smaller days stay whole and are
    packed together only as long as no core is left idle. ``keys`` must include the day column.
    """
    target_rows = min(
        rows_per_task,
        sum(daily_counts.values()) / df.sparkSession.sparkContext.defaultParallelism,
    )
    first_task_by_day = {}
    splits_by_day = {}
    num_tasks = 0
    remaining_capacity = 0
    for day, count in sorted(daily_counts.items()):
        num_splits = math.ceil(count / rows_per_task)
        if count > remaining_capacity:
            num_tasks = num_tasks + num_splits
            remaining_capacity = target_rows
        first_task_by_day[day], remaining_capacity = (
            num_tasks - num_splits,
            remaining_capacity - count,
        )
        if num_splits > 1:
            splits_by_day[day] = num_splits

    row_day = as_date_column(df, day_column)
    task_id = _lookup_by_day(first_task_by_day, row_day, 0) + F.pmod(
        F.hash(*keys), _lookup_by_day(splits_by_day, row_day, 1)
    )
    return df.withColumn("_task", task_id).repartitionById(max(num_tasks, 1), "_task")


def _lookup_by_day(
    values_by_day: Mapping[date, int], day: Column, default: int
) -> Column:
    entries = ", ".join(f"DATE'{key}', {value}" for key, value in values_by_day.items())
    return (
        F.coalesce(F.try_element_at(F.expr(f"map({entries})"), day), F.lit(default))
        if values_by_day
        else F.lit(default)
    )
