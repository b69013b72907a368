"""Shared transformations of the arrivals table. A call is one row of that table: a scheduled stop visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depotflow.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    clock_seconds,
    wrap_seconds,
)

# A duty is one block's calls on one day. The table's key allows at most one call per second per duty,
# so a window partitioned by duty has a bounded size regardless of route volume.
DUTY_KEY = ("service_date", "route", "block_id")
CALL_KEY = (*DUTY_KEY, "scheduled_arrival_time")

# A longer gap between consecutive calls is treated as a break in the duty rather than a leg.
MAX_LEG_DURATION_S = SECONDS_PER_HOUR


def duty_window() -> WindowSpec:
    return Window.partitionBy(*DUTY_KEY).orderBy("scheduled_arrival_time")


def previous_non_null(column: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null value among the preceding rows of the window."""
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def with_delay(arrivals: DataFrame) -> DataFrame:
    """Add ``scheduled_s`` (seconds since midnight) and ``delay_s`` (negative for an early arrival)."""
    scheduled = arrivals.withColumn(
        "scheduled_s", clock_seconds("scheduled_arrival_time")
    )
    return scheduled.withColumn(
        "delay_s",
        wrap_seconds(clock_seconds("actual_arrival_time") - F.col("scheduled_s")),
    )


def get_observed_calls(arrivals: DataFrame) -> DataFrame:
    """Return the calls with a non-null stop and actual arrival time, adding the delay and ``arrived_at`` timestamp."""
    observed = with_delay(
        arrivals.filter(
            F.col("stop").isNotNull() & F.col("actual_arrival_time").isNotNull()
        )
    )
    return observed.withColumn(
        "arrived_at",
        add_seconds("service_date", F.col("scheduled_s") + F.col("delay_s")),
    )


def build_legs(arrivals: DataFrame) -> DataFrame:
    """Return one leg per pair of consecutive calls in a duty where both stops are known.

    ``planned_s`` is the scheduled travel time; ``observed_s`` is null unless both arrivals were recorded.
    """
    planned_duration, delay_change = (
        F.lead(name).over(duty_window()) - F.col(name)
        for name in ("scheduled_s", "delay_s")
    )
    call_pairs = with_delay(arrivals).select(
        "route",
        "scheduled_s",
        F.col("stop").alias("from_stop"),
        F.lead("stop").over(duty_window()).alias("to_stop"),
        planned_duration.alias("planned_s"),
        delay_change.alias("slippage_s"),
    )
    return (
        call_pairs.dropna(subset=["from_stop", "to_stop"])
        .filter(F.col("planned_s") <= MAX_LEG_DURATION_S)
        .withColumn(
            "observed_s", wrap_seconds(F.col("planned_s") + F.col("slippage_s"))
        )
        .drop("slippage_s")
    )
