"""Reports based on door counter data: passenger load, passenger distance and counter health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.clock import SECONDS_PER_HOUR, seconds_between
from depotflow.functions.counts import sum_where, clean_count
from depotflow.functions.dates import month_start
from depotflow.functions.geo import haversine_distance_m, is_valid_gps_fix
from depotflow.operators.joins import join_nearest, assign_time_slices
from depotflow.reports.calls import CALL_KEY, get_observed_calls

BUS_SLICE_KEY = ["vehicle", "service_date", "slice"]
COUNT_ORDER = ("counted_at", "route", "stop")
LEG_END_COLUMNS = ("counted_at", "route", "latitude", "longitude")


def _with_passenger_load(stop_counts: DataFrame, slice_s: int) -> DataFrame:
    """Add ``on_board``, ``unexplained_exits`` and ``next``, the following count for the same bus and day.

    The load is a running sum clamped at 0. This equals the unclamped running sum minus its running
    minimum (capped at 0), so two window functions can compute it. The windows are partitioned into
    slices of ``slice_s`` seconds to limit skew: even a placeholder bus ID's day is split across tasks.
    """
    counts = assign_time_slices(stop_counts, "counted_at", slice_s=slice_s).withColumns(
        {
            "service_date": F.col("counted_at").cast("date"),
            "change": clean_count("boardings") - clean_count("alightings"),
        }
    )
    slice_window = Window.partitionBy(*BUS_SLICE_KEY).orderBy(*COUNT_ORDER)
    running_totals = (
        counts.withColumn(
            "next",
            F.struct(
                *(
                    F.lead(name).over(slice_window).alias(name)
                    for name in LEG_END_COLUMNS
                )
            ),
        )
        .withColumn(
            "balance",
            F.sum("change").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "earlier_low",
            F.min("balance").over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    previous_min = F.least("earlier_low", F.lit(0))
    running_min = F.least(previous_min, "balance")
    load_columns = {
        "on_board": F.col("balance") - running_min,
        "unexplained_exits": previous_min - running_min,
    }
    return _accumulate_across_slices(running_totals).withColumns(load_columns)


def _accumulate_across_slices(running_totals: DataFrame) -> DataFrame:
    """Convert per-slice running values to full-day values, using one summary row per slice."""
    slice_summaries = running_totals.groupBy(*BUS_SLICE_KEY).agg(
        F.sum("change").alias("net"),
        F.min("balance").alias("low"),
        F.min_by(F.struct(*LEG_END_COLUMNS), F.struct(*COUNT_ORDER)).alias("first"),
    )
    day_window = Window.partitionBy("vehicle", "service_date").orderBy("slice")
    opening_balance = F.col("opening")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_offsets = slice_summaries.withColumn(
        "opening", F.coalesce(F.sum("net").over(preceding_window), F.lit(0))
    ).select(
        *BUS_SLICE_KEY,
        opening_balance,
        F.min(opening_balance + F.col("low"))
        .over(preceding_window)
        .alias("opening_low"),
        F.lead("first").over(day_window).alias("after_slice"),
    )
    return running_totals.join(slice_offsets.hint("merge"), BUS_SLICE_KEY).withColumns(
        {
            "balance": opening_balance + F.col("balance"),
            "earlier_low": F.least(
                "opening_low", opening_balance + F.col("earlier_low")
            ),
            "next": F.nvl2("next.counted_at", "next", "after_slice"),
        }
    )


def onboard_load_profile(
    stop_counts: DataFrame, slice_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the passenger load after every stop, assuming each bus starts the day empty.

    ``unexplained_exits`` counts alightings with no corresponding boarding.
    """
    loads = _with_passenger_load(stop_counts, slice_s)
    return loads.select(
        "vehicle", "route", "stop", "counted_at", "on_board", "unexplained_exits"
    )


def passenger_distance(
    stop_counts: DataFrame, longest_leg_s: int = 1800, slice_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute vehicle and passenger kilometres per route and day, over legs between consecutive valid GPS fixes."""
    is_valid_leg = (
        is_valid_gps_fix()
        & is_valid_gps_fix("next.latitude", "next.longitude")
        & (F.col("next.route") == F.col("route"))
        & (seconds_between("counted_at", "next.counted_at") <= longest_leg_s)
    )
    return (
        _with_passenger_load(stop_counts, slice_s)
        .filter(is_valid_leg)
        .withColumn(
            "km",
            haversine_distance_m(
                "latitude", "longitude", "next.latitude", "next.longitude"
            )
            / 1000,
        )
        .groupBy("route", "service_date")
        .agg(
            F.count("*").alias("legs"),
            F.sum("km").alias("vehicle_km"),
            F.sum(F.col("km") * F.col("on_board")).alias("passenger_km"),
        )
    )


def counter_imbalance(stop_counts: DataFrame) -> DataFrame:
    """Compare each bus's monthly boardings and alightings, flagging a gap over 10% of boardings as ``suspect``."""
    boardings = F.col("boardings")
    alightings = F.col("alightings")
    is_valid = F.coalesce((boardings >= 0) & (alightings >= 0), F.lit(False))
    return (
        stop_counts.groupBy("vehicle", month_start("counted_at").alias("month_start"))
        .agg(
            F.count("*").alias("visits"),
            F.count_if(~is_valid).alias("bad_visits"),
            sum_where(is_valid, boardings).alias("boardings"),
            sum_where(is_valid, alightings).alias("alightings"),
        )
        .withColumns(
            {
                "imbalance": F.try_divide(boardings - alightings, boardings),
                "suspect": 10 * F.abs(boardings - alightings) > boardings,
            }
        )
    )


def join_calls_to_counts(
    arrivals: DataFrame, stop_counts: DataFrame, tolerance_s: int = 300
) -> DataFrame:
    """Left-join observed calls with a known bus to the nearest door count in time for that bus, route and stop."""
    join_keys = ["vehicle", "route", "stop"]
    calls = get_observed_calls(arrivals.filter(F.col("vehicle").isNotNull()))
    counts = stop_counts.select(*join_keys, "counted_at", "boardings", "alightings")
    return join_nearest(
        calls, counts, join_keys, "arrived_at", "counted_at", tolerance_s
    )


def match_counts_to_arrivals(
    arrivals: DataFrame, stop_counts: DataFrame, tolerance_s: int = 300
) -> DataFrame:
    """Return each observed arrival's delay with the nearest door count in time, to relate ridership to delays."""
    matched = join_calls_to_counts(arrivals, stop_counts, tolerance_s)
    return matched.select(
        *CALL_KEY, "vehicle", "stop", "delay_s", "counted_at", "boardings", "alightings"
    )
