"""Infer stop sequences and trips from the timetable, since the tracker does not report them.

Routes are loops that visit each stop once. Route-level properties use the mode or median across
all duties, so they are robust to detour notices, unnamed stops and missing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depotflow.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, clock_seconds
from depotflow.operators import ranks
from depotflow.operators.joins import salted_join
from depotflow.operators.keyed import last_write_wins
from depotflow.reports.calls import CALL_KEY, MAX_LEG_DURATION_S, previous_non_null
from depotflow.session import stage_to_parquet

# Calls before this hour belong to the previous operating day, so trips that cross midnight are not split.
OPERATING_DAY_START_S = 4 * SECONDS_PER_HOUR
OPERATING_DUTY_KEY = ("operating_day", "route", "block_id")


def route_stop_order(arrivals: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Return each route's regular stops with their ``stop_order`` and median ``offset_s`` from the terminal.

    The terminal is the start stop with the most calls. A stop is regular if its call count is at least
    ``min_share`` of the terminal's. ``route_stops`` and ``route_span_s`` are the route's stop count and largest offset.
    """
    keys = ["route", "start_stop", "stop"]
    grouped_offsets = ranks.build_histogram(
        _with_start_stop_offset(_with_operating_day(arrivals)), keys, "offset_s"
    ).groupBy(*keys)
    stop_stats = stage_to_parquet(
        grouped_offsets.agg(
            F.sum("n").alias("calls"),
            ranks.percentile("offset_s", 50).alias("offset_s"),
        )
    )

    terminal_candidates = stop_stats.filter(
        F.col("stop") == F.col("start_stop")
    ).withColumnRenamed("calls", "terminal_calls")
    terminals = last_write_wins(
        terminal_candidates, ["route"], ["terminal_calls", "stop"]
    ).drop("stop", "offset_s")
    stops_from_terminal = stop_stats.join(terminals, ["route", "start_stop"])
    route_window = Window.partitionBy("route")
    return stops_from_terminal.filter(
        F.col("calls") >= min_share * F.col("terminal_calls")
    ).select(
        "route",
        "stop",
        F.row_number()
        .over(route_window.orderBy("offset_s", "stop"))
        .alias("stop_order"),
        "offset_s",
        F.count("*").over(route_window).cast("int").alias("route_stops"),
        F.max("offset_s").over(route_window).alias("route_span_s"),
    )


def reconstruct_trips(arrivals: DataFrame) -> DataFrame:
    """Assign each call a ``trip_no`` within its block and ``operating_day``, and a ``call_no`` within its trip.

    A new trip starts when ``stop_order`` does not increase, or when the time gap is long enough to
    imply an unrecorded loop or a break. Calls at irregular stops have a null ``stop_order`` and are
    assigned to a trip by scheduled time.
    ``trip_complete`` indicates whether the trip includes all of the route's regular stops.
    """
    calls = salted_join(
        _with_operating_day(arrivals),
        stage_to_parquet(route_stop_order(arrivals)),
        ["route", "stop"],
        OPERATING_DUTY_KEY,
        "left",
    )
    duty_window = _operating_duty_window()
    stop_order = F.col("stop_order")
    # Infer the trip's departure time from the terminal using each regular call's offset.
    trip_start_s = F.col("due_s") - F.col("offset_s")
    is_new_trip = (stop_order <= previous_non_null(stop_order, duty_window)) | (
        trip_start_s - previous_non_null(trip_start_s, duty_window)
        > F.col("route_span_s")
    )
    regular_call = F.when(
        stop_order.isNotNull(),
        F.struct(is_new_trip.alias("turns"), trip_start_s.alias("set_off_s")),
    )
    flagged_calls = calls.withColumn("regular", regular_call)

    # An irregular call between two trips belongs to the later trip if that trip has already departed.
    next_regular_call = F.expr("lead(regular) IGNORE NULLS").over(duty_window)
    is_in_next_trip = (
        stop_order.isNull()
        & F.col("coming.turns")
        & (F.col("due_s") >= F.col("coming.set_off_s"))
    )
    trip_no = (
        1
        + F.count_if("regular.turns").over(duty_window)
        + F.when(is_in_next_trip, 1).otherwise(0)
    )
    numbered_calls = flagged_calls.withColumn("coming", next_regular_call).withColumn(
        "trip_no", trip_no.cast("int")
    )

    trip_window = Window.partitionBy(*OPERATING_DUTY_KEY, "trip_no")
    return numbered_calls.select(
        *CALL_KEY,
        "stop",
        "stop_order",
        "operating_day",
        "trip_no",
        F.row_number().over(trip_window.orderBy("due_s")).alias("call_no"),
        F.count(stop_order)
        .over(trip_window)
        .eqNullSafe(F.max("route_stops").over(trip_window))
        .alias("trip_complete"),
    )


def _operating_duty_window() -> WindowSpec:
    return Window.partitionBy(*OPERATING_DUTY_KEY).orderBy("due_s")


def _with_operating_day(arrivals: DataFrame) -> DataFrame:
    """Return calls with their ``operating_day`` and ``due_s``, the scheduled time in seconds since that day began."""
    calls = arrivals.withColumn(
        "due_s", clock_seconds("scheduled_arrival_time") - OPERATING_DAY_START_S
    )
    operating_day = F.date_sub("service_date", (F.col("due_s") < 0).cast("int"))
    return calls.select(
        *CALL_KEY,
        "stop",
        operating_day.alias("operating_day"),
        F.pmod("due_s", SECONDS_PER_DAY).alias("due_s"),
    )


def _with_start_stop_offset(calls: DataFrame) -> DataFrame:
    """Add ``start_stop``, where the bus last started or resumed service, and ``offset_s`` since its last visit there."""
    duty_window = _operating_duty_window()
    is_service_start = F.coalesce(
        F.col("due_s") - F.lag("due_s").over(duty_window) > MAX_LEG_DURATION_S,
        F.lit(True),
    )
    last_visit_s = F.max(
        F.when(F.col("stop") == F.col("start_stop"), F.col("due_s"))
    ).over(duty_window)
    return (
        calls.withColumn("start", F.when(is_service_start, F.struct("stop")))
        .withColumn(
            "start_stop", F.last("start", ignorenulls=True).over(duty_window)["stop"]
        )
        .withColumn("offset_s", F.col("due_s") - last_visit_s)
        .dropna(subset=["stop", "start_stop"])
    )
