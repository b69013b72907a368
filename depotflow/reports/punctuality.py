"""On-time performance and schedule adherence reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.clock import SECONDS_PER_HOUR, clock_hour
from depotflow.functions.counts import sum_where
from depotflow.functions.dates import month_start
from depotflow.functions.labels import (
    EARLY,
    LATE,
    MISSING,
    ON_TIME,
    normalize_arrival_status,
)
from depotflow.operators import ranks
from depotflow.operators.joins import assign_time_slices
from depotflow.reports.calls import (
    CALL_KEY,
    DUTY_KEY,
    MAX_LEG_DURATION_S,
    duty_window,
    build_legs,
    get_observed_calls,
    with_delay,
)

DELAY_PERCENTILES = (50, 90, 99)


def on_time_percentage(arrivals: DataFrame) -> DataFrame:
    """Roll up the tracker's arrival statuses by route and month, by route, and for the whole network.

    ``on_time_pct`` is the percentage of on-time calls among those marked on time, early or late.
    Missed calls are counted but excluded from the denominator.
    """
    counts = arrivals.groupBy(
        "route", month_start("service_date").alias("month_start"), "on_time_status"
    ).count()
    status_by_column = {
        "on_time": ON_TIME,
        "early": EARLY,
        "late": LATE,
        "missing": MISSING,
    }
    status = normalize_arrival_status("on_time_status")
    grouping_id = F.grouping_id()
    totals = counts.rollup("route", "month_start").agg(
        F.when(grouping_id == 0, "route_month")
        .when(grouping_id == 1, "route")
        .otherwise("network")
        .alias("level"),
        F.sum("count").alias("scheduled"),
        *(
            sum_where(status == value, "count").alias(name)
            for name, value in status_by_column.items()
        ),
    )
    on_time_pct = F.try_divide(
        100 * F.col("on_time"), F.col("on_time") + F.col("early") + F.col("late")
    )
    return totals.select(
        "level",
        "route",
        "month_start",
        "scheduled",
        *status_by_column,
        on_time_pct.alias("on_time_pct"),
    )


def status_vs_delay(
    arrivals: DataFrame, early_over_s: int = 60, late_over_s: int = 300
) -> DataFrame:
    """Compare the tracker's reported status with the status derived from its arrival times, per route.

    The loaders store the reported status unchanged, so this shows how reliable the on-time percentage is.
    """
    delay = F.col("delay_s")
    measured_status = (
        F.when(delay.isNull(), MISSING)
        .when(delay < -early_over_s, EARLY)
        .when(delay > late_over_s, LATE)
    )
    return (
        with_delay(arrivals)
        .withColumns(
            {
                "status": normalize_arrival_status("on_time_status"),
                "measured_status": measured_status.otherwise(ON_TIME),
            }
        )
        .groupBy("route", "status", "measured_status")
        .agg(
            F.count("*").alias("calls"),
            F.min(delay).alias("least_delay_s"),
            F.max(delay).alias("greatest_delay_s"),
        )
        .withColumn("agrees", F.equal_null("status", "measured_status"))
    )


def stop_delay_percentiles(arrivals: DataFrame) -> DataFrame:
    """Return the mean and the exact 50th, 90th and 99th percentiles of delay per route and stop."""
    keys = ["route", "stop"]
    delay_histogram = ranks.build_histogram(
        get_observed_calls(arrivals), keys, "delay_s"
    )
    return delay_histogram.groupBy(*keys).agg(
        F.sum("n").alias("arrivals"),
        ranks.mean("delay_s").alias("mean_delay_s"),
        *(
            ranks.percentile("delay_s", percent).alias(f"p{percent}_s")
            for percent in DELAY_PERCENTILES
        ),
    )


def approx_delay_quantiles(arrivals: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return approximate delay quantiles by scheduled hour, per route and network-wide (null ``route``).

    Uses mergeable sketches in a single shuffle. The relative rank error is at most 1 / ``accuracy``.
    """
    observed_calls = with_delay(
        arrivals.filter(F.col("actual_arrival_time").isNotNull())
    )
    calls_with_hour = observed_calls.withColumn(
        "hour_of_day", clock_hour("scheduled_arrival_time")
    )
    hourly_stats = calls_with_hour.groupingSets(
        [["route", "hour_of_day"], ["hour_of_day"]], "route", "hour_of_day"
    ).agg(
        F.count("*").alias("arrivals"),
        F.percentile_approx(
            "delay_s", [percent / 100 for percent in DELAY_PERCENTILES], accuracy
        ).alias("quantiles"),
    )
    quantile_columns = {
        f"p{percent}_s": F.col("quantiles")[index]
        for index, percent in enumerate(DELAY_PERCENTILES)
    }
    return hourly_stats.withColumns(quantile_columns).drop("quantiles")


def headway_regularity(
    arrivals: DataFrame,
    bunched_under_s: int = 300,
    break_over_s: int = 2 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Return headway statistics per route and stop, excluding service breaks.

    ``expected_wait_s`` is the mean wait for a rider arriving at a random time. It exceeds half the
    mean headway when buses bunch, because more riders arrive during the long headways.
    """
    calls = assign_time_slices(
        get_observed_calls(arrivals), "arrived_at", before_s=break_over_s
    )
    previous_arrival = F.lag("arrived_at").over(
        Window.partitionBy("route", "stop", "slice").orderBy("arrived_at")
    )
    headway = F.col("gap_s")
    return (
        calls.withColumn(
            "gap_s", (F.col("arrived_at") - previous_arrival).cast("bigint")
        )
        .filter(F.col("at_home") & (headway <= break_over_s))
        .groupBy("route", "stop")
        .agg(
            F.count("*").alias("headways"),
            F.avg(headway).alias("mean_headway_s"),
            F.count_if(headway < bunched_under_s).alias("bunched"),
            F.try_divide(F.sum(headway * headway), 2 * F.sum(headway)).alias(
                "expected_wait_s"
            ),
        )
    )


def segment_travel_times(arrivals: DataFrame) -> DataFrame:
    """Compare scheduled and observed travel times between consecutive stops, by hour of day.

    The 85th percentile gives a scheduled running time that most buses can meet.
    """
    keys = ["route", "from_stop", "to_stop", "hour_of_day"]
    observed_legs = build_legs(arrivals).filter(F.col("observed_s").isNotNull())
    legs_with_hour = observed_legs.withColumn(
        "hour_of_day", (F.col("scheduled_s") / SECONDS_PER_HOUR).cast("int")
    )
    histogram = ranks.build_histogram(
        legs_with_hour, keys, "observed_s", F.sum("planned_s").alias("planned_s")
    )
    return histogram.groupBy(*keys).agg(
        F.sum("n").alias("legs"),
        (F.sum("planned_s") / F.sum("n")).alias("mean_scheduled_s"),
        ranks.mean("observed_s").alias("mean_observed_s"),
        ranks.percentile("observed_s", 85).alias("p85_observed_s"),
    )


def missed_stop_streaks(arrivals: DataFrame, min_stops: int = 3) -> DataFrame:
    """Find streaks of calls in a duty with no observed arrival, with the vehicle on the call before each streak."""
    calls = arrivals.withColumns(
        {
            "calls_seen": F.count("actual_arrival_time").over(duty_window()),
            "vehicle_before": F.lag("vehicle").over(duty_window()),
        }
    )
    return (
        calls.filter(F.col("actual_arrival_time").isNull())
        .groupBy(*DUTY_KEY, "calls_seen")
        .agg(
            F.min("scheduled_arrival_time").alias("first_time"),
            F.max("scheduled_arrival_time").alias("last_time"),
            F.count("*").alias("missed_stops"),
            F.min_by("vehicle_before", "scheduled_arrival_time").alias("last_vehicle"),
        )
        .filter(F.col("missed_stops") >= min_stops)
        .drop("calls_seen")
    )


def vehicle_swaps(arrivals: DataFrame) -> DataFrame:
    """Find calls where a duty changes vehicle, with the calls and seconds since the previous vehicle was observed.

    A swap with missed calls in between suggests a breakdown rather than a planned relief. A vehicle
    change after a break in the duty, such as overnight, does not count as a swap.
    """

    def diff_from_previous(column: Column) -> Column:
        return column - F.lag(column).over(duty_window())

    numbered_calls = (
        with_delay(arrivals)
        .withColumn(
            "after_break", diff_from_previous(F.col("scheduled_s")) > MAX_LEG_DURATION_S
        )
        .withColumn("call_no", F.row_number().over(duty_window()))
        .withColumn("breaks", F.count_if("after_break").over(duty_window()))
    )
    observed_calls = numbered_calls.dropna(subset=["vehicle", "delay_s"]).select(
        *CALL_KEY,
        "stop",
        F.lag("vehicle").over(duty_window()).alias("from_vehicle"),
        F.col("vehicle").alias("to_vehicle"),
        (diff_from_previous(F.col("call_no")) - 1).alias("calls_between"),
        diff_from_previous(F.col("scheduled_s") + F.col("delay_s")).alias("gap_s"),
        diff_from_previous(F.col("breaks")).alias("breaks_between"),
    )
    is_swap = (F.col("from_vehicle") != F.col("to_vehicle")) & (
        F.col("breaks_between") == 0
    )
    return observed_calls.filter(is_swap).drop("breaks_between")
