"""Fleet usage reports derived from bus sign-on and sign-off records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.clock import (
    SECONDS_PER_HOUR,
    am_pm_label,
    seconds_between,
    to_hours,
)
from depotflow.functions.counts import clean_count
from depotflow.functions.dates import month_start
from depotflow.operators.intervals import (
    last_instant,
    join_latest_covering_span,
    split_by_day,
    trim_overlaps,
)
from depotflow.operators.keyed import union_batches
from depotflow.operators.ranks import stratified_sample


def _get_daily_run_intervals(runs: DataFrame, *keys: str) -> DataFrame:
    return trim_overlaps(split_by_day(runs, "starttime", "endtime"), keys)


def vehicle_service_hours(runs: DataFrame) -> DataFrame:
    """Return signed-on hours and service hours per bus and day. Service hours count overlapping runs once."""
    return (
        _get_daily_run_intervals(runs, "busid")
        .groupBy("busid", "service_date")
        .agg(
            F.count("*").alias("runs"),
            to_hours(F.sum(seconds_between("since", "until"))).alias("signed_on_hours"),
            to_hours(F.sum(seconds_between("fresh_since", "until"))).alias(
                "service_hours"
            ),
        )
    )


def peak_fleet_in_service(runs: DataFrame) -> DataFrame:
    """Return each day's number of buses used, peak concurrent buses, and the time the peak was first reached.

    The running total is computed within each hour and then accumulated across hours, which avoids
    sorting a full day of events for the whole fleet in a single task.
    """
    events = _get_daily_run_intervals(runs, "busid").selectExpr(
        "service_date",
        "stack(2, fresh_since, 1, opens_day, until, -1, false) AS (at, change, opens_day)",
    )
    net_changes = (
        events.filter(F.col("at").cast("date") == F.col("service_date"))
        .groupBy("service_date", F.hour("at").alias("hour"), "at")
        .agg(F.sum("change").alias("change"), F.count_if("opens_day").alias("buses"))
    )
    hourly_stats = (
        net_changes.withColumn(
            "rise",
            F.sum("change").over(
                Window.partitionBy("service_date", "hour").orderBy("at")
            ),
        )
        .groupBy("service_date", "hour")
        .agg(
            F.sum("buses").alias("buses"),
            F.sum("change").alias("net_change"),
            F.max("rise").alias("top_rise"),
            F.min_by("at", F.struct(-F.col("rise"), "at")).alias("top_at"),
        )
    )
    buses_at_hour_end = F.sum("net_change").over(
        Window.partitionBy("service_date").orderBy("hour")
    )
    return (
        hourly_stats.withColumn(
            "top", buses_at_hour_end - F.col("net_change") + F.col("top_rise")
        )
        .groupBy("service_date")
        .agg(
            F.sum("buses").alias("buses_used"),
            F.max("top").alias("peak_buses"),
            F.min_by("top_at", F.struct(-F.col("top"), "hour")).alias("peak_at"),
        )
    )


def riders_per_run(
    runs: DataFrame, stop_counts: DataFrame, slice_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return every run with its door count totals. If runs overlap, a count is assigned to the latest sign-on.

    Cost scales with the number of counts rather than run duration, so end dates such as 9999-12-31 are safe.
    """
    measures = ["boardings", "alightings"]
    cleaned_measures = (clean_count(name).alias(name) for name in measures)
    counts = stop_counts.select(
        F.col("vehicle").alias("busid"), "counted_at", *cleaned_measures
    )
    matched = join_latest_covering_span(
        counts, runs, "busid", "counted_at", "starttime", "endtime", slice_s
    )
    run_attributes = (
        F.max(name).alias(name)
        for name in runs.columns
        if name not in ("busid", "starttime")
    )
    return (
        union_batches([runs, matched.filter(F.isnotnull("starttime"))])
        .groupBy("busid", "starttime")
        .agg(
            *run_attributes,
            F.count("counted_at").alias("visits"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(*runs.columns, "visits", *measures)
        .fillna(0, measures)
    )


def route_productivity(runs: DataFrame, stop_counts: DataFrame) -> DataFrame:
    """Return boardings per bus hour by route and month. Overlapping runs of a bus on a route count once."""
    service_time = _get_daily_run_intervals(
        runs.filter(F.col("route").isNotNull()), "busid", "route"
    ).select(
        "route",
        month_start("service_date").alias("month_start"),
        seconds_between("fresh_since", "until").alias("seconds"),
    )
    boardings = stop_counts.select(
        "route", month_start("counted_at").alias("month_start"), "boardings"
    )
    return (
        union_batches([service_time, boardings])
        .groupBy("route", "month_start")
        .agg(
            F.coalesce(to_hours(F.sum("seconds")), F.lit(0.0)).alias("bus_hours"),
            F.sum(clean_count("boardings")).alias("boardings"),
        )
        .withColumn("boardings_per_hour", F.try_divide("boardings", "bus_hours"))
    )


def dispatch_vs_runtime_audit(operators: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile dispatch assignments with runs per bus and half day, flagging either one without the other.

    A run without a valid end time is assigned only to the half day in which it starts.
    """
    start, end = F.col("starttime"), F.col("endtime")
    inclusive_end = F.when(end > start, last_instant(end)).otherwise(start)
    first_half_day, last_half_day = (
        2 * F.unix_date(ts.cast("date")) + (F.hour(ts) >= 12).cast("int")
        for ts in (start, inclusive_end)
    )
    half_day_no = F.col("half_day_no")
    run_half_days = runs.withColumn(
        "half_day_no", F.explode(F.sequence(first_half_day, last_half_day))
    ).select(
        F.col("busid").alias("bus"),
        F.date_from_unix_date(F.shiftright(half_day_no, 1)).alias("service_date"),
        am_pm_label(12 * F.pmod(half_day_no, F.lit(2))).alias("time_of_day"),
        "starttime",
    )
    keys = ["bus", "service_date", "time_of_day"]
    match_status = (
        F.when(F.col("assignments") == 0, "no_dispatch")
        .when(F.col("runs") == 0, "no_run")
        .otherwise("matched")
    )
    return (
        union_batches([run_half_days, operators.select(*keys)])
        .groupBy(*keys)
        .agg(
            F.count_if(start.isNull()).alias("assignments"),
            F.count(start).alias("runs"),
        )
        .withColumn("verdict", match_status)
    )


def ride_check_sample(runs: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Return a reproducible sample of completed runs for manual ride checks, stratified by route and month.

    ``weight`` is the number of runs that each sampled run represents.
    """
    eligible_runs = runs.filter(
        F.col("route").isNotNull() & (F.col("endtime") > F.col("starttime"))
    )
    runs_with_month = eligible_runs.withColumn("month_start", month_start("starttime"))
    sampled_runs = stratified_sample(
        runs_with_month, ["route", "month_start"], ["busid", "starttime"], one_in, seed
    )
    return sampled_runs.select(
        *runs_with_month.columns,
        F.col("total").alias("stratum_runs"),
        (F.col("total") / F.col("drawn")).alias("weight"),
    )
