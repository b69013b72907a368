"""Imputation of boardings for buses that ran without a working door counter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.clock import clock_hour
from depotflow.functions.counts import clean_count
from depotflow.operators.joins import salted_join
from depotflow.operators.keyed import union_batches
from depotflow.session import checkpoint

BUS_DAY_KEY = ("vehicle", "route", "service_date")

# Prior weights for smoothing, in stops for the hourly rates and in bus days for the route factors.
PRIOR_STOPS = 50
PRIOR_BUS_DAYS = 0.5


def impute_uncounted_boardings(
    arrivals: DataFrame, stop_counts: DataFrame, hold_out_every: int = 4
) -> DataFrame:
    """Return an ``estimate`` of boardings for each bus, route and day with at least one stop served.

    Each stop served contributes the network-wide boardings per stop for that hour and weekday. The sum
    is scaled by a route factor fitted on the route's counted buses. Counted buses on days of the month
    divisible by ``hold_out_every`` are ``held_out`` from training so they can be used to measure error.
    """
    is_held_out = F.col("counted").isNotNull() & (
        F.dayofmonth("service_date") % hold_out_every == 0
    )
    bus_days = checkpoint(
        _aggregate_bus_days(arrivals, stop_counts).withColumn("held_out", is_held_out)
    )
    bus_day_columns = [*BUS_DAY_KEY, "stops_served", "counted", "held_out"]
    is_train = F.col("counted").isNotNull() & ~F.col("held_out")

    hourly = bus_days.select(
        *bus_day_columns, F.weekday("service_date").alias("weekday"), F.inline("hours")
    )
    expected = checkpoint(
        hourly.join(F.broadcast(_compute_hourly_rates(hourly)), ["hour", "weekday"])
        .groupBy(*bus_day_columns)
        .agg(F.sum(F.col("stops") * F.col("rate")).alias("expected"))
    )

    ratio = F.try_divide("counted", "expected")
    factor = (F.count(ratio) * F.percentile_approx(ratio, 0.5) + PRIOR_BUS_DAYS) / (
        F.count(ratio) + PRIOR_BUS_DAYS
    )
    route_factors = (
        expected.filter(is_train).groupBy("route").agg(factor.alias("factor"))
    )
    estimate = F.col("expected") * F.coalesce("factor", F.lit(1.0))
    return salted_join(expected, route_factors, ["route"], BUS_DAY_KEY, "left").select(
        *bus_day_columns, estimate.alias("estimate")
    )


def _aggregate_bus_days(arrivals: DataFrame, stop_counts: DataFrame) -> DataFrame:
    """Aggregate stops served and counted boardings per bus day, both in total and for each of up to 24 ``hours``."""
    served_stops = arrivals.dropna(subset=["vehicle", "actual_arrival_time"]).select(
        *BUS_DAY_KEY,
        clock_hour("actual_arrival_time").alias("hour"),
        F.lit(1).alias("stops"),
    )
    boarding_counts = stop_counts.withColumn(
        "service_date", F.col("counted_at").cast("date")
    ).select(
        *BUS_DAY_KEY,
        F.hour("counted_at").alias("hour"),
        clean_count("boardings").alias("boardings"),
    )
    return (
        union_batches([served_stops, boarding_counts])
        .groupBy(*BUS_DAY_KEY, "hour")
        .agg(F.count("stops").alias("stops"), F.sum("boardings").alias("boardings"))
        .groupBy(*BUS_DAY_KEY)
        .agg(
            F.sum("stops").alias("stops_served"),
            F.sum("boardings").alias("counted"),
            F.collect_list(F.struct("hour", "stops", "boardings")).alias("hours"),
        )
        .filter(F.col("stops_served") > 0)
    )


def _compute_hourly_rates(hourly: DataFrame) -> DataFrame:
    """Return smoothed boardings per stop served for each hour of the week (at most 168 rows)."""
    is_train = (
        F.col("boardings").isNotNull() & (F.col("stops") > 0) & ~F.col("held_out")
    )
    rates = hourly.groupBy("hour", "weekday").agg(
        *(
            F.sum(F.when(is_train, F.col(name)).otherwise(0)).alias(name)
            for name in ("boardings", "stops")
        ),
        F.lit(0.0).alias("rate"),
    )
    for keys, prior_stops in (
        ([], 1e-9),
        (["hour"], PRIOR_STOPS),
        (["hour", "weekday"], PRIOR_STOPS),
    ):
        boardings, stops = (
            F.sum(name).over(Window.partitionBy(*keys))
            for name in ("boardings", "stops")
        )
        rates = rates.withColumn(
            "rate", (boardings + prior_stops * F.col("rate")) / (stops + prior_stops)
        )
    return rates.select("hour", "weekday", "rate")
