"""Network connectivity reports: transfer wait times and shortest ride times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.clock import SECONDS_PER_HOUR
from depotflow.operators.graphs import shortest_paths
from depotflow.operators.joins import assign_time_slices
from depotflow.reports.calls import build_legs, get_observed_calls


def transfer_waits(
    arrivals: DataFrame,
    walk_s: int = 60,
    longest_wait_s: int = SECONDS_PER_HOUR,
    slice_s: int = 4 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Summarize the wait for the next reachable bus on a different route, per stop and arriving route.

    To avoid a pairwise self-join, arrivals are aggregated to one row per stop and second, and waits
    are computed in one window pass in descending time order. The window is partitioned into slices
    of ``slice_s`` seconds, so partition size is bounded regardless of how many routes serve a hub.
    """
    # Repartition up front so the aggregation and the final join share one scan and one shuffle.
    calls = (
        get_observed_calls(arrivals)
        .select("stop", "arrived_at", "route")
        .repartition("stop", "arrived_at")
    )
    # The route is null when several routes arrive in the same second, since riders from any route can transfer.
    single_route = F.when(F.min("route") == F.max("route"), F.min("route")).alias(
        "route"
    )
    arrival_seconds = calls.groupBy("stop", "arrived_at").agg(single_route)
    descending_window = Window.partitionBy("stop", "slice").orderBy(F.desc("second"))
    reachable_window = descending_window.rangeBetween(
        Window.unboundedPreceding, -walk_s
    )

    # Track when a different route next arrives, as a fallback when the next bus is on the rider's own route.
    is_route_change = ~F.lag("route").over(descending_window).eqNullSafe(F.col("route"))
    next_arrivals = (
        assign_time_slices(
            arrival_seconds, "arrived_at", after_s=longest_wait_s, slice_s=slice_s
        )
        .withColumn(
            "change_s", F.when(is_route_change, F.lag("second").over(descending_window))
        )
        .withColumns(
            {
                "next_route": F.last("route").over(reachable_window),
                "until_next": F.min("second").over(reachable_window) - F.col("second"),
                "until_other": F.min("change_s").over(reachable_window)
                - F.col("second"),
            }
        )
        .filter("at_home")
        .select("stop", "arrived_at", "next_route", "until_next", "until_other")
    )
    wait_s = F.when(
        F.col("next_route") == F.col("route"), F.col("until_other")
    ).otherwise(F.col("until_next"))
    return (
        calls.join(next_arrivals, ["stop", "arrived_at"], "left")
        .withColumn("wait_s", F.when(wait_s <= longest_wait_s, wait_s).cast("int"))
        .groupBy("stop", "route")
        .agg(
            F.count("*").alias("arrivals"),
            F.count("wait_s").alias("connected"),
            F.avg("wait_s").alias("mean_wait_s"),
            F.max("wait_s").alias("max_wait_s"),
        )
    )


def fastest_ride_from_hub(arrivals: DataFrame) -> DataFrame:
    """Return the shortest scheduled ride time from the busiest stop to each reachable stop, ignoring transfer time."""
    calls_per_stop = (
        arrivals.filter(F.col("stop").isNotNull())
        .groupBy(F.col("stop").alias("node"))
        .count()
    )
    hub = calls_per_stop.orderBy(F.desc("count"), "node").limit(1)
    legs = build_legs(arrivals).filter(F.col("from_stop") != F.col("to_stop"))
    edges = legs.selectExpr(
        "from_stop AS node", "to_stop AS target", "planned_s AS length"
    )
    return shortest_paths(edges, hub).toDF("stop", "ride_s", "links")
