"""Ridership reports: totals, rankings, trends and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.counts import clean_count
from depotflow.functions.dates import month_start
from depotflow.operators.keyed import union_batches


def ridership_cube(stop_counts: DataFrame) -> DataFrame:
    """Cube door counts by route, weekday (1 is Monday) and hour. Rolled-up dimensions are null in subtotal rows."""
    hourly_counts = stop_counts.groupBy(
        "route",
        F.col("counted_at").cast("date").alias("day"),
        F.hour("counted_at").alias("hour_of_day"),
    ).agg(
        *(F.sum(clean_count(name)).alias(name) for name in ("boardings", "alightings"))
    )
    return (
        hourly_counts.withColumn("day_of_week", F.weekday("day") + 1)
        .cube("route", "day_of_week", "hour_of_day")
        .agg(
            F.sum("boardings").alias("boardings"),
            F.sum("alightings").alias("alightings"),
            F.count_distinct("day").alias("days"),
        )
        .withColumn("boardings_per_day", F.col("boardings") / F.col("days"))
    )


def busiest_stops(stop_counts: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` stops by boardings per route and month, with each stop's share of the route total."""
    keys = ["route", "month_start"]
    counts_with_month = stop_counts.withColumn("month_start", month_start("counted_at"))
    stop_totals = counts_with_month.groupBy(*keys, "stop").agg(
        F.sum(clean_count("boardings")).alias("boardings")
    )
    route_totals = stop_totals.groupBy(*keys).agg(
        F.sum("boardings").alias("route_boardings")
    )
    # Keep the rank as the only window function so Spark can limit each task to its top rows before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("boardings"), "stop")
    )
    return (
        stop_totals.withColumn("stop_rank", rank)
        .filter(F.col("stop_rank") <= top)
        .join(route_totals, keys)
        .select(
            *keys,
            "stop_rank",
            "stop",
            "boardings",
            F.try_divide("boardings", "route_boardings").alias("share"),
        )
    )


def _aggregate_daily_riders(
    df: DataFrame, route: str, day: str, riders: str, **literal_columns: str
) -> DataFrame:
    """Sum riders per route and day, excluding null and negative counts."""
    return (
        df.filter(F.col(riders) >= 0)
        .groupBy(
            F.col(route).cast("string").alias("route"),
            F.col(day).cast("date").alias("service_date"),
        )
        .agg(F.sum(riders).alias("riders"))
        .select(
            *(F.lit(value).alias(name) for name, value in literal_columns.items()), "*"
        )
    )


def daily_bus_riders(block_riders: DataFrame, **literal_columns: str) -> DataFrame:
    """Sum manually counted riders per route and day. Keyword arguments are prepended as literal columns."""
    return _aggregate_daily_riders(
        block_riders, "route", "service_date", "riders", **literal_columns
    )


def _daily_riders_by_mode(
    block_riders: DataFrame, ferry_riders: DataFrame
) -> DataFrame:
    daily_ferry_riders = _aggregate_daily_riders(
        ferry_riders, "route_id", "service_date", "riders", mode="ferry"
    )
    return daily_bus_riders(block_riders, mode="bus").unionByName(daily_ferry_riders)


def system_monthly_ridership(
    block_riders: DataFrame, stop_counts: DataFrame, ferry_riders: DataFrame
) -> DataFrame:
    """Return monthly riders by source, with the month-over-month ratio of riders per day.

    Manual counts and door counts cover the same buses, so summing across sources would double count.
    """
    daily_riders = union_batches(
        [
            daily_bus_riders(block_riders, source="bus_manual"),
            _aggregate_daily_riders(
                stop_counts, "route", "counted_at", "boardings", source="bus_counted"
            ),
            _aggregate_daily_riders(
                ferry_riders, "route_id", "service_date", "riders", source="ferry"
            ),
        ]
    )
    monthly_riders = daily_riders.groupBy(
        "source", month_start("service_date").alias("month_start")
    ).agg(
        F.sum("riders").alias("riders"),
        F.count_distinct("service_date").alias("days"),
        F.count_distinct("route").alias("routes"),
    )
    source_window = Window.partitionBy("source").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(source_window) == F.add_months(
        "month_start", -1
    )
    change_ratio = F.when(
        is_consecutive_month,
        F.try_divide("riders_per_day", F.lag("riders_per_day").over(source_window)),
    )
    return monthly_riders.withColumn(
        "riders_per_day", F.col("riders") / F.col("days")
    ).withColumn("change_ratio", change_ratio)


def rolling_ridership_trend(
    block_riders: DataFrame, ferry_riders: DataFrame
) -> DataFrame:
    """Return a gap-filled daily series per route with 7-day and 28-day rolling means. Missing days are null, not 0."""
    route_window = Window.partitionBy("mode", "route").orderBy("service_date")
    days_to_next = F.coalesce(
        F.date_diff(F.lead("service_date").over(route_window), "service_date"), F.lit(1)
    )
    offset = F.col("offset")
    daily_series = (
        _daily_riders_by_mode(block_riders, ferry_riders)
        .withColumn("days_to_next", days_to_next)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("days_to_next") - 1))
        )
        .withColumn("service_date", F.date_add("service_date", offset))
        .withColumn("riders", F.when(offset == 0, F.col("riders")))
        .drop("days_to_next", "offset")
    )
    return daily_series.withColumns(
        {
            f"mean_{n}d": F.avg("riders").over(route_window.rowsBetween(1 - n, 0))
            for n in (7, 28)
        }
    )


def ridership_anomaly_days(
    block_riders: DataFrame,
    ferry_riders: DataFrame,
    min_peers: int = 4,
    spreads: int = 5,
) -> DataFrame:
    """Flag days whose ridership is an outlier for that route and weekday.

    Uses the median and median absolute deviation (MAD), which are robust to outliers. A day must also
    deviate from the median by more than 20%, to avoid false positives on routes with very low variance.
    """

    def lower_median(values: Column) -> Column:
        return F.element_at(
            F.array_sort(values), F.ceil(F.size("peers") / 2).cast("int")
        )

    # Each route has one row per day at this point, so the date range bounds the size of each collected list.
    weekday_groups = _daily_riders_by_mode(block_riders, ferry_riders).groupBy(
        "mode", "route", F.weekday("service_date")
    )
    median_riders = F.col("usual_riders")
    daily_stats = (
        weekday_groups.agg(
            F.collect_list(F.struct("service_date", "riders")).alias("peers")
        )
        .withColumn("usual_riders", lower_median(F.col("peers.riders")))
        .withColumn(
            "spread",
            lower_median(
                F.transform(
                    "peers.riders", lambda riders: F.abs(riders - median_riders)
                )
            ),
        )
        .withColumn("enough_peers", F.size("peers") >= min_peers)
        .select(
            "mode", "route", F.inline("peers"), "usual_riders", "spread", "enough_peers"
        )
    )
    deviation = F.abs(F.col("riders") - median_riders)
    is_anomaly = (
        F.col("enough_peers")
        & (deviation > spreads * F.col("spread"))
        & (5 * deviation > median_riders)
    )
    return daily_stats.withColumn("anomaly", is_anomaly).drop("enough_peers")


def manual_vs_counted_riders(
    block_riders: DataFrame, stop_counts: DataFrame
) -> DataFrame:
    """Reconcile manual and door counts per route and day. They ``agree`` if within 10% of the manual count."""
    manual_counts = block_riders.select(
        "route", "service_date", clean_count("riders").alias("manual_riders")
    )
    door_counts = stop_counts.select(
        "route",
        F.col("counted_at").cast("date").alias("service_date"),
        clean_count("boardings").alias("counted_riders"),
    )
    manual = F.col("manual_riders")
    counted = F.col("counted_riders")
    match_status = (
        F.when(counted.isNull(), "manual_only")
        .when(manual.isNull(), "counted_only")
        .when(10 * F.abs(counted - manual) <= manual, "agree")
        .otherwise("differ")
    )
    return (
        union_batches([manual_counts, door_counts])
        .groupBy("route", "service_date")
        .agg(
            F.sum(manual).alias("manual_riders"), F.sum(counted).alias("counted_riders")
        )
        .withColumns({"difference": counted - manual, "verdict": match_status})
    )
