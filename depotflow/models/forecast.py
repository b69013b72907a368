"""Daily ridership forecast for each bus route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.models.holdout import find_holdout_start
from depotflow.reports.ridership import daily_bus_riders
from depotflow.session import checkpoint

# Weight of the network-wide weekly seasonality, in days of a route's own history for a weekday.
PRIOR_DAYS = 8

# Days above this multiple of the route's median are data entry errors or special events, not seasonality.
OUTLIER_RATIO = 2.0


def ridership_forecast(
    block_riders: DataFrame, half_weight_days: float = 28
) -> DataFrame:
    """Return forecast and actual riders per route for the latest 20% of days, training on all earlier days.

    The forecast is the route's level times the network-wide weekday factor, blended with the route's
    own median for that weekday. Medians make it robust to mistyped counts. All training days are
    used, with weights that decay with the square of their age and reach 0.5 after
    ``half_weight_days`` observed days, so the forecast adapts to level shifts. Routes with no
    training data get no forecast.
    """
    daily = checkpoint(
        daily_bus_riders(block_riders).withColumn("weekday", F.weekday("service_date"))
    )
    is_test = F.col("service_date") >= F.lit(find_holdout_start(daily))

    # Each route has one row per day, so the window partitions are bounded by the number of days.
    route_window = Window.partitionBy("route")
    weekday_window = Window.partitionBy("route", "weekday")
    age = (
        F.count_if(~is_test).over(route_window.orderBy(F.desc("service_date")))
        / half_weight_days
    )
    series = daily.withColumns(
        {"known": F.when(~is_test, F.col("riders")), "weight": 1 / (1 + age * age)}
    )

    with_factors = series.join(
        F.broadcast(_compute_weekday_factors(series)), "weekday", "left"
    ).fillna({"factor": 1.0})
    with_level = _with_weighted_median(
        with_factors, "level", F.try_divide("known", "factor"), "route"
    )
    num_observed = F.count("known").over(weekday_window)
    prior = F.col("level") * F.col("factor")
    return (
        _with_weighted_median(with_level, "own", F.col("known"), "route", "weekday")
        .withColumn(
            "forecast",
            (num_observed * F.col("own") + PRIOR_DAYS * prior)
            / (num_observed + PRIOR_DAYS),
        )
        .withColumn("known_days", F.count("known").over(route_window))
        .filter(is_test & (F.col("known_days") > 0))
        .select("route", "service_date", "riders", "forecast")
    )


def _with_weighted_median(
    series: DataFrame, output_column: str, value: Column, *keys: str
) -> DataFrame:
    """Add each group's weighted median of the non-null values, or 0 if there are none."""
    window = Window.partitionBy(*keys)
    weight = F.when(value.isNotNull(), F.col("weight"))
    is_upper_half = 2 * F.sum(weight).over(
        window.orderBy(value, "service_date")
    ) >= F.sum(weight).over(window)
    upper_half = series.withColumn(output_column, F.when(is_upper_half, value))
    return upper_half.withColumn(
        output_column, F.coalesce(F.min(output_column).over(window), F.lit(0.0))
    )


def _compute_weekday_factors(series: DataFrame) -> DataFrame:
    """Return each weekday's weighted mean ratio of riders to the route median (at most seven rows)."""
    ratios = _with_weighted_median(series, "usual", F.col("known"), "route").withColumn(
        "ratio", F.try_divide("known", "usual")
    )
    # Sum as decimals so that the result does not depend on row order.
    weighted_sum, total_weight = (
        F.sum(F.expr(term).cast("decimal(18,15)"))
        for term in ("ratio * weight", "weight")
    )
    factor = weighted_sum.cast("double") / total_weight.cast("double")
    return (
        ratios.filter(F.col("ratio") <= OUTLIER_RATIO)
        .groupBy("weekday")
        .agg(factor.alias("factor"))
    )
