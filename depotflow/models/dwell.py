"""Linear regression of bus dwell time on boardings and alightings."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.clock import SECONDS_PER_DAY, clock_seconds
from depotflow.reports.door_counts import join_calls_to_counts

VARIABLES = ("boardings", "alightings", "dwell_s")
VARIABLE_PAIRS = tuple(combinations_with_replacement(VARIABLES, 2))

# The moments are exact integers, so a difference of their products within this relative tolerance is treated as zero.
ROUNDING_TOLERANCE = 1e-14


def dwell_time_regression(
    arrivals: DataFrame,
    stop_counts: DataFrame,
    max_dwell_s: int = 600,
    max_passengers: int = 100,
) -> DataFrame:
    """Fit each route's dwell time by least squares, in seconds per stop, per boarding and per alighting.

    Layovers (above ``max_dwell_s``) and counter spikes (above ``max_passengers``) are excluded. The fit
    is solved from sums, so a route of any size reduces to one row. It is null if the counts are
    constant or collinear.
    """
    dwell = F.pmod(
        clock_seconds("actual_departure_time") - clock_seconds("actual_arrival_time"),
        F.lit(SECONDS_PER_DAY),
    )
    with_dwell = arrivals.withColumn("dwell_s", dwell).filter(
        F.col("dwell_s") <= max_dwell_s
    )
    visits = join_calls_to_counts(with_dwell, stop_counts).filter(
        F.col("boardings").between(0, max_passengers)
        & F.col("alightings").between(0, max_passengers)
    )
    sums = visits.groupBy("route").agg(
        F.count("*").alias("visits"),
        *(F.sum(name).alias(name) for name in VARIABLES),
        *(F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in VARIABLE_PAIRS),
    )
    moments = sums.withColumns(
        {f"{a}_{b}": _scaled_covariance(a, b) for a, b in VARIABLE_PAIRS}
    )

    var_on, cov_on_off, cov_on_dwell, var_off, cov_off_dwell, var_dwell = (
        F.col(f"{a}_{b}") for a, b in VARIABLE_PAIRS
    )
    determinant = var_on * var_off - cov_on_off * cov_on_off
    determinant = F.when(
        determinant > ROUNDING_TOLERANCE * var_on * var_off, determinant
    )
    coefficients = moments.withColumns(
        {
            "per_boarding_s": (cov_on_dwell * var_off - cov_off_dwell * cov_on_off)
            / determinant,
            "per_alighting_s": (cov_off_dwell * var_on - cov_on_dwell * cov_on_off)
            / determinant,
        }
    )
    coef_on = F.col("per_boarding_s")
    coef_off = F.col("per_alighting_s")
    n = F.col("visits")
    intercept = (
        F.col("dwell_s") - coef_on * F.col("boardings") - coef_off * F.col("alightings")
    ) / n
    residual_var = var_dwell - coef_on * cov_on_dwell - coef_off * cov_off_dwell
    rmse = F.when(residual_var <= ROUNDING_TOLERANCE * var_dwell, 0.0).otherwise(
        F.sqrt(residual_var) / n
    )
    return coefficients.select(
        "route",
        "visits",
        intercept.alias("base_s"),
        coef_on,
        coef_off,
        rmse.alias("rmse_s"),
    )


def _scaled_covariance(a: str, b: str) -> Column:
    """Return n squared times the covariance of two variables, using decimals to keep the subtraction exact."""
    n, sum_a = (F.col(name).cast("decimal(16,0)") for name in ("visits", a))
    return (n * F.col(f"{a}_{b}") - sum_a * F.col(b)).cast("double")
