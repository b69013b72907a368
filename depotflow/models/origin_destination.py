"""Origin-destination matrix estimation from boarding and alighting counts alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.counts import clean_count
from depotflow.session import checkpoint

# Each route's matrix is built in chunks of this many origins to spread long routes across tasks.
ORIGINS_PER_CHUNK = 256


def origin_destination_factors(
    stop_counts: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Fit the matrix in factored form: riders between two stops are exp(``leaving`` + ``reaching``).

    Iterative proportional fitting only rescales entire rows and columns, so it needs two factors per
    stop rather than a value per pair. Each task receives one row per stop of a route. The factors are
    kept in log space because they can overflow a double when one stop dominates.
    """

    def scale_to_marginals(
        marginals: np.ndarray, log_factors: np.ndarray
    ) -> np.ndarray:
        # Sum the other factors instead of subtracting from the total, which loses precision when one factor is huge.
        prefix_sums = np.append(-np.inf, np.logaddexp.accumulate(log_factors)[:-1])
        suffix_sums = np.append(
            np.logaddexp.accumulate(log_factors[::-1])[::-1][1:], -np.inf
        )
        log_sum_others = np.logaddexp(prefix_sums, suffix_sums)
        scaled = np.full(len(marginals), -np.inf)
        has_rides = (marginals > 0) & np.isfinite(log_sum_others)
        scaled[has_rides] = np.log(marginals[has_rides]) - log_sum_others[has_rides]
        return scaled

    def fit_route(stops: pd.DataFrame) -> pd.DataFrame:
        stops = stops.sort_values("stop")
        boardings = stops["boardings"].to_numpy(float)
        alightings = stops["alightings"].to_numpy(float)
        origin_factors, dest_factors = (
            np.where(marginals > 0, 0.0, -np.inf)
            for marginals in (boardings, alightings)
        )
        for _ in range(num_iterations):
            dest_factors = scale_to_marginals(alightings, origin_factors)
            origin_factors = scale_to_marginals(boardings, dest_factors)
        return stops.assign(
            leaving=origin_factors,
            reaching=dest_factors,
            stop_no=np.arange(len(stops)),
            route_stops=len(stops),
        )

    totals = stop_counts.groupBy("route", "stop").agg(
        *(F.sum(clean_count(name)).alias(name) for name in ("boardings", "alightings"))
    )
    output_schema = f"{totals.schema.toDDL()}, leaving double, reaching double, stop_no bigint, route_stops bigint"
    # Repartition explicitly: the totals are so small that Spark would otherwise fit all routes in a single task.
    by_route = totals.repartition(
        stop_counts.sparkSession.sparkContext.defaultParallelism, "route"
    )
    return by_route.groupBy("route").applyInPandas(fit_route, output_schema)


def origin_destination_fit(
    stop_counts: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Estimate riders from each stop with boardings to every other stop on its route with alightings.

    Routes are loops, so every such pair is possible. Each origin's riders sum to its boardings.
    """
    factors = checkpoint(origin_destination_factors(stop_counts, num_iterations))
    chunk_id, max_chunk_id = (
        F.floor(n / ORIGINS_PER_CHUNK)
        for n in (F.col("stop_no"), F.col("route_stops") - 1)
    )
    origins = factors.where(F.col("boardings") > 0).select(
        "route", chunk_id.alias("strip"), F.col("stop").alias("from_stop"), "leaving"
    )
    destinations = factors.where(F.col("alightings") > 0).select(
        "route",
        F.explode(F.sequence(F.lit(0), max_chunk_id)).alias("strip"),
        F.col("stop").alias("to_stop"),
        "reaching",
    )
    return (
        origins.join(destinations, ["route", "strip"])
        .where(F.col("from_stop") != F.col("to_stop"))
        .select(
            "route",
            "from_stop",
            "to_stop",
            F.exp(F.col("leaving") + F.col("reaching")).alias("riders"),
        )
    )
