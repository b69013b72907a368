"""Stop location estimates and stop name alias resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.geo import haversine_distance_m, is_valid_gps_fix
from depotflow.operators.graphs import assign_component_leaders
from depotflow.operators.joins import salted_join
from depotflow.operators.proximity import spatial_grid_cell, build_nearby_cell_edges
from depotflow.operators.ranks import lower_median
from depotflow.session import stage_to_parquet

COORDINATES = ("latitude", "longitude")


def median_positions(stop_counts: DataFrame) -> DataFrame:
    """Return the lower median of each coordinate per stop with valid GPS ``fixes``. The median is robust to outliers."""
    valid_fixes = stop_counts.filter(is_valid_gps_fix())
    coordinate_values = valid_fixes.select(
        "stop", F.posexplode(F.array(*COORDINATES)).alias("axis", "degrees")
    )
    histogram = coordinate_values.groupBy("stop", "axis", "degrees").agg(
        F.count("*").alias("n")
    )
    medians = lower_median(
        histogram, ["stop", "axis"], "degrees", bucket=F.floor(F.col("degrees") * 100)
    )
    return medians.groupBy("stop").agg(
        F.max("rows").alias("fixes"),
        *(
            F.max(F.when(F.col("axis") == axis, F.col("degrees"))).alias(name)
            for axis, name in enumerate(COORDINATES)
        ),
    )


def stop_positions(
    stop_counts: DataFrame, outlier_threshold_m: float = 100
) -> DataFrame:
    """Return each stop's median position and the number of GPS fixes more than ``outlier_threshold_m`` from it."""
    centres = stage_to_parquet(
        median_positions(stop_counts).select(
            "stop", F.struct(*COORDINATES).alias("centre")
        )
    )
    is_outlier = is_valid_gps_fix() & (
        haversine_distance_m(*COORDINATES, "centre.latitude", "centre.longitude")
        > outlier_threshold_m
    )
    return (
        salted_join(
            stop_counts, centres, ["stop"], ["vehicle", "counted_at"], "left", ways=256
        )
        .groupBy("stop")
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("route").alias("routes"),
            F.count_if(is_valid_gps_fix()).alias("fixes"),
            *(F.max(F.col("centre")[name]).alias(name) for name in COORDINATES),
            F.count_if(is_outlier).alias("strays"),
        )
    )


def merge_stop_aliases(stop_counts: DataFrame, radius_m: float = 30) -> DataFrame:
    """Group stops within ``radius_m`` into connected components, each named after its stop with the most GPS fixes."""
    stops = stage_to_parquet(
        median_positions(stop_counts).withColumn(
            "node", spatial_grid_cell(*COORDINATES, radius_m)
        )
    )
    clustered_stops = assign_component_leaders(
        stops.drop(*COORDINATES),
        build_nearby_cell_edges(stops, radius_m),
        "stop",
        "fixes",
    )
    return clustered_stops.withColumnsRenamed(
        {"leader": "place_name", "size": "place_stops"}
    )
