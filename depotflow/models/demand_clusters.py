"""Clustering of stops by their hourly boarding profile."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from depotflow.session import checkpoint

HOURS_PER_DAY = 24

# Start hours of midday, afternoon and evening. Together with the morning, these define the four initial clusters.
DAY_PART_STARTS = (10, 15, 19)
NUM_CLUSTERS = len(DAY_PART_STARTS) + 1


def stop_demand_clusters(stop_counts: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Run k-means on hourly boarding shares and return each stop's boardings, ``peak_hour`` and ``cluster_id``.

    Clusters are initialised from the part of the day in which each stop peaks, which makes the result
    deterministic, and each iteration refines them. The fit converges when the fraction of stops that
    would be reassigned is at most ``tolerance``. Only the four cluster summaries are collected to the driver.
    """
    profiles = checkpoint(_build_hourly_profiles(stop_counts))
    assignment = sum(
        (F.col("peak_hour") >= start).cast("int") for start in DAY_PART_STARTS
    )
    summary = _summarise_clusters(profiles, assignment, assignment)
    while centroids := _update_centroids(summary):
        next_assignment = _nearest_centroid(centroids)
        next_summary = _summarise_clusters(profiles, next_assignment, assignment)
        converged = sum(row.moved for row in next_summary) <= tolerance * sum(
            row.stops for row in next_summary
        )
        if converged and len(centroids) == len(summary):
            break
        assignment = next_assignment
        summary = next_summary
    return profiles.select(
        "stop", "boardings", "peak_hour", assignment.alias("cluster_id")
    )


def _build_hourly_profiles(stop_counts: DataFrame) -> DataFrame:
    hourly = (
        stop_counts.filter(F.col("boardings") > 0)
        .groupBy("stop", F.hour("counted_at").alias("hour"))
        .agg(F.sum("boardings").alias("riders"))
    )
    stops = hourly.groupBy("stop").agg(
        F.sum("riders").alias("boardings"),
        F.min_by("hour", F.struct(-F.col("riders"), "hour")).alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct("hour", "riders"))).alias("by_hour"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("boardings"),
    )
    return stops.select("stop", "boardings", "peak_hour", shares.alias("profile"))


def _summarise_clusters(
    profiles: DataFrame, assignment: Column, prev_assignment: Column
) -> list[Row]:
    mean_exprs = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    clusters = profiles.withColumns(
        {"cluster_id": assignment, "previous": prev_assignment}
    ).groupBy("cluster_id")
    return clusters.agg(
        F.count("*").alias("stops"),
        F.count_if(F.col("cluster_id") != F.col("previous")).alias("moved"),
        F.expr(f"array({mean_exprs})").alias("centre"),
        F.nullif(F.max("profile"), F.min("profile")).alias("outlier"),
    ).collect()


def _update_centroids(summary: list[Row]) -> dict[int, list[float]]:
    """Return the cluster means, reseeding each empty cluster from an extreme member of one that can be split."""
    centroids = {row.cluster_id: row.centre for row in summary}
    empty_cluster_ids = [
        cluster_id for cluster_id in range(NUM_CLUSTERS) if cluster_id not in centroids
    ]
    largest_first = sorted(summary, key=lambda row: (-row.stops, row.cluster_id))
    return centroids | dict(
        zip(empty_cluster_ids, (row.outlier for row in largest_first if row.outlier))
    )


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    centroids_json = json.dumps(
        [
            {"cluster_id": cluster_id, "shares": shares}
            for cluster_id, shares in centroids.items()
        ]
    )

    def score_centroid(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid["shares"], lambda x, mean: (x - mean) * (x - mean)
        )
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(
            squared_distance.alias("distance"),
            centroid["cluster_id"].alias("cluster_id"),
        )

    candidates = F.from_json(
        F.lit(centroids_json), "array<struct<cluster_id: int, shares: array<double>>>"
    )
    return F.array_min(F.transform(candidates, score_centroid))["cluster_id"]
