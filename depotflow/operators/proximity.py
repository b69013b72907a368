"""Build graph edges between similar strings or nearby locations without a cross join.

Both edge builders return only enough edges ``a``-``b`` to produce the same connected components as
the full set of matching pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.geo import haversine_distance_m, to_ecef

AXES = ("x", "y", "z")


def build_single_edit_edges(df: DataFrame, column: str) -> DataFrame:
    """Build edges connecting distinct strings that differ by one insertion, deletion or substitution.

    Such strings share the prefix and suffix around the edit, which serve as a blocking key. Each string
    is linked only to the smallest string in each of its blocks, and the alphabet bounds the block size.
    """
    text = F.col(column)
    edit_position = F.col("at")
    edit_width = F.col("width")
    edits_df = (
        df.select(column, F.explode(F.sequence(F.lit(0), F.length(text))).alias("at"))
        .withColumn("width", F.explode(F.lit([0, 1])))
        .filter(edit_position + edit_width <= F.length(text))
    )
    prefix = F.left(text, edit_position)
    suffix = F.substr(text, edit_position + edit_width + 1)
    blocks_df = (
        edits_df.groupBy(prefix, suffix)
        .agg(F.collect_list(text).alias("texts"))
        .filter(F.size("texts") > 1)
    )
    return blocks_df.select(F.array_min("texts").alias("a"), "texts").select(
        "a", F.explode("texts").alias("b")
    )


def spatial_grid_cell(latitude: str, longitude: str, radius_m: float) -> Column:
    """Return a position's 3D grid cell, sized so that any two points in a cell are within ``radius_m``."""
    cell_size_m = 0.99 * radius_m / math.sqrt(3)
    ecef = to_ecef(latitude, longitude)
    return F.struct(*(F.floor(ecef[axis] / cell_size_m).alias(axis) for axis in AXES))


def build_nearby_cell_edges(points_df: DataFrame, radius_m: float) -> DataFrame:
    """Build edges between grid cells (``node``) that have at least one pair of positions within ``radius_m``.

    Co-located points collapse into one node, and each cell has a fixed number of neighbours.
    The number of distinct positions per cell is bounded by the cell size and coordinate precision.
    """
    position = F.struct(
        *(F.col(name).cast("double").alias(name) for name in ("latitude", "longitude"))
    )
    cells_df = points_df.groupBy("node").agg(F.collect_set(position).alias("positions"))

    # Cells within the radius are at most two apart on each axis, so joining on blocks four cells wide
    # finds every pair, provided one side is replicated to the nearer adjacent block on each axis.
    left_df = cells_df.toDF("a", "a_positions")
    right_df = cells_df.toDF("b", "b_positions")
    for axis in AXES:
        left_df = left_df.withColumn(axis, F.shiftright(F.col("a")[axis], 2))
        nearby_blocks = F.array(
            *(F.shiftright(F.col("b")[axis] + offset, 2) for offset in (-2, 2))
        )
        right_df = right_df.withColumn(axis, F.explode(nearby_blocks))

    def has_position_within_radius(pos_a: Column) -> Column:
        return F.exists(
            "b_positions",
            lambda pos_b: haversine_distance_m(
                pos_a.latitude, pos_a.longitude, pos_b.latitude, pos_b.longitude
            )
            <= radius_m,
        )

    cell_distance = F.greatest(
        *(F.abs(F.col("a")[axis] - F.col("b")[axis]) for axis in AXES)
    )
    candidates_df = left_df.join(right_df, list(AXES)).filter(
        (F.col("a") < F.col("b")) & (cell_distance <= 2)
    )
    return candidates_df.filter(
        F.exists("a_positions", has_position_within_radius)
    ).select("a", "b")
