"""Shared helpers for the two near-duplicate detectors: tiling large groups and assigning component IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.operators.joins import join_totals, salted_join


def assign_block(num_blocks: Column) -> Column:
    """Hash-partition a group's ``node`` values evenly into ``num_blocks`` blocks."""
    return F.pmod(F.xxhash64("node"), num_blocks)


def replicate_to_tiles(df: DataFrame, block: Column, num_partners: Column) -> DataFrame:
    """Replicate each row to the tiles ``(low, high)`` that pair its ``block`` with each block below ``num_partners``."""
    paired_df = df.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    return paired_df.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def with_component_ids(df: DataFrame, roots_df: DataFrame, id_column: str) -> DataFrame:
    """Add each ``node``'s ``root``, the minimum ID per root as ``component_id``, and a ``kept`` flag for rows with that ID."""
    rooted_df = salted_join(df, roots_df, ["node"], [id_column], "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components_df = join_totals(
        rooted_df, ["root"], [id_column], F.min(id_column).alias("component_id")
    )
    return components_df.withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id"))
    )
