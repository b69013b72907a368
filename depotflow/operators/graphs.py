"""Connected components and shortest paths. Both iterate until convergence, with no iteration limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.joins import salted_join
from depotflow.session import checkpoint, stage_to_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``a``-``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. Uses the alternating large-star/small-star algorithm of
    Kiveris et al. (2014), whose iteration count is roughly logarithmic in the component size.
    """
    parents_df = edges_df.filter(F.col("a") != F.col("b"))
    parents_df = checkpoint(
        parents_df.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(parents_df):
        parents_df = checkpoint(_small_star(_large_star(parents_df)))
    return parents_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.bool_or("has_root") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _find_min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its root points to, if any."""
    joined_df = salted_join(
        edges_df,
        _find_min_roots(edges_df).withColumnRenamed("node", "root"),
        ["root"],
        ["node"],
        "left",
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node, and any other roots it has, to its smallest root."""
    joined_df = salted_join(edges_df, _find_min_roots(edges_df), ["node"], ["root"])
    node = F.when(F.col("root") != F.col("lowest"), F.col("root")).otherwise(
        F.col("node")
    )
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def assign_component_leaders(
    members_df: DataFrame, edges_df: DataFrame, name_column: str, weight_column: str
) -> DataFrame:
    """Add the ``leader`` and ``size`` of the connected component that contains each member's ``node``.

    The leader is the name of the member with the highest weight. Ties go to the smallest name.
    """
    assigned_df = salted_join(
        members_df, connected_components(edges_df), ["node"], [name_column], "left"
    )
    assigned_df = assigned_df.withColumn("root", F.coalesce("root", "node"))
    components_df = assigned_df.groupBy("root").agg(
        F.min(F.struct(-F.col(weight_column), name_column))[name_column].alias(
            "leader"
        ),
        F.count("*").alias("size"),
    )
    return salted_join(assigned_df, components_df, ["root"], [name_column]).drop(
        "node", "root"
    )


def shortest_paths(edges_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from any origin to each reachable ``node``, breaking ties by fewest ``hops``.

    ``edges_df`` has ``node``, ``target`` and a non-negative ``length``. Each iteration relaxes only
    the outgoing edges of nodes that improved in the previous iteration.
    """
    edges_df = stage_to_parquet(
        edges_df.groupBy("node", "target").agg(F.min("length").alias("length"))
    )
    best_df = checkpoint(
        origins_df.selectExpr("node", "0L AS cost", "0 AS hops", "true AS improved")
    )
    while not best_df.filter("improved").isEmpty():
        relaxed_df = (
            best_df.filter("improved")
            .join(edges_df, "node")
            .selectExpr("target", "cost + length", "hops + 1", "true")
        )
        candidates_df = best_df.withColumn("improved", F.lit(False)).union(relaxed_df)
        min_path = F.min(F.struct("cost", "hops", "improved")).alias("least")
        best_df = checkpoint(
            candidates_df.groupBy("node").agg(min_path).select("node", "least.*")
        )
    return best_df.drop("improved")
