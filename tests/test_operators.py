"""Test the generic operators against brute-force references, using random data across multiple partitions."""

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from depotflow.functions.geo import EARTH_RADIUS_M
from depotflow.operators import graphs, joins, proximity, ranks
from depotflow.reports.fleet import riders_per_run
from depotflow.schemas import RUNTIMES, STOP_COUNTS
from tests.frames import create_dataframe, collect_sorted_rows

MIDNIGHT = datetime(2024, 3, 10)


def components(edges):
    """Return the connected components as sorted lists of nodes, excluding singletons."""
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(sorted(group) for group in groups if len(group) > 1)


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((599, leaf) for leaf in range(300, 600))]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    actual = graphs.connected_components(
        create_dataframe(spark, "a int, b int", edges).repartition(3)
    )
    assert collect_sorted_rows(actual, "node", "root") == sorted(
        (node, root) for root, *rest in components(edges) for node in rest
    )


def test_shortest_paths_break_ties_by_hop_count(spark):
    rng = Random(2)
    nodes = [f"n{i}" for i in range(40)]
    edges = [(*rng.sample(nodes, 2), rng.randrange(4)) for _ in range(110)]
    best = {"n0": (0, 0)}
    for _, (node, target, length) in product(nodes, edges):
        if node in best:
            candidate = (best[node][0] + length, best[node][1] + 1)
            best[target] = min(candidate, best.get(target, candidate))

    edges_df = create_dataframe(spark, "node string, target string, length int", edges)
    actual = graphs.shortest_paths(
        edges_df, create_dataframe(spark, "node string", [("n0",)])
    )
    assert collect_sorted_rows(actual) == sorted(
        (node, *path) for node, path in best.items()
    )


def test_single_edit_edges_match_brute_force_components(spark):
    rng = Random(3)
    texts = sorted(
        {"".join(rng.choices("abé\U0001f68c", k=rng.randint(1, 6))) for _ in range(150)}
    )

    def is_single_edit(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    actual = proximity.build_single_edit_edges(
        create_dataframe(spark, "text string", [(text,) for text in texts]), "text"
    )
    assert components(collect_sorted_rows(actual)) == components(
        pair for pair in combinations(texts, 2) if is_single_edit(*pair)
    )


@pytest.mark.parametrize(
    ("latitude", "longitude", "width"),
    [(39, -76, 0.004), (0, 179.998, 0.004), (89.998, -180, 360)],
    ids=str,
)
def test_nearby_cell_edges_match_brute_force_components(
    spark, latitude, longitude, width
):
    rng = Random(4)
    coords = [
        (
            latitude + rng.uniform(0, 0.002),
            (longitude + rng.uniform(0, width) + 180) % 360 - 180,
        )
        for _ in range(90)
    ]

    def to_cartesian(coord):
        lat, lon = map(math.radians, coord)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    points = create_dataframe(spark, "latitude double, longitude double", coords)
    points = points.withColumn(
        "node", proximity.spatial_grid_cell("latitude", "longitude", 30)
    )
    cell_by_coord = {
        (row.latitude, row.longitude): row.node for row in points.collect()
    }
    close_pairs = [
        pair
        for pair in combinations(coords, 2)
        if EARTH_RADIUS_M * math.dist(*map(to_cartesian, pair)) <= 30
    ]
    assert components(
        proximity.build_nearby_cell_edges(points, 30).collect()
    ) == components(map(cell_by_coord.get, p) for p in close_pairs)


def test_join_nearest_matches_across_midnight(spark):
    rng = Random(5)

    def generate_events(count):
        keys = rng.choices(["a", "b", None], k=count)
        return list(
            {
                (key, MIDNIGHT + timedelta(seconds=30 * rng.randint(-40, 40))): None
                for key in keys
            }
        )

    def find_nearest(key, left_ts):
        candidates = [
            ts
            for right_key, ts in right
            if key and right_key == key and abs(ts - left_ts) <= timedelta(seconds=90)
        ]
        return min(candidates, key=lambda ts: (abs(ts - left_ts), ts), default=None)

    left = generate_events(300)
    right = generate_events(50)
    input_dfs = create_dataframe(
        spark, "key string, asked timestamp_ntz", left
    ), create_dataframe(spark, "key string, seen timestamp_ntz", right)
    actual = joins.join_nearest(*input_dfs, ["key"], "asked", "seen", within_s=90)
    assert Counter(collect_sorted_rows(actual)) == Counter(
        (*event, find_nearest(*event)) for event in left
    )


@pytest.mark.parametrize("slice_s", [86400, 900])
def test_count_is_assigned_to_latest_active_run(spark, slice_s):
    rng = Random(7)
    starts = [
        MIDNIGHT + timedelta(minutes=10 * step)
        for step in rng.sample(range(-60, 60), 25)
    ]
    spans = [
        (start, start + timedelta(minutes=rng.choice([-10, 0, 10, 50, 400])))
        for start in starts
    ]
    timestamps = [MIDNIGHT + timedelta(minutes=5 * step) for step in range(-130, 210)]
    expected_visits = Counter(
        max((start for start, end in spans if start <= ts < end), default=None)
        for ts in timestamps
    )

    runs = create_dataframe(spark, RUNTIMES, [("a", None, *span) for span in spans])
    counts = create_dataframe(
        spark, STOP_COUNTS, [{"vehicle": "a", "counted_at": ts} for ts in timestamps]
    )
    actual = collect_sorted_rows(
        riders_per_run(runs, counts, slice_s), "starttime", "visits"
    )
    assert actual == [(start, expected_visits[start]) for start in sorted(starts)]


def test_join_totals_matches_window_aggregate(spark):
    keys = ["hot"] * 500 + ["two", "two", "one", None]
    df = create_dataframe(
        spark, "key string, n int", [(key, n) for n, key in enumerate(keys)]
    )
    actual = joins.join_totals(
        df, ["key"], ["n"], F.count("*").alias("size"), having="size > 1"
    )
    assert collect_sorted_rows(actual) == [
        *(("hot", n, 500) for n in range(500)),
        ("two", 500, 2),
        ("two", 501, 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    df = create_dataframe(
        spark,
        "key string, n int",
        [(key, n) for n, key in enumerate(["hot"] * 50 + ["rare", "new", None])],
    )
    lookup = create_dataframe(
        spark, "key string, value int", [("hot", 1), ("rare", 2), ("unused", 3)]
    )
    assert collect_sorted_rows(
        joins.salted_join(df, lookup, ["key"], ["n"], how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


def test_medians_and_percentiles_are_exact(spark):
    rng = Random(6)
    groups = {
        size: sorted(rng.randint(-40, 40) for _ in range(size))
        for size in (1, 2, 3, 20, 100, 501)
    }
    df = create_dataframe(
        spark,
        "size int, value int",
        [(size, value) for size, values in groups.items() for value in values],
    )

    medians = ranks.lower_median(
        df.withColumn("n", F.lit(1)), ["size"], "value", F.floor(F.col("value") / 10)
    )
    assert collect_sorted_rows(medians) == [
        (size, values[(size - 1) // 2], size) for size, values in groups.items()
    ]
    p85 = (
        ranks.build_histogram(df, ["size"], "value")
        .groupBy("size")
        .agg(ranks.percentile("value", 85))
    )
    assert collect_sorted_rows(p85) == [
        (size, values[(size * 85 - 1) // 100]) for size, values in groups.items()
    ]


def test_stratified_sample_is_independent_of_bucket_count(spark):
    df = spark.range(2000).withColumn("key", F.least(F.col("id") % 7, F.lit(2)))
    samples = [
        collect_sorted_rows(
            ranks.stratified_sample(df, ["key"], ["id"], 20, seed=1, bucket_bits=n)
        )
        for n in (1, 6, 20)
    ]
    assert samples[0] == samples[1] == samples[2]


@pytest.mark.parametrize(
    "values", [range(90), [5] * 9, []], ids=["spread", "equal", "none"]
)
def test_range_filters_cover_every_row_once_in_order(spark, values):
    df = create_dataframe(spark, "n int", [(value,) for value in values])
    chunks = [
        collect_sorted_rows(df.filter(predicate))
        for predicate in ranks.build_range_filters(df, "n", 3)
    ]
    assert [value for chunk in chunks for (value,) in chunk] == list(values)
