"""Near-duplicate detection for embeddings by counting collisions on sorted projections.

Cosine similarity is computed only for pairs that reach a collision threshold derived from the target
recall (see ``collision_counting``). A window always covers a fixed fraction of its projection, so counting
over the whole table would be quadratic. The table is therefore first partitioned into small cells (see
``vector_cells``), over several repetitions (the ``deal`` column). The probability that a pair shares no
cell comes out of the same recall budget.

Only the sketch, one byte per projection line, is shuffled to the cells. The full vector, which may be a
hundred times larger, is fetched only where it has a candidate not seen in an earlier repetition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import label_components
from depotflow.llm.collision_counting import CollisionCountFilter
from depotflow.llm.frames import (
    Columns,
    Materializer,
    digest,
    map_groups,
    map_arrow_batches,
    materialize,
    bloom_prefilter,
    workspace,
)
from depotflow.llm.groups import assign_block, replicate_to_tiles, with_component_ids
from depotflow.llm.texts import to_binary_array, flatten_bytes
from depotflow.llm.vector_cells import CellPartitioner
from depotflow.llm.vectors import as_matrix
from depotflow.operators.graphs import connected_components
from depotflow.operators.joins import salted_join
from depotflow.operators.keyed import union_batches

# Each repetition shuffles a copy of the sketches, and a job's shuffle files are cleaned up before the next job starts.
_REPETITIONS_PER_JOB = 8

# Projection line counts to try, and the acceptable false-positive rate for unrelated pairs.
_LINES = (32, 64, 96, 128, 256)
_FALSE_ALARMS = 2e-4

# Full vectors are compared in smaller blocks than their sketches, so a dense cluster is spread across many tasks.
_VECTORS_PER_BLOCK = 128

_CELL_KEY = ("length", "deal", "cell")
_TILE_KEY = (*_CELL_KEY, "low", "high")
_TILE_ASSIGNMENT_SCHEMA = (
    "length int, deal int, cell int, low bigint, high bigint, block bigint, node binary"
)


@dataclass(frozen=True)
class CollisionPlan:
    """Search parameters that achieve a target recall for pairs at ``min_cosine``; closer pairs have higher recall."""

    min_cosine: float
    cells: CellPartitioner
    count: CollisionCountFilter

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_rows: int,
        min_cosine: float,
        recall: float,
        lines: int | None,
        cell_rows: int,
    ) -> CollisionPlan:
        """Fit a plan, splitting the false-negative budget evenly between cell partitioning and collision counting.

        The closer the unrelated unit vectors in ``sample`` are, the more lines are needed to separate them.
        """
        if not (0 < min_cosine <= 1 and 0 < recall < 1):
            raise ValueError("need 0 < min_cosine <= 1 and 0 < recall < 1")
        distance = math.sqrt(2 - 2 * min_cosine + 1e-12)
        miss_rate = (1 - recall) / 2
        pair_counts, bin_edges = np.histogram(
            np.sqrt(np.maximum(2 - 2 * sample @ sample.T, 0)), 60, (1.5 * distance, 2.2)
        )
        for count_filter in (
            CollisionCountFilter.calibrated(n, distance, miss_rate)
            for n in ([lines] if lines else _LINES)
        ):
            if (
                pair_counts
                @ list(
                    map(count_filter.pass_chance, (bin_edges[1:] + bin_edges[:-1]) / 2)
                )
                <= _FALSE_ALARMS * len(sample) ** 2
            ):
                break
        return cls(
            min_cosine,
            CellPartitioner.fit(sample, num_rows, distance, miss_rate, cell_rows),
            count_filter,
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Append each vector's dimension, cell assignments and quantized projections to its row."""
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(lengths == length)
                unit_vectors = _to_unit_vectors(rows["embedding"])
                sketches = to_binary_array(
                    self.count.sketch(unit_vectors).ravel(),
                    np.arange(len(rows) + 1) * self.count.lines,
                )
                yield *rows.columns, np.full(len(rows), length), self.cells.of(
                    unit_vectors
                ), sketches

    def candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a tile's row pairs that reach the collision threshold, each only in the first cell they share."""
        repetition, low, high = (
            tile[name][0].as_py() for name in ("deal", "low", "high")
        )
        sketches = flatten_bytes(tile["sketch"])[0].reshape(len(tile), -1)
        blocks = tile["block"].to_numpy()
        queries = np.flatnonzero(blocks == low)
        targets = np.flatnonzero(blocks == high)
        pairs = [np.zeros((2, 0), int)]
        earlier_cells = (
            tile["cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), repetition)
            .T
        )
        for a, b in self.count.pairs(
            sketches[queries], None if low == high else sketches[targets]
        ):
            a, b = queries[a], targets[b]
            for cells in earlier_cells if len(a) else ():
                different_cell = cells[a] != cells[b]
                a, b = a[different_cell], b[different_cell]
            pairs.append([a, b])
        return tuple(np.hstack(pairs))

    def suspects(self, tile: pa.Table) -> Columns:
        """Assign nodes that have a candidate in this tile to smaller tiles. The pairs themselves are never shuffled."""
        (a, b), blocks = (
            self.candidates(tile),
            tile["block"].to_numpy().astype(np.int64) << 16,
        )
        has_candidate = np.bincount(np.append(a, b), minlength=len(tile)) > 0
        for block in np.unique(blocks):
            rows = np.flatnonzero(has_candidate & (blocks == block))
            blocks[rows] += np.arange(len(rows)) // _VECTORS_PER_BLOCK
        block_ids, block_indices = np.unique(blocks, return_inverse=True)
        needs_block = np.zeros((len(tile), len(block_ids)), bool)
        needs_block[a, block_indices[b]] = needs_block[b, block_indices[a]] = True
        rows, partner_indices = np.nonzero(needs_block)
        tiles = np.sort([blocks[rows], block_ids[partner_indices]], axis=0)
        return (
            *(tile[name].take(rows) for name in _CELL_KEY),
            *tiles,
            blocks[rows],
            tile["node"].take(rows),
        )

    def link(self, tile: pa.Table) -> Columns:
        """Verify a tile's candidates and return each linked node, its linked row count and its local component root."""
        vectors = _rescale_vectors(tile["embedding"].combine_chunks())
        nodes = tile["node"].combine_chunks()
        squared_norms, copies, (a, b) = (
            np.vecdot(vectors, vectors),
            tile["copies"].to_numpy(),
            self.candidates(tile),
        )
        # When candidates are dense, one matrix product is cheaper than gathering the vectors for each pair.
        dot_products = (
            (vectors @ vectors.T)[a, b]
            if len(a) > 8 * len(tile)
            else np.vecdot(vectors[a], vectors[b])
        )
        is_linked = (
            dot_products / np.sqrt(squared_norms[a] * squared_norms[b])
            >= self.min_cosine
        )
        a, b = a[is_linked], b[is_linked]

        link_counts = (
            np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
        ).astype(np.int64)
        rows = np.flatnonzero(link_counts)
        return (
            nodes.take(rows),
            link_counts[rows],
            nodes.take(label_components(len(tile), a, b)[rows]),
        )


def _rescale_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Convert same-dimension vectors to float64, each scaled by a power of two so that its squares stay in range."""
    vectors = as_matrix(embeddings)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = _rescale_vectors(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fingerprint(column: str) -> Column:
    """Compute a 128-bit hash of a column without casting its numbers to strings."""
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(seed), column)), 16, "0")
                for seed in (1, 2)
            )
        )
    )


def _sample_unit_vectors(
    nodes: DataFrame, num_nodes: int, sample_size: int
) -> np.ndarray:
    """Sample the ``sample_size`` lowest-hash nodes and return those of the most common dimension as unit vectors."""
    hash_bound = min(
        2 * sample_size * 2**64 // max(num_nodes, 1), 2**64 - 1
    ).to_bytes(8, "big")
    sample = nodes.filter(F.col("node") < hash_bound).orderBy("node").limit(sample_size)
    vectors = sample.select("embedding").toArrow()["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    return (
        _to_unit_vectors(vectors.filter(lengths == np.bincount(lengths).argmax()))
        if len(vectors)
        else np.zeros((0, 0))
    )


def _compare_tiles(
    nodes: DataFrame, plan: CollisionPlan, block_rows: int, stage: Materializer
) -> DataFrame:
    """Generate candidates in every tile of every cell and verify them with ``CollisionPlan.link``."""
    memberships = nodes.select("length", F.posexplode("cells").alias("deal", "cell"))
    oversized_cells = stage(
        memberships.groupBy(*_CELL_KEY)
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    earlier_cells = F.slice("cells", 1, "deal")
    assignments = []
    for start in range(0, plan.cells.deals + 1, _REPETITIONS_PER_JOB):
        repetitions = F.sequence(
            F.lit(start),
            F.least(F.lit(start + _REPETITIONS_PER_JOB), F.size("cells")) - 1,
        )
        exploded = nodes.filter(F.size("cells") > start).withColumn(
            "deal", F.explode(repetitions)
        )
        exploded = salted_join(
            exploded.withColumn("cell", F.get("cells", "deal")),
            oversized_cells,
            _CELL_KEY,
            ["node"],
            "left",
        )
        tiles = replicate_to_tiles(exploded, assign_block(num_blocks), num_blocks)
        tiles = tiles.select(
            *_TILE_KEY, "block", "node", "sketch", earlier_cells.alias("cells")
        )
        assignments.append(
            stage(map_groups(tiles, _TILE_KEY, plan.suspects, _TILE_ASSIGNMENT_SCHEMA))
        )
    assignments = union_batches(assignments)
    tiles = assignments.join(
        bloom_prefilter(nodes, assignments, "node").hint("merge"), ["node", "length"]
    )
    tiles = tiles.withColumn("cells", earlier_cells)
    return stage(
        map_groups(tiles, _TILE_KEY, plan.link, "node binary, links bigint, b binary")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    lines: int | None = None,
    cell_rows: int = 512,
    sample_rows: int = 1024,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (lowest id in its connected component) and ``kept``.

    Two ``embedding`` arrays of the same length are linked if their double-precision cosine similarity
    is at least ``min_cosine``. There are no false positives, and each true link is found with probability
    at least ``recall``. Oversized cells are split into blocks that are all compared pairwise, so the number
    of links is never capped. At most ``sample_rows`` vectors are collected to the driver, to choose the
    cheapest cell partitioning and number of projection ``lines``.

    A vector that is null, empty or zero, or contains a null or non-finite value, has no links. Identical
    vectors, including duplicate rows, are always linked. All rows that share the lowest id are ``kept``;
    a null id is kept only if its component has no other id. Other columns are ignored, and empty input
    produces empty output.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = F.coalesce(
        is_finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    node_key = F.when(F.col("usable"), _fingerprint("embedding")).otherwise(
        digest("vec_id", "usable")
    )
    vectors = embeddings.select(
        "vec_id", "embedding", is_valid.alias("usable")
    ).withColumn("node", node_key)
    with workspace(embeddings.sparkSession) as stage:
        id_to_node, nodes = stage(vectors.select("vec_id", "node")), vectors.filter(
            "usable"
        ).groupBy("node")
        with workspace(embeddings.sparkSession) as stage_temp:
            nodes = stage_temp(
                nodes.agg(
                    F.count("*").alias("copies"),
                    F.first("embedding").alias("embedding"),
                )
            )
            num_nodes = nodes.count()
            plan = CollisionPlan.fit(
                _sample_unit_vectors(nodes, num_nodes, sample_rows),
                num_nodes,
                min_cosine,
                recall,
                lines,
                cell_rows,
            )
            nodes = stage(
                map_arrow_batches(
                    nodes,
                    plan.sketch,
                    "length int, cells array<int>, sketch binary",
                    nodes.columns,
                )
            )
        edges = _compare_tiles(nodes, plan, 4 * cell_rows, stage)

        link_counts = edges.select("node", "links").union(
            nodes.filter("copies > 1").selectExpr("node", "copies - 1")
        )
        link_counts = link_counts.groupBy("node").agg(F.sum("links").alias("n_links"))
        with_counts = salted_join(
            id_to_node, link_counts, ["node"], ["vec_id"], "left"
        ).fillna(0, "n_links")
        labeled = with_component_ids(
            with_counts,
            connected_components(edges.withColumnRenamed("node", "a")),
            "vec_id",
        )
        return materialize(labeled.select("vec_id", "n_links", "component_id", "kept"))
