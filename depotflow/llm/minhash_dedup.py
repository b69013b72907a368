"""Near-duplicate text detection using MinHash LSH with tensored banding.

Each document gets several *half keys* of a few minhashes each, and every pair of half keys is the key
of one hash table (Andoni and Indyk, 2005). The defaults build 378 tables of six minhashes from 84
minhashes instead of 2,268, with a false negative rate of 5 in a million at the threshold.

Candidate pairs are never materialized. Each bucket selects its best-connected member as its *pivot*,
and all buckets with the same pivot form a *star*. Shingle sets are shuffled to tasks in groups; each
task verifies its candidates and returns only the edges needed to connect them. There are two passes:

1. Each set is sent to only two of its stars: that of its best-connected pivot (its *hub*) and that of
   its closest pivot. This connects nearly all duplicates, even if a set belongs to dozens of stars.
2. A star is resolved if its members are now connected or have all been compared. The remaining stars
   are compared exhaustively, and those with a common hub are merged into one group if that shuffles
   fewer sets. No candidate pair is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import (
    combine_hashes,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from depotflow.llm.frames import (
    Columns,
    Materializer,
    document_key,
    map_groups,
    map_text_batches,
    materialize,
    to_utf8_bytes,
    workspace,
    pack_row,
)
from depotflow.llm.groups import assign_block, replicate_to_tiles, with_component_ids
from depotflow.llm.texts import Words
from depotflow.operators.graphs import connected_components
from depotflow.operators.joins import join_totals, salted_join

# Fixed overhead added to each set's shingle count, so that blocks are bounded in rows as well as bytes.
_SET_WEIGHT = 2048


@dataclass(frozen=True)
class TensoredMinHash:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least ``min_percent`` percent."""

    shingle_words: int = 5
    min_percent: int = 75
    half_keys: int = 28
    hashes_per_half: int = 3
    block_weight: int = 1 << 20

    def __post_init__(self) -> None:
        if not 2 <= self.half_keys <= 63:
            raise ValueError("need 2 to 63 half keys")

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets match on fewer than two half keys and so share no bucket."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * match_prob
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (lowest id in its component) and ``kept``.

        Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
        yields one shingle; a null or blank text yields none and matches nothing. Texts are never
        truncated, and the threshold is inclusive. All rows that share the lowest id are ``kept``; a null
        id is kept only if its component has no other id. Other columns are ignored, and empty input
        returns an empty DataFrame. ``doc`` and ``root`` are opaque keys for the row and its component.
        """
        texts = docs.select("doc_id", document_key(), to_utf8_bytes())
        with workspace(docs.sparkSession) as persist:
            schema = "n_shingles bigint, node binary, halves array<bigint>"
            signatures = persist(
                map_text_batches(texts, self._profile, schema, ["doc_id", "doc"])
            )
            # Collapse documents with identical shingle sets into a single node.
            nodes = signatures.filter("n_shingles > 0").groupBy(
                "node", F.col("n_shingles").alias("size")
            )
            nodes = persist(
                nodes.agg(F.min("doc").alias("doc"), F.first("halves").alias("halves"))
            )
            stars = persist(self._stars(nodes, persist))
            candidates = persist(_select_pivots(stars).join(nodes, "node"))

            # Recompute shingles for candidates only. A shuffle hash join avoids sorting the other texts.
            candidate_texts = texts.join(
                candidates.select("doc", "node", "halves").hint("shuffle_hash"), "doc"
            )
            candidate_texts = candidate_texts.dropDuplicates(["doc"]).select(
                "node", "halves", "text"
            )
            shingle_sets = persist(
                map_text_batches(
                    candidate_texts,
                    self._set,
                    "shingles array<bigint>, size bigint",
                    ["node", "halves"],
                )
            )
            roots = self._connect(stars, candidates, shingle_sets, persist)
            labeled = with_component_ids(signatures.drop("halves"), roots, "doc_id")
            return materialize(
                labeled.select(
                    "doc_id", "n_shingles", "component_id", "kept", "doc", "root"
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per component, one with the lowest id, preserving all columns."""
        representatives = (
            self.components(docs)
            .filter("kept")
            .groupBy("root")
            .agg(F.min("doc").alias("doc"))
        )
        rows = docs.select(pack_row(docs), document_key()).join(
            materialize(representatives), "doc", "left_semi"
        )
        return rows.dropDuplicates(["doc"]).select("row.*")

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
        words = Words.of(texts, lower=True)
        padded_lengths = np.maximum(words.counts, self.shingle_words)
        starts = lengths_to_offsets(padded_lengths)[:-1]
        padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
        padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
        sizes = np.where(words.counts > 0, padded_lengths - self.shingle_words + 1, 0)
        shingles = mix64(
            ngram_hashes(padded_hashes, self.shingle_words)[
                concat_ranges(starts, sizes)
            ]
        )
        row_ids = lengths_to_run_ids(sizes)
        for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(row_ids, shingles)
        return shingles[distinct_mask], lengths_to_offsets(
            np.bincount(row_ids[distinct_mask], minlength=len(texts))
        )

    def _profile(self, batch: pa.RecordBatch) -> Columns:
        shingles, offsets = self._shingles(batch["text"])
        sizes = np.diff(offsets)
        shingles32 = shingles.astype(np.uint32)
        nonempty_rows = np.flatnonzero(sizes)
        shape = (self.hashes_per_half, self.half_keys)
        half_keys = np.tile(np.arange(self.half_keys, dtype=np.uint64), (len(batch), 1))
        for multipliers in (
            mix64(np.arange(1, np.prod(shape) + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(shape)
            | 1
        ):
            minhashes = np.stack(
                [
                    np.minimum.reduceat(shingles32 * multiplier, offsets[nonempty_rows])
                    for multiplier in multipliers
                ],
                axis=1,
            )
            half_keys[nonempty_rows] = combine_hashes(
                half_keys[nonempty_rows], minhashes
            )
        node_ids = [
            (
                blake2b(shingles[start:end], digest_size=16).digest()
                if end > start
                else doc_key
            )
            for doc_key, (start, end) in zip(
                batch["doc"].to_pylist(), pairwise(offsets.tolist())
            )
        ]
        half_keys = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * self.half_keys, half_keys.view(np.int64).ravel()
        )
        return batch["doc_id"], batch["doc"], sizes, node_ids, half_keys

    def _set(self, batch: pa.RecordBatch) -> Columns:
        shingles, offsets = self._shingles(batch["text"])
        shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        return batch["node"], batch["halves"], shingle_sets, np.diff(offsets)

    def _stars(self, nodes: DataFrame, persist: Materializer) -> DataFrame:
        """Return each ``pivot``'s ``reach`` and members (including itself), with their ``shared`` half key counts."""
        member_count = F.count("*").alias("members")
        # A half key unique to one node cannot cause a collision, so drop it before building the hash tables.
        half_keys = nodes.select("node", F.posexplode("halves").alias("half", "key"))
        half_keys = join_totals(
            half_keys, ["key"], ["node"], member_count, having="members > 1"
        )
        half_keys = half_keys.groupBy("node").agg(
            F.sort_array(F.collect_list(F.struct("half", "key"))).alias("halves"),
            F.sum("members").alias("reach"),
        )
        bucket_exprs = (
            "xxhash64(one.key, two.key) AS bucket",
            "(1L << one.half) | (1L << two.half) AS mask",
        )
        buckets = (
            half_keys.selectExpr(
                "node", "reach", "halves", "posexplode(halves) AS (place, one)"
            )
            .selectExpr(
                "node", "reach", "one", "explode(slice(halves, 1, place)) AS two"
            )
            .selectExpr("node", "reach", *bucket_exprs)
        )
        # An original is the pivot of nearly all buckets of its near-duplicates, so each duplicate is in few stars.
        best_pivot = F.max(F.struct("reach", F.col("node").alias("pivot"))).alias(
            "best"
        )
        buckets = join_totals(
            persist(buckets),
            ["bucket"],
            ["node"],
            member_count,
            best_pivot,
            having="members > 1",
        )
        return buckets.groupBy("best.reach", "best.pivot", "node").agg(
            F.bit_count(F.bit_or("mask")).alias("shared")
        )

    def _connect(
        self,
        stars: DataFrame,
        candidates: DataFrame,
        shingle_sets: DataFrame,
        persist: Materializer,
    ) -> DataFrame:
        """Return the component ``root`` of each non-root ``node``, based on verified edges."""
        candidates = candidates.select(
            "node", "hub", "closest", (F.col("size") + _SET_WEIGHT).alias("weight")
        )
        assignments = candidates.selectExpr(
            "stack(4, hub, node, closest, node, hub, hub, closest, closest) AS (pivot, node)"
        )
        assignments = assignments.dropna().distinct().join(candidates, "node")
        assignments = persist(
            join_totals(assignments, ["pivot"], ["node"], self._blocks())
        )

        # Replicate the pivot to every block, which is enough to connect a large group of near-duplicates.
        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        assigned_block = assign_block(F.col("blocks"))
        block = F.explode(
            F.when(F.col("node") == F.col("pivot"), all_blocks).otherwise(
                F.array(assigned_block)
            )
        )
        block_members = assignments.select(
            "pivot", "node", F.col("node").alias("root"), block.alias("block")
        )
        edges = map_groups(
            block_members.join(shingle_sets, "node"),
            ["pivot", "block"],
            self._confirm,
            "a binary, b binary",
        )
        roots = connected_components(persist(edges))

        hub_blocks = assignments.filter("pivot = hub").select(
            "node", "hub", "weight", F.xxhash64("hub", assigned_block).alias("home")
        )
        hub_blocks = hub_blocks.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        groups = self._unsettled(
            stars.select("pivot", "node").join(hub_blocks, "node"), persist
        )
        tiles = groups.filter("blocks = 1").selectExpr(
            "pivot", "0 AS low", "0 AS high", "0 AS block", "node", "root"
        )
        if not (large_groups := groups.filter("blocks > 1")).isEmpty():
            linkable = self._linkable(
                large_groups.select("node", "root")
                .distinct()
                .join(shingle_sets, "node")
            )
            tiles = tiles.union(
                self._tiles(persist(large_groups.join(linkable, "node", "left_semi")))
            )
        edges = map_groups(
            tiles.join(shingle_sets, "node"),
            ["pivot", "low", "high"],
            self._confirm,
            "a binary, b binary",
        )
        if (edges := persist(edges)).isEmpty():
            return roots
        merged_roots = connected_components(edges)
        remapped = salted_join(
            roots, merged_roots.toDF("root", "new_root"), ["root"], ["node"], "left"
        )
        return persist(
            remapped.select("node", F.coalesce("new_root", "root").alias("root")).union(
                merged_roots
            )
        )

    def _blocks(self) -> Column:
        return F.ceil(F.sum("weight") / self.block_weight).alias("blocks")

    def _unsettled(self, members: DataFrame, persist: Materializer) -> DataFrame:
        """Return groups, keyed by ``pivot``, that cover every candidate pair not yet compared or connected."""
        is_unresolved = F.expr(
            "min(root) < max(root) AND min(home) < max(home) AS is_open"
        )
        pivot_hub = F.expr("max(IF(node = pivot, hub, NULL)) AS family")
        members = join_totals(
            members,
            ["pivot"],
            ["node"],
            is_unresolved,
            pivot_hub,
            self._blocks(),
            having="is_open",
        )
        members = members.groupBy("family", "node", "root", "weight")
        members = persist(
            members.agg(
                F.collect_list("pivot").alias("pivots"), F.sum("blocks").alias("trips")
            )
        )

        # Estimate the shuffle cost: each set is replicated roughly once per block in its group.
        should_merge = (
            self._blocks() <= F.expr("sum(weight * double(trips)) / sum(weight)")
        ).alias("as_one")
        group_key = F.explode(
            F.when(F.col("as_one"), F.array("family")).otherwise(F.col("pivots"))
        ).alias("pivot")
        groups = (
            join_totals(members, ["family"], ["node"], should_merge)
            .select(group_key, "node", "root", "weight")
            .distinct()
        )
        return persist(join_totals(groups, ["pivot"], ["node"], self._blocks()))

    def _linkable(self, shingle_sets: DataFrame) -> DataFrame:
        """Return the nodes that share enough shingles with all other components combined for a match to be possible.

        This prunes stars whose members only have a boilerplate passage in common.
        """
        shingles = shingle_sets.select(
            "node", "root", "size", F.explode("shingles").alias("shingle")
        )
        overlap_counts = (
            _filter_cross_component_rows(shingles, "shingle")
            .groupBy("node", "size")
            .count()
        )
        return overlap_counts.filter(
            100 * F.col("count") >= self.min_percent * F.col("size")
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Pair up the blocks of each star, skipping pairs within its largest component (the core) by weight.

        Pairs within a block are compared in the tile it shares with the next block, which saves one copy of each set.
        """
        component_weights = members.groupBy("pivot", "root").agg(
            F.sum("weight").alias("weight")
        )
        # If there are few non-core sets, they are cheap to replicate, so split the core across more tasks.
        non_core_weight = F.sum("weight") - F.max("weight")
        core_block_weight = F.least(
            F.greatest(non_core_weight, F.lit(self.block_weight // 4)),
            F.lit(self.block_weight),
        )
        stars = component_weights.groupBy("pivot").agg(
            F.max(F.struct("weight", "root"))["root"].alias("core"),
            F.ceil(F.max("weight") / core_block_weight).alias("core_blocks"),
            F.ceil(non_core_weight / self.block_weight).alias("stray_blocks"),
        )
        core_blocks = F.col("core_blocks")
        non_core_blocks = F.col("stray_blocks")
        in_core = F.col("root") == F.col("core")
        block = F.when(in_core, non_core_blocks + assign_block(core_blocks)).otherwise(
            assign_block(non_core_blocks)
        )
        star_members = salted_join(
            members, stars.filter(non_core_blocks > 0), ["pivot"], ["node"]
        )
        tiles = replicate_to_tiles(
            star_members,
            block,
            F.when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks),
        )
        return tiles.filter("low < high").select(
            "pivot", "low", "high", "block", "node", "root"
        )

    def _confirm(self, tile: pa.Table) -> Columns:
        """Verify unconnected candidates by exact Jaccard similarity and link each merged root to the lowest one."""
        tile = tile.sort_by("root")
        roots = tile["root"].combine_chunks().dictionary_encode()
        shingle_sets = tile["shingles"].combine_chunks()
        sizes, blocks = (tile[name].to_numpy() for name in ("size", "block"))
        half_keys = (
            tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        compare_order = (
            blocks if blocks.max() - blocks.min() > 1 else np.arange(len(tile))
        )
        shingles = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
        offsets = lengths_to_offsets(sizes)
        last_seen_row = np.full(len(shingles), -1)
        root_ids = roots.indices.to_numpy()
        root_labels = np.arange(len(roots.dictionary))
        for row in range(len(tile)):
            labels = root_labels[root_ids]
            candidates = np.flatnonzero(
                (labels != labels[row]) & (compare_order > compare_order[row])
            )
            candidates = candidates[
                (half_keys[candidates] == half_keys[row]).sum(axis=1) >= 2
            ]
            if len(candidates):
                last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
                is_shared = (
                    last_seen_row[
                        shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                    ]
                    == row
                )
                overlap = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                matches = candidates[
                    100 * overlap
                    >= self.min_percent * (sizes[row] + sizes[candidates] - overlap)
                ]
                merge_mask = np.zeros(len(root_labels), bool)
                merge_mask[labels[matches]] = merge_mask[labels[row]] = True
                root_labels[merge_mask[root_labels]] = merge_mask.argmax()
        relabeled = np.flatnonzero(root_labels != np.arange(len(root_labels)))
        return roots.dictionary.take(relabeled), roots.dictionary.take(
            root_labels[relabeled]
        )


def _select_pivots(stars: DataFrame) -> DataFrame:
    """Return each node's best-connected pivot (``hub``) and its ``closest`` pivot other than itself, if any."""
    return stars.groupBy("node").agg(
        F.expr("max(struct(reach, pivot)).pivot AS hub"),
        F.expr(
            "max(IF(pivot != node, struct(shared, reach, pivot), NULL)).pivot AS closest"
        ),
    )


def _filter_cross_component_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs with more than one ``root``."""
    root_bounds = F.min("root").alias("first"), F.max("root").alias("last")
    return join_totals(df, [key], ["node"], *root_bounds, having="first < last")
