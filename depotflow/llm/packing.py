"""Sequence packing of tokenised documents using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, which
has at most ``capacity`` entries regardless of corpus size. The result matches that of a single global
packer. Each task numbers its own pieces of each length, so only counts need to be shuffled to compute
global ranks, and a piece's rank determines its placement.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.arrays import lengths_to_offsets
from depotflow.llm.frames import (
    Columns,
    map_arrow_batches,
    materialize,
    to_utf8_bytes,
    pack_row,
)
from depotflow.llm.texts import to_binary_array, split_batches
from depotflow.llm.tokens import Vocabulary, cut

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenise documents into ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (32-bit little-endian).

    Only documents longer than ``capacity`` tokens are split. No tokens are dropped, and the first piece
    holds the remainder. A null or empty text yields only the end token. Every row produces its own
    pieces, even if its id is null or duplicated. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = vocabulary.encode(batch["text"])
        row_ids, pieces, starts, lengths = cut(
            np.diff(offsets), capacity, short_first=True
        )
        return (
            batch["doc_id"].take(row_ids),
            pieces,
            starts,
            lengths,
            to_binary_array(token_ids.astype("<u4"), lengths_to_offsets(lengths)),
        )

    texts = docs.select("doc_id", to_utf8_bytes())
    schema = "piece int, start bigint, length bigint, token_ids binary"
    return map_arrow_batches(
        texts,
        lambda batches: map(encode_batch, split_batches(batches, "text", 2 << 20)),
        schema,
        ["doc_id"],
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern, as piece counts by length, and the number of bins that use it.

    A bin is filled greedily, longest piece first. If it holds more than one piece, the shortest is then
    replaced by the two unpacked pieces that best fill the free space, until this no longer improves the fill.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    while counts.any():
        remaining, free_space = counts.copy(), capacity
        while len(fitting_lengths := np.flatnonzero(remaining[: free_space + 1])):
            num_packed = min(
                remaining[fitting_lengths[-1]], free_space // fitting_lengths[-1]
            )
            remaining[fitting_lengths[-1]] -= num_packed
            free_space -= num_packed * fitting_lengths[-1]
        while free_space and (counts - remaining).sum() > 1:
            shortest = np.flatnonzero(counts - remaining)[0]
            pair = _find_best_fit_pair(remaining, free_space + shortest)
            if sum(pair) <= shortest:
                break
            np.add.at(remaining, [shortest, *pair], [1, -1, -1])
            free_space -= sum(pair) - shortest
        pattern = counts - remaining
        lengths = np.flatnonzero(pattern)
        num_bins = int((counts[lengths] // pattern[lengths]).min())
        counts -= num_bins * pattern
        yield Counter(dict(zip(lengths.tolist(), pattern[lengths].tolist()))), num_bins


def _find_best_fit_pair(counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum that fits. Ties go to the most even pair, to save short pieces."""
    lengths = np.repeat(np.arange(len(counts)), np.minimum(counts, 2))
    longer_idx = np.searchsorted(lengths, free_space - lengths, "right") - 1
    shorter_idx = np.flatnonzero(longer_idx > np.arange(len(lengths)))[::-1]
    if not len(shorter_idx):
        return ()
    best_idx = shorter_idx[
        np.argmax(lengths[shorter_idx] + lengths[longer_idx[shorter_idx]])
    ]
    return lengths[best_idx], lengths[longer_idx[best_idx]]


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row of ``pieces`` a zero-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps.

    Only ``length`` is read; ``ValueError`` is raised unless it is between 1 and ``capacity``. Rows of
    equal length, including duplicates, get distinct positions in arbitrary order. Other columns pass
    through unless they share a name with an output column, and empty input returns an empty DataFrame.
    """
    rows = pieces.select(
        pack_row(pieces, "sequence_id", "offset"), F.col("length").cast("bigint")
    )
    # Materialize these nondeterministic ids with their rows, so that a later task retry gives the same placement.
    id_columns = {
        "task": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    rows = materialize(rows.sortWithinPartitions("length").withColumns(id_columns))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    if None in (histogram := dict(rows.groupBy(valid_length).count().collect())):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    placements = pieces.sparkSession.createDataFrame(
        _plan_placements(histogram, capacity)
    )

    # Rank full pieces separately: their one count per task can be broadcast even when the other counts cannot.
    is_full = F.col("length") == capacity
    joined = (
        _ranked(rows.filter(is_full))
        .union(_ranked(rows.filter(~is_full)))
        .join(F.broadcast(placements), "length")
    )
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def _ranked(df: DataFrame) -> DataFrame:
    """Add each row's ``rank`` within its ``length``, assuming consecutive serials per ``task`` and length.

    Materializing the counts gives Spark their size, so it can broadcast them if they are small. Otherwise
    the rows are shuffled by length and task, which still avoids skew from a common length.
    """
    task_counts = df.groupBy("length", "task").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("size")
    rank_offsets = materialize(
        task_counts.select(
            "length", "task", (preceding_count - F.col("first")).alias("shift")
        )
    )
    return df.join(rank_offsets, ["length", "task"]).selectExpr(
        "row", "length", "serial + shift AS rank"
    )


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map each length's rank ranges to runs of same-pattern sequences. The table size depends only on ``capacity``."""
    placements = []
    next_rank = defaultdict(int)
    sequence_id = 0
    for pattern, num_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_bin * num_bins,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )
