"""Pack token ids into memory-mappable training shards using best-fit-decreasing bin packing.

Each task tokenises its own documents and packs them one shard at a time, so no shuffle is needed.
A shard consists of two NumPy files:

``<shard>.ids.npy``
    A matrix with one sequence per row, padded with the end-of-document id.
``<shard>.segments.npz``
    ``position_ids``, a matrix whose positions reset to 0 for each piece, and ``cu_seqlens``, the
    cumulative piece lengths of every row, starting at 0. The entries for row ``r`` are
    ``cu_seqlens[cu_offsets[r]:cu_offsets[r + 1]]``; positions beyond the last entry are padding.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from depotflow.folder import AppendOnlyFolder
from depotflow.llm.arrays import lengths_to_offsets, run_start_mask
from depotflow.llm.frames import Columns, map_arrow_batches, materialize, to_utf8_bytes
from depotflow.llm.texts import split_batches
from depotflow.llm.tokens import Vocabulary, cut
from depotflow.task_files import TaskFolder


class CapacityTree:
    """Indexes open bins by free space, using a segment tree that stores the maximum of each subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and free space, or None if no bin fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        subtree_max = free_space if self._bins[free_space] else 0
        while node and self._greatest[node] != subtree_max:
            self._greatest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._greatest[node ^ 1])


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin and offset assigned to each piece. Pieces of equal length are placed in input order."""
    tree, num_bins = CapacityTree(capacity), 0
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_id, free_space = tree.take_tightest(lengths[piece]) or (num_bins, capacity)
        bins[piece], offsets[piece], num_bins = (
            bin_id,
            capacity - free_space,
            max(num_bins, bin_id + 1),
        )
        tree.add(bin_id, free_space - lengths[piece])
    return bins, offsets


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    shard_tokens: int = 8 << 20,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``), write the shards to a new ``folder`` and return the manifest.

    The manifest, also written to ``<folder>/manifest``, has one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``shard``, ``row`` and ``offset``. Only shards listed in the manifest are valid,
    since a lost executor can leave orphaned files.

    Only documents longer than ``capacity`` tokens are split. No tokens are dropped; the last piece holds
    the remainder. A null or empty text produces just the end-of-document id. Every row is written, even
    if its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input produces no shards
    and an empty manifest.
    """
    AppendOnlyFolder(docs.sparkSession, folder).create()
    output_folder = TaskFolder.at(docs.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_index, (doc_ids, token_ids, doc_lengths) in enumerate(
            _tokenize_into_shards(batches, vocabulary, shard_tokens)
        ):
            doc_indices, pieces, starts, lengths = cut(
                doc_lengths, capacity, short_first=False
            )
            rows, offsets = best_fit_decreasing(lengths.tolist(), capacity)
            # Include a content hash in the name so another task attempt never overwrites a shard with different data.
            content_hash = blake2b(doc_lengths, digest_size=8)
            content_hash.update(token_ids)
            shard_name = f"{TaskContext.get().partitionId():06}-{shard_index:03}-{content_hash.hexdigest()}"
            for suffix, data in _serialize_shard(
                token_ids, lengths, rows, offsets, capacity, vocabulary.end_id
            ):
                output_folder.write(shard_name + suffix, data)
            yield doc_ids.take(doc_indices), pieces, starts, lengths, [
                shard_name
            ] * len(rows), rows, offsets

    schema = "piece int, start bigint, length bigint, shard string, row bigint, offset bigint"
    return materialize(
        map_arrow_batches(
            docs.select("doc_id", to_utf8_bytes()), write_partition, schema, ["doc_id"]
        ),
        f"{folder}/manifest",
    )


def _tokenize_into_shards(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and per-document token counts of each shard."""
    batches = split_batches(batches, "text", min(shard_tokens, 2 << 20))
    while True:
        doc_ids, token_ids, doc_lengths = [], [], []
        for batch in batches:
            encoded, offsets = vocabulary.encode(batch["text"])
            # Copy the ids, since a slice would keep the whole batch of texts in memory.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            token_ids.append(encoded.astype(vocabulary.id_type))
            doc_lengths.append(np.diff(offsets))
            if sum(map(len, token_ids)) >= shard_tokens:
                break
        if not token_ids:
            return
        token_ids = np.concatenate(token_ids)
        yield pa.concat_arrays(doc_ids), token_ids, np.concatenate(doc_lengths)


def _serialize_shard(
    token_ids: np.ndarray,
    lengths: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    pad_id: int,
) -> Iterator[tuple[str, memoryview]]:
    matrix = np.full((rows.max() + 1, capacity), pad_id, token_ids.dtype)
    position_range = np.arange(capacity, dtype=np.min_scalar_type(capacity - 1))
    position_ids = np.zeros(matrix.shape, position_range.dtype)
    for row, offset, start, length in zip(
        *(
            values.tolist()
            for values in (rows, offsets, lengths_to_offsets(lengths), lengths)
        )
    ):
        matrix[row, offset : offset + length] = token_ids[start : start + length]
        position_ids[row, offset : offset + length] = position_range[:length]
    np.save(stream := io.BytesIO(), matrix)
    yield ".ids.npy", stream.getbuffer()

    order = np.lexsort([offsets, rows])
    cu_seqlens = np.insert(
        (offsets + lengths)[order], np.flatnonzero(run_start_mask(rows[order])), 0
    ).astype("<i4")
    segments = {
        "position_ids": position_ids,
        "cu_seqlens": cu_seqlens,
        "cu_offsets": lengths_to_offsets(np.bincount(rows) + 1),
    }
    np.savez_compressed(stream := io.BytesIO(), **segments)
    yield ".segments.npz", stream.getbuffer()
