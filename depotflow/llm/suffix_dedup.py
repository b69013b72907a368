"""Byte-level exact substring deduplication using sparse suffix arrays.

Each bucket gets two suffix arrays over its winnowed anchors: one for the text and one for the reversed
text. Two windows with their anchor at offset ``lead`` are equal if and only if they share a forward
interval whose longest common prefix (LCP) reaches the end of the window, and a reverse interval whose
LCP is at least ``lead``. This finds every duplicate while sorting only a small fraction of the suffixes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import combine_hashes, mix64, lengths_to_offsets
from depotflow.llm.frames import (
    Columns,
    document_key,
    map_text_batches,
    to_utf8_bytes,
    pack_row,
)
from depotflow.llm.stretches import SPANS_TYPE, RepeatFinder, flatten_spans
from depotflow.llm.suffix_sort import sort_suffixes
from depotflow.llm.texts import flatten_bytes, sliding_uint64, remove_spans


class SuffixArrays(RepeatFinder):
    """Byte-level repeat finder based on sparse suffix arrays."""

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_bytes(texts)

    def grams(self, symbols: np.ndarray) -> np.ndarray:
        return _hash_byte_ngrams(symbols, self.gram)

    def locate(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        return data, offsets[rows] + starts, offsets[rows] + ends

    def cut(self, text: Column, start: Column, length: Column) -> Column:
        return text.substr(start + 1, length)

    def match(
        self,
        texts: pa.Array,
        buckets: np.ndarray,
        leads: np.ndarray,
        window_counts: np.ndarray,
    ) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        anchors = offsets[:-1] + leads
        order, forward_lcp = sort_suffixes(
            data, anchors, offsets[1:] - anchors, buckets
        )
        reverse_order, reverse_lcp = sort_suffixes(
            data[::-1], len(data) - anchors, leads, buckets
        )
        reverse_rank = np.argsort(reverse_order)[order]

        is_duplicate = np.zeros(window_counts.sum(), bool)
        mask_base = (lengths_to_offsets(window_counts)[:-1] + leads)[order]
        max_lead = leads[order]
        min_lead = (leads - window_counts + 1)[order]
        for lead in range(min_lead.min(), max_lead.max() + 1):
            ranks = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
            forward_intervals = np.cumsum(forward_lcp < self.window - lead)
            reverse_intervals = np.cumsum(reverse_lcp < lead)
            interval_keys = (
                forward_intervals[ranks] << 32 | reverse_intervals[reverse_rank[ranks]]
            )
            _, group_ids, group_sizes = np.unique(
                interval_keys, return_inverse=True, return_counts=True
            )
            is_duplicate[mask_base[ranks] - lead] = group_sizes[group_ids] > 1
        return is_duplicate


def _hash_byte_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    n_ngrams = max(len(data) - size + 1, 0)
    if size <= 8:
        return mix64(sliding_uint64(data)[:n_ngrams] << np.uint64(64 - 8 * size))
    half_size = (size + 1) // 2
    half_hashes = _hash_byte_ngrams(data, half_size)
    return combine_hashes(
        half_hashes[:n_ngrams], half_hashes[size - half_size :][:n_ngrams]
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    anchor_bytes: int = 64,
    bucket_rows: int = 1024,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every UTF-8 byte in a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Matches may overlap but never cross document boundaries. All occurrences are removed, including the
    first and those within a single document, so no tie-breaking is needed. Duplicate rows count as
    separate occurrences.

    Returns each row of ``docs`` (``doc_id``, ``text`` and any other columns) with ``text`` replaced by the
    ``kept`` bytes, plus ``n_bytes``, ``n_removed`` and the maximal removed ``spans``. Existing columns with
    these names are overwritten. A span can start or end inside a multi-byte character; ``whole_characters``
    removes the rest of that character too, so that ``kept`` is valid UTF-8. Null text is treated as empty,
    IDs may be null or duplicated, long texts are never truncated, and empty input produces empty output.
    """
    spans = SuffixArrays(
        min_bytes, min(anchor_bytes, min_bytes), bucket_rows
    ).repeated_spans(docs)
    keyed_df = docs.select(
        pack_row(docs, "text", "kept", "n_bytes", "n_removed", "spans"),
        document_key(),
        to_utf8_bytes(),
    )
    joined_df = keyed_df.join(spans, "doc", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    schema = f"kept binary, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}"
    dedup_batch = partial(_remove_duplicate_spans, whole_characters=whole_characters)
    return map_text_batches(joined_df, dedup_batch, schema, ["row"]).select(
        "row.*", "kept", "n_bytes", "n_removed", "spans"
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, whole_characters: bool) -> Columns:
    (data, offsets), (rows, starts, ends) = flatten_bytes(batch["text"]), flatten_spans(
        batch["spans"]
    )
    starts = offsets[rows] + starts
    ends = offsets[rows] + ends
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
        starts[1:] = np.maximum(starts[1:], ends[:-1])
    n_removed = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
    return (
        batch["row"],
        remove_spans(data, offsets, starts, ends),
        np.diff(offsets),
        n_removed,
        batch["spans"],
    )
