"""Word-level exact substring deduplication using seed-and-extend matching.

Documents are joined on their winnowed anchors. Each seed is compared with a pivot seed that has the
same anchor, and the match is extended word by word in both directions; it is a duplicate if it reaches
the window length. Seeds that diverge from their pivot at the same word are regrouped and compared
again, which finds every duplicate without an all-pairs comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import (
    ngram_hashes,
    common_prefix_lengths,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from depotflow.llm.frames import (
    Columns,
    document_key,
    map_text_batches,
    to_utf8_bytes,
    pack_row,
)
from depotflow.llm.stretches import SPANS_TYPE, RepeatFinder, flatten_spans
from depotflow.llm.texts import Words, flatten_bytes, remove_spans


class SeedAndExtend(RepeatFinder):
    """Word-level repeat finder that ignores differences in whitespace."""

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        return words.hashes(), words.offsets

    def grams(self, symbols: np.ndarray) -> np.ndarray:
        return ngram_hashes(symbols, self.gram)

    def locate(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words.of(texts)
        return (
            words.data,
            words.starts[words.offsets[rows] + starts],
            words.ends[words.offsets[rows] + ends - 1],
        )

    def cut(self, text: Column, start: Column, length: Column) -> Column:
        words = F.split(text.cast("string"), r"[ \t-\r]+")
        return F.array_join(F.slice(words, start + 1, length), " ").cast("binary")

    def match(
        self,
        texts: pa.Array,
        buckets: np.ndarray,
        leads: np.ndarray,
        window_counts: np.ndarray,
    ) -> np.ndarray:
        words = Words.of(texts)
        word_ids = words.strings().dictionary_encode().indices.to_numpy()
        is_duplicate = np.zeros(window_counts.sum(), bool)
        # A seed represents its windows with leads in [min_lead, max_lead]. A window's mask index is mask_base - lead.
        group_ids = buckets
        anchors = words.offsets[:-1] + leads
        mask_base = lengths_to_offsets(window_counts)[:-1] + leads
        min_lead = leads - window_counts + 1
        max_lead = leads
        while len(group_ids):
            is_pivot = run_start_mask(group_ids)
            seed = np.flatnonzero(~is_pivot)
            pivot = np.flatnonzero(is_pivot)[np.cumsum(is_pivot)[seed] - 1]
            max_left = np.minimum(max_lead[seed], max_lead[pivot])
            max_right = self.window - np.maximum(min_lead[seed], min_lead[pivot])
            left = common_prefix_lengths(
                word_ids[::-1],
                len(word_ids) - anchors[seed],
                len(word_ids) - anchors[pivot],
                max_left,
            )
            right = common_prefix_lengths(
                word_ids, anchors[seed], anchors[pivot], max_right
            )

            is_match = left + right >= self.window
            for side in (seed, pivot):
                is_duplicate[
                    concat_ranges(
                        mask_base[side[is_match]] - left[is_match],
                        (left + right - self.window + 1)[is_match],
                    )
                ] = True

            # Every remaining window contains the word just before the match or, failing that, the word just after it.
            seed = np.tile(seed, 2)
            pivot = np.tile(pivot, 2)
            mismatch_offset = np.concatenate([-left - 1, right])
            min_lead = np.maximum(
                min_lead[seed], np.concatenate([left + 1, np.zeros_like(left)])
            )
            right_max_lead = np.minimum(left, self.window - right - 1)
            max_lead = np.minimum(
                max_lead[seed],
                np.concatenate([np.full_like(left, self.window), right_max_lead]),
            )
            remaining = np.flatnonzero(min_lead <= max_lead)
            keys = np.stack(
                [
                    word_ids[anchors[seed[remaining]] + mismatch_offset[remaining]],
                    mismatch_offset[remaining],
                    pivot[remaining],
                ]
            )
            order = np.lexsort(keys)
            group_ids = np.cumsum(run_start_mask(*keys[:, order]))
            remaining = remaining[order]
            anchors = anchors[seed[remaining]]
            mask_base = mask_base[seed[remaining]]
            min_lead = min_lead[remaining]
            max_lead = max_lead[remaining]
        return is_duplicate


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int = 14,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the
    first and those within a single document, so no tie-breaking is needed. Duplicate rows count as
    separate occurrences.

    Returns each row of ``docs`` (``doc_id``, ``text`` and any other columns) with the remaining ``text``
    in its original spacing, plus ``n_words``, ``n_removed`` and the maximal removed ``spans`` as word
    offsets. Existing columns with these names are overwritten. Null text becomes an empty string, IDs
    may be null or duplicated, long texts are never truncated, and empty input produces empty output.
    """
    spans = SeedAndExtend(
        min_words, min(anchor_words, min_words), bucket_rows
    ).repeated_spans(docs)
    keyed_df = docs.select(
        pack_row(docs, "text", "n_words", "n_removed", "spans"),
        document_key(),
        to_utf8_bytes(),
    )
    joined_df = keyed_df.join(spans, "doc", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    schema = f"text string, n_words bigint, n_removed bigint, spans {SPANS_TYPE}"
    return map_text_batches(joined_df, _remove_duplicate_spans, schema, ["row"]).select(
        "row.*", "text", "n_words", "n_removed", "spans"
    )


def _remove_duplicate_spans(batch: pa.RecordBatch) -> Columns:
    words, (rows, starts, ends) = Words.of(batch["text"]), flatten_spans(batch["spans"])
    first_word = words.offsets[rows] + starts
    last_word = words.offsets[rows] + ends - 1
    deduped_text = remove_spans(
        *flatten_bytes(batch["text"]), words.starts[first_word], words.ends[last_word]
    )
    n_removed = np.bincount(rows, ends - starts, len(batch))
    return (
        batch["row"],
        deduped_text.view(pa.string()),
        words.counts,
        n_removed.astype(np.int64),
        batch["spans"],
    )
