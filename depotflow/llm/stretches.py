"""Partition a corpus into small buckets that co-locate identical windows, for the two exact deduplicators.

A text is a sequence of symbols (words or bytes). Each sliding window selects its minimizer, the n-gram
with the lowest hash, as its *anchor* (winnowing; Schleimer et al., 2003). The selection depends only
on the window's own symbols, so identical windows have the same anchor at the same *lead*, the anchor's
offset from the window start. A *stretch* is a run of consecutive windows that share an anchor.

The first shuffle contains only anchors. Text is then fetched for anchors that occur more than once,
and each deduplicator's matcher compares the stretches within each bucket.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import (
    common_prefix_lengths,
    merge_spans,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_start_mask,
    find_true_runs,
)
from depotflow.llm.frames import (
    Columns,
    Materializer,
    document_key,
    map_arrow_batches,
    map_text_batches,
    materialize,
    get_shuffle_partitions,
    to_utf8_bytes,
    workspace,
)
from depotflow.llm.texts import split_batches, extract_substrings
from depotflow.operators.joins import join_totals

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_STRETCH_COLUMNS = ("bucket", "lead", "windows", "text", "copies", "doc", "start")
_SPLIT_FANOUT = 4
_WINDOW_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class RepeatFinder(ABC):
    """Base class for finding all duplicate windows. ``gram`` and ``bucket_rows`` affect only performance."""

    window: int
    gram: int
    bucket_rows: int

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window or self.bucket_rows < 1:
            raise ValueError(
                "need 1 <= gram <= window, and buckets of at least one row"
            )

    @abstractmethod
    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols of all texts as a flat integer array, and the offsets of the text boundaries."""

    @abstractmethod
    def grams(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash of every n-gram of ``gram`` symbols."""

    @abstractmethod
    def locate(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte buffer of all texts, and the start and end byte offsets of the given symbol spans."""

    @abstractmethod
    def cut(self, text: Column, start: Column, length: Column) -> Column:
        """Slice ``length`` symbols from zero-based ``start``, normalized so that equal symbols have equal bytes."""

    @abstractmethod
    def match(
        self,
        texts: pa.Array,
        buckets: np.ndarray,
        leads: np.ndarray,
        window_counts: np.ndarray,
    ) -> np.ndarray:
        """Flag each window of each stretch that also occurs at the same lead in another stretch of its bucket."""

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return the maximal symbol ``spans`` covered by duplicate windows, for each candidate ``doc``."""
        spark = docs.sparkSession
        texts = docs.select(document_key(), to_utf8_bytes())
        with workspace(spark) as materializer:
            schema = "doc binary, bucket bigint, start int, lead int, windows int, copies bigint"
            seeds = materializer(map_arrow_batches(texts, self._seeds, schema))
            aggregates = F.count("*").alias("size"), F.sum("copies").alias("seen")
            candidates = materializer(
                join_totals(
                    seeds, ["bucket"], ["doc", "start"], *aggregates, having="seen > 1"
                ).drop("seen")
            )
            stretches = self._in_small_buckets(
                materializer(self._fetch(texts, candidates)), materializer
            )

            partitioned_df = stretches.repartition(
                get_shuffle_partitions(spark), "bucket"
            ).sortWithinPartitions("bucket")
            unique_ranges = map_arrow_batches(
                partitioned_df, self._unmatched, "doc binary, start bigint, end bigint"
            )
            candidate_ranges = candidates.selectExpr(
                "doc", "bigint(start) AS start", "start + copies * windows AS end"
            )
            # Swapping the start and end of a unique range subtracts it from the candidate range that contains it.
            ranges = candidate_ranges.union(unique_ranges.select("doc", "end", "start"))
            ranges = ranges.groupBy("doc").agg(
                F.collect_set(F.struct("start", "end")).alias("marks")
            )
            return materialize(
                map_arrow_batches(
                    ranges, partial(map, self._cover), f"doc binary, spans {SPANS_TYPE}"
                )
            )

    def _seeds(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text", _WINDOW_BATCH_SIZE):
            symbols, offsets = self.symbols(batch["text"])
            # Only a batch that holds a single oversized text needs more than one chunk.
            for chunk_start in range(0, len(symbols), _WINDOW_BATCH_SIZE):
                chunk_end = chunk_start + _WINDOW_BATCH_SIZE + self.window - 1
                yield self._winnow(
                    batch["doc"], symbols[chunk_start:chunk_end], offsets - chunk_start
                )

    def _winnow(
        self, doc_keys: pa.Array, symbols: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        """Return one seed per stretch.

        Consecutive identical stretches, as in periodic text, are collapsed into one seed with a ``copies`` count.
        """
        gram_hashes = self.grams(symbols)
        anchors = _find_minimizers(gram_hashes, self.window - self.gram + 1)
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[np.clip(offsets, 0, len(anchors))] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        window_counts = (
            np.minimum(boundaries[1:], offsets[rows + 1] - self.window + 1)
            - boundaries[:-1]
        )
        rows = rows[window_counts > 0]
        starts = boundaries[:-1][window_counts > 0]
        window_counts = window_counts[window_counts > 0]
        buckets = gram_hashes[anchors[starts]].view(np.int64)
        leads = anchors[starts] - starts

        is_run_start = run_start_mask(rows, buckets, leads, window_counts)
        candidates = np.flatnonzero(~is_run_start)
        lengths = window_counts[candidates] + self.window - 1
        is_run_start[candidates] = (
            common_prefix_lengths(
                symbols, starts[candidates - 1], starts[candidates], lengths
            )
            < lengths
        )
        seed_idx = np.flatnonzero(is_run_start)
        rows = rows[seed_idx]
        copies = np.diff(seed_idx, append=len(is_run_start))
        return (
            doc_keys.take(rows),
            buckets[seed_idx],
            starts[seed_idx] - offsets[rows],
            leads[seed_idx],
            window_counts[seed_idx],
            copies,
        )

    def _fetch(self, texts: DataFrame, seeds: DataFrame) -> DataFrame:
        """Join seeds to their documents and extract the text of each seed's stretch."""
        fields = ("bucket", "start", "lead", "windows", "copies", "size")

        def extract_stretches(batch: pa.RecordBatch) -> Columns:
            rows = lengths_to_run_ids(batch["seeds"].value_lengths().to_numpy())
            flat_seeds = batch["seeds"].flatten()
            starts = flat_seeds.field("start").to_numpy()
            ends = starts + flat_seeds.field("windows").to_numpy() + self.window - 1
            stretches = extract_substrings(
                *self.locate(batch["text"], rows, starts, ends)
            )
            return batch["doc"].take(rows), *flat_seeds.flatten(), stretches

        seeds_by_doc = seeds.groupBy("doc").agg(
            F.collect_set(F.struct(*fields)).alias("seeds")
        )
        schema = "doc binary, bucket bigint, start int, lead int, windows int, copies bigint, size bigint, text binary"
        return map_text_batches(
            texts.join(seeds_by_doc, "doc"), extract_stretches, schema
        )

    def _in_small_buckets(
        self, stretches: DataFrame, materializer: Materializer
    ) -> DataFrame:
        """Reduce skew by repeatedly deduplicating and splitting buckets that exceed ``bucket_rows``."""
        is_small = F.col("size") <= self.bucket_rows
        small_df = stretches.filter(is_small).select(*_STRETCH_COLUMNS)
        oversized_df = stretches.filter(~is_small)
        band_width = self.window - self.gram + 1
        while not oversized_df.isEmpty():
            deduped_df = oversized_df.groupBy("bucket", "lead", "windows", "text").agg(
                F.sum("copies").alias("copies"),
                F.min(F.struct("doc", "start")).alias("first"),
            )
            deduped_df = materializer(
                deduped_df.select("*", "first.*").select(*_STRETCH_COLUMNS)
            )
            if band_width == 1:
                return small_df.union(deduped_df)
            sized_df = materializer(
                join_totals(
                    deduped_df, ["bucket"], ["doc", "start"], F.count("*").alias("size")
                )
            )
            band_width = -(-band_width // _SPLIT_FANOUT)
            small_df = small_df.union(
                sized_df.filter(is_small).select(*_STRETCH_COLUMNS)
            )
            oversized_df = self._split(sized_df.filter(~is_small), band_width)
        return small_df

    def _split(self, stretches: DataFrame, band_width: int) -> DataFrame:
        """Split each stretch into bands of ``band_width`` leads and rebucket each band by the text its windows share.

        Windows in narrower bands share more text; a band of width one is bucketed by its entire window.
        """
        text = F.col("text")
        lead = F.col("lead")
        band = F.col("band")
        min_lead = lead - F.col("windows") + 1
        band_max = F.least(lead, band + band_width - 1)
        band_min = F.greatest(min_lead, band)
        return stretches.withColumn(
            "band",
            F.explode(
                F.sequence(min_lead - min_lead % band_width, lead, F.lit(band_width))
            ),
        ).withColumns(
            {
                "bucket": F.xxhash64(
                    "bucket",
                    band,
                    self.cut(text, lead - band, F.lit(self.window - band_width + 1)),
                ),
                "text": self.cut(
                    text, lead - band_max, band_max - band_min + self.window
                ),
                "start": F.col("start") + lead - band_max,
                "lead": band_max,
                "windows": band_max - band_min + 1,
            }
        )

    def _unmatched(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the ranges of windows that occur only once.

        Reporting unique rather than duplicate ranges means merged stretches need not track their source documents.
        """
        for batch in _align_batches_to_buckets(split_batches(batches, "text", 1 << 21)):
            buckets, leads, window_counts = (
                np.asarray(batch[name], np.int64)
                for name in ("bucket", "lead", "windows")
            )
            is_single_copy = np.repeat(batch["copies"].to_numpy() == 1, window_counts)
            rows, starts, ends = find_true_runs(
                is_single_copy
                & ~self.match(batch["text"], buckets, leads, window_counts),
                window_counts,
            )
            stretch_starts = batch["start"].to_numpy()[rows]
            yield batch["doc"].take(
                rows
            ), stretch_starts + starts, stretch_starts + ends

    def _cover(self, batch: pa.RecordBatch) -> Columns:
        """Subtract each document's unique window ranges from its candidate ranges and return the symbol spans covered."""
        ranges = batch["marks"].flatten()
        row_offsets = (
            lengths_to_run_ids(batch["marks"].value_lengths().to_numpy()) << 32
        )
        starts, ends = (
            np.sort(row_offsets + field.to_numpy()) for field in ranges.flatten()
        )
        starts, ends = merge_spans(
            starts[starts < ends], ends[starts < ends] + self.window - 1
        )
        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
        )
        offsets = lengths_to_offsets(np.bincount(starts >> 32, minlength=len(batch)))
        return batch["doc"], pa.ListArray.from_arrays(offsets, spans)


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        lengths_to_run_ids(spans.value_lengths().fill_null(0).to_numpy()),
        starts,
        ends,
    )


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by bucket so that no bucket spans two batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield batch[:last_bucket_start]
        pending = batch[last_bucket_start:]
    if pending is not None:
        yield pending
