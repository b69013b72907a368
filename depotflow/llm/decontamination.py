"""Benchmark contamination detection using a positional inverted index of the training corpus.

The index is partitioned by document: each *segment* covers a few megabytes of whole documents,
whose words share one position sequence. This keeps posting lists short even for the most frequent
terms, avoids a shuffle at build time, and lets every phrase be resolved within a single segment.

A search starts from each window's two rarest terms, its *probe*. Their short posting lists are intersected
in every segment, and the remaining lists are fetched only where the two occur at the expected distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.folder import literal_path
from depotflow.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    lengths_to_run_ids,
    slices_by_size,
    concat_ranges,
)
from depotflow.llm.frames import (
    Columns,
    digest,
    document_key,
    map_cogroups,
    map_groups,
    map_arrow_batches,
    materialize,
    bloom_prefilter,
    extract_terms,
    get_type_string,
    to_utf8_bytes,
    workspace,
)
from depotflow.llm.texts import (
    to_binary_array,
    flatten_bytes,
    dictionary_encode_terms,
    split_batches,
)

_INDEX_SCHEMA = "segment bigint, base bigint, n_words bigint, term string, gaps binary"
_LOW, _NOWHERE = 0xFFFFFFFF, 1 << 31

# Grouping key: each group holds one segment and the windows of one block of items.
_BLOCK_KEY = ("segment", "block")
# A probe is a window's rarest term, its second rarest term, and the word offset from the first to the second.
_PROBE_COLUMNS = ("block", "term", "partner", "shift")


@dataclass(frozen=True)
class PositionalIndex:
    """Positional inverted index stored as one table, with a row per document and a row per (segment, term).

    A term is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
    """

    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, segment_bytes: int = 4 << 20
    ) -> PositionalIndex:
        """Index every word of ``docs`` (``doc_id``, ``text``) into a new folder, by default in shared scratch space."""

        def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                split_batches(batches, "text", segment_bytes), first_segment
            ):
                yield from _build_postings(segment, batch)

        texts = docs.select("doc_id", document_key(), to_utf8_bytes())
        return cls(
            materialize(
                map_arrow_batches(
                    texts, index_partition, _INDEX_SCHEMA, ["doc_id", "doc"]
                ),
                folder,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        return cls(spark.read.parquet(literal_path(folder)))

    @property
    def documents(self) -> DataFrame:
        """One row per indexed document. ``base``, the position of its first word, is unique within a ``segment``."""
        return self.entries.filter("base IS NOT NULL").select(
            "segment", "base", "n_words", "doc_id", "doc"
        )

    @property
    def postings(self) -> DataFrame:
        """Posting lists per ``segment`` and ``term``: ``n_words`` positions as little-endian 32-bit ``gaps``."""
        return self.entries.filter("term IS NOT NULL").select(
            "segment", "term", "n_words", "gaps"
        )

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Match windows of ``items`` (``item_id``, ``text``), returning ``doc_id``, ``item_id``, ``start`` and ``end``.

        A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches
        where its words appear in order with at most ``slop`` intervening words; 0 requires an exact
        phrase match. An item's matches in a document are merged into maximal word spans.

        Items are never collected to the driver. Regardless of their number, the postings are scanned three
        times: for term frequencies, probe terms and the remaining terms. Each task receives at most
        roughly ``block_bytes`` of items.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "need a window of at least one word, and a slop that is not negative"
            )
        with workspace(items.sparkSession) as stage:
            num_blocks = (
                items.select(to_utf8_bytes())
                .agg(F.sum(F.length("text") + 16))
                .first()[0]
                or 0
            ) // block_bytes + 1
            windows = stage(
                self._windows(items, window).withColumn(
                    "block", F.pmod(F.hash("item"), F.lit(num_blocks))
                )
            )
            candidates = self._leads(windows, slop).join(windows, list(_PROBE_COLUMNS))
            candidates = stage(
                candidates.select(*_BLOCK_KEY, "item", "item_id", "terms")
            )

            query_terms = candidates.select(
                *_BLOCK_KEY, F.explode("terms").alias("term")
            )
            postings = bloom_prefilter(
                bloom_prefilter(self.postings, candidates, "segment"),
                query_terms,
                "segment",
                "term",
            )
            postings = postings.join(
                query_terms.distinct().hint("shuffle_hash"), ["segment", "term"]
            ).drop("n_words")
            documents = self.documents.join(
                candidates.select(*_BLOCK_KEY).distinct(), "segment"
            ).drop("doc")
            id_fields = f"doc_id {get_type_string(documents, 'doc_id')}, item_id {get_type_string(items, 'item_id')}"
            schema = (
                f"{id_fields}, start bigint, end bigint, segment bigint, base bigint"
            )
            return materialize(
                map_cogroups(
                    [documents, postings, candidates],
                    _BLOCK_KEY,
                    partial(_find_matches, slop=slop),
                    schema,
                )
            )

    def _windows(self, items: DataFrame, window: int) -> DataFrame:
        """Return the ``terms`` and probe of each ``item`` window, skipping windows with a term not in the corpus."""
        items = items.select(
            "item_id",
            digest("item_id", "text").alias("item"),
            extract_terms("text").alias("terms"),
        )
        width = F.least(F.size("terms"), F.lit(window)).alias("width")
        words = items.dropDuplicates(["item"]).select("item", "item_id", width, "terms")
        words = words.select(
            "item", "item_id", "width", F.posexplode("terms").alias("place", "term")
        )
        postings_by_term = bloom_prefilter(
            self.postings, items.select(F.explode("terms").alias("term")), "term"
        ).groupBy("term")
        window_spec = (
            Window.partitionBy("item").orderBy("place").rangeBetween(0, window - 1)
        )
        return (
            words.join(postings_by_term.agg(F.sum("n_words").alias("count")), "term")
            .withColumn(
                "words",
                F.collect_list(F.struct("count", "place", "term")).over(window_spec),
            )
            .filter("size(words) = width")
            .withColumn("rarest", F.slice(F.sort_array("words"), 1, 2))
            .selectExpr(
                "item",
                "item_id",
                "words.term AS terms",
                "rarest[0].term AS term",
                "element_at(rarest, -1).term AS partner",
                "element_at(rarest, -1).place - rarest[0].place AS shift",
            )
        )

    def _leads(self, windows: DataFrame, slop: int) -> DataFrame:
        """Pair each probe with every candidate ``segment`` where its two terms occur at the expected distance."""
        probe_terms = windows.selectExpr(
            "block",
            "stack(2, term, struct(partner, shift), partner, NULL) AS (term, probe)",
        )
        probes = probe_terms.groupBy("block", "term").agg(
            F.collect_set("probe").alias("probes")
        )
        postings = bloom_prefilter(self.postings, probe_terms, "term").join(
            probes, "term"
        )
        schema = "segment bigint, block int, term string, partner string, shift int"
        return map_groups(
            postings, _BLOCK_KEY, partial(_build_probes, slop=slop), schema
        )


def _build_postings(segment: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    terms, term_ids, word_counts = dictionary_encode_terms(batch["text"])
    # Skip one position after each document so that bases are unique and spans never merge across documents.
    bases = lengths_to_offsets(word_counts + 1)[:-1]
    nulls = pa.nulls(len(batch))
    yield batch["doc_id"], batch["doc"], np.full(
        len(batch), segment
    ), bases, word_counts, nulls, nulls

    positions = np.sort(term_ids << 32 | concat_ranges(bases, word_counts)) & _LOW
    offsets = lengths_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    nulls = pa.nulls(len(terms))
    gaps = to_binary_array(gaps.astype("<u4"), offsets)
    yield nulls, nulls, np.full(len(terms), segment), nulls, np.diff(
        offsets
    ), terms, gaps


class _PostingLists:
    """A subset of one segment's posting lists, decoded, with a trailing empty list for missing terms."""

    def __init__(self, postings: pa.Table):
        self._terms, (data, byte_offsets) = postings["term"], flatten_bytes(
            postings["gaps"]
        )
        prefix_sums = lengths_to_offsets(data.view("<u4"))
        self.offsets = byte_offsets // 4
        self.sizes = np.append(np.diff(self.offsets), 0)
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.offsets], self.sizes
        )
        self._keys = np.append(
            lengths_to_run_ids(self.sizes) << 32 | self.positions, 1 << 62
        )

    def numbers(self, terms: pa.Array) -> np.ndarray:
        return (
            pc.index_in(terms, self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
            .astype(np.int64)
        )

    def entries(
        self, term_ids: np.ndarray, limit: int = 1 << 19
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (index into ``term_ids``, position) for every posting of the terms, in batches of about ``limit``."""
        for chunk in slices_by_size(self.sizes[term_ids], limit):
            sizes = self.sizes[term_ids[chunk]]
            yield chunk.start + lengths_to_run_ids(sizes), self.positions[
                concat_ranges(self.offsets[term_ids[chunk]], sizes)
            ]

    def next_at(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after the given position, or ``_NOWHERE`` if there is none."""
        return np.minimum(
            self._keys[np.searchsorted(self._keys, (term_ids << 32) + positions)]
            - (term_ids << 32),
            _NOWHERE,
        )


def _build_probes(postings: pa.Table, slop: int) -> Columns:
    posting_lists = _PostingLists(postings)
    probes = postings["probes"].combine_chunks()
    (partners, shifts), rarest_ids = probes.flatten().flatten(), lengths_to_run_ids(
        probes.value_lengths().to_numpy()
    )
    partner_ids = posting_lists.numbers(partners)
    matched = np.zeros(len(rarest_ids), bool)
    for row, position in posting_lists.entries(rarest_ids):
        expected = position + shifts.to_numpy()[row]
        matched[
            row[
                posting_lists.next_at(partner_ids[row], expected - slop)
                <= expected + slop
            ]
        ] = True
    return (
        *(postings[name].take(rarest_ids[matched]) for name in (*_BLOCK_KEY, "term")),
        partners.filter(matched),
        shifts.filter(matched),
    )


def _find_matches(
    documents: pa.Table, postings: pa.Table, windows: pa.Table, slop: int
) -> Columns:
    posting_lists = _PostingLists(postings)
    documents = documents.sort_by("base")
    terms = windows["terms"].combine_chunks()
    bases = documents["base"].to_numpy()
    widths = terms.value_lengths().to_numpy()
    doc_ends = bases + documents["n_words"].to_numpy()
    item_indices = (
        pc.index_in(windows["item"], windows["item"]).to_numpy().astype(np.int64)
    )
    starts = ends = np.zeros(0, np.int64)
    for width in np.unique(widths):
        window_indices = np.flatnonzero(widths == width)
        term_ids = posting_lists.numbers(terms.take(window_indices).flatten()).reshape(
            -1, width
        )
        for row, start, end in _intersect_postings(posting_lists, term_ids, slop):
            in_doc = end <= doc_ends[np.searchsorted(bases, start, "right") - 1]
            item_prefix = item_indices[window_indices[row[in_doc]]] << 32
            starts, ends = merge_spans(
                np.append(starts, item_prefix | start[in_doc]),
                np.append(ends, item_prefix | end[in_doc]),
            )

    doc_indices = np.searchsorted(bases, starts & _LOW, "right") - 1
    ids = (documents["doc_id"].take(doc_indices), windows["item_id"].take(starts >> 32))
    base = bases[doc_indices]
    return (
        *ids,
        (starts & _LOW) - base,
        (ends & _LOW) - base,
        documents["segment"].take(doc_indices),
        base,
    )


def _intersect_postings(
    posting_lists: _PostingLists, windows: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Intersect each window's posting lists, shifted by their term offsets, from rarest to most frequent term."""
    by_rarity = np.argsort(posting_lists.sizes[windows], axis=1)
    slop_offsets = np.arange(slop + 1)
    for row, position in posting_lists.entries(
        windows[np.arange(len(windows)), by_rarity[:, 0]],
        (1 << 19) // len(slop_offsets),
    ):
        row, start = (
            np.repeat(row, len(slop_offsets)),
            ((position - by_rarity[row, 0])[:, None] - slop_offsets).ravel(),
        )
        for offsets in by_rarity.T[1:]:
            expected = start + offsets[row]
            within_slop = (
                posting_lists.next_at(windows[row, offsets[row]], expected)
                <= expected + slop
            )
            row, start = row[within_slop], start[within_slop]
        # Every term is within slop of its expected position; now verify that the terms appear in order.
        end = start
        for column in windows.T:
            end = posting_lists.next_at(column[row], end) + 1
        matched = (posting_lists.next_at(windows[row, 0], start) == start) & (
            end - start <= windows.shape[1] + slop
        )
        yield row[matched], start[matched], end[matched]


def measure_contamination(
    index: PositionalIndex, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matching ``item_ids`` and their ``spans`` for each indexed row.

    ``n_hit`` counts the words covered by any match (see ``PositionalIndex.search``), and a document is
    ``contaminated`` if it has at least one. Null and blank documents or items have no words; long ones
    are not truncated. Every row is reported, even with a null or duplicate id. A duplicate item is listed
    once, and an item with a null id counts towards ``n_hit`` but is not listed. Other columns are ignored.
    With no items nothing is contaminated, and with no documents the result is empty.
    """
    hits = index.search(items, window, slop).groupBy("segment", "base")
    hits = hits.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    covered_words_expr = """aggregate(spans, named_struct('words', 0L, 'reach', 0L), (sofar, span) -> named_struct(
        'words', sofar.words + greatest(span.end - greatest(span.start, sofar.reach), 0),
        'reach', greatest(sofar.reach, span.end))).words"""
    doc_hits = index.documents.join(hits, ["segment", "base"], "left")
    doc_hits = doc_hits.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
    )
    return doc_hits.selectExpr(
        "doc_id",
        "n_words",
        f"{covered_words_expr} AS n_hit",
        "size(spans) > 0 AS contaminated",
        "item_ids",
        "spans",
        "doc",
    )
