"""BM25 ranked search with integer scores, over an inverted index stratified by document length.

BM25 depends on document length only through the length *normaliser*. Documents with the same normaliser
form a *stratum*. Within a stratum, a term's postings are stored in *runs* of equal term frequency, in
descending order. All documents in a run have the same *impact*, so it is computed once per run, and the
first run of each query term gives an upper bound on the score of every document in the stratum.

Adjacent strata are stored together in size-limited *segments*, and a large stratum spans several.
Given S segments, a query first searches the sqrt(S) with the highest upper bounds. It then searches only
those whose bound reaches its current top-k threshold. Strata within a segment are pruned in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.folder import literal_path
from depotflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from depotflow.llm.frames import (
    Columns,
    map_cogroups,
    map_arrow_batches,
    map_text_batches,
    materialize,
    get_shuffle_partitions,
    extract_terms,
    get_type_string,
    to_utf8_bytes,
    workspace,
)
from depotflow.llm.texts import (
    NON_ALPHANUMERIC_BYTES,
    Words,
    to_binary_array,
    flatten_bytes,
    dictionary_encode_terms,
    split_batches,
)
from depotflow.operators.joins import salted_join

_RUN_DTYPE = np.dtype([("stratum", "<i4"), ("tf", "<i4"), ("size", "<i4")])
_POSTINGS_SCHEMA = "term string, df int, top_impact bigint, runs binary, docs binary"

# Per-document overhead added to the text size, so that short documents are also partitioned evenly.
_ROW_BYTES = 256


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in hundredths. Floor division keeps scores exact."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("need k1 >= 0 and 0 <= b <= 1")

    def normaliser(
        self, length_column: str, documents: int, total_terms: int
    ) -> Column:
        """Return ``1 - b + b * length / mean length`` in hundredths. The product is a decimal to avoid overflow."""
        scaled_length = (
            f"CAST({length_column} AS DECIMAL(10)) * {self.b_percent * documents}BD"
        )
        return F.expr(
            f"{100 - self.b_percent} + ({scaled_length}) div {max(total_terms, 1)}"
        )


def idf_weight(doc_freq: Column, documents: int) -> Column:
    """Return the inverse document frequency in thousandths. It is never negative."""
    return F.floor(1000 * F.ln((2.0 * documents + 2) / (2.0 * doc_freq + 1)))


def tf_impact(tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Return ``tf / (tf + k1 * normaliser)`` in millionths, where ``damping`` is ``k1 * normaliser`` in thousandths."""
    return 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + damping)


@dataclass(frozen=True)
class StratifiedIndex:
    """An inverted index in a single table, with one header row per segment and one postings row per segment and term.

    A term is a sequence of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    """

    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        folder: str | None = None,
        scoring: Bm25 = Bm25(),
        segment_bytes: int = 8 << 20,
    ) -> StratifiedIndex:
        """Index every term in ``docs_df`` (``doc_id``, ``text``) into a new folder, by default in shared storage.

        Each row with at least one term is a document, regardless of its length or a null or duplicate ID.
        Null and blank texts are skipped, and other columns are ignored. Texts are shuffled once into balanced
        partitions: documents with a very common length are spread over as many tasks as needed to avoid skew.
        """

        def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                split_batches(batches, "text", segment_bytes), first_segment_id
            ):
                yield from _build_postings(segment_id, batch, scoring)

        texts_df = map_text_batches(
            docs_df.select("doc_id", to_utf8_bytes()),
            _with_length,
            "length bigint",
            ["doc_id", "text"],
        )
        with workspace(docs_df.sparkSession) as checkpoint:
            lengths_df = map_text_batches(
                docs_df.select(to_utf8_bytes()),
                _measure_texts,
                "length bigint, bytes bigint",
            ).groupBy("length")
            lengths_df = lengths_df.agg(
                F.count("*").alias("rows"),
                F.sum(F.col("bytes") + _ROW_BYTES).alias("bytes"),
            )
            lengths_df = checkpoint(lengths_df).filter("length > 0")
            totals = lengths_df.selectExpr(
                "sum(rows)", "sum(rows * length)", "sum(bytes)"
            ).first()
            num_docs, total_terms, total_bytes = (total or 0 for total in totals)
            # Common terms are repeated in every segment, so give each task at least roughly a quarter of a segment.
            num_partitions = min(
                get_shuffle_partitions(docs_df.sparkSession),
                4 * total_bytes // segment_bytes + 1,
            )

            # A corpus of L terms has fewer than sqrt(2 L) distinct lengths, which bounds the window and the broadcast.
            byte_offset = F.sum("bytes").over(Window.orderBy("length")) - F.col("bytes")
            normaliser = scoring.normaliser("length", num_docs, total_terms)
            length_lookup_df = F.broadcast(
                lengths_df.withColumns(
                    {"before": byte_offset, "normaliser": normaliser}
                )
            )
            partition_id = F.expr(
                f"int((before + pmod(xxhash64(doc_id, text), bytes)) div {total_bytes // num_partitions + 1})"
            )
            partitioned_df = (
                texts_df.join(length_lookup_df, "length")
                .withColumn("task", partition_id)
                .select("task", "normaliser", "doc_id", "text")
            )
            partitioned_df = partitioned_df.repartitionById(
                num_partitions, "task"
            ).sortWithinPartitions("normaliser")
            schema = f"segment bigint, doc_ids array<{get_type_string(docs_df, 'doc_id')}>, dampings array<bigint>, {_POSTINGS_SCHEMA}"
            return cls(
                materialize(
                    map_arrow_batches(partitioned_df, build_segments, schema), folder
                )
            )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> StratifiedIndex:
        return cls(spark.read.parquet(literal_path(folder)))

    @property
    def segments(self) -> DataFrame:
        """One row per ``segment``, with ``doc_ids`` ordered by stratum and per-stratum ``dampings`` (see ``tf_impact``)."""
        return self.entries.filter("term IS NULL").select(
            "segment", "doc_ids", "dampings"
        )

    @property
    def postings(self) -> DataFrame:
        """One row per ``segment`` and ``term``, with the segment-level ``df``, ``top_impact``, ``runs`` and ``docs``."""
        return self.entries.filter("term IS NOT NULL").drop("doc_ids", "dampings")

    def search(
        self, queries_df: DataFrame, k: int = 10, block_terms: int = 1 << 16
    ) -> DataFrame:
        """Return the top ``k`` documents per query (``item_id``, ``text``) as ``item_id``, ``rank``, ``doc_id``, ``score``.

        A score is the sum of weight times impact over the query's distinct terms. Results are identical
        to exhaustive scoring. Zero scores are omitted, so a null or blank query returns no rows, as does
        any query against an empty index. Ranks start at 1; ties are broken by ascending ID, nulls last.
        Rows with the same ``item_id``, including null, are merged into one query with all their terms.
        Other columns are ignored.

        Postings are read once. Each task processes one segment and a query block of about ``block_terms`` terms.
        """
        if k < 1:
            raise ValueError("need k >= 1")
        num_segments, num_docs = self.segments.selectExpr(
            "count(*)", "coalesce(sum(size(doc_ids)), 0)"
        ).first()
        with workspace(queries_df.sparkSession) as checkpoint:
            # Wrap the ID in a struct to make it a null-safe join key.
            query_terms_df = queries_df.select(
                F.struct("item_id").alias("query"),
                F.explode(extract_terms("text")).alias("term"),
            )
            query_terms_df = checkpoint(query_terms_df.distinct())
            postings_df = checkpoint(
                self.postings.join(
                    query_terms_df.select("term").distinct(), "term", "left_semi"
                )
            )
            weights_df = (
                postings_df.groupBy("term")
                .agg(idf_weight(F.sum("df"), num_docs).alias("weight"))
                .filter("weight > 0")
            )
            block = F.pmod(
                F.xxhash64("query"), F.lit(query_terms_df.count() // block_terms + 1)
            )
            query_terms_df = checkpoint(
                query_terms_df.join(weights_df, "term").withColumn("block", block)
            )

            bounds_df = salted_join(
                postings_df.select("segment", "term", "top_impact"),
                query_terms_df,
                ["term"],
                ["segment"],
            )
            bounds_df = bounds_df.groupBy("query", "block", "segment").agg(
                F.expr("sum(weight * top_impact) AS bound")
            )
            bounds_df = checkpoint(bounds_df)
            segment_rank = F.row_number().over(
                Window.partitionBy("query").orderBy(F.desc("bound"), "segment")
            )
            first_pass_df = bounds_df.withColumn("place", segment_rank).filter(
                F.col("place") <= math.isqrt(num_segments)
            )
            first_pass_df = checkpoint(
                first_pass_df.select(
                    "query", "block", "segment", F.lit(1).alias("floor")
                )
            )
            hits_df = checkpoint(
                _top_k(self._visit(first_pass_df, query_terms_df, postings_df, k), k)
            )

            thresholds_df = hits_df.groupBy("query").agg(
                F.when(F.count("*") == k, F.min("score")).otherwise(1).alias("floor")
            )
            second_pass_df = bounds_df.join(thresholds_df, "query").filter(
                "bound >= floor"
            )
            second_pass_df = checkpoint(
                second_pass_df.join(
                    first_pass_df, ["query", "segment"], "left_anti"
                ).drop("bound")
            )
            hits_df = _top_k(
                hits_df.drop("rank").union(
                    self._visit(second_pass_df, query_terms_df, postings_df, k)
                ),
                k,
            )
            return materialize(
                hits_df.select("query.item_id", "rank", "doc_id", "score")
            )

    def _visit(
        self, visits: DataFrame, query_terms_df: DataFrame, lists: DataFrame, k: int
    ) -> DataFrame:
        """Return the top ``k`` documents scoring at least ``floor`` for each (``query``, ``segment``) pair in ``visits``."""
        segment_blocks_df = visits.select("segment", "block").distinct()
        lists = lists.join(segment_blocks_df, "segment").join(
            query_terms_df.select("term", "block"), ["term", "block"], "left_semi"
        )
        terms_by_query_df = query_terms_df.groupBy("query").agg(
            F.collect_list(F.struct("term", "weight")).alias("terms")
        )
        cogroup_inputs = (
            self.segments.join(segment_blocks_df, "segment"),
            lists,
            visits.join(terms_by_query_df, "query"),
        )
        schema = f"query {get_type_string(query_terms_df, 'query')}, doc_id {get_type_string(self.entries, 'doc_ids[0]')}, score bigint"
        return map_cogroups(
            cogroup_inputs, ["segment", "block"], partial(_search_segment, k=k), schema
        )


def _top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _measure_texts(batch: pa.RecordBatch) -> Columns:
    """Return each text's term count and byte length. Counting with a regex in the JVM is ten times slower."""
    return Words.of(batch["text"], NON_ALPHANUMERIC_BYTES).counts, pc.binary_length(
        batch["text"]
    )


def _with_length(batch: pa.RecordBatch) -> Columns:
    return *batch.columns, _measure_texts(batch)[0]


def _build_postings(
    segment_id: int, batch: pa.RecordBatch, scoring: Bm25
) -> Iterator[Columns]:
    normalisers, doc_strata = np.unique(
        batch["normaliser"].to_numpy(), return_inverse=True
    )
    doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
    yield [segment_id], doc_ids, [normalisers * scoring.k1_tenths], *[pa.nulls(1)] * 5

    vocabulary, token_ids, doc_lengths = dictionary_encode_terms(batch["text"])
    term_doc_pairs, tfs = np.unique(
        token_ids << 32 | lengths_to_run_ids(doc_lengths), return_counts=True
    )
    term_ids = term_doc_pairs >> 32
    doc_indices = term_doc_pairs.astype("<i4")
    strata = doc_strata[doc_indices]
    # Documents are already ordered by stratum, so each posting list only needs sorting within each stratum.
    order = np.argsort(
        np.cumsum(run_start_mask(term_ids, strata)) * (tfs.max() + 1) - tfs,
        kind="stable",
    )
    doc_indices, tfs = doc_indices[order], tfs[order]

    run_starts = np.flatnonzero(run_start_mask(term_ids, strata, tfs))
    runs = np.empty(len(run_starts), _RUN_DTYPE)
    runs["stratum"], runs["tf"], runs["size"] = (
        strata[run_starts],
        tfs[run_starts],
        np.diff(run_starts, append=len(doc_indices)),
    )
    doc_freqs = np.bincount(term_ids)
    run_offsets = lengths_to_offsets(np.bincount(term_ids[run_starts]))
    max_impacts = np.maximum.reduceat(
        tf_impact(runs["tf"], normalisers[runs["stratum"]] * scoring.k1_tenths),
        run_offsets[:-1],
    )
    nulls = pa.nulls(len(vocabulary))
    posting_columns = (
        to_binary_array(runs, run_offsets),
        to_binary_array(doc_indices, lengths_to_offsets(doc_freqs)),
    )
    yield np.full(
        len(vocabulary), segment_id
    ), nulls, nulls, vocabulary, doc_freqs, max_impacts, *posting_columns


class _Segment:
    """A decoded subset of one segment's posting lists."""

    def __init__(self, header: pa.Table, lists: pa.Table):
        self.doc_ids = header["doc_ids"][0].values
        self._id_ranks = np.argsort(pc.array_sort_indices(self.doc_ids).to_numpy())
        runs, byte_offsets = flatten_bytes(lists["runs"])
        runs = runs.view(_RUN_DTYPE)
        self._run_offsets = byte_offsets // _RUN_DTYPE.itemsize
        self._strata = runs["stratum"]
        self._sizes = runs["size"]
        self._impacts = tf_impact(
            runs["tf"], header["dampings"][0].values.to_numpy()[self._strata]
        )
        self._leads = run_start_mask(
            lengths_to_run_ids(np.diff(self._run_offsets)), self._strata
        )
        self._docs, self._doc_offsets = flatten_bytes(lists["docs"])[0].view(
            "<i4"
        ), lengths_to_offsets(self._sizes)

    def best(
        self, lists: np.ndarray, weights: np.ndarray, threshold: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` documents scoring at least ``threshold``."""
        run_counts = self._run_offsets[lists + 1] - self._run_offsets[lists]
        run_indices = concat_ranges(self._run_offsets[lists], run_counts)
        strata = self._strata[run_indices]
        is_first_run = self._leads[run_indices]
        run_scores = np.repeat(weights, run_counts) * self._impacts[run_indices]
        upper_bounds = np.zeros(strata.max() + 1, np.int64)
        scores = np.zeros(len(self.doc_ids), np.int64)
        np.add.at(upper_bounds, strata[is_first_run], run_scores[is_first_run])

        # Score strata in exponentially growing batches; each batch can raise the threshold and prune the rest.
        pending_strata = np.argsort(-upper_bounds)
        batch_size = 1
        while len(
            pending_strata := pending_strata[upper_bounds[pending_strata] >= threshold]
        ):
            in_batch = np.bincount(
                pending_strata[:batch_size], minlength=len(upper_bounds)
            ).astype(bool)[strata]
            self._add(scores, run_indices[in_batch], run_scores[in_batch])
            if len(candidate_scores := scores[scores >= threshold]) >= k:
                threshold = np.partition(candidate_scores, -k)[-k]
            pending_strata = pending_strata[batch_size:]
            batch_size = 4 * batch_size
        doc_indices = np.flatnonzero(scores >= threshold)
        doc_indices = doc_indices[
            np.lexsort([self._id_ranks[doc_indices], -scores[doc_indices]])[:k]
        ]
        return doc_indices, scores[doc_indices]

    def _add(
        self, scores: np.ndarray, run_indices: np.ndarray, run_scores: np.ndarray
    ) -> None:
        run_sizes = self._sizes[run_indices]
        np.add.at(
            scores,
            self._docs[concat_ranges(self._doc_offsets[run_indices], run_sizes)],
            np.repeat(run_scores, run_sizes),
        )


def _search_segment(
    header: pa.Table, lists: pa.Table, visits: pa.Table, k: int
) -> Columns:
    segment = _Segment(header, lists)
    query_terms = visits["terms"].combine_chunks()
    terms, weights = query_terms.flatten().flatten()
    list_indices = pc.index_in(terms, lists["term"]).fill_null(-1).to_numpy()
    weights = weights.to_numpy()
    hits = []
    for threshold, (start, end) in zip(
        visits["floor"].to_pylist(),
        pairwise(lengths_to_offsets(query_terms.value_lengths())),
    ):
        matched_positions = start + np.flatnonzero(list_indices[start:end] >= 0)
        hits.append(
            segment.best(
                list_indices[matched_positions],
                weights[matched_positions],
                threshold,
                k,
            )
        )
    doc_indices, scores = zip(*hits)
    queries = visits["query"].take(lengths_to_run_ids(list(map(len, doc_indices))))
    return (
        queries,
        segment.doc_ids.take(np.concatenate(doc_indices)),
        np.concatenate(scores),
    )
