"""A text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Training follows McMahan et al. (2013). Tasks train on shards of the examples in parallel, and
their weights are averaged. Scoring is a sparse dot product per document and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import ngram_hashes, mix64, lengths_to_run_ids, run_start_mask
from depotflow.llm.frames import (
    Columns,
    map_groups,
    map_arrow_batches,
    to_utf8_bytes,
    workspace,
    pack_row,
)
from depotflow.llm.texts import Words, split_batches

_BYTE_VALUES = np.arange(256, dtype=np.uint64)
_CHAR_CLASS_MASKS = {
    "a": (_BYTE_VALUES - 97 < 26) | (_BYTE_VALUES > 127),
    "A": _BYTE_VALUES - 65 < 26,
    "0": _BYTE_VALUES - 48 < 10,
}
_WORD_SHAPE_TABLE = np.select(
    list(_CHAR_CLASS_MASKS.values()),
    [np.uint64(ord(char_class)) for char_class in _CHAR_CLASS_MASKS],
    _BYTE_VALUES,
)


def hashed_features(
    texts: pa.Array, bits: int, max_gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse feature vectors in COO format: row indices, feature indices and values.

    N-grams are built from words and from word shapes (``Word,`` becomes ``A,``), which generalise to
    unseen words. Each n-gram family is L2-normalised, so text length does not scale the score, and
    adds one feature for its fraction of repeated n-grams. Feature 0 is the intercept.
    """
    words = Words.of(texts)
    all_rows = np.arange(len(texts))
    word_rows = lengths_to_run_ids(words.counts)
    shapes = mix64(
        _WORD_SHAPE_TABLE[words.data[words.starts]] << 8
        | _WORD_SHAPE_TABLE[words.data[words.ends - 1]]
    )
    families = [
        (tokens, n)
        for tokens in (words.hashes(), shapes)
        for n in range(1, max_gram + 1)
    ]
    entries = [(all_rows, np.zeros_like(all_rows), np.ones(len(texts)))]
    for family_id, (tokens, n) in enumerate(families, 1):
        ngrams = ngram_hashes(tokens, n)
        totals = np.maximum(words.counts - n + 1, 1)
        ngram_rows = word_rows[: len(ngrams)]
        keys = np.sort(
            (ngram_rows << bits | (ngrams >> np.uint64(64 - bits)).view(np.int64))[
                ngram_rows == word_rows[n - 1 :]
            ]
        )
        run_starts = np.flatnonzero(run_start_mask(keys))
        ngram_rows = keys[run_starts] >> bits
        counts = np.diff(run_starts, append=len(keys))
        entries.append(
            (
                ngram_rows,
                keys[run_starts] & ((1 << bits) - 1),
                np.sqrt(counts / totals[ngram_rows]),
            )
        )
        entries.append(
            (
                all_rows,
                np.full_like(all_rows, family_id),
                np.bincount(ngram_rows, counts - 1, len(texts)) / totals,
            )
        )
    return tuple(np.concatenate(column) for column in zip(*entries))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -35, 35)))


@dataclass(frozen=True)
class QualityModel:
    """A sparse model that stores nonzero weights by feature index, at most ``2 ** bits`` of them."""

    bits: int
    max_gram: int
    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row's full ``text`` is high quality.

        The text is the only input, so identical texts get the same score. A null or blank text is scored
        on the intercept alone. Other columns pass through, except that an existing ``score`` column is
        replaced, and empty input returns an empty DataFrame.
        """

        def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            dense_weights = np.bincount(
                self.features, self.weights, 1 << self.bits
            ).astype(np.float32)
            for batch in split_batches(batches, "text"):
                row_ids, features, values = hashed_features(
                    batch["text"], self.bits, self.max_gram
                )
                yield *batch.columns, _sigmoid(
                    np.bincount(row_ids, dense_weights[features] * values)
                )

        texts = docs.select(
            pack_row(docs, "text", "score"), F.col("text").cast("string")
        )
        return map_arrow_batches(texts, predict, "score double", texts.columns).select(
            "row.*", "text", "score"
        )


@dataclass(frozen=True)
class FtrlTrainer:
    """FTRL-Proximal trainer. ``alpha`` and ``beta`` set per-feature learning rates, and ``l1`` controls sparsity.

    ``max_examples`` caps the training set; above it, the labelled ids with the lowest hashes are sampled.
    """

    bits: int = 20
    max_gram: int = 2
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 5
    max_examples: int = 30_000
    shard_bytes: int = 4 << 20

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Train on the rows of ``docs`` (``doc_id``, ``text``) that have a ``quality`` of 0 or 1 in ``labels``.

        Null ids and labels are skipped. Multiple labels for an id are averaged; if an id has multiple texts,
        the first in sort order is used. With no training examples, the model scores every text 0.5.
        """
        doc_labels = (
            labels.filter(F.col("quality").isNotNull())
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        doc_labels = doc_labels.join(
            docs.select("doc_id").distinct(), "doc_id"
        ).withColumn("draw", F.xxhash64("doc_id"))
        sample = F.broadcast(
            doc_labels.orderBy("draw", "doc_id").limit(self.max_examples)
        )
        with workspace(docs.sparkSession) as persist:
            examples = (
                docs.select("doc_id", to_utf8_bytes())
                .join(sample, "doc_id")
                .groupBy("draw", "label")
            )
            examples = persist(
                examples.agg(F.min("text").alias("text")).withColumn(
                    "size", F.length("text")
                )
            )
            num_examples, total_bytes = examples.agg(
                F.count("*"), F.sum("size")
            ).first()
            shards = examples.withColumn(
                "shard",
                F.pmod("draw", F.lit((total_bytes or 0) // self.shard_bytes + 1)),
            )
            shard_weights = map_groups(
                shards, ["shard"], self._train, "feature bigint, total double"
            )
            mean_weights = (
                shard_weights.groupBy("feature")
                .agg((F.sum("total") / max(num_examples, 1)).alias("weight"))
                .toArrow()
            )
        return QualityModel(
            self.bits,
            self.max_gram,
            mean_weights["feature"].to_numpy(),
            mean_weights["weight"].to_numpy(),
        )

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _train(self, shard: pa.Table) -> Columns:
        """Train on one shard and return its nonzero weights, multiplied by its number of examples."""
        examples = []
        for batch in split_batches(shard.sort_by("draw").to_batches(), "text"):
            row_ids, features, values = hashed_features(
                batch["text"], self.bits, self.max_gram
            )
            keys, inverse = np.unique(row_ids << 32 | features, return_inverse=True)
            features, values = keys.astype(np.int32), np.bincount(
                inverse, values
            ).astype(np.float32)
            row_bounds = pairwise(
                np.searchsorted(keys >> 32, np.arange(len(batch) + 1))
            )
            labels = batch["label"].to_pylist()
            examples += [
                (features[start:end], values[start:end], label)
                for (start, end), label in zip(row_bounds, labels)
            ]

        z, n = np.zeros((2, 1 << self.bits))
        for features, values, label in examples * self.epochs:
            z_old, n_old = z[features], n[features]
            weights = self._weights(z_old, n_old)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[features] = n_new = n_old + gradient**2
            z[features] = (
                z_old
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )
        active_features = np.flatnonzero(np.abs(z) > self.l1)
        return active_features, self._weights(
            z[active_features], n[active_features]
        ) * len(examples)
