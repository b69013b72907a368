"""Extract the main text of web pages by maximum subsequence segmentation (after Pasternack and Roth, 2009).

Logistic regression models trained on labelled pages estimate the probability that each word and tag is
content (see ``page_features``). Words get positive scores and tags get negative scores, both increasing
with that probability. A single pass then finds the contiguous token span with the highest total, which
includes low-confidence tokens inside an article and excludes high-confidence tokens isolated from it.

The span is contiguous, but an article may contain boilerplate such as an inline advert. A third model
(``FURNITURE``) detects boilerplate using only the names in the markup. Boilerplate gets a near-zero
score and is removed from the selected span.
"""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import merge_spans
from depotflow.llm.frames import (
    Columns,
    map_groups,
    map_arrow_batches,
    to_utf8_bytes,
    pack_row,
)
from depotflow.llm.page_features import Features, Page
from depotflow.llm.starter_pages import generate_starter_pages
from depotflow.llm.texts import flatten_bytes, split_batches

WORD, TAG, FURNITURE = range(3)

_OPTIONAL_LABEL_TYPES = {
    "furniture": "array<struct<start: int, end: int>>",
    "label_tag": "int",
}
_LABEL_TAG_PATTERN = re.compile(r"<(/?article|h1)[\s>]", re.IGNORECASE)
_EPOCHS, _BATCH, _RATE = 5, 256, 0.25

# Score magnitude for boilerplate words and tags: too small to attract the selected span or split an article.
_NEGLIGIBLE_SCORE = 1e-6


def max_sum_subarray(scores: Iterable[float]) -> slice:
    """Return the contiguous slice with the highest sum (earliest on a tie), or an empty one if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = index, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_slice = slice(start, index + 1)
            best_sum = current_sum
    return best_slice


def label_pages_from_markup(pages_df: DataFrame) -> DataFrame:
    """Select pages with exactly one ``<article>``, which must contain an ``<h1>``, and label that element as content."""

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "html"):
            rows = []
            for row_index, page in enumerate(_decode_html(batch)):
                tags = [
                    (tag[1].lower(), tag.start())
                    for tag in _LABEL_TAG_PATTERN.finditer(page)
                ]
                if re.fullmatch(
                    "(h1 )*article (h1 )+/article( h1)*",
                    " ".join(name for name, _ in tags),
                ):
                    rows.append(
                        (row_index, dict(tags)["article"], dict(tags)["/article"])
                    )
            row_indices, starts, ends = np.array(rows, int).reshape(-1, 3).T
            yield batch["html"].take(row_indices), starts, ends, starts

    return map_arrow_batches(
        pages_df.select(to_utf8_bytes("html")),
        label_batches,
        "content_start int, content_end int, label_tag int",
        ["html"],
    )


@dataclass(frozen=True)
class ContentModel:
    """Feature weights for ``WORD``, ``TAG`` and ``FURNITURE``. With no weights, word and tag scores have equal magnitude."""

    weights: Sequence[Mapping[int, float]] = ({}, {}, {})

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_pages: int = 500, starters: int = 3000
    ) -> ContentModel:
        """Train on pages (``html``) labelled with the character offsets ``content_start`` and ``content_end``.

        Pages missing either offset are skipped, and identical pages are deduplicated. ``max_pages`` caps the
        training sample by keeping the pages with the lowest hashes. ``starters`` synthetic pages (see
        ``generate_starter_pages``) are added to cover layouts the sample lacks. Two columns are optional:

        - ``furniture``: the ``start`` and ``end`` of all boilerplate that is identifiable from its own markup.
        - ``label_tag``: the start offset of the tag the label was derived from. The tag is masked to prevent
          label leakage, so the weights generalise to pages without it.
        """
        training_df = _sample_pages(labelled_df, max_pages).unionByName(
            _normalize_labels(
                generate_starter_pages(labelled_df.sparkSession, starters)
            )
        )
        examples_df = map_arrow_batches(
            training_df,
            _generate_examples,
            "model int, draw bigint, label boolean, features binary",
        )
        weights_table = map_groups(
            examples_df, ["model"], _train, "model int, feature int, weight double"
        ).toArrow()
        weights = {}, {}, {}
        for model_id, feature, weight in zip(*weights_table.to_pydict().values()):
            weights[model_id][feature] = weight
        return cls(weights)

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Replace the ``html`` column of ``pages_df`` with the extracted main ``text``.

        Character references are decoded, whitespace within a block is collapsed to one space, and the
        trimmed blocks are joined with newlines; ``<br>`` ends a block.

        Null or boilerplate-only HTML yields an empty string. Pages are parsed in full, however large or
        malformed, and ties between spans go to the earliest. Rows are processed independently, so duplicates
        yield the same text. Other columns pass through unchanged, including nulls, except that an existing
        ``text`` column is overwritten. Empty input produces empty output.
        """

        def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            extractor = ContentExtractor(self)
            for batch in split_batches(batches, "html"):
                yield batch["row"], list(map(extractor.main_text, _decode_html(batch)))

        packed_df = pages_df.select(
            pack_row(pages_df, "html", "text"), to_utf8_bytes("html")
        )
        return map_arrow_batches(
            packed_df, extract_batches, "text string", ["row"]
        ).select("row.*", "text")


class ContentExtractor:
    """Applies a model within one task. Log-odds are cached because pages from the same site repeat features."""

    def __init__(self, model: ContentModel):
        def compute_log_odds(model_id: int, features: Features) -> float:
            return sum(map(model.weights[model_id].get, features, repeat(0.0)))

        self._log_odds = lru_cache(maxsize=1 << 15)(compute_log_odds)

    def furniture(self, page: Page) -> list[bool]:
        """Flag each node whose own markup features, or those of any ancestor, are classified as boilerplate."""
        is_boilerplate = [False]
        for node, markup_features in zip(page.nodes[1:], page.own_marks[1:]):
            is_boilerplate.append(
                is_boilerplate[node.parent]
                or self._log_odds(FURNITURE, markup_features) > 0
            )
        return is_boilerplate

    def scores(self, page: Page, is_boilerplate: Sequence[bool]) -> list[float]:
        """Return each token's score. A word with content probability ``p`` scores ``p * -log(1 - p)``.

        This keeps the total for long, low-confidence text small. An element scores ``log(p)``, split
        evenly between its start and end tags.
        """
        node_scores, log_odds = [], self._log_odds
        for node, word_count, markup_features, context_features, is_excluded in zip(
            page.nodes, page.words, page.marks, page.settings, is_boilerplate
        ):
            if node.name:
                node_scores.append(
                    -_NEGLIGIBLE_SCORE
                    if is_excluded
                    else -_softplus(
                        -log_odds(TAG, markup_features)
                        - log_odds(TAG, context_features)
                    )
                    / 2
                )
            elif is_excluded or not word_count:
                node_scores.append(word_count * _NEGLIGIBLE_SCORE)
            else:
                surprisal = _softplus(
                    log_odds(WORD, markup_features) + log_odds(WORD, context_features)
                )
                node_scores.append(word_count * -math.expm1(-surprisal) * surprisal)
        return [node_scores[node_index] for node_index in page.tokens]

    @staticmethod
    def text_of(
        page: Page, tokens: Iterable[int], is_boilerplate: Sequence[bool]
    ) -> str:
        """Render the given tokens as text, excluding boilerplate."""
        fragments = []
        for node_index in tokens:
            if (node := page.nodes[node_index]).name:
                fragments.append("\n" * node.breaks)
            elif not is_boilerplate[node_index]:
                fragments.append(node.text.replace("\n", " "))
        return "\n".join(
            filter(
                None,
                [" ".join(block.split()) for block in "".join(fragments).split("\n")],
            )
        )

    def main_text(self, html: str) -> str:
        """Return the text of the highest-scoring span, expanded to block boundaries."""
        page = Page(html)
        is_boilerplate = self.furniture(page)
        tokens = page.tokens
        best_span = max_sum_subarray(self.scores(page, is_boilerplate))
        start, stop = best_span.start, best_span.stop
        while start > 0 and not page.nodes[tokens[start - 1]].breaks:
            start -= 1
        while 0 < stop < len(tokens) and not page.nodes[tokens[stop]].breaks:
            stop += 1
        return self.text_of(page, tokens[start:stop], is_boilerplate)


def _decode_html(batch: pa.RecordBatch) -> Iterator[str]:
    return (page.decode(errors="replace") for page in batch["html"].to_pylist())


def _softplus(log_odds: float) -> float:
    """Compute ``log(1 + exp(log_odds))``, which equals ``-log(1 - p)`` for the corresponding probability ``p``."""
    return max(log_odds, 0) + math.log1p(math.exp(-abs(log_odds)))


def _normalize_labels(pages_df: DataFrame) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_LABEL_TYPES.items()
        if name not in pages_df.columns
    }
    labelled_df = pages_df.withColumns(missing_columns).select(
        to_utf8_bytes("html"), "content_start", "content_end", *_OPTIONAL_LABEL_TYPES
    )
    valid_spans = F.filter("furniture", lambda span: span["start"] < span["end"])
    return labelled_df.withColumns(
        {"furniture": valid_spans, "draw": F.xxhash64("html")}
    )


def _sample_pages(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the pages with the lowest hashes. Only the hashes are sorted, so unsampled pages are never shuffled."""
    pages_df = _normalize_labels(labelled_df).dropna(
        subset=["content_start", "content_end"]
    )
    lowest_hashes_df = (
        pages_df.select("draw").distinct().orderBy("draw").limit(sample_size)
    )
    return pages_df.join(
        F.broadcast(lowest_hashes_df), "draw", "left_semi"
    ).dropDuplicates(["draw"])


def _extract_page_examples(labelled_page: Mapping) -> set[tuple[int, bool, Features]]:
    """Return a page's training examples for each model, deduplicated so that long pages are not overweighted."""
    start, end, label_tag = (
        labelled_page[name] for name in ("content_start", "content_end", "label_tag")
    )
    page = Page(labelled_page["html"].decode(errors="replace"), label_tag)
    content_span = range(start + (start == label_tag), end)
    boilerplate_spans = np.array(
        [(span["start"], span["end"]) for span in labelled_page["furniture"] or ()], int
    ).reshape(-1, 2)
    boundaries = np.stack(merge_spans(*boilerplate_spans.T), axis=1).ravel().tolist()
    is_boilerplate = [bisect(boundaries, node.start) % 2 == 1 for node in page.nodes]
    content_nodes = set()
    examples = set()
    # Visit children before parents, so an element containing content is already marked when it is reached.
    for node_index, node in reversed(list(enumerate(page.nodes))):
        if node_index in content_nodes or (
            node.text.strip()
            and node.start in content_span
            and not is_boilerplate[node_index]
        ):
            content_nodes |= {node_index, node.parent}
        if (node.name or page.words[node_index]) and not is_boilerplate[node_index]:
            model_id, label = (
                (TAG, node.start in content_span)
                if node.name
                else (WORD, node_index in content_nodes)
            )
            examples.add(
                (model_id, label, page.marks[node_index] + page.settings[node_index])
            )
        # Only the outermost boilerplate element is a positive example; its descendants need not be identifiable.
        if labelled_page["furniture"] is not None and (
            node_index in content_nodes
            or is_boilerplate[node_index] > is_boilerplate[node.parent]
        ):
            examples.add(
                (FURNITURE, is_boilerplate[node_index], page.own_marks[node_index])
            )
    return {example for example in examples if example[2]}


def _generate_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "html"):
        rows = [
            (
                model_id,
                hash((page["draw"], label, features)),
                label,
                array("i", features).tobytes(),
            )
            for page in batch.to_pylist()
            for model_id, label, features in _extract_page_examples(page)
        ]
        yield list(map(list, zip(*rows)))


def _train(examples: pa.Table) -> Columns:
    """Fit a logistic regression with mini-batch AdaGrad, ordering the examples by their ``draw`` hash.

    Weights are averaged over the final epoch to reduce sensitivity to that order.
    """
    examples = examples.sort_by("draw")
    (feature_bytes, byte_offsets), labels = (
        flatten_bytes(examples["features"]),
        examples["label"].to_numpy(),
    )
    encoded = pa.array(feature_bytes.view(np.int32)).dictionary_encode()
    features = encoded.indices.to_numpy().astype(np.intp)
    offsets = byte_offsets // 4
    feature_counts = np.diff(byte_offsets) // 4
    (weights, squared_gradient_sums, mean_weights), batch_starts = np.zeros(
        (3, len(encoded.dictionary))
    ), range(0, len(labels), _BATCH)
    for epoch, start in product(range(_EPOCHS), batch_starts):
        batch_slice = slice(start, start + _BATCH)
        batch_offsets = offsets[start : start + _BATCH + 1]
        batch_features = features[batch_offsets[0] : batch_offsets[-1]]
        errors = (
            1
            / (
                1
                + np.exp(
                    -np.add.reduceat(
                        weights[batch_features], batch_offsets[:-1] - batch_offsets[0]
                    )
                )
            )
            - labels[batch_slice]
        )
        gradient = np.bincount(
            batch_features, np.repeat(errors, feature_counts[batch_slice])
        )[batch_features]
        squared_gradient_sums[batch_features] += gradient**2
        weights[batch_features] -= (
            _RATE * gradient / np.sqrt(1 + squared_gradient_sums[batch_features])
        )
        if epoch == _EPOCHS - 1:
            mean_weights += weights / len(batch_starts)
    retained_indices = np.flatnonzero(np.abs(mean_weights) > 0.01)
    return (
        np.full(len(retained_indices), examples["model"][0].as_py()),
        encoded.dictionary.take(retained_indices),
        mean_weights[retained_indices],
    )
