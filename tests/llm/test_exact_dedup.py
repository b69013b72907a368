"""Test word- and byte-level exact deduplication against brute-force window counts."""

import random
from collections import Counter

import numpy as np
import pytest

from depotflow.llm import suffix_sort
from depotflow.llm.substring_dedup import remove_repeated_passages
from depotflow.llm.suffix_dedup import remove_repeated_bytes
from tests.frames import collect_records, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    generate_edge_case_rows,
    sort_rows,
    prose,
)


def compute_keep_masks(sequences, window):
    """Yield a boolean mask per sequence that is True for symbols outside all repeated windows."""
    window_counts = Counter(
        symbols[i : i + window]
        for symbols in sequences
        for i in range(len(symbols) - window + 1)
    )
    for symbols in sequences:
        keep_mask = np.ones(len(symbols), bool)
        for i in range(len(symbols) - window + 1):
            if window_counts[symbols[i : i + window]] > 1:
                keep_mask[i : i + window] = False
        yield keep_mask.tolist()


def count_removed_spans(keep_mask):
    return sum(
        previous and not current
        for previous, current in zip([True, *keep_mask], keep_mask)
    )


def assert_word_dedup_matches(spark, rows, window, **options):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            mask.count(False),
            count_removed_spans(mask),
            [w for w, keep in zip(words, mask) if keep],
        )
        for (doc_id, _), words, mask in zip(
            rows, texts, compute_keep_masks(texts, window)
        )
    ]
    actual = collect_records(
        remove_repeated_passages(documents(spark, rows), window, **options)
    )
    actual = [
        (
            r["doc_id"],
            r["n_words"],
            r["n_removed"],
            len(r["spans"]),
            r["text"].encode().split(),
        )
        for r in actual
    ]
    assert sort_rows(actual) == sort_rows(expected)


def assert_byte_dedup_matches(spark, rows, window, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            doc_id,
            len(data),
            mask.count(False),
            count_removed_spans(mask),
            bytes(b for b, keep in zip(data, mask) if keep),
        )
        for (doc_id, _), data, mask in zip(
            rows, texts, compute_keep_masks(texts, window)
        )
    ]
    result_df = remove_repeated_bytes(documents(spark, rows), window, **options)
    assert collect_sorted_rows(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    ) == sort_rows(expected)


def generate_rows_with_duplicates(rng):
    base, passage = prose(rng, 300), prose(rng, 50)
    texts = [apply_random_edits(rng, base, num_edits) for num_edits in range(12)]
    texts += [
        f"{prose(rng, n)}\n{passage}\t {prose(rng, 40 - n)}" for n in range(0, 41, 2)
    ]
    texts += [
        passage.replace(" ", " \n"),
        "la " * 500,
        "la di " * 18,
        "a" * 201,
        f"{base[:400]} x {base[:300]}",
    ]
    return [*enumerate(texts), *generate_edge_case_rows(rng)]


def test_word_dedup_matches_brute_force_at_default_window(spark):
    assert_word_dedup_matches(
        spark, generate_rows_with_duplicates(random.Random(1)), 35
    )


def test_byte_dedup_matches_brute_force_at_default_window(spark):
    assert_byte_dedup_matches(
        spark, generate_rows_with_duplicates(random.Random(2)), 200
    )


@pytest.mark.parametrize("bucket_rows", [2, 10_000])
def test_word_dedup_on_two_word_vocabulary_is_independent_of_bucket_size(
    spark, bucket_rows
):
    rng = random.Random(3)
    texts = [
        "".join(rng.choice(["a ", "b ", "b\n\n"]) for _ in range(rng.randrange(70)))
        for _ in range(80)
    ]
    assert_word_dedup_matches(
        spark, list(enumerate(texts)), 13, anchor_words=3, bucket_rows=bucket_rows
    )


@pytest.mark.parametrize("bucket_rows", [2, 10_000])
def test_byte_dedup_on_two_letter_alphabet_is_independent_of_bucket_size(
    spark, bucket_rows
):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(80)]
    assert_byte_dedup_matches(
        spark, list(enumerate(texts)), 12, anchor_bytes=3, bucket_rows=bucket_rows
    )


def test_finds_duplicates_across_chunk_boundaries_in_large_documents(spark):
    unique_text = " ".join(f"w{i}" for i in range(600_000))
    # These spans straddle byte and word offset 2 ** 19, where one chunk of the search ends.
    byte_span = unique_text[524_200:524_400]
    word_span = " ".join(unique_text.split()[524_270:524_305])
    docs_df = documents(
        spark,
        [
            (1, unique_text),
            (2, byte_span),
            (3, word_span),
            (4, "a" * 2_000_000),
            (5, "b " * 600_000),
        ],
    )
    assert collect_sorted_rows(remove_repeated_passages(docs_df), "n_removed") == [
        (0,),
        (0,),
        (35,),
        (35,),
        (600_000,),
    ]
    expected_removed = [200 + len(word_span), 200, len(word_span), 2_000_000, 1_200_000]
    assert collect_sorted_rows(
        remove_repeated_bytes(docs_df), "doc_id", "n_removed"
    ) == list(enumerate(expected_removed, 1))


def test_keeps_duplicates_shorter_than_window(spark):
    rows = [(1, "a b c d X e f g"), (2, "a b c d Y e f g")]
    result_df = remove_repeated_passages(documents(spark, rows), 4, 2)
    assert collect_sorted_rows(result_df, "doc_id", "text", "spans") == [
        (1, " X e f g", [{"start": 0, "end": 4}]),
        (2, " Y e f g", [{"start": 0, "end": 4}]),
    ]


def test_whole_characters_option_extends_spans_to_utf8_boundaries(spark):
    docs_df = documents(spark, [(1, "xabcdéy"), (2, "zabcdèw")])
    assert collect_sorted_rows(remove_repeated_bytes(docs_df, 4), "kept") == [
        (b"x\xa9y",),
        (b"z\xa8w",),
    ]
    assert collect_sorted_rows(
        remove_repeated_bytes(docs_df, 4, whole_characters=True), "kept"
    ) == [(b"xy",), (b"zw",)]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_preserves_extra_columns_and_handles_empty_input(spark, remove):
    (row,) = collect_records(
        remove(documents(spark, [(1, "a b a b a b")], clashing=True), 3)
    )
    assert row["n_removed"] > 0 and row["a.b"] == 1
    assert all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in ("spans", "kept")
    )
    assert remove(documents(spark, [])).count() == 0


def test_suffix_sort_recovers_from_hash_collisions(monkeypatch):
    attempts = []
    mergesort = suffix_sort.HashedSuffixes.mergesort
    monkeypatch.setattr(
        suffix_sort.HashedSuffixes,
        "mergesort",
        lambda *args: attempts.append(1) or mergesort(*args),
    )
    for seed in range(10):
        data, starts = np.random.default_rng(seed).integers(
            97, 100, 60, dtype=np.uint8
        ), np.arange(60)
        order, lcp = suffix_sort.sort_suffixes(
            data, starts, 60 - starts, starts // 45, modulus=1009
        )
        assert order.tolist() == sorted(
            range(60), key=lambda i: (i // 45, data[i:].tobytes())
        )
        assert lcp[0] == lcp[45] == -1
    assert len(attempts) > 10
