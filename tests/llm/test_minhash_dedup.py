"""Test MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pytest

from depotflow.llm.frames import map_groups
from depotflow.llm.minhash_dedup import TensoredMinHash
from tests.frames import collect_records, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    compute_component_ids,
    generate_edge_case_rows,
    sort_rows,
    prose,
)


def brute_force_components(rows):
    texts = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in texts
    ]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    ids = [doc_id for doc_id, _ in rows]
    return sort_rows(
        (i, len(s), component_id, i == component_id)
        for i, s, component_id in zip(ids, shingles, compute_component_ids(ids, edges))
    )


def run_minhash_dedup(spark, rows, **options):
    components_df = TensoredMinHash(**options).components(
        documents(spark, rows, clashing=True)
    )
    return collect_sorted_rows(
        components_df, "doc_id", "n_shingles", "component_id", "kept"
    )


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    base = prose(rng, 150)
    words = prose(rng, 104).split()
    texts = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(40)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    # Threshold boundary: sharing 75 of 100 shingles is a match, but sharing 74 is not.
    texts += [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    texts += ["Two Words", "two\n\twords", "two words more", "É", "é"]
    rows = [*enumerate(texts), *generate_edge_case_rows(rng, 3000)]
    assert run_minhash_dedup(spark, rows) == brute_force_components(rows)


def test_oversized_candidate_groups_preserve_connectivity(spark):
    rng = random.Random(2)
    base, passage = prose(rng, 120), prose(rng, 100)
    texts = [base] * 30 + [
        apply_random_edits(rng, base, rng.randrange(1, 6)) for _ in range(70)
    ]
    texts += [f"{passage} {prose(rng, rng.randrange(10, 40))}" for _ in range(50)]
    rows = list(enumerate(texts))
    assert run_minhash_dedup(
        spark, rows, block_weight=25_000
    ) == brute_force_components(rows)


def generate_templated_documents(num_docs, field_cardinality):
    """Yield 200-word documents that differ only in ten template fields, so nearly every pair is a candidate."""
    rng = random.Random(num_docs)
    words = prose(rng, 200).split()
    for doc_id in range(num_docs):
        words[10::20] = [f"field{rng.randrange(field_cardinality)}" for _ in range(10)]
        yield doc_id, " ".join(words)


@pytest.mark.parametrize(("count", "choices"), [(500, 4), (1200, 4), (1200, 9)])
def test_shingle_set_shuffle_volume_is_bounded_for_templated_documents(
    spark, monkeypatch, count, choices
):
    rows = list(generate_templated_documents(count, choices))
    shuffled_counts = []

    def spy_map_groups(shingles_df, *args):
        shuffled_counts.append(shingles_df.count())
        return map_groups(shingles_df, *args)

    monkeypatch.setattr("depotflow.llm.minhash_dedup.map_groups", spy_map_groups)
    assert run_minhash_dedup(spark, rows) == brute_force_components(rows)
    assert count <= sum(shuffled_counts) <= 5 * count


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose(random.Random(3), 80)
    docs_df = documents(
        spark,
        [(5, text), (3, text + " more"), (3, text), (3, text), (8, ""), (9, None)],
        clashing=True,
    )
    deduped_df = TensoredMinHash().deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df, "doc_id"
    ) == [(3,), (8,), (9,)]
    assert all(
        row[name] == "mine"
        for row in collect_records(deduped_df)
        for name in CONFLICTING_COLUMN_NAMES
    )


def test_handles_empty_input(spark):
    assert run_minhash_dedup(spark, []) == []


def test_false_negative_rate_is_low_at_similarity_threshold():
    assert TensoredMinHash().miss_chance(0.75) == pytest.approx(5e-6, rel=0.1)
    assert TensoredMinHash().miss_chance(0.1) > 0.999
