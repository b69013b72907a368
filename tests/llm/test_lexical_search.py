"""Test BM25 top-k search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from depotflow.llm import lexical_search
from depotflow.llm.lexical_search import Bm25, StratifiedIndex
from tests.frames import create_dataframe, collect_records, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_edge_case_rows,
    sort_rows,
    prose,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(rows, queries, k=10, k1=8, b=90):
    docs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    terms_by_query = defaultdict(set)
    num_docs = len(docs)
    total_tokens = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for item_id, text in queries:
        terms_by_query[item_id].update(tokenize(text))

    def score(query_terms, term_freqs):
        length_norm = 100 - b + b * term_freqs.total() * num_docs // total_tokens
        return sum(
            idf[term]
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms & set(term_freqs)
        )

    for item_id, query_terms in terms_by_query.items():
        top_k = sorted(
            (-score(query_terms, term_freqs), doc_id is None, doc_id or 0)
            for doc_id, term_freqs in docs
        )[:k]
        yield from (
            (item_id, rank, None if is_null else doc_id, -neg_score)
            for rank, (neg_score, is_null, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


def items(spark, queries):
    return create_dataframe(spark, "item_id bigint, text string", queries).selectExpr(
        "*", *(f"0 AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_skewed_text(rng, num_words):
    """Generate synthetic text with a skewed word distribution, in which a few words dominate."""
    return " ".join(f"w{int(rng.paretovariate(0.5)) % 400}" for _ in range(num_words))


@pytest.mark.parametrize(
    ("segment_bytes", "block_terms", "k", "k1", "b"),
    [(8 << 20, 1 << 16, 10, 8, 90), (1500, 40, 3, 12, 75), (4000, 1 << 16, 1000, 0, 0)],
)
def test_ranking_matches_brute_force(spark, segment_bytes, block_terms, k, k1, b):
    rng = random.Random(k)
    rows = [
        (
            doc_id,
            generate_skewed_text(rng, rng.choice([1, 5, 20, 20, rng.randrange(200)])),
        )
        for doc_id in range(400)
    ]
    queries = [
        (item_id, generate_skewed_text(rng, rng.randrange(1, 15)))
        for item_id in range(25)
    ]
    index = StratifiedIndex.build(
        documents(spark, rows), scoring=Bm25(k1, b), segment_bytes=segment_bytes
    )
    result_df = index.search(items(spark, queries), k, block_terms)
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_bm25(rows, queries, k, k1, b)
    )


def test_handles_edge_cases_ties_and_heavily_duplicated_text(spark):
    rng = random.Random(2)
    edge_cases = generate_edge_case_rows(rng)
    rows = [
        *(
            (i, "The Same_text, ÉÉ" if i % 3 == 0 else prose(rng, 4))
            for i in rng.sample(range(300), 300)
        ),
        *edge_cases,
    ]
    rows += [(None, "a tie"), (7000, "a tie"), (7000, "a tie"), (-7000, "A TIE")]
    queries = [(1, "same SAME text")] * 2 + [
        (2, "éé"),
        (3, "ÉÉ"),
        (4, None),
        (5, " ?! "),
        (6, "absent"),
    ]
    queries += [
        (None, "tie"),
        (None, "one"),
        (7, edge_cases[4][1]),
        (8, edge_cases[5][1]),
        (9, edge_cases[-1][1]),
    ]
    index = StratifiedIndex.build(
        documents(spark, rows, clashing=True), segment_bytes=600
    )
    assert collect_sorted_rows(index.search(items(spark, queries))) == sort_rows(
        brute_force_bm25(rows, queries)
    )


def test_ubiquitous_term_has_zero_idf(spark):
    rows = [(i, "the" + " end" * (i == 5)) for i in range(600)]
    queries = [(1, "the"), (2, "the end")]
    actual = collect_sorted_rows(
        StratifiedIndex.build(documents(spark, rows)).search(items(spark, queries))
    )
    assert actual == sort_rows(brute_force_bm25(rows, queries)) and [
        row[:3] for row in actual
    ] == [(2, 1, 5)]


def test_saved_index_is_stratified_by_length_with_runs_in_descending_term_frequency(
    spark, tmp_path
):
    rows = [
        ("d", "x y y y"),
        ("a", "x y"),
        ("c", "x x x y"),
        ("b", "y x"),
        ("e", "z x z z"),
    ]
    StratifiedIndex.build(
        create_dataframe(spark, "doc_id string, text string", rows),
        str(tmp_path / "index"),
    )
    index = StratifiedIndex.open(spark, str(tmp_path / "index"))
    (segment,), (posting_list,) = collect_records(index.segments), collect_records(
        index.postings.filter("term = 'x'")
    )
    assert segment["dampings"] == [8 * 66, 8 * 122] and set(segment["doc_ids"][:2]) == {
        "a",
        "b",
    }
    assert np.frombuffer(posting_list["runs"], "<i4").reshape(-1, 3).tolist() == [
        [0, 1, 2],
        [1, 3, 1],
        [1, 1, 2],
    ]
    assert (posting_list["df"], posting_list["top_impact"]) == (
        5,
        3 * 10**9 // (3000 + 8 * 122),
    )
    assert collect_sorted_rows(
        index.search(items(spark, [(1, "x")]), k=3), "rank", "doc_id"
    ) == [(1, "c"), (2, "a"), (3, "b")]


def test_equal_length_documents_are_balanced_across_segments(spark):
    index = StratifiedIndex.build(
        documents(spark, [(i, "the same text") for i in range(2000)]),
        segment_bytes=400_000,
    )
    segment_sizes = [
        len(segment["doc_ids"]) for segment in collect_records(index.segments)
    ]
    assert sum(segment_sizes) == 2000 and max(segment_sizes) < 600


def test_score_bounds_prune_segments_and_strata_of_long_documents(spark, monkeypatch):
    rows = [
        (i, ("needle " if i % 2 else "straw ") + "hay " * (i // 8)) for i in range(800)
    ]
    index = StratifiedIndex.build(documents(spark, rows), segment_bytes=300_000)
    cogroup_inputs = []
    scored_runs = []
    original_map_cogroups = lexical_search.map_cogroups
    original_add = lexical_search._Segment._add

    def spy_map_cogroups(dfs, *args):
        cogroup_inputs.append([df.toArrow() for df in dfs])
        return original_map_cogroups(dfs, *args)

    def spy_add(segment, scores, runs, gains):
        scored_runs.extend(runs)
        original_add(segment, scores, runs, gains)

    monkeypatch.setattr(lexical_search, "map_cogroups", spy_map_cogroups)
    assert collect_sorted_rows(
        index.search(items(spark, [(1, "needle")]))
    ) == sort_rows(brute_force_bm25(rows, [(1, "needle")]))
    assert index.segments.count() == 4 and [
        len(probes) for _, _, probes in cogroup_inputs
    ] == [2, 0]

    monkeypatch.setattr(lexical_search._Segment, "_add", spy_add)
    first_segment_inputs = [
        table.filter(table["segment"].to_numpy() == 0) for table in cogroup_inputs[0]
    ]
    lexical_search._search_segment(*first_segment_inputs, k=10)
    assert len(scored_runs) == 5 and len(first_segment_inputs[0]["dampings"][0]) > 30


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert (
        StratifiedIndex.build(documents(spark, []))
        .search(items(spark, [(1, "word")]))
        .count()
        == 0
    )
    index = StratifiedIndex.build(documents(spark, [(1, "word"), (2, None)]))
    assert index.search(items(spark, [])).count() == 0
    with pytest.raises(ValueError):
        index.search(items(spark, []), k=0)
    with pytest.raises(ValueError):
        Bm25(b_percent=101)
