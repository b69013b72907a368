"""Test the positional index against a brute-force scan of every position."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from depotflow.llm import decontamination
from depotflow.llm.decontamination import PositionalIndex, measure_contamination
from tests.frames import create_dataframe, collect_sorted_rows
from tests.llm.corpus import documents, generate_edge_case_rows, sort_rows, prose

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_phrase_spans(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        lookahead = iter(
            enumerate(words[start : start + len(phrase) + slop], start + 1)
        )
        ends = [
            next((end for end, word in lookahead if word == term), None)
            for term in phrase
        ]
        if ends[-1]:
            yield range(start, ends[-1])


def brute_force_contamination(rows, items, window, slop):
    items = [(item_id, words) for item_id, text in items if (words := tokenize(text))]
    phrases = [
        (i, words[start : start + window])
        for i, words in items
        for start in range(max(len(words) - window + 1, 1))
    ]
    for doc_id, text in rows:
        words = tokenize(text)
        hits = [
            (item_id, span)
            for item_id, phrase in phrases
            for span in find_phrase_spans(words, phrase, slop)
        ]
        covered = {position for _, span in hits for position in span}
        yield doc_id, len(words), len(covered), bool(covered), sorted(
            {i for i, _ in hits} - {None}
        )


def assert_matches_brute_force(spark, rows, items, window=10, slop=0):
    index = PositionalIndex.build(
        documents(spark, rows, clashing=True), segment_bytes=2000
    )
    result_df = measure_contamination(
        index, create_dataframe(spark, ITEMS_SCHEMA, items), window, slop
    )
    expected = sort_rows(brute_force_contamination(rows, items, window, slop))
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "contaminated", "item_ids"
        )
        == expected
    )


def test_injected_items_match_brute_force(spark):
    rng = random.Random(1)
    long_words = prose(rng, 30).split()
    short_text = "What's 2+2?"
    texts = [
        " ".join(long_words[:9]),
        " ".join(long_words[9:18]),
        ", ".join(long_words[5:15]),
        f"{prose(rng, 20)} {' '.join(long_words)} end",
    ]
    texts += ["WHAT S 2 2", f"{short_text} {short_text}", "what s 2", "2 é", "É x"]
    rows = [*enumerate(texts), *generate_edge_case_rows(rng, 3000)]
    items = [
        (10, " ".join(long_words)),
        (9, " ".join(long_words[3:20])),
        (2, short_text),
        (2, short_text),
        (3, None),
        (4, "?!"),
        (5, "é x"),
    ]
    assert_matches_brute_force(
        spark, rows, [*items, (None, "ONE"), (6, rows[-7][1][:120])]
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_small_vocabulary_matches_brute_force(spark, slop):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcd", k=rng.randrange(size)))
        for size in [60] * 60 + [12] * 12
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts[:60])), list(enumerate(texts[60:])), 6, slop
    )


def test_persisted_index_returns_spans_regardless_of_block_size(spark, tmp_path):
    index_path = str(tmp_path / "index")
    PositionalIndex.build(
        documents(spark, [(1, "the quick brown fox"), (2, "fox, quick fox")]),
        index_path,
    )
    index = PositionalIndex.open(spark, index_path)
    items_df = create_dataframe(spark, ITEMS_SCHEMA, [(7, "quick fox"), (8, "the")])
    span_columns = ("doc_id", "item_id", "start", "end")
    assert collect_sorted_rows(
        index.search(items_df, block_bytes=12), *span_columns
    ) == [(1, 8, 0, 1), (2, 7, 1, 3)]
    assert collect_sorted_rows(index.search(items_df, slop=1), *span_columns) == [
        (1, 7, 1, 4),
        (1, 8, 0, 1),
        (2, 7, 1, 3),
    ]


def test_scan_count_is_independent_of_item_block_count(spark, monkeypatch):
    rng = random.Random(3)
    original_write = DataFrameWriter.parquet
    rows = [(doc_id, prose(rng, 40)) for doc_id in range(100)]
    index = PositionalIndex.build(documents(spark, rows))
    items_df = create_dataframe(spark, ITEMS_SCHEMA, rows[::2])

    def count_scans(block_bytes):
        plans = []

        def record_plan_and_write(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        actual = collect_sorted_rows(
            index.search(items_df, block_bytes=block_bytes),
            "doc_id",
            "item_id",
            "start",
            "end",
        )
        assert actual == [(doc_id, doc_id, 0, 40) for doc_id, _ in rows[::2]]
        return len(re.findall("Relation .*gaps#", "".join(plans)))

    assert count_scans(1 << 20) == count_scans(300) == 4


def test_common_terms_are_fetched_only_where_rare_terms_cooccur(spark, monkeypatch):
    rows = [
        (
            i,
            "the fox and the hound of the day " * 9
            + ("quick fox brown" if i % 2 else ""),
        )
        for i in range(60)
    ]
    index = PositionalIndex.build(
        documents(spark, [*rows, (77, "see the quick brown fox")]), segment_bytes=600
    )
    fetched_terms = []
    original_map_groups = decontamination.map_groups
    original_map_cogroups = decontamination.map_cogroups

    def record_terms(postings_df, mapped_df):
        fetched_terms.append(
            [term for (term,) in collect_sorted_rows(postings_df, "term")]
        )
        return mapped_df

    monkeypatch.setattr(
        decontamination,
        "map_groups",
        lambda df, *args: record_terms(df, original_map_groups(df, *args)),
    )
    monkeypatch.setattr(
        decontamination,
        "map_cogroups",
        lambda dfs, *args: record_terms(dfs[1], original_map_cogroups(dfs, *args)),
    )
    result_df = index.search(
        create_dataframe(
            spark, ITEMS_SCHEMA, [(1, "the quick brown fox"), (2, "the absent fox")]
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "start", "end") == [(77, 1, 5)]
    assert set(fetched_terms[0]) == {"quick", "brown"} and fetched_terms[1] == [
        "brown",
        "fox",
        "quick",
        "the",
    ]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "a b")])
    assert_matches_brute_force(spark, [(1, "a b"), (2, None)], [])
