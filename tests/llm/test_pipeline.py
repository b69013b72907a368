"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from depotflow.llm.queries import TOKENIZER_FILE
from depotflow.llm.tokens import Vocabulary
from tests.frames import create_dataframe, collect_records, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_low_quality_text,
    generate_edge_case_rows,
    prose,
)

RNG = random.Random(1)
CLEAN_DOCS = {doc_id: prose(RNG, 150) for doc_id in range(40)}
LOW_QUALITY_DOCS = {
    doc_id: generate_low_quality_text(RNG) for doc_id in range(100, 140)
}
PASSAGE, QUESTION = prose(RNG, 60), prose(RNG, 12)
PASSAGE_CONTEXTS = {
    200: (f"{prose(RNG, 80)} a", f"b {prose(RNG, 80)}"),
    201: (f"{prose(RNG, 80)} c", f"d {prose(RNG, 80)}"),
}
INJECTED_DOCS = {
    **{
        doc_id: prefix + PASSAGE + suffix
        for doc_id, (prefix, suffix) in PASSAGE_CONTEXTS.items()
    },
    202: PASSAGE,
    300: CLEAN_DOCS[0],
    301: apply_random_edits(RNG, CLEAN_DOCS[1], 2),
    400: f"{prose(RNG, 70)} {QUESTION} {prose(RNG, 70)}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in (*CLEAN_DOCS, *LOW_QUALITY_DOCS)
        if doc_id % 4
    ]
    docs_df = documents(spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items())
    tables = {
        "documents": docs_df.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "labels": create_dataframe(spark, "doc_id bigint, quality int", labels),
        "benchmark": create_dataframe(
            spark, "item_id bigint, text string", [(1, QUESTION)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_output_sequences_contain_exactly_the_clean_text(spark, data_dir):
    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_str(Vocabulary.from_file(TOKENIZER_FILE, 2).definition)
    for doc_id, _, token_ids in collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "token_ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(token_ids, "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {
        doc_id: prefix + suffix for doc_id, (prefix, suffix) in PASSAGE_CONTEXTS.items()
    }


def test_passage_dedup_updates_n_chars(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "doc_id BETWEEN 200 AND 202"
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, data_dir)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "n_chars") == [
        (doc_id, len("".join(parts))) for doc_id, parts in PASSAGE_CONTEXTS.items()
    ]


@pytest.mark.parametrize(
    ("name", "copies_left"),
    [
        ("quality_classifier", 2),
        ("minhash_near_dedup", 1),
        ("suffix_array_dedup", 0),
        ("benchmark_decontamination", 2),
    ],
)
def test_stage_preserves_edge_case_rows_and_extra_columns(
    spark, data_dir, name, copies_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = documents(
        spark, generate_edge_case_rows(random.Random(2))[:-1], clashing=True
    )
    result_df = stage(spark, docs_df, data_dir)
    assert (
        result_df.dtypes == docs_df.dtypes
        and result_df.filter("doc_id = -6").count() == copies_left
    )
    assert collect_sorted_rows(
        result_df.filter("NOT doc_id <=> -6")
    ) == collect_sorted_rows(docs_df.filter("NOT doc_id <=> -6"))


def test_packs_all_edge_case_rows(spark, data_dir):
    rows = generate_edge_case_rows(random.Random(3))
    packed = collect_records(
        corpus_pipeline.pack_sequences(
            spark, documents(spark, rows, clashing=True), data_dir
        )
    )
    assert sum(piece["piece"] == 0 for piece in packed) == len(rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, data_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), data_dir
        ).count()
        == 0
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_column_types_unsupported_in_python(spark, data_dir, name):
    interval_exprs = (
        "INTERVAL '-1-2' YEAR TO MONTH AS age",
        "array(INTERVAL '3' MONTH, NULL) AS ages",
        "INTERVAL '1' DAY AS d",
    )
    docs_df = documents(spark, list(CLEAN_DOCS.items())[:3]).selectExpr(
        "*", *interval_exprs
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert (
        result_df.dtypes == docs_df.dtypes and result_df.intersect(docs_df).count() == 3
    )


def test_quality_filter_keeps_all_documents_when_scores_tie_without_labels(
    spark, data_dir
):
    docs_df = documents(
        spark, [(doc_id + 1000, text) for doc_id, text in LOW_QUALITY_DOCS.items()]
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_good_quality(spark, docs_df, data_dir)
    ) == collect_sorted_rows(docs_df)


def test_passage_dedup_removes_repeated_benchmark_item_before_decontamination(
    spark, tmp_path
):
    create_dataframe(
        spark, "item_id bigint, text string", [(1, PASSAGE)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs_df = documents(
        spark, [(doc_id, INJECTED_DOCS[doc_id]) for doc_id in PASSAGE_CONTEXTS]
    )
    assert corpus_pipeline.drop_contaminated(spark, docs_df, str(tmp_path)).count() == 0
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, str(tmp_path))
    actual = collect_sorted_rows(
        corpus_pipeline.drop_contaminated(spark, deduped_df, str(tmp_path))
    )
    assert actual == [
        (doc_id, prefix + suffix)
        for doc_id, (prefix, suffix) in PASSAGE_CONTEXTS.items()
    ]


def test_empty_corpus_produces_no_sequences(spark, data_dir, tmp_path):
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.count() == 0
