"""Tests for the quality classifier, including accuracy on held-out documents."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from depotflow.llm.quality import FtrlTrainer, hashed_features
from tests.frames import create_dataframe, collect_records, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_low_quality_text,
    generate_edge_case_rows,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_mixed_quality_docs(count):
    rng = random.Random(1)
    return [
        (
            i,
            (
                prose(rng, rng.randrange(20, 200))
                if i % 4
                else generate_low_quality_text(rng)
            ),
        )
        for i in range(count)
    ]


def fit_reference_ftrl(examples, alpha, beta, l1, l2):
    """Fit the published per-coordinate FTRL-Proximal algorithm and return a function that scores a sparse vector."""
    z, n = Counter(), Counter()

    def weight(i):
        return (
            0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i]))
            / ((beta + math.sqrt(n[i])) / alpha + l2)
        )

    def predict(vector):
        return 1 / (
            1 + math.exp(-sum(weight(i) * value for i, value in vector.items()))
        )

    for vector, label in examples:
        error = predict(vector) - label
        for i, value in vector.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / alpha * weight(i)
            n[i] += gradient**2
    return predict


def test_single_shard_matches_reference_ftrl(spark):
    def vectorize(text):
        features = Counter()
        for _, feature, value in zip(*hashed_features(pa.array([text]), 20, 2)):
            features[feature] += value
        return features

    rows = generate_mixed_quality_docs(80)
    hyperparams = {"alpha": 0.5, "beta": 2.0, "l1": 0.03, "l2": 0.2}
    docs_df = documents(spark, rows)
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(i, int(i % 4 > 0)) for i in range(60)]
    )
    training_rows = collect_sorted_rows(
        docs_df.join(labels_df, "doc_id").selectExpr(
            "xxhash64(doc_id)", "text", "quality"
        )
    )
    predict = fit_reference_ftrl(
        [(vectorize(text), label) for _, text, label in training_rows] * 2,
        **hyperparams,
    )
    scores = collect_sorted_rows(
        FtrlTrainer(epochs=2, **hyperparams).fit(docs_df, labels_df).score(docs_df),
        "doc_id",
        "score",
    )
    assert dict(scores) == pytest.approx(
        {doc_id: predict(vectorize(text)) for doc_id, text in rows}, abs=1e-6
    )


def test_classifies_held_out_docs_with_multiple_shards_and_capped_sample(spark):
    docs_df = documents(spark, generate_mixed_quality_docs(900))
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(i, int(i % 4 > 0)) for i in range(600)]
    )
    model = FtrlTrainer(max_examples=400, shard_bytes=100_000).fit(docs_df, labels_df)
    scores = collect_sorted_rows(
        model.score(docs_df.filter("doc_id >= 600")), "doc_id", "score"
    )
    assert sum((score >= 0.5) == (doc_id % 4 > 0) for doc_id, score in scores) >= 297


def test_bigrams_capture_word_order_and_l1_induces_sparsity(spark):
    rng = random.Random(2)
    docs_df = documents(
        spark,
        [
            (i, f"{prose(rng, 4)} {'red bus' if i % 2 else 'bus red'}")
            for i in range(300)
        ],
    )
    labels_df = create_dataframe(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(200)])
    sparse_model = FtrlTrainer(l1=2).fit(docs_df, labels_df)
    dense_model = FtrlTrainer().fit(docs_df, labels_df)
    assert all(
        (score > 0.5) == i % 2
        for i, score in collect_sorted_rows(
            sparse_model.score(docs_df), "doc_id", "score"
        )
    )
    assert len(sparse_model.features) < len(dense_model.features) / 20


def test_edge_case_scores_depend_only_on_text(spark):
    rows = [
        *generate_mixed_quality_docs(60),
        *generate_edge_case_rows(random.Random(3)),
    ]
    labels = [
        *((i, int(i % 4 > 0)) for i in range(60)),
        (None, 1),
        (5, None),
        (-7, 0),
        (-7, 1),
        (-1, 0),
        (999, 1),
    ]
    docs_df = documents(spark, rows, clashing=True)
    scored_rows = collect_records(
        FtrlTrainer()
        .fit(docs_df, create_dataframe(spark, LABELS_SCHEMA, labels))
        .score(docs_df)
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert (
        len({row["score"] for row in scored_rows if not (row["text"] or "").strip()})
        == 1
    )
    assert len({row["score"] for row in scored_rows if row["doc_id"] == -6}) == 1
    assert all(
        row[name] == "mine"
        for row in scored_rows
        for name in CONFLICTING_COLUMN_NAMES
        if name != "score"
    )


def test_empty_training_set_scores_one_half(spark):
    model = FtrlTrainer().fit(
        documents(spark, []), create_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(
        model.score(documents(spark, [(1, "some text")])), "score"
    ) == [(0.5,)]
    assert model.score(documents(spark, [])).count() == 0
