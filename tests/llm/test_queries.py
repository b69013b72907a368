"""Tests for the corpus queries on the sample tables, checked against reference SQL, brute force or held-out labels."""

import html
import math
import re
import zlib
from hashlib import sha256
from itertools import compress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from depotflow.llm import queries
from depotflow.llm.tokens import Vocabulary
from tests.compare import assert_matches_relation
from tests.frames import collect_records, collect_sorted_rows
from tests.llm.test_embedding_dedup import generate_vectors_at_cosine, normalize
from tests.llm.test_exact_dedup import count_removed_spans, compute_keep_masks
from tests.llm.test_packing import compute_expected_pieces


@pytest.fixture(scope="module")
def data_dir(data_dirs):
    return data_dirs["sample"]


def read(data_dir, table, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_sql(spark, data_dir, query_name):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result_df = getattr(queries, query_name)(spark, str(data_dir))
        assert assert_matches_relation(
            result_df, connection.sql(queries.get_reference_sql(query_name))
        )
    return result_df


def write(output_dir, table, **columns):
    pq.write_table(pa.table(columns), output_dir / f"{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in Path(queries.__file__).parent.glob("*.sql"))
)
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


def test_duplicate_pages_become_revisits_of_lowest_page_id(spark, tmp_path):
    pages = ["<p>é", None, "<p>other", "<p>é", "", "<p>é"]
    write(
        tmp_path,
        "pages",
        page_id=[9, 8, 7, 3, 4, 5],
        url=["https://example.org/"] * 6,
        html=pages,
    )
    revisits_df = assert_matches_sql(spark, tmp_path, "warc_round_trip").filter(
        "record_type = 'revisit'"
    )
    assert collect_sorted_rows(
        revisits_df, "page_id", "refers_to", "payload_bytes"
    ) == [(5, 3, 5), (8, 4, 0), (9, 3, 5)]


def test_finds_near_duplicates_among_thousands_of_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = normalize(rng.standard_normal((2500, 96)))
    vectors = np.vstack(
        [
            vectors,
            vectors[:5],
            generate_vectors_at_cosine(rng, vectors[:80], 0.97),
            generate_vectors_at_cosine(rng, vectors[:80], 0.94),
        ]
    )
    write(
        tmp_path,
        "embeddings",
        vec_id=np.arange(len(vectors)),
        embedding=list(vectors.astype(np.float32)),
    )
    assert (
        assert_matches_sql(spark, tmp_path, "embedding_near_dedup")
        .filter("NOT kept")
        .count()
        == 85
    )


def test_every_url_rule_applies_to_at_least_one_url(spark, tmp_path):
    hosts = [
        "www.example.com",
        "M.WWW.Example.com",
        "example.com",
        "myexample.com",
        "a.net",
        "a.net:80",
        "a.org",
        "",
    ]
    urls = [
        None,
        "a.net/es/",
        *(
            f"http://{host}{path}"
            for host in hosts
            for path in ("", "/en/1", "/es/", "/fr/?a")
        ),
    ]
    write(tmp_path, "pages", page_id=np.arange(len(urls)), url=urls)
    applied_rules_df = (
        assert_matches_sql(spark, tmp_path, "url_verdicts")
        .selectExpr("concat_ws(' ', verdict, rule)")
        .distinct()
    )
    assert {rule for (rule,) in collect_sorted_rows(applied_rules_df)} == {
        *queries.URL_RULES,
        "allow",
    }


def assert_whitened(result_df, rows):
    """Check the whitening output against exact Python integer sums and a float64 NumPy eigendecomposition."""
    x = np.array(
        [
            [math.floor(1024 * value) + 100_000 for value in vector]
            for _, vector in rows
        ],
        object,
    )
    scaled = len(x) * x - x.sum(axis=0)
    centered = (scaled / len(x)).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(centered.T @ centered / len(x))
    variance_ratios, eigenvalues, eigenvectors = (
        eigenvalues[::-1][:8] / eigenvalues.sum(),
        eigenvalues[::-1][:8],
        eigenvectors[:, ::-1][:, :8],
    )
    exact_deviations = [(vec_id, sum(row**2)) for (vec_id, _), row in zip(rows, scaled)]
    assert collect_sorted_rows(
        result_df, "vec_id", "component", "n", "deviation", "wide_deviation"
    ) == [
        (
            vec_id,
            component + 1,
            len(x),
            deviation if deviation < 2**63 else None,
            deviation,
        )
        for vec_id, deviation in exact_deviations
        for component in range(len(eigenvalues))
    ]
    actual = np.array(
        collect_sorted_rows(
            result_df, "vec_id", "component", "whitened", "explained", "identity_error"
        )
    )
    whitened, explained, error = actual.T[2:].reshape(3, len(x), -1)
    expected = centered @ eigenvectors / np.sqrt(eigenvalues)
    assert np.allclose(
        whitened,
        expected * np.sign((whitened * expected).sum(axis=0)),
        rtol=0,
        atol=1e-9,
    )
    assert (
        np.allclose(explained, variance_ratios, rtol=1e-12, atol=0)
        and len(np.unique(error)) == 1
        and error.max() < 1e-12
    )


def test_whitening_matches_numpy_eigendecomposition(spark, data_dir):
    assert_whitened(
        queries.embedding_whitening(spark, data_dir),
        read(data_dir, "embeddings", "vec_id", "embedding"),
    )


def test_whitening_drops_invalid_vectors_and_keeps_large_deviations_exact(
    spark, tmp_path
):
    valid_rows = list(
        enumerate((np.random.default_rng(1).standard_normal((30, 3)) * 60_000).tolist())
    )
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [1.0, -math.inf, 1.0],
        [1.0, 1e30, 1.0],
    ]
    input_dir = write(
        tmp_path,
        "embeddings",
        vec_id=np.arange(37),
        embedding=[vector for _, vector in valid_rows] + invalid_vectors,
    )
    result_df = queries.embedding_whitening(spark, input_dir)
    assert_whitened(result_df, valid_rows)
    assert 0 < result_df.filter("deviation IS NULL").count() < result_df.count()

    empty_df = queries.embedding_whitening(
        spark, write(tmp_path, "embeddings", vec_id=[1], embedding=[[math.nan]])
    )
    assert empty_df.dtypes == result_df.dtypes and empty_df.count() == 0


def test_suffix_array_dedup_matches_brute_force(spark, data_dir):
    doc_ids, texts = zip(*read(data_dir, "documents", "doc_id", "text"))
    texts = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            len(data),
            keep_mask.count(False),
            count_removed_spans(keep_mask),
            sha256(bytes(compress(data, keep_mask))).hexdigest(),
        )
        for doc_id, data, keep_mask in zip(
            doc_ids, texts, compute_keep_masks(texts, 200)
        )
    ]
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, data_dir)) == expected


def test_classifier_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    scored_rows = collect_sorted_rows(queries.quality_classifier(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in scored_rows
    )
    predictions = {
        doc_id: prediction
        for doc_id, held_out, _, prediction in scored_rows
        if held_out
    }
    labels = read(data_dir, "labels", "doc_id", "quality")
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[i] == quality
                    for i, label in labels
                    if i in predictions and label == quality
                ]
            )
            >= 0.95
        )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in predictions else label)
        for doc_id, label in labels
    ]
    spark.createDataFrame(flipped_labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert (
        collect_sorted_rows(queries.quality_classifier(spark, str(tmp_path)))
        == scored_rows
    )


def test_score_at_threshold_is_predicted_positive(spark, tmp_path):
    write(tmp_path, "documents", doc_id=[1], text=["some text"])
    scored_df = queries.quality_classifier(
        spark, write(tmp_path, "labels", doc_id=[2], quality=[0])
    )
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 1)]


def test_html_extraction_returns_article_text_blocks(spark, data_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.html_extraction(spark, data_dir)) == expected


def test_packing_preserves_all_tokens_with_minimal_padding(spark, data_dir):
    vocabulary = Vocabulary.from_file(queries.TOKENIZER_FILE, 2)
    docs = read(data_dir, "documents", "doc_id", "text")
    pieces = compute_expected_pieces(vocabulary, docs, 1024, short_first=True)
    expected = [
        (*position, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for *position, token_ids in pieces
    ]
    packed_df = queries.best_fit_packing(spark, data_dir)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        packed_df.selectExpr(
            "sum(length) / count(DISTINCT sequence_id) / 1024"
        ).first()[0]
        > 0.99
    )


def test_shards_contain_all_pieces_with_minimal_padding(spark, data_dir):
    vocabulary = Vocabulary.from_file(queries.TOKENIZER_FILE, queries.END_OF_TEXT_ID)
    pieces = compute_expected_pieces(
        vocabulary,
        read(data_dir, "documents", "doc_id", "text"),
        2048,
        short_first=False,
    )
    manifest_df = queries.token_shards(spark, data_dir)
    assert collect_sorted_rows(manifest_df, "doc_id", "piece", "start", "length") == [
        (*position, len(token_ids)) for *position, token_ids in pieces
    ]
    manifest = collect_records(manifest_df)
    shard_rows = {(piece["shard"], piece["row"]) for piece in manifest}
    assert sum(piece["length"] for piece in manifest) > 0.98 * 2048 * len(shard_rows)
