"""Tests for whitening against float64 NumPy, and for eigenvector refinement on matrices with known eigenvalues."""

import math

import numpy as np
import pytest

from depotflow.llm import eigen_refinement
from depotflow.llm.eigen_refinement import (
    eigendecompose,
    refine_eigenvectors,
    float32_eigenvectors,
)
from depotflow.llm.whitening import Moments, WhiteningModel, identity_error
from tests.frames import collect_records, collect_sorted_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.llm.test_embedding_dedup import table

SPECTRA = {
    "well apart": np.arange(1.0, 65),
    "one value": np.array([3.0]),
    "all zero": np.zeros(5),
    "all equal": np.full(40, 7.0),
    "some equal": np.repeat([1.0, 2, 5], 10),
    "closer than single precision": np.append(1 + 1e-9 * np.arange(20), [2, 3]),
    "clusters within clusters": 1
    + np.add.outer(1e-7 * np.arange(4), 1e-13 * np.arange(4)).ravel(),
    "fading away": 0.5 ** np.arange(100),
    "low rank": np.append(np.zeros(60), [1, 2, 3]),
    "beyond the range of single precision": 1e150 * np.arange(1.0, 9),
    "many": np.random.default_rng(0).random(400),
}


def generate_matrix_with_spectrum(eigenvalues, seed=1):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def assert_valid_eigendecomposition(matrix, spectrum):
    (eigenvalues, eigenvectors), tolerance = eigendecompose(matrix), 1e-14 * len(matrix)
    assert (
        np.abs(eigenvalues - np.sort(spectrum)[::-1]).max()
        <= tolerance * spectrum.max()
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= tolerance * spectrum.max()
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-14
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_reach_double_precision(name):
    assert_valid_eigendecomposition(
        generate_matrix_with_spectrum(SPECTRA[name])[0], SPECTRA[name]
    )


def test_resolves_eigenvalue_gaps_of_all_magnitudes():
    for seed in range(300):
        rng = np.random.default_rng(seed)
        spectrum = rng.choice([0, 1]) + np.cumsum(
            10 ** rng.uniform(-17, rng.uniform(-15, 0), rng.integers(2, 30))
        )
        assert_valid_eigendecomposition(
            generate_matrix_with_spectrum(spectrum, seed)[0], spectrum
        )


def test_refines_float32_estimate_without_calling_eigh(monkeypatch):
    matrix, eigenvectors = generate_matrix_with_spectrum(SPECTRA["well apart"])
    initial_estimate = float32_eigenvectors(matrix)
    monkeypatch.delattr(np.linalg, "eigh")
    initial_error, refined_error = (
        np.abs(np.abs(eigenvectors.T @ estimate) - np.eye(64)).max()
        for estimate in (
            initial_estimate,
            refine_eigenvectors(matrix, initial_estimate),
        )
    )
    assert (
        initial_estimate.dtype == np.float32
        and initial_error > 1e-8
        and refined_error < 1e-11
    )


def test_clustered_eigenvalues_require_separate_solve(monkeypatch):
    matrix, eigenvectors = generate_matrix_with_spectrum(
        SPECTRA["closer than single precision"]
    )
    assert (
        np.abs(
            np.abs(eigenvectors.T @ eigendecompose(matrix)[1][:, ::-1]) - np.eye(22)
        ).max()
        < 1e-4
    )
    monkeypatch.setattr(eigen_refinement, "clusters", lambda *_: [])
    with pytest.raises(ArithmeticError):
        eigendecompose(matrix)


def collect_whitened_vectors(df):
    return np.array(
        [vector for _, vector in collect_sorted_rows(df, "vec_id", "whitened")]
    )


def test_whitening_matches_numpy_for_vectors_with_large_mean(spark):
    rng = np.random.default_rng(2)
    base_vectors = (
        np.round(rng.standard_normal((600, 80)) @ rng.standard_normal((80, 80)) * 64)
        / 64
    )
    base_vectors[::3] = base_vectors[0]
    df = table(spark, list(enumerate((base_vectors + 1e9).tolist()))).repartition(7)
    model = WhiteningModel.fit(df, components=5)
    centered = base_vectors - base_vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centered.T @ centered / 600)
    expected = centered @ eigenvectors[:, :-6:-1] / np.sqrt(eigenvalues[:-6:-1])
    actual = collect_whitened_vectors(model.transform(df))
    assert np.allclose(
        model.explained, eigenvalues[:-6:-1] / eigenvalues.sum(), rtol=1e-12, atol=0
    )
    assert np.allclose(
        actual, expected * np.sign(actual[0] * expected[0]), rtol=0, atol=1e-7
    )
    assert (
        identity_error(model.transform(df))
        < 1e-12
        < 1
        < identity_error(df, "embedding")
    )


def test_zca_whitening_applies_inverse_sqrt_covariance_to_seen_and_unseen_rows(spark):
    vectors = np.random.default_rng(3).standard_normal((60, 4)) * [1, 5, 20, 0.1]
    df = table(spark, list(enumerate(vectors.tolist())))
    actual = collect_whitened_vectors(
        WhiteningModel.fit(df.filter("vec_id < 50")).transform(df, turn_back=True)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors[:50].T, bias=True))
    assert np.allclose(
        actual,
        (vectors - vectors[:50].mean(axis=0))
        @ (eigenvectors / np.sqrt(eigenvalues) @ eigenvectors.T),
    )


def test_drops_invalid_vectors_and_handles_tied_variances(spark):
    valid_rows = [
        (1, [1.0, 0.0, 5.0]),
        (2, [-1.0, 0.0, 5.0]),
        (None, [0.0, 1.0, 5.0]),
        (4, [0.0, -1.0, 5.0]),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 50_000,
        *([0.0, value, 0.0] for value in (None, math.nan, -math.inf, 1e300)),
    ]
    df = table(
        spark, valid_rows + [(9, vector) for vector in invalid_vectors]
    ).selectExpr("*", "0 AS whitened", "'mine' AS vector")
    model = WhiteningModel.fit(df)
    assert model.moments.count == 8 and model.explained.tolist() == pytest.approx(
        [0.5, 0.5]
    )
    records = collect_records(model.transform(df))
    assert sorted(row["vec_id"] or 0 for row in records) == [0, 0, 1, 1, 2, 2, 4, 4]
    assert all(
        row[name] == "mine"
        for row in records
        for name in (*CONFLICTING_COLUMN_NAMES, "vector")
    )
    assert identity_error(model.transform(df.select("embedding"))) < 1e-14


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 49],
    ids=["none", "null", "one", "equal"],
)
def test_zero_variance_yields_no_components(spark, vectors):
    df = table(spark, list(enumerate(vectors)))
    valid_count = sum(vector is not None for vector in vectors)
    assert Moments.of(df).count == valid_count
    assert (
        collect_sorted_rows(WhiteningModel.fit(df).transform(df), "whitened")
        == [([],)] * valid_count
    )


def test_incremental_fit_matches_full_fit(spark):
    vectors = np.random.default_rng(4).standard_normal((90, 4)) * [1, 5, 20, 0.1] + 1e5
    vectors[70:] += 30
    df = table(spark, list(enumerate(vectors.tolist())))
    wrong_dim_df = table(spark, [(0, [1.0] * 5)] * 99)
    model = WhiteningModel.fit(df.limit(0), components=3)
    full_model = WhiteningModel.fit(df, components=3)
    for batch_df in (
        df.filter("vec_id < 70"),
        df.limit(0),
        df.filter("vec_id >= 70").union(wrong_dim_df),
    ):
        model = model.extended(batch_df)
    assert model.moments.count == 90 and np.allclose(
        model.variances, full_model.variances, rtol=1e-10, atol=0
    )
    assert np.allclose(
        collect_whitened_vectors(model.transform(df)),
        collect_whitened_vectors(full_model.transform(df)),
        rtol=0,
        atol=1e-8,
    )


@pytest.mark.parametrize(("count", "components"), [(0, None), (20, 2)])
def test_saved_model_round_trips_exactly_and_cannot_be_overwritten(
    spark, tmp_path, count, components
):
    df = table(
        spark,
        list(enumerate(np.random.default_rng(5).standard_normal((count, 4)).tolist())),
    )
    model = WhiteningModel.fit(df, components)
    model_path = str(tmp_path / "model")
    model.save(spark, model_path)
    loaded_model = WhiteningModel.open(spark, model_path)
    assert (loaded_model.moments.count, loaded_model.components) == (count, components)
    assert np.array_equal(loaded_model.moments.covariance, model.moments.covariance)
    assert collect_sorted_rows(
        loaded_model.transform(df), "whitened"
    ) == collect_sorted_rows(model.transform(df), "whitened")
    with pytest.raises(FileExistsError):
        model.save(spark, model_path)
