"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from depotflow.llm.collision_counting import CollisionCountFilter
from depotflow.llm.embedding_dedup import CollisionPlan, find_near_duplicate_vectors
from depotflow.llm.frames import map_groups
from tests.frames import collect_sorted_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, compute_component_ids


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return vectors_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    """Generate a unit vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_links_and_components_match_brute_force_with_oversized_cell(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.standard_normal((120, 32)))
    cluster = generate_vectors_at_cosine(
        rng, np.repeat(base_vectors[:1], 100, axis=0), 0.975
    )
    vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_cosine(rng, base_vectors[:30], 0.96),
            generate_vectors_at_cosine(rng, base_vectors[30:60], 0.94),
            cluster,
            cluster[:9],
        ]
    )
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    component_ids = compute_component_ids(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(vectors_df, recall=0.999999, cell_rows=20)
        )
        == expected
    )


def generate_anisotropic_vectors(rng, count, mean_cosine, dimensions=64):
    """Generate unit vectors with a common mean direction, as is typical of text embeddings."""
    noise = normalize(rng.standard_normal((count, dimensions)))
    return normalize(
        math.sqrt(mean_cosine / dimensions) + math.sqrt(1 - mean_cosine) * noise
    )


def get_candidate_pairs(collision_filter, *sketches):
    return sorted(
        (a, b) for batch in collision_filter.pairs(*sketches) for a, b in zip(*batch)
    )


@pytest.mark.parametrize(
    ("mean_cosine", "dimensions"), [(0, 64), (0.7, 64), (0.7, 384)]
)
def test_recall_at_threshold_matches_calibration(spark, mean_cosine, dimensions):
    rng = np.random.default_rng(2)
    base_vectors = generate_anisotropic_vectors(rng, 1500, mean_cosine, dimensions)
    vectors_df = table(
        spark,
        list(
            enumerate(
                np.vstack(
                    [
                        base_vectors,
                        generate_vectors_at_cosine(rng, base_vectors, 0.9501),
                    ]
                ).tolist()
            )
        ),
    )
    assert (
        find_near_duplicate_vectors(vectors_df, cell_rows=64)
        .filter("n_links = 1")
        .count()
        >= 0.995 * 3000
    )


@pytest.mark.parametrize("mean_cosine", [0, 0.7])
def test_collision_filter_has_low_false_positive_rate(mean_cosine):
    vectors = generate_anisotropic_vectors(np.random.default_rng(3), 600, mean_cosine)
    collision_filter = CollisionPlan.fit(vectors, 600, 0.95, 0.999, None, 512).count
    sketches = collision_filter.sketch(vectors)
    assert (
        len(get_candidate_pairs(collision_filter, sketches[:300], sketches[300:]))
        < 0.001 * 300**2
    )
    assert set(get_candidate_pairs(collision_filter, sketches, sketches)) >= {
        (row, row) for row in range(600)
    }


@pytest.mark.parametrize(
    ("lines", "min_collisions"), [(1, 1), (2, 0), (7, 4), (32, 13), (32, 32)]
)
def test_collision_filter_matches_brute_force(lines, min_collisions):
    collision_filter = CollisionCountFilter(lines, 70, 40, min_collisions)
    sketches = np.tile(
        np.random.default_rng(lines).integers(0, 256, (330, lines), np.uint8), (2, 1)
    )
    distances = np.abs(sketches[:, None].astype(np.int16) - sketches)
    is_candidate = (distances[:, :, 0] <= 70) & (
        (distances <= 40).sum(axis=2) >= min_collisions
    )
    assert get_candidate_pairs(
        collision_filter, sketches[:300], sketches[300:]
    ) == list(zip(*np.nonzero(is_candidate[:300, 300:])))
    assert (
        sorted(map(sorted, get_candidate_pairs(collision_filter, sketches)))
        == np.argwhere(np.triu(is_candidate, 1)).tolist()
    )
    assert (
        get_candidate_pairs(collision_filter, sketches, sketches[:0])
        == get_candidate_pairs(collision_filter, sketches[:0], sketches)
        == []
    )


def test_cells_stay_small_for_anisotropic_vectors():
    def compute_compared_pair_fraction(num_rows):
        vectors = generate_anisotropic_vectors(np.random.default_rng(5), num_rows, 0.7)
        cells = CollisionPlan.fit(
            vectors[:1024], num_rows, 0.95, 0.999, None, 512
        ).cells.of(vectors)
        hash_table_ids = np.arange(len(cells.values)) - np.repeat(
            cells.offsets[:-1], cells.value_lengths()
        )
        cell_sizes = np.unique(
            hash_table_ids << 32 | cells.values.to_numpy(), return_counts=True
        )[1]
        assert cell_sizes.max() < num_rows / 8
        return (cell_sizes**2).sum() / num_rows**2

    assert (
        compute_compared_pair_fraction(200_000)
        < 0.25
        < compute_compared_pair_fraction(50_000)
        < 0.7
    )


@pytest.mark.parametrize("mean_cosine", [0, 0.7, 0.9, 0.999])
def test_similar_pairs_share_a_cell_regardless_of_distribution_shift(mean_cosine):
    rng = np.random.default_rng(6)
    cells = CollisionPlan.fit(
        generate_anisotropic_vectors(rng, 1024, 0.7), 10**6, 0.95, 0.999, None, 512
    ).cells
    base_vectors = generate_anisotropic_vectors(rng, 5000, mean_cosine)
    pairs = zip(
        cells.of(base_vectors).to_pylist(),
        cells.of(generate_vectors_at_cosine(rng, base_vectors, 0.95)).to_pylist(),
    )
    assert (
        cells.planes > 7
        and sum(all(x != y for x, y in zip(*pair)) for pair in pairs) <= 5
    )


def test_cosine_threshold_is_inclusive(spark):
    # The second vector has a norm of exactly 20 (cosine 0.95 with the first); the third's is slightly larger.
    vectors = [[1.0, 0, 0, 0, 0], [19.0, 5, 3, 2, 1], [19.0, -5, -3, -2, -1.000001]]
    vectors_df = table(
        spark,
        [(vec_id, list(map(float, vector))) for vec_id, vector in enumerate(vectors)],
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(vectors_df), "vec_id", "n_links"
    ) == [(0, 1), (1, 1), (2, 0)]


def test_vector_is_shuffled_only_to_first_cell_with_a_candidate(spark, monkeypatch):
    rng = np.random.default_rng(4)
    shuffled_counts = []
    base_vectors = normalize(rng.standard_normal((1000, 64)))

    def map_groups_spy(df, *args):
        shuffled_counts.append(df.count() if "embedding" in df.columns else 0)
        return map_groups(df, *args)

    monkeypatch.setattr("depotflow.llm.embedding_dedup.map_groups", map_groups_spy)
    vectors_df = table(
        spark,
        list(
            enumerate(
                np.vstack(
                    [
                        base_vectors,
                        generate_vectors_at_cosine(rng, base_vectors[:100], 0.99),
                    ]
                ).tolist()
            )
        ),
    )
    assert (
        find_near_duplicate_vectors(vectors_df, lines=64, cell_rows=128)
        .filter("n_links = 1")
        .count()
        == 200
    )
    assert 200 <= sum(shuffled_counts) <= 220


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(None, [3.0, 3.0]), (30, [1.0, 1.0, 0.0]), (31, [-1.0, -1.0])]
    expected = [
        (None, 3, 20, False),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (30, 0, 30, True),
        (31, 0, 31, True),
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(table(spark, rows))) == expected
    )


def test_empty_input_returns_no_rows_and_recall_of_one_is_rejected(spark):
    assert find_near_duplicate_vectors(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        CollisionPlan.fit(np.eye(10), 10, 0.95, 1.0, 32, 512)
