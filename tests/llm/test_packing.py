"""Test tokenization, both bin packers and shard output against the tokenizer and reference packers."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from depotflow.llm.packing import best_two_fit, pack_pieces, tokenize_into_pieces
from depotflow.llm.token_shards import best_fit_decreasing, write_token_shards
from depotflow.llm.tokens import Vocabulary, CachingEncoder
from tests.frames import create_dataframe, collect_records
from tests.llm.corpus import documents, generate_edge_case_rows, sort_rows, prose
from tests.shuffles import shuffled_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file("byte_bpe_50k.json", 2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        *((i, prose(rng, rng.randrange(40))) for i in range(150)),
        (150, " a" * 127),
        *generate_edge_case_rows(rng, 2000),
    ]


def compute_expected_pieces(vocabulary, rows, capacity, short_first):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first_split = len(ids) % capacity if short_first else 0
        boundaries = sorted({0, *range(first_split, len(ids), capacity), len(ids)})
        yield from (
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer(name):
    fragments = [
        *" \n\t\r.,!'|<>a1é\x1c\x85\xa0\u2003\u3000\U0001f68c",
        " ",
        "\n",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(2)
    vocabulary = Vocabulary.from_file(name, 2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    ids, offsets = vocabulary.encode(pa.array(texts))
    expected = Tokenizer.from_str(vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*encoding.ids, 2] for encoding in expected
    ]


def test_full_cache_does_not_change_token_ids(vocabulary, rows):
    encoder = CachingEncoder(vocabulary.definition, cache_bytes=5000)
    for _, text in rows:
        ids, _ = encoder.encode(pa.array([text], pa.string()))
        assert ids.tolist() == encoder.tokenizer.encode(text or "").ids


def brute_force_best_two_fit(lengths, capacity):
    """Fill one bin at a time, piece by piece, trying every pair as a replacement for its shortest piece."""
    remaining = sorted(lengths, reverse=True)
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        while len(current_bin) > 1:
            shortest = min(current_bin)
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if 0 < sum(pair) - shortest <= capacity - sum(current_bin)
            ]
            if not pairs:
                break
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
            current_bin.remove(shortest)
            remaining = sorted([*remaining, shortest], reverse=True)
        yield Counter(current_bin)


def test_histogram_packing_matches_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.choice([10, 37, 100])
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(rng.randint(1, 20))],
            k=rng.randrange(80),
        )
        bins = [
            pattern
            for pattern, num_bins in best_two_fit(Counter(lengths), capacity)
            for _ in range(num_bins)
        ]
        assert bins == list(brute_force_best_two_fit(lengths, capacity))


def test_best_two_fit_replaces_shortest_piece_with_better_fitting_pair():
    # First-fit-decreasing would produce the bins 5+4, 4+3+2 and 2.
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]
    assert list(best_two_fit({9: 3, 5: 2}, 10)) == [({9: 1}, 3), ({5: 2}, 1)]


def test_packing_plan_for_large_histogram_is_compact_complete_and_near_optimal():
    histogram = dict(
        enumerate(np.random.default_rng(3).integers(1, 10**9, 700).tolist(), 1)
    )
    plan = list(best_two_fit(histogram, 1024))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert sum(pattern.elements()) <= 1024
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 2000
    assert sum(num_bins for _, num_bins in plan) * 1024 < 1.001 * sum(
        length * n for length, n in histogram.items()
    )


def test_packed_sequences_are_contiguous_and_contain_all_tokens(
    spark, vocabulary, rows
):
    pieces_df = tokenize_into_pieces(
        documents(spark, rows, clashing=True), vocabulary, 64
    ).selectExpr("*", "'mine' AS rank")
    packed = collect_records(pack_pieces(pieces_df, 64))
    sequence_lengths = defaultdict(int)
    actual = [
        (
            r["doc_id"],
            r["piece"],
            r["start"],
            np.frombuffer(r["token_ids"], "<u4").tolist(),
        )
        for r in packed
    ]
    assert sort_rows(actual) == sort_rows(
        compute_expected_pieces(vocabulary, rows, 64, short_first=True)
    )
    for piece in sorted(packed, key=lambda piece: piece["offset"]):
        assert (piece["offset"], piece["rank"]) == (
            sequence_lengths[piece["sequence_id"]],
            "mine",
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) == 64 and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 64


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(create_dataframe(spark, "length bigint", [(3,), (length,)]), 64)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_picks_fullest_bin_that_fits(capacity):
    lengths = random.Random(4).choices(range(1, capacity + 1), k=400)
    (bins, offsets), bin_loads = best_fit_decreasing(lengths, capacity), Counter()
    for piece in sorted(range(400), key=lambda piece: -lengths[piece]):
        best_load = max(
            (load for load in bin_loads.values() if load + lengths[piece] <= capacity),
            default=0,
        )
        assert offsets[piece] == bin_loads[bins[piece]] == best_load
        bin_loads[bins[piece]] += lengths[piece]


def test_shards_round_trip_token_ids_segments_and_positions(
    spark, vocabulary, rows, tmp_path
):
    docs_df = documents(spark, rows, clashing=True)
    manifest = collect_records(
        write_token_shards(docs_df, str(tmp_path), vocabulary, 64, shard_tokens=1000)
    )
    actual = []
    for piece in manifest:
        ids, segments = (
            np.load(tmp_path / (piece["shard"] + suffix))
            for suffix in (".ids.npy", ".segments.npz")
        )
        row = piece["row"]
        start = piece["offset"]
        end = piece["offset"] + piece["length"]
        boundaries = segments["cu_seqlens"][
            slice(*segments["cu_offsets"][row : row + 2])
        ].tolist()
        assert (
            ids.dtype == np.uint16
            and ids.shape[1] == 64
            and (ids[row, boundaries[-1] :] == 2).all()
        )
        assert boundaries[0] == 0 and boundaries[boundaries.index(start) + 1] == end
        assert segments["position_ids"][row, start:end].tolist() == list(
            range(piece["length"])
        )
        actual.append(
            (
                piece["doc_id"],
                piece["piece"],
                piece["start"],
                ids[row, start:end].tolist(),
            )
        )
    assert sort_rows(actual) == sort_rows(
        compute_expected_pieces(vocabulary, rows, 64, short_first=False)
    )
    assert len({piece["shard"] for piece in manifest}) > 4


def test_handles_empty_input(spark, vocabulary, tmp_path):
    assert (
        pack_pieces(tokenize_into_pieces(documents(spark, []), vocabulary)).count() == 0
    )
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), vocabulary).count() == 0
    )
    assert not list(tmp_path.glob("*.npy"))


def create_mostly_full_pieces(spark):
    """Create 3,000 pieces in seven partitions, 300 of them shorter than 64 tokens."""
    return spark.range(0, 3000, 1, 7).selectExpr(
        "id", "IF(id % 10 = 0, id % 63 + 1, 64) AS length", "0 AS task"
    )


def test_packing_does_not_shuffle_pieces(spark):
    assert shuffled_rows(pack_pieces(create_mostly_full_pieces(spark), 64)) == 0


def test_offsets_are_contiguous_with_auto_broadcast_disabled(
    spark, no_broadcasts_by_size
):
    packed = collect_records(pack_pieces(create_mostly_full_pieces(spark), 64))
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sorted((piece["id"], piece["task"]) for piece in packed) == [
        (i, 0) for i in range(3000)
    ]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 64
    )
