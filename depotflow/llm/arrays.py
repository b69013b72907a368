"""Small NumPy idioms for the ragged data that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_A
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_B
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of two hashed things in this order."""
    return mix64(first + GOLDEN_RATIO_64) + second


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes, in a logarithmic number of passes."""
    if size == 1 or len(values) < size:
        return values[size - 1 :]
    half = (size + 1) // 2
    halves = ngram_hashes(values, half)
    return combine_hashes(halves[: len(values) - size + 1], halves[size - half :])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start, as many as its length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element differs in any key from the one before it."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``. A larger element stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as sorted spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def find_true_runs(
    flags: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of true flags in consecutive rows of the given lengths: row, start and end within the row."""
    places = np.flatnonzero(flags)
    offsets = lengths_to_offsets(lengths)
    rows = np.searchsorted(offsets, places, "right") - 1
    opens = run_start_mask(rows, places - np.arange(len(places)))
    within = places - offsets[rows]
    return rows[opens], within[opens], within[np.roll(opens, -1)] + 1


def common_prefix_lengths(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """How many symbols agree from each pair of positions onwards, up to the pair's limit."""
    width = int(limits.max(initial=0)) + 1
    onwards = np.lib.stride_tricks.sliding_window_view(
        np.pad(symbols, (0, width)), width
    )
    lengths = np.empty(len(first), np.int64)
    for part in slices_by_size(np.full(len(first), width), 1 << 20):
        differs = onwards[first[part]] != onwards[second[part]]
        differs[:, -1] = True
        lengths[part] = differs.argmax(axis=1)
    return np.minimum(lengths, limits)


def label_components(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the lowest node that the links connect it with."""
    roots = np.arange(count)
    while (apart := roots[first] != roots[second]).any():
        first = roots[first[apart]]
        second = roots[second[apart]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
