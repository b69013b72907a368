"""Sparse suffix sorting with O(log n) comparisons, using prefix hashes, binary search and mergesort."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from depotflow.llm.arrays import common_prefix_lengths, run_start_mask

# The product of two residues must fit in 63 bits.
MODULUS = 2**31 - 1


@lru_cache(maxsize=2)
def _powers(base: int, modulus: int, bits: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(bits):
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), modulus) % modulus]
        )
    return powers.astype(np.int32)


class HashedSuffixes:
    """Compares and sorts the suffixes ``data[start:start + length]`` using polynomial prefix hashes."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._data = np.pad(data, (0, 1))
        self._starts = starts
        self._lengths = lengths
        self._modulus = modulus
        self._powers = _powers(base, modulus, len(data).bit_length())
        self._prefixes = np.zeros(len(data) + 1, np.int64)
        np.multiply(
            data, self._powers[: len(data)], out=self._prefixes[1:], dtype=np.int64
        )
        np.cumsum(self._prefixes, out=self._prefixes)

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair, found by binary search.

        A hash collision can only overestimate the length.
        """
        a, b = self._starts[first], self._starts[second]
        prefix_a = self._prefixes[a]
        prefix_b = self._prefixes[b]
        power_a = self._powers[a]
        power_b = self._powers[b]
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self._lengths[first], self._lengths[second])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            hash_a = (self._prefixes[a + middle] - prefix_a) % self._modulus
            hash_b = (self._prefixes[b + middle] - prefix_b) % self._modulus
            equal = (hash_a * power_b - hash_b * power_a) % self._modulus == 0
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle - 1)
        return low

    def in_order(
        self, first: np.ndarray, second: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether ``first <= second`` lexicographically for each pair of suffixes, given its LCP length."""
        is_less = (
            self._data[self._starts[first] + lcp]
            < self._data[self._starts[second] + lcp]
        )
        return (lcp == self._lengths[first]) | (is_less & (lcp < self._lengths[second]))

    def mergesort(self, groups: np.ndarray) -> np.ndarray:
        """Return the indices that sort the suffixes within each run of equal ``groups``.

        All merges of a level are vectorised: each right-half element is ranked in its left half by binary search.
        """
        order = np.arange(len(groups))
        index_in_group = order - np.maximum.accumulate(
            np.where(run_start_mask(groups), order, 0)
        )
        for level in range(int(index_in_group.max(initial=0)).bit_length()):
            width = 1 << level
            right = np.flatnonzero(index_in_group & width)
            index_in_half = index_in_group[right] & (width - 1)
            low = right - index_in_half - width
            high = right - index_in_half
            for _ in range(level + 1):
                active = np.flatnonzero(low < high)
                middle = (low[active] + high[active]) >> 1
                first = order[middle]
                second = order[right[active]]
                is_after = self.in_order(
                    first, second, self.common_extension(first, second)
                )
                low[active[is_after]], high[active[~is_after]] = (
                    middle[is_after] + 1,
                    middle[~is_after],
                )
            # Ranks are non-decreasing unless hashes collided; enforcing this keeps the result a permutation.
            from_right = np.zeros(len(order), bool)
            from_right[np.maximum.accumulate(low) + index_in_half] = True
            order[from_right], order[~from_right] = (
                order[right],
                order[index_in_group & width == 0],
            )
        return order


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of each run of equal ``groups``.

    The LCP is -1 for the first entry of a group. Adjacent suffixes are verified against the raw bytes, and
    the sort is retried with a new base if a hash collision broke the order, so the result is always exact.
    """
    rng = np.random.default_rng(0)
    non_first_indices = np.flatnonzero(~run_start_mask(groups))
    while True:
        suffixes = HashedSuffixes(
            data, starts, lengths, int(rng.integers(2, modulus)), modulus
        )
        order = suffixes.mergesort(groups)
        first = order[non_first_indices - 1]
        second = order[non_first_indices]
        lcp = np.full(len(order), -1)
        lcp[non_first_indices] = common_prefix_lengths(
            data,
            starts[first],
            starts[second],
            np.minimum(lengths[first], lengths[second]),
        )
        if suffixes.in_order(first, second, lcp[non_first_indices]).all():
            return order, lcp
