"""Candidate pair generation for two small vector sets by collision-counting LSH (after Huang et al., 2015).

Vectors are projected onto many random lines, and each projection is sorted. Two vectors collide on
a line if one falls in the window centred on the other. A window is a contiguous range of the sorted
projection, so its members are the difference of two prefixes. Prefixes are stored as bitsets, and
collisions are summed across lines with bitwise adders. Only pairs that reach the collision
threshold are ever materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np

# Window half-width, in standard deviations of the projected distance of a pair at the distance threshold.
_SEARCH_RADIUS = 1.5

# Projections of unit vectors are standard normal, so at this quantization a byte covers +/-4 standard deviations.
_STEPS_PER_UNIT = 32

_QUERY_BATCH_SIZE = 384


def _collision_count_pmf(lines: int, p: float) -> np.ndarray:
    """Return the binomial PMF of the collision count for a pair that collides on each line with probability ``p``."""
    return np.array(
        [math.comb(lines, k) * p**k * (1 - p) ** (lines - k) for k in range(lines + 1)]
    )


@dataclass(frozen=True)
class CollisionCountFilter:
    """Selects pairs within ``lead_width`` on the first line and ``half_width`` on at least ``min_collisions`` lines."""

    lines: int
    lead_width: int
    half_width: int
    min_collisions: int

    @classmethod
    def calibrated(
        cls, lines: int, distance: float, miss_rate: float
    ) -> CollisionCountFilter:
        """Build the strictest filter that misses at most ``miss_rate`` of the unit vector pairs ``distance`` apart."""
        cdf = np.cumsum(
            _collision_count_pmf(lines, math.erf(_SEARCH_RADIUS / math.sqrt(2)))
        )
        # Allocate 20% of the false-negative budget to the first line (10% per tail) and the rest to the count.
        lead_radius = -NormalDist().inv_cdf(miss_rate / 10)
        # Round up so that quantization never drops a collision the exact projections would have.
        widths = (
            math.ceil(_STEPS_PER_UNIT * distance * radius)
            for radius in (lead_radius, _SEARCH_RADIUS)
        )
        return cls(lines, *widths, int(np.searchsorted(cdf, 0.8 * miss_rate)))

    def pass_chance(self, distance: float) -> float:
        """Estimate the probability that unit vectors ``distance`` apart reach the collision threshold."""
        collision_prob = math.erf(
            (self.half_width + 0.5) / (_STEPS_PER_UNIT * distance * math.sqrt(2))
        )
        return _collision_count_pmf(self.lines, collision_prob)[
            self.min_collisions :
        ].sum()

    def sketch(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project each unit vector onto each line and quantize the result to one byte."""
        directions = np.random.default_rng(2).standard_normal(
            (self.lines, unit_vectors.shape[1])
        )
        return np.clip(
            np.rint(_STEPS_PER_UNIT * (unit_vectors @ directions.T)) + 128, 0, 255
        ).astype(np.uint8)

    def pairs(
        self, queries: np.ndarray, targets: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate row index pairs. Without ``targets``, self-join and emit each pair once."""
        is_self_join, targets = targets is None, queries if targets is None else targets
        query_order, target_order = (
            np.argsort(sketches[:, 0], kind="stable") for sketches in (queries, targets)
        )
        windows = self._windows(targets[target_order])
        lead = targets[target_order, 0].astype(int)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[query_order[start : start + _QUERY_BATCH_SIZE]].astype(int)
            low, high = np.searchsorted(
                lead,
                [batch[0, 0] - self.lead_width, batch[-1, 0] + self.lead_width + 1],
            )
            words = slice((start if is_self_join else low) // 64, -(-high // 64))
            bitsets, centres = np.ascontiguousarray(
                windows[:, words]
            ), batch * self.lines + np.arange(self.lines)
            passed = _bitwise_at_least(
                [bitsets.take(line, axis=0) for line in centres.T], self.min_collisions
            )
            rows, columns = np.nonzero(passed)
            hits, bits = np.nonzero(
                np.unpackbits(
                    passed[rows, columns, None].view(np.uint8), 1, bitorder="little"
                )
            )
            a = start + rows[hits]
            b = 64 * (words.start + columns[hits]) + bits
            is_valid = (b < len(targets)) & (a < b if is_self_join else True)
            a, b = query_order[a[is_valid]], b[is_valid]
            in_lead_window = np.abs(lead[b] - queries[a, 0]) <= self.lead_width
            yield a[in_lead_window], target_order[b[in_lead_window]]

    def _windows(self, sketches: np.ndarray) -> np.ndarray:
        """Build a bitset of the rows in the window for each centre byte and line, using a counting sort."""
        rows = np.arange(len(sketches))
        width = 2 * self.half_width + 1
        prefixes = np.zeros((256 + width, self.lines, -(-len(rows) // 64)), "<u8")
        indices = (sketches.astype(int) + self.half_width + 1) * self.lines + np.arange(
            self.lines
        )
        indices = indices * prefixes.shape[2] + rows[:, None] // 64
        np.add.at(
            prefixes.reshape(-1),
            indices.ravel(),
            np.repeat(1 << (rows % 64).astype("<u8"), self.lines),
        )
        for previous, current in pairwise(prefixes):
            current |= previous
        prefixes[:256] ^= prefixes[width:]
        return prefixes[:256].reshape(256 * self.lines, -1)


def _bitwise_at_least(bitsets: list[np.ndarray], threshold: int) -> np.ndarray:
    """Return the bits set in at least ``threshold`` bitsets. Each iteration computes one binary digit of all counts."""
    result = ~np.zeros_like(bitsets[0])
    while bitsets:
        digit, carries = bitsets.pop(), []
        for left, right in zip(bitsets[::2], [*bitsets[1::2], 0]):
            parity = left ^ right
            carries.append(left & right | parity & digit)
            digit = digit ^ parity
        result = digit & result if threshold % 2 else digit | result
        threshold = threshold // 2
        bitsets = carries
    return result
