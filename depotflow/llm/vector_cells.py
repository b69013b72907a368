"""Partition unit vectors into small cells with multiple rounds of locality-sensitive hashing (LSH).

Cells are defined by random hyperplanes through a common centre. Embeddings often share a dominant
direction, so hyperplanes through the origin would put most of them in a few cells; the centre is
therefore fitted to the data. The closer a pair of neighbours is to the centre, the wider the angle
between them, so each vector's number of hash rounds (``deals``) depends on its distance from the
centre. The few vectors that would need too many rounds are also assigned to a shared overflow cell.
The sample used for fitting affects only the cost, never the recall guarantee.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from depotflow.llm.arrays import lengths_to_offsets

# Candidate centres, as fractions of the sample mean.
_CENTER_SHIFTS = (0, 0.4, 0.7, 0.85, 1)
_MOST_PLANES, _ANGLE_STEPS = 31, 200


@dataclass(frozen=True)
class CellPartitioner:
    """Assigns unit vectors to LSH cells. A pair within ``distance`` shares no cell with probability at most ``misses``."""

    distance: float
    misses: float
    centre: np.ndarray
    planes: int = 0
    deals: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_rows: int,
        distance: float,
        miss_rate: float,
        cell_rows: int,
    ) -> CellPartitioner:
        """Return the lowest-cost partitioner for ``num_rows`` vectors distributed like ``sample``.

        Balanced cells hold about ``cell_rows`` vectors each.
        """
        # Shuffling a vector to a cell costs about as much as counting its collisions with this many other vectors.
        # A pair in an oversized cell costs double, because the cell is split into blocks that are shuffled to each other.
        shuffle_cost = 3 * cell_rows
        candidates = [
            (shuffle_cost + 2 * num_rows, cls(distance, miss_rate, np.zeros(0)))
        ]
        for shift in _CENTER_SHIFTS if len(sample) > 1 else ():
            centred = sample - (centre := shift * sample.mean(axis=0))
            radii = np.linalg.norm(centred, axis=1)
            same_side_probs, pair_fractions = _same_side_probabilities(
                centred / np.maximum(radii, 1e-12)[:, None]
            )
            for num_planes in range(1, _MOST_PLANES + 1):
                partitioner = cls(distance, miss_rate, centre, num_planes)
                rounds = np.sort(partitioner.deals_needed(radii, centre))
                overflow_fraction = np.arange(len(sample))[::-1] / len(sample)
                mean_rounds = (
                    np.cumsum(rounds) / len(sample) + rounds * overflow_fraction
                )
                costs = mean_rounds * (
                    shuffle_cost
                    + num_rows * (pair_fractions @ same_side_probs**num_planes)
                ) + overflow_fraction * (
                    shuffle_cost + 2 * num_rows * overflow_fraction
                )
                candidates.append(
                    (
                        costs.min(),
                        replace(partitioner, deals=int(rounds[costs.argmin()])),
                    )
                )
        return min(candidates, key=lambda candidate: candidate[0])[1]

    def deals_needed(self, radii: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Return the hash rounds needed at each distance from ``centre``, assuming the worst-case neighbour direction."""
        # The chord between two close unit vectors stays near the sphere, so it is at least this far from the centre.
        min_chord_distance = max(
            math.sqrt(1 - self.distance**2 / 4) - np.linalg.norm(centre), 0
        )
        angles = np.where(
            radii > self.distance,
            np.arcsin(self.distance / np.maximum(radii, self.distance)),
            np.pi,
        )
        collision_probs = (
            1
            - np.minimum(angles, 2 * math.atan2(self.distance / 2, min_chord_distance))
            / np.pi
        ) ** self.planes
        return np.ceil(
            math.log(self.misses)
            / np.log1p(-np.clip(collision_probs, 1e-15, 1 - self.misses / 2))
        )

    def of(self, unit_vectors: np.ndarray) -> pa.ListArray:
        """Return each vector's cell id for each of its hash rounds.

        The origin is used as the centre if the vectors' dimension differs from that of the fitted centre.
        """
        centre = (
            self.centre
            if len(self.centre) == unit_vectors.shape[1]
            else np.zeros(unit_vectors.shape[1])
        )
        centred = unit_vectors - centre
        rng = np.random.default_rng(1)
        round_counts = np.minimum(
            self.deals_needed(np.linalg.norm(centred, axis=1), centre), self.deals + 1
        ).astype(int)
        cell_ids = np.zeros((len(unit_vectors), self.deals + 1), np.int32)
        for round_index in range(min(round_counts.max(), self.deals)):
            sign_bits = centred @ rng.standard_normal((len(centre), self.planes)) > 0
            cell_ids[:, round_index] = sign_bits @ (1 << np.arange(self.planes))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(round_counts),
            cell_ids[np.arange(self.deals + 1) < round_counts[:, None]],
        )


def _same_side_probabilities(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a histogram of the probability that a pair lies on the same side of a random hyperplane.

    Return the bin midpoints and the fraction of all pairs in each bin.
    """
    cosines = np.clip(directions @ directions.T, -1, 1)[
        np.triu_indices(len(directions), 1)
    ]
    counts, edges = np.histogram(1 - np.arccos(cosines) / np.pi, _ANGLE_STEPS, (0, 1))
    return (edges[1:] + edges[:-1]) / 2, counts / counts.sum()
