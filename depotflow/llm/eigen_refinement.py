"""Mixed-precision symmetric eigendecomposition: solve in float32, then refine to float64 with matrix products.

Uses the iterative refinement of Ogita and Aishima (2018), which converges quadratically. It cannot
separate eigenvalues that are closer together than the current error. Each such *cluster* is shifted
to zero, where single precision can resolve it again, and solved as a separate subproblem
(Ogita and Aishima, 2019).
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps

# Eigenvalues count as separated if their gap exceeds this multiple of the error, which keeps every correction small.
_SEPARATION_FACTOR = 100
_MAX_STEPS = 12


def float32_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute float32 eigenvectors after scaling the matrix into range and casting it to float32."""
    return np.linalg.eigh(
        (matrix / (np.abs(matrix).max() or 1)).astype(np.float32)
    ).eigenvectors


def eigendecompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors as columns, each with its largest-magnitude entry positive."""
    vectors = refine_eigenvectors(matrix, float32_eigenvectors(matrix))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    max_abs_rows = np.abs(vectors).argmax(axis=0)
    return (
        values[order],
        (vectors * np.sign(vectors[max_abs_rows, np.arange(len(values))]))[:, order],
    )


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray, tol: float | None = None
) -> np.ndarray:
    """Refine approximate eigenvectors until their coupling is within ``tol``, by default the matrix's rounding error."""
    rounding_tol = 4 * _EPSILON * np.sqrt(len(matrix))
    tol = rounding_tol * np.linalg.norm(matrix, 1) if tol is None else tol
    vectors = vectors.astype(np.float64)
    identity = np.eye(len(matrix))
    for _ in range(_MAX_STEPS):
        ortho_error = identity - vectors.T @ vectors
        projected = _symmetrize(vectors.T @ matrix @ vectors)
        values = projected.diagonal() / (1 - ortho_error.diagonal())
        coupling = (projected + values * ortho_error) * (1 - identity)
        gaps = values - values[:, None]
        error = np.abs(coupling).max()
        gap_threshold = _SEPARATION_FACTOR * max(error, tol)
        # Skip couplings within the tolerance: dividing them by a small gap would only amplify rounding noise.
        correctable = (np.abs(gaps) > gap_threshold) & (
            np.abs(coupling) + np.abs(coupling.T) > tol
        )
        vectors = vectors + vectors @ np.divide(
            coupling, gaps, out=ortho_error / 2, where=correctable
        )
        if error <= tol and np.abs(ortho_error).max() <= rounding_tol:
            return vectors
        for cluster in clusters(values, gap_threshold):
            vectors[:, cluster] = _diagonalize_cluster(
                matrix - values[cluster].mean() * identity, vectors[:, cluster], tol
            )
    raise ArithmeticError("the eigenvectors did not settle")


def clusters(values: np.ndarray, max_gap: float) -> list[np.ndarray]:
    """Return the indices of each cluster of two or more values whose sorted neighbours differ by at most ``max_gap``."""
    order = np.argsort(values)
    return [
        group
        for group in np.split(
            order, np.flatnonzero(np.diff(values[order]) > max_gap) + 1
        )
        if len(group) > 1
    ]


def _diagonalize_cluster(
    shifted: np.ndarray, basis: np.ndarray, tol: float
) -> np.ndarray:
    """Rotate a cluster's basis into eigenvectors. If its eigenvalues are exactly equal, any basis is valid."""
    projected = _symmetrize(basis.T @ shifted @ basis)
    if np.abs(projected - np.diag(projected.diagonal())).max() <= tol / 2:
        return basis
    return basis @ refine_eigenvectors(
        projected, float32_eigenvectors(projected), tol / 2
    )


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
