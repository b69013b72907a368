"""PCA whitening of embeddings: centre them, project them onto their principal axes, and scale to unit variance.

Spark aggregates the mean and then the covariance over all rows without shuffling any vectors. Only the covariance
matrix, whose size depends only on the dimension, is collected and decomposed (see ``eigen_refinement``).
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.folder import AppendOnlyFolder
from depotflow.llm.arrays import slices_by_size
from depotflow.llm.eigen_refinement import eigendecompose
from depotflow.llm.frames import Columns, map_arrow_batches, pack_row
from depotflow.llm.vectors import as_list_array, as_matrix

# Larger entries could overflow a sum of squares.
_MAX_ABS_ENTRY = 1e100

# A variance below this fraction of the largest is indistinguishable from rounding error.
_MIN_VARIANCE = 1e-11

_MODEL_FILE = "whitening.npz"


def _is_valid_vector(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.abs(x.cast("double")) < _MAX_ABS_ENTRY
    )


def _split_vector_batches(
    batches: Iterable[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most about a million entries, regardless of the vector dimension."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_size(np.full(len(batch), dim), 1 << 20)
    )


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str = "embedding") -> Moments:
        """Compute the moments of all valid vectors, as defined in ``WhiteningModel.fit``.

        Vectors are centred before multiplication, so a large mean causes no loss of precision.
        """
        vectors = df.select(F.col(column).alias("vector")).filter(
            _is_valid_vector(F.col("vector"))
        )
        entries = vectors.select(
            F.size("vector").alias("length"), F.posexplode("vector")
        )
        means = entries.groupBy("length", "pos").agg(
            F.count("*").alias("rows"), F.expr("avg(double(col)) AS mean")
        )
        means = means.groupBy("rows", "length").agg(
            F.expr("sort_array(collect_list(struct(pos, mean))).mean")
        )
        most_common = means.orderBy(F.desc("rows"), F.desc("length")).first()
        if most_common is None:
            return cls(0, np.zeros(0), np.zeros((0, 0)))
        count = most_common[0]
        dim = most_common[1]
        initial_mean = np.array(most_common[2])

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[Columns]:
            sums = np.zeros(dim)
            scatter = np.zeros((dim, dim))
            for batch in _split_vector_batches(batches, dim):
                centred = as_matrix(batch["vector"]) - initial_mean
                sums += centred.sum(axis=0)
                scatter += centred.T @ centred
            totals = np.append(sums, scatter[np.triu_indices(dim)])
            yield (indices := np.flatnonzero(totals)), totals[indices]

        partial_sums = map_arrow_batches(
            vectors.filter(F.size("vector") == dim),
            compute_partial_sums,
            "place int, total double",
        )
        indices, totals = partial_sums.groupBy("place").sum("total").toArrow().columns
        totals = (
            np.bincount(indices.to_numpy(), totals.to_numpy(), dim * (dim + 3) // 2)
            / count
        )
        upper = np.zeros((dim, dim))
        residual_mean = totals[:dim]
        upper[np.triu_indices(dim)] = totals[dim:]
        # The mean of the centred vectors is the rounding error in the initial mean, so correct for it.
        return cls(
            count,
            initial_mean + residual_mean,
            upper + np.triu(upper, 1).T - np.outer(residual_mean, residual_mean),
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of vectors (Chan, Golub and LeVeque, 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        self_weight = self.count / count
        other_weight = other.count / count
        covariance = (
            self_weight * self.covariance
            + other_weight * other.covariance
            + self_weight * other_weight * np.outer(delta, delta)
        )
        return Moments(count, self.mean + other_weight * delta, covariance)


@dataclass(frozen=True)
class WhiteningModel:
    """Up to ``components`` principal ``axes``, as unit column vectors, with their ``variances`` in descending order."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray
    components: int | None

    @classmethod
    def fit(
        cls, df: DataFrame, components: int | None = None, column: str = "embedding"
    ) -> WhiteningModel:
        """Fit the top ``components`` principal components (all by default) of a numeric array column.

        All valid vectors are used, including duplicates. A vector is invalid if it is null or empty,
        has an entry that is null, non-finite or at least 1e100 in magnitude, or does not have the most
        common length (ties go to the greater length). Zero-variance axes cannot be whitened and are
        dropped, so empty input or identical vectors yield no axes. Tied variances get arbitrary
        orthonormal axes.
        """
        if components is not None and components < 1:
            raise ValueError("need at least one component")
        return cls._from_moments(Moments.of(df, column), components)

    @classmethod
    def _from_moments(cls, moments: Moments, components: int | None) -> WhiteningModel:
        variances, axes = (
            eigendecompose(moments.covariance)
            if moments.count
            else (np.zeros(0), np.zeros((0, 0)))
        )
        noise_floor = np.sum(np.spacing(moments.mean) ** 2)
        top_indices = np.flatnonzero(
            variances > max(_MIN_VARIANCE * variances.max(initial=0), noise_floor)
        )[:components]
        return cls(moments, variances[top_indices], axes[:, top_indices], components)

    def extended(self, df: DataFrame, column: str = "embedding") -> WhiteningModel:
        """Return the model incrementally updated with the valid vectors in ``df``. Earlier data is not reread."""
        new_moments = Moments.of(
            self.usable(df, column) if self.moments.count else df, column
        )
        return (
            self._from_moments(self.moments + new_moments, self.components)
            if new_moments.count
            else self
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model so that later jobs whiten along the same axes. An existing model is never overwritten."""
        buffer = io.BytesIO()
        fitted_params = {"variances": self.variances, "axes": self.axes}
        np.savez(
            buffer,
            **vars(self.moments),
            **fitted_params,
            components=self.components or 0,
        )
        if not AppendOnlyFolder(spark, folder).create_file(
            _MODEL_FILE, buffer.getvalue()
        ):
            raise FileExistsError(f"{folder} already holds a model")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> WhiteningModel:
        saved = np.load(
            io.BytesIO(AppendOnlyFolder(spark, folder).read_file(_MODEL_FILE))
        )
        moments = Moments(int(saved["count"]), saved["mean"], saved["covariance"])
        return cls(
            moments, saved["variances"], saved["axes"], int(saved["components"]) or None
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def usable(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Filter to rows whose vector is valid and matches the model's dimension."""
        return df.filter(
            (F.size(column) == len(self.axes)) & _is_valid_vector(F.col(column))
        )

    def transform(
        self, df: DataFrame, column: str = "embedding", turn_back: bool = False
    ) -> DataFrame:
        """Return the ``usable`` rows with a ``whitened`` array column holding one value per component.

        With ``turn_back``, the result is rotated back to the original coordinates (ZCA whitening), which
        keeps it as close as possible to the centred input. Duplicate rows are preserved. Other columns pass
        through unchanged, including nulls, but an existing ``whitened`` is replaced. Empty input gives empty output.
        """
        mean = self.moments.mean
        scaled_axes = self.axes / np.sqrt(self.variances)
        whitening_matrix = scaled_axes @ self.axes.T if turn_back else scaled_axes

        def project(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in _split_vector_batches(batches, len(mean)):
                yield *batch.columns, as_list_array(
                    (as_matrix(batch["vector"]) - mean) @ whitening_matrix
                )

        passthrough = pack_row(df, column.lower(), "whitened")
        vectors = self.usable(df, column).select(
            passthrough, F.col(column).alias("vector")
        )
        projected = map_arrow_batches(
            vectors, project, "whitened array<double>", vectors.columns
        )
        return projected.select("row.*", F.col("vector").alias(column), "whitened")


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the vectors' covariance matrix and the identity."""
    covariance = Moments.of(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
