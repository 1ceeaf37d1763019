"""Whiten embeddings with shifted CholeskyQR (Fukaya et al., 2020).

The centred rows X are factored as QR without materializing Q. Each pass solves the rows against the
triangular factors found so far, sums their Gram matrix, and takes its Cholesky factor as the next
one. A small diagonal shift lets that succeed however ill-conditioned X is, and later passes correct
for it. The singular vectors of the composed R are the principal components.

An eigendecomposition of the covariance would square the condition number and lose the components
that whitening amplifies most. Vectors are never shuffled; only sums the size of R are collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    forall,
    lit,
    posexplode,
    size,
)

from shelfshift.llm.arrays import lengths_to_offsets

_EPSILON = np.finfo(np.float64).eps
_BLOCK_ENTRIES = 1 << 20
# Each shifted pass reduces the condition number by about five orders of magnitude. A direction
# still missing after this many passes has too little variance to resolve in double precision.
_MAX_PASSES = 6
# Rows whose Gram matrix is this close to the identity are orthonormal after one more factor.
_ORTHONORMALITY_TOLERANCE = 0.1


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """The principal components of ``count`` vectors, in descending order of variance.

    ``components`` has a unit row for each direction with nonzero variance, signed so that its
    largest entry is positive. Components of equal variance are an arbitrary basis of their
    subspace. The mean is stored as ``origin`` plus a small ``offset``, so that centring stays
    accurate far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-empty and has no null, NaN or infinite entries."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite & (size(vector) > 0), lit(False))


def fit_whitening(df: DataFrame, column: str = "embedding") -> WhiteningModel:
    """Fit a whitening model on the valid vectors in ``column``, using population variance.

    A vector is valid if it passes :func:`is_finite` and has the most common length among those that
    do, with ties going to the greater length. Duplicate rows count each time. With fewer than two
    distinct valid vectors, as in an empty table, there are no components. No other column is read.
    """
    length_counts = (
        df.filter(is_finite(column)).groupBy(size(column).alias("length")).count()
    )
    dim, count = length_counts.orderBy(desc("count"), desc("length")).first() or (0, 0)
    if not count:
        return WhiteningModel(
            0, np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0)
        )

    origin = _sum_over_blocks(df, column, dim, lambda block: block.sum(axis=0)) / count
    sums, gram = _compute_moments(df, column, dim, lambda block: block - origin)
    offset, factors = sums / count, []

    def orthogonalize(block: np.ndarray) -> np.ndarray:
        return reduce(solve_triangular, factors, block - origin - offset)

    while gram.any():
        converged = (
            bool(factors)
            and np.linalg.norm(gram - np.eye(dim)) < _ORTHONORMALITY_TOLERANCE
        )
        factors.append(
            _shifted_cholesky(gram, 0 if converged else math.sqrt(count) * _EPSILON)
        )
        if converged or len(factors) == _MAX_PASSES:
            r_factor = reduce(lambda acc, factor: factor @ acc, factors)
            return WhiteningModel(
                count, origin, offset, *_principal_components(r_factor, count)
            )
        _, gram = _compute_moments(df, column, dim, orthogonalize)
    return WhiteningModel(count, origin, offset, np.empty((0, dim)), np.empty(0))


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    num_components: int | None = None,
    column: str = "embedding",
) -> DataFrame:
    """Add ``whitened``: each vector projected onto the top ``num_components``, at unit variance.

    The result is shorter if the model has fewer components, and null for invalid vectors. All rows
    are preserved, including duplicates, and empty input gives empty output. An existing
    ``whitened`` column is replaced.
    """
    origin, offset = model.origin, model.offset
    projection = model.components[:num_components].T / np.sqrt(
        model.variances[:num_components]
    )

    def project(vectors: pa.Array) -> pa.Array:
        valid_mask, block = _extract_valid_vectors(vectors, len(origin))
        list_offsets = lengths_to_offsets(valid_mask * projection.shape[1]).astype(
            np.int32
        )
        values = ((block - origin - offset) @ projection).ravel()
        return pa.ListArray.from_arrays(
            list_offsets, values, mask=pa.array(~valid_mask)
        )

    # Mark the UDF nondeterministic so a filter on its result doesn't make Spark evaluate it twice.
    project_udf = arrow_udf(project, "array<double>").asNondeterministic()
    return df.withColumn("whitened", project_udf(col(column).cast("array<double>")))


def identity_error(whitened: DataFrame, dim: int, count: int) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    The covariance is computed from the ``count`` whitened vectors. Returns 0 if ``dim`` is 0.
    """
    if not dim:
        return 0.0
    sums, gram = _compute_moments(whitened, "whitened", dim, lambda block: block)
    covariance = gram / count - np.outer(sums, sums) / count**2
    return float(np.abs(covariance - np.eye(dim)).max())


def solve_triangular(block: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``Q @ upper == block`` for Q by recursive substitution on halves of the columns."""
    half = len(upper) // 2
    if not half:
        return block / upper
    left = solve_triangular(block[:, :half], upper[:half, :half])
    right = solve_triangular(
        block[:, half:] - left @ upper[:half, half:], upper[half:, half:]
    )
    return np.hstack([left, right])


def _shifted_cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Return the upper Cholesky factor, adding at least ``shift * trace`` to the diagonal first."""
    if not np.isfinite(gram).all():
        raise OverflowError(
            "The vectors' squares exceed the range of doubles; scale them down"
        )
    while True:
        try:
            return np.linalg.cholesky(gram + shift * gram.trace() * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, _EPSILON)


def _principal_components(
    factor: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the components and their variances, dropping those that are only rounding noise."""
    _, singular_values, components = np.linalg.svd(factor)
    above_noise = (
        singular_values > singular_values[0] * 8 * len(singular_values) * _EPSILON
    )
    largest_entries = np.take_along_axis(
        components, np.abs(components).argmax(axis=1, keepdims=True), 1
    )
    return (components * np.sign(largest_entries))[above_noise], singular_values[
        above_noise
    ] ** 2 / count


def _extract_valid_vectors(
    vectors: pa.Array, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with ``dim`` finite entries, and those vectors as matrix rows."""
    valid_mask = (np.array(pc.list_value_length(vectors).fill_null(0)) == dim) & (
        dim > 0
    )
    entries = vectors.filter(valid_mask).flatten().to_numpy(zero_copy_only=False)
    block = entries.reshape(valid_mask.sum(), dim)
    finite_mask = np.isfinite(block).all(axis=1)
    valid_mask[valid_mask] = finite_mask
    return valid_mask, block[finite_mask]


def _sum_over_blocks(
    df: DataFrame, column: str, dim: int, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``statistic`` over blocks of the valid vectors.

    Each task computes a partial sum for its partition, and Spark adds those up element-wise.
    """
    rows_per_block = max(1, _BLOCK_ENTRIES // dim)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = statistic(np.empty((0, dim)))
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                total += statistic(
                    _extract_valid_vectors(batch[0].slice(start, rows_per_block), dim)[
                        1
                    ]
                )
        yield pa.record_batch(
            {"cells": pa.ListArray.from_arrays([0, total.size], total.ravel())}
        )

    vectors = df.select(col(column).cast("array<double>"))
    partial_sums = vectors.mapInArrow(sum_partition, "cells array<double>").select(
        posexplode("cells")
    )
    totals = partial_sums.groupBy("pos").agg(F.sum("col").alias("total"))
    return totals.toArrow().sort_by("pos")["total"].to_numpy()


def _compute_moments(
    df: DataFrame, column: str, dim: int, transform: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the column sums and the Gram matrix of the transformed vectors."""

    def compute_block_moments(block: np.ndarray) -> np.ndarray:
        block = transform(block)
        return np.concatenate(
            [block.sum(axis=0), (block.T @ block)[np.triu_indices(dim)]]
        )

    sums, upper_triangle = np.split(
        _sum_over_blocks(df, column, dim, compute_block_moments), [dim]
    )
    gram = np.zeros((dim, dim))
    gram[np.triu_indices(dim)] = upper_triangle
    return sums, gram + np.triu(gram, 1).T
