"""Single-pass means and covariances, and a least-squares solver that needs only those statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.batches import (
    select_matrix_columns,
    reduce_batches,
    require_complete,
)

# On the correlation scale, a direction with less variance than this is treated as an exact linear dependency.
SINGULARITY_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """The row count, column means and centred cross products of a set of rows."""

    n: float
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / self.n

    @property
    def raw(self) -> np.ndarray:
        """The raw (uncentred) second-moment matrix."""
        return self.covariance + np.outer(self.mean, self.mean)


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    n = n_left + n_right
    delta = mean_right - mean_left
    scatter_between = np.outer(delta, delta) * (n_left * n_right / n)
    return (
        n,
        mean_left + delta * (n_right / n),
        scatter_left + scatter_right + scatter_between,
    )


def pool_moments(partial_moments: Iterable[Moments]) -> Moments:
    """Merge the moments of several sets of rows."""
    return Moments(*reduce(_merge_moments, partial_moments))


def compute_moments_by_part(
    df: DataFrame, columns: Sequence[Column], part_col: Column
) -> dict[int, Moments]:
    """Compute the moments of ``columns`` for each value of a low-cardinality ``part_col``, such as a fold number.

    The columns must have no missing values.
    """

    def summarise_batch(matrix: np.ndarray) -> dict[int, tuple]:
        part_ids = require_complete(matrix)[:, 0]
        summaries = {}
        for part_id in np.unique(part_ids):
            rows = matrix[part_ids == part_id, 1:]
            # Subtract the first row so that a constant column has a scatter of exactly 0.
            offsets = rows - rows[0]
            mean_offset = offsets.mean(axis=0)
            offsets -= mean_offset
            summaries[int(part_id)] = (
                len(rows),
                rows[0] + mean_offset,
                offsets.T @ offsets,
            )
        return summaries

    def merge_summaries(
        left: dict[int, tuple], right: dict[int, tuple]
    ) -> dict[int, tuple]:
        return {
            **left,
            **right,
            **{
                key: _merge_moments(left[key], right[key])
                for key in left.keys() & right.keys()
            },
        }

    moments_by_part = (
        reduce_batches(
            select_matrix_columns(df, [part_col, *columns]),
            summarise_batch,
            merge_summaries,
        )
        or {}
    )
    return {
        part_id: Moments(*moments_by_part[part_id])
        for part_id in sorted(moments_by_part)
    }


def compute_moments(df: DataFrame, columns: Sequence[Column]) -> Moments | None:
    """Compute the moments of ``columns``, which must have no missing values. Return None if ``df`` is empty."""
    return compute_moments_by_part(df, columns, F.lit(0)).get(0)


def solve_least_squares(gram: np.ndarray, rhs: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the solution of ``gram @ x = rhs`` with minimum Euclidean norm, and the rank of ``gram``."""
    solution = np.zeros(len(rhs))
    has_variance = np.diag(gram) > 0
    scale = np.sqrt(np.diag(gram)[has_variance])
    # Determine the rank on the correlation scale, where units cannot make a column look negligible.
    eigvals, eigvecs = np.linalg.eigh(
        gram[np.ix_(has_variance, has_variance)] / np.outer(scale, scale)
    )
    is_nonzero = eigvals > SINGULARITY_TOLERANCE * len(eigvals)
    particular_solution = (
        eigvecs[:, is_nonzero]
        @ (eigvecs[:, is_nonzero].T @ (rhs[has_variance] / scale) / eigvals[is_nonzero])
        / scale
    )
    null_basis = np.linalg.qr(eigvecs[:, ~is_nonzero] / scale[:, None])[0]
    solution[has_variance] = particular_solution - null_basis @ (
        null_basis.T @ particular_solution
    )
    return solution, int(is_nonzero.sum())
