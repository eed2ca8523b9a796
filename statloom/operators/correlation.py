"""Pearson correlation using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.frames import col, create_local_df
from statloom.operators.batches import select_matrix_columns, reduce_batches
from statloom.operators.features import level_statistics
from statloom.operators.shaping import numeric_columns

# Matrices whose entry [a, b] describes column a over the rows where both a and b are present:
# row count, mean, centred sum of squares, and centred cross product with b.
_PairMoments = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Variation below this threshold, relative to a column's magnitude, is treated as floating-point error.
_NOISE_TOLERANCE = 1e-13


def _compute_pair_moments(matrix: np.ndarray) -> _PairMoments:
    is_finite = np.isfinite(matrix)
    first_finite = matrix[is_finite.argmax(axis=0), np.arange(matrix.shape[1])]
    shift = np.where(is_finite.any(axis=0), first_finite, 0.0)
    offsets = np.where(is_finite, matrix - shift, 0.0)
    mean_offset = offsets.sum(axis=0) / np.maximum(is_finite.sum(axis=0), 1)
    offsets = np.where(is_finite, offsets - mean_offset, 0.0)

    mask = is_finite.astype(np.float64)
    n = mask.T @ mask
    sums = offsets.T @ mask
    sum_squares = (offsets * offsets).T @ mask
    mean = sums / np.maximum(n, 1)
    centred_ss = sum_squares - sums * mean
    centred_ss[centred_ss <= 10 * _NOISE_TOLERANCE * sum_squares] = 0.0
    return (
        n,
        (shift + mean_offset)[:, None] + mean,
        centred_ss,
        offsets.T @ offsets - sums * mean.T,
    )


def _merge_pair_moments(left: _PairMoments, right: _PairMoments) -> _PairMoments:
    n = left[0] + right[0]
    right_fraction = right[0] / np.maximum(n, 1)
    delta = right[1] - left[1]
    weight = left[0] * right_fraction
    mean = np.where(left[0] > 0, left[1] + delta * right_fraction, right[1])
    return (
        n,
        mean,
        left[2] + right[2] + weight * delta * delta,
        left[3] + right[3] + weight * delta * delta.T,
    )


def _pearson_correlation(
    cross_product: float, centred_ss_a: float, centred_ss_b: float
) -> float:
    corr = cross_product / np.sqrt(centred_ss_a * centred_ss_b)
    return 0.0 if abs(corr) <= 1e-9 else float(np.clip(corr, -1, 1))


class _PairwiseStats:
    """Pairwise moments of the given columns, computed in a single pass."""

    def __init__(self, df: DataFrame, columns: Sequence[str]) -> None:
        moments = reduce_batches(
            select_matrix_columns(df, map(col, columns)),
            _compute_pair_moments,
            _merge_pair_moments,
        )
        self.n, self.mean, self.spread, self.cross = moments or np.zeros(
            (4, len(columns), len(columns))
        )
        mean_square = np.diag(self.mean) ** 2 + np.diag(self.spread) / np.maximum(
            np.diag(self.n), 1
        )
        self.varies = self.spread > self.n * _NOISE_TOLERANCE**2 * mean_square[:, None]

    def correlation(self, a: int, b: int) -> tuple[int, float | None]:
        """Return the row count and correlation (None if either column is constant) for two column indices."""
        a, b = sorted((a, b))
        if not (self.varies[a, b] and self.varies[b, a]):
            return int(self.n[a, b]), None
        corr = (
            1.0
            if a == b
            else _pearson_correlation(
                self.cross[a, b], self.spread[a, b], self.spread[b, a]
            )
        )
        return int(self.n[a, b]), corr


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one correlation row per ordered pair of ``columns`` (all numeric columns by default)."""
    columns = numeric_columns(df) if columns is None else columns
    stats = _PairwiseStats(df, columns)
    rows = [
        (columns[a], columns[b], *stats.correlation(a, b))
        for a, b in np.ndindex(stats.n.shape)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, n bigint, correlation double",
    )


def correlation_with_target(
    df: DataFrame,
    numeric_cols: Sequence[str],
    target: str,
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank the features, including ``target`` itself, by descending correlation with ``target``.

    Each categorical column contributes a 0/1 indicator for every level except its lowest.
    """
    columns = list(dict.fromkeys([target, *numeric_cols]))
    stats = _PairwiseStats(df, columns)
    rows = [
        (name, *stats.correlation(0, position)) for position, name in enumerate(columns)
    ]

    # Derive indicator moments from each level's count and sum to avoid building indicator columns.
    n = int(stats.n[0, 0])
    centred_target = col(target) - float(stats.mean[0, 0])
    for name, level_stats in level_statistics(
        df, categorical_cols, F.count(centred_target), F.sum(centred_target)
    ).items():
        for level, (count, cross_product) in list(level_stats.items())[1:]:
            is_defined = stats.varies[0, 0] and 0 < count < n
            corr = (
                _pearson_correlation(
                    cross_product, count * (n - count) / n, stats.spread[0, 0]
                )
                if is_defined
                else None
            )
            rows.append((f"{name}_{level}", n, corr))

    rows.sort(key=lambda row: (row[2] is None, -round(row[2] or 0.0, 9), row[0]))
    return create_local_df(
        df.sparkSession,
        [(*row, position) for position, row in enumerate(rows, 1)],
        "feature string, n bigint, correlation double, sort_order int",
    )
