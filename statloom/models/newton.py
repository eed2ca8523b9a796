"""Truncated Newton solver for regularised logistic regression on sparse rows (Lin, Weng and Keerthi, 2008).

The full Hessian is never materialised. Each step is solved by conjugate gradients, with one pass over the rows per
Hessian-vector product. The preconditioner uses the exact Hessian for the most frequent features and the diagonal for
the rest. Rare levels seldom co-occur in a row, so few products are needed. If all features are frequent, no products
are needed and each step takes a single pass.

In a wide model, most weights stay local to a task. Given the shared weights, each task optimises the weights of its
private features (see ``statloom.models.cohorts``). Newton steps then minimise the reduced loss over the shared weights.
Its Hessian is the Schur complement of the diagonal private block, and its minimum equals that of the full model.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.models.cohorts import (
    Cohort,
    repartition_into_cohorts,
    find_private_features,
)
from statloom.operators.batches import CachedBlocks, require_complete
from statloom.runtime import limit, task_count

# Labels, then row indices, feature indices and values in COO format. Feature 0 is the constant 1 for the intercept.
SparseRows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# The per-row cost of the preconditioner's exact block is quadratic in this value.
_FREQUENT_FEATURES = 128
_MOST_STEPS = 100
_MAX_HESSIAN_PRODUCTS = 250
_STEP_TOLERANCE = 1e-4
_MAX_PRIVATE_STEPS = 10_000
_PRIVATE_TOLERANCE = 1e-7


def build_sparse_rows(
    labels: np.ndarray, rows: np.ndarray, features: np.ndarray, values: np.ndarray
) -> SparseRows:
    """Build sparse rows from entries with zero-based feature indices, dropping zeros and adding an intercept."""
    if not np.isin(labels, (0, 1)).all():
        raise ValueError("Every label must be 0 or 1.")
    nonzero = require_complete(values) != 0
    num_rows = len(labels)
    rows = np.r_[np.arange(num_rows), rows[nonzero]]
    features = np.r_[np.zeros(num_rows, int), features[nonzero] + 1]
    return (
        labels.astype(float),
        rows.astype(np.int32),
        features.astype(np.int32),
        np.r_[np.ones(num_rows), values[nonzero]],
    )


def fit_weights(
    df: DataFrame,
    to_sparse_rows: Callable[[pa.RecordBatch], SparseRows],
    features: int,
    c: float,
) -> np.ndarray | None:
    """Return the intercept and weights that minimise ``c * sum(log_loss) + sum(weights**2) / 2``.

    Return None if either class is missing. Raise ``ArithmeticError`` if the fit does not converge.
    """
    spark, size = df.sparkSession, features + 1
    if 8 * size > limit(spark, "broadcastBytes") and size > _FREQUENT_FEATURES:
        raise ValueError(
            f"The weights of {features} features exceed spark.statloom.broadcastBytes."
        )
    with CachedBlocks(df, to_sparse_rows) as blocks:
        counts = blocks.tally(partial(_feature_occurrences, size=size), size + 1)
        if counts is None or not 0 < counts[-1] < counts[0]:
            return None
        initial_weights = np.r_[
            math.log(counts[-1] / (counts[0] - counts[-1])), np.zeros(features)
        ]
        counts, penalty = counts[:-1], np.r_[0.0, np.full(features, 1 / c)]
        # The shuffle is only worthwhile if it keeps most weights of a wide model local to their tasks.
        if (
            size <= limit(spark, "sharedWeights")
            or (is_private := find_private_features(blocks, counts)).mean() < 0.5
        ):
            return _minimise(
                blocks,
                initial_weights,
                penalty,
                counts,
                _loss_and_derivatives,
                _hessian_product,
            )

        repartition_into_cohorts(blocks, counts, is_private, task_count(spark))
        derivative_fns = partial(_reduced_derivatives, penalty=1 / c), partial(
            _reduced_hessian_product, penalty=1 / c
        )
        shared_weights = _minimise(
            blocks,
            initial_weights[~is_private],
            penalty[~is_private],
            counts[~is_private],
            *derivative_fns,
        )
        weights = np.zeros(size)
        for private_features, private_weights in blocks.sum(
            partial(_private_solution, weights=shared_weights, penalty=1 / c)
        ):
            weights[private_features] = private_weights
        weights[~is_private] = shared_weights
        return weights


def _minimise(
    blocks: CachedBlocks,
    best: np.ndarray,
    penalty: np.ndarray,
    counts: np.ndarray,
    derivatives: Callable,
    hessian_product: Callable,
) -> np.ndarray:
    size = len(best)
    best_loss = math.inf
    step = np.zeros(len(best))
    frequent = np.argsort(-counts, kind="stable")[:_FREQUENT_FEATURES]

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        product = partial(hessian_product, weights=best, direction=direction)
        return blocks.sum(product, summary_bytes=8 * size) + penalty * direction

    for _ in range(_MOST_STEPS):
        trial = best + step
        evaluate_trial = partial(derivatives, weights=trial, frequent=frequent)
        totals = blocks.sum(
            evaluate_trial, summary_bytes=8 * (2 * size + len(frequent) ** 2)
        )
        (loss,), gradient, diagonal, frequent_hessian = np.split(
            totals, [1, 1 + size, 1 + 2 * size]
        )
        loss += penalty @ trial**2 / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        best, best_loss, gradient = trial, loss, gradient + penalty * trial
        inverse = _inverse(
            frequent_hessian.reshape(len(frequent), -1) + np.diag(penalty[frequent])
        )
        precondition = partial(
            _precondition,
            diagonal=diagonal + penalty,
            frequent=frequent,
            inverse=inverse,
        )
        step = precondition(-gradient)
        if len(frequent) < size:
            # Use a looser tolerance far from the optimum, where an approximate step is sufficient.
            tolerance = np.clip(math.sqrt(abs(gradient @ step) / loss), 1e-3, 0.2)
            step = _conjugate_gradients(
                apply_hessian, precondition, -gradient, tolerance
            )
        # The error remaining after the final step is a small fraction of that step.
        if np.abs(step).max() < _STEP_TOLERANCE or -gradient @ step < 1e-18 * loss:
            return best + step
    raise ArithmeticError("The logistic regression did not converge.")


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by eigendecomposition.

    With some OpenBLAS builds, ``np.linalg.inv`` hangs on matrices with 100 or more rows once the process has forked,
    which applies to every process that has started Spark.
    """
    scales = np.sqrt(np.outer(matrix.diagonal(), matrix.diagonal()))
    return np.linalg.pinv(matrix / scales, hermitian=True) / scales


def _precondition(
    residual: np.ndarray,
    diagonal: np.ndarray,
    frequent: np.ndarray,
    inverse: np.ndarray,
) -> np.ndarray:
    preconditioned = residual / diagonal
    preconditioned[frequent] = inverse @ residual[frequent]
    return preconditioned


def _conjugate_gradients(
    times: Callable, precondition: Callable, target: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve ``times(x) = target`` to a relative ``tolerance`` on the preconditioned residual."""
    solution = np.zeros(len(target))
    residual = target
    direction = precondition(target)
    initial_error = error = residual @ direction
    for _ in range(_MAX_HESSIAN_PRODUCTS):
        if error <= tolerance**2 * initial_error:
            break
        product = times(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        error, previous_error = residual @ preconditioned, error
        direction = preconditioned + error / previous_error * direction
    return solution


def _feature_occurrences(block: SparseRows, size: int) -> np.ndarray:
    """Return each entry's feature index, followed by the sentinel index ``size`` once per row of class 1."""
    return np.r_[block[2], np.full(int(block[0].sum()), size)]


def _sum_by_row(block: SparseRows, feature_weights: np.ndarray) -> np.ndarray:
    labels, rows, features, values = block
    return np.bincount(rows, values * feature_weights[features], len(labels))


def _sum_by_feature(
    block: SparseRows, row_weights: np.ndarray, size: int, power: int = 1
) -> np.ndarray:
    _, rows, features, values = block
    return np.bincount(features, values**power * row_weights[rows], size)


def _curvature(margins: np.ndarray) -> np.ndarray:
    return np.exp(margins - 2 * np.logaddexp(0.0, margins))


def _frequent_feature_positions(
    features: np.ndarray, frequent: np.ndarray, size: int
) -> np.ndarray:
    """Map each feature to its index in ``frequent``, or to ``len(frequent)`` if it is not frequent."""
    positions = np.full(size, len(frequent))
    positions[frequent] = np.arange(len(frequent))
    return positions[features]


def _loss_and_derivatives(
    block: SparseRows,
    weights: np.ndarray,
    frequent: np.ndarray,
    offsets: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the log-loss, gradient, Hessian diagonal and frequent-feature Hessian block as one flat array."""
    labels, rows, features, values = block
    margins = _sum_by_row(block, weights) + offsets
    size = len(weights)
    softplus = np.logaddexp(0.0, margins)
    curvature = _curvature(margins)

    dense = np.zeros((len(labels), len(frequent) + 1))
    dense[rows, _frequent_feature_positions(features, frequent, size)] = (
        values * np.sqrt(curvature)[rows]
    )
    return np.r_[
        (softplus - labels * margins).sum(),
        _sum_by_feature(block, np.exp(margins - softplus) - labels, size),
        _sum_by_feature(block, curvature, size, power=2),
        (dense.T @ dense)[:-1, :-1].ravel(),
    ]


def _hessian_product(
    block: SparseRows, weights: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    return _sum_by_feature(
        block,
        _curvature(_sum_by_row(block, weights)) * _sum_by_row(block, direction),
        len(weights),
    )


def _solve_private_weights(
    cohort: Cohort, weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given shared ``weights``, return the optimal private weights, their Hessian diagonal and per-row curvature.

    Curvature grows by at most a factor of e per unit of margin, so a Newton step that would change a margin by t
    never overshoots when damped to log(1 + t).
    """
    signs = 1 - 2 * cohort.shared[0]
    margins = _sum_by_row(cohort.shared, weights)
    max_abs = np.sqrt(cohort.by_feature(1.0, power=2, combine=np.maximum))
    private_weights = np.zeros(len(max_abs))
    max_abs = np.where(max_abs > 0, max_abs, 1.0)
    for _ in range(_MAX_PRIVATE_STEPS):
        with np.errstate(over="ignore"):
            error_prob = 1 / (
                1 + np.exp(-signs * (margins + cohort.by_row(private_weights)))
            )
        curvature = error_prob * (1 - error_prob)
        diagonal = cohort.by_feature(curvature, power=2) + penalty
        margin_step = (
            max_abs
            * (cohort.by_feature(signs * error_prob) + penalty * private_weights)
            / diagonal
        )
        private_weights -= (
            np.copysign(np.log1p(np.abs(margin_step)), margin_step) / max_abs
        )
        if np.abs(margin_step).max() < _PRIVATE_TOLERANCE:
            return private_weights, diagonal, curvature
    raise ArithmeticError("The logistic regression did not converge.")


def _reduced_derivatives(
    cohort: Cohort, weights: np.ndarray, frequent: np.ndarray, penalty: float
) -> np.ndarray:
    """Evaluate ``_loss_and_derivatives`` at the optimal private weights.

    The returned diagonal is an upper bound, which is sufficient for preconditioning.
    """
    private_weights, diagonal, curvature = _solve_private_weights(
        cohort, weights, penalty
    )
    totals = _loss_and_derivatives(
        cohort.shared, weights, frequent, cohort.by_row(private_weights)
    )
    (_, rows, features, values), width = cohort.shared, len(frequent) + 1
    flat_indices = np.arange(len(private_weights)).repeat(cohort.sizes)[
        rows
    ] * width + _frequent_feature_positions(features, frequent, len(weights))
    terms = values * (curvature * cohort.by_row(diagonal**-0.5))[rows]
    cross_terms = np.bincount(
        flat_indices, terms, len(private_weights) * width
    ).reshape(-1, width)
    totals[0] += penalty * (private_weights @ private_weights) / 2
    totals[1 + 2 * len(weights) :] -= (cross_terms.T @ cross_terms)[:-1, :-1].ravel()
    return totals


def _reduced_hessian_product(
    cohort: Cohort, weights: np.ndarray, direction: np.ndarray, penalty: float
) -> np.ndarray:
    _, diagonal, curvature = _solve_private_weights(cohort, weights, penalty)
    margin_delta = _sum_by_row(cohort.shared, direction)
    margin_delta -= cohort.by_row(
        cohort.by_feature(curvature * margin_delta) / diagonal
    )
    return _sum_by_feature(cohort.shared, curvature * margin_delta, len(weights))


def _private_solution(
    cohort: Cohort, weights: np.ndarray, penalty: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(cohort.features, _solve_private_weights(cohort, weights, penalty)[0])]
