"""K-Means that fits multiple initialisations and cluster counts in shared passes over the table.

An elbow curve with nine values of k and ten initialisations would take 90 separate MLlib fits and thousands of
scans. Here one scan performs a Lloyd iteration for every run. The k-means|| initialisation (Bahmani et al., 2012)
is shared too: a few scans sample candidates in proportion to their cost, one more weights each candidate by the
number of rows nearest to it, and each run selects its initial centres from those candidates.

Lloyd iterations converge slowly near the optimum, so each run extrapolates from its recent iterations (Anderson
acceleration; Zhang et al., 2018). An extrapolation that worsens the result is reverted, so the cost never increases.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import col
from statloom.functions.hashing import row_hash
from statloom.operators.batches import (
    CachedMatrix,
    map_matrix,
    select_matrix_columns,
    require_complete,
)

logger = logging.getLogger(__name__)

_SEEDING_ROUNDS = 3
# Minimum candidates sampled per round; otherwise twice the largest k. More candidates bring the initial centres
# closer to the final ones, which saves scans.
_MIN_DRAWS = 256
# History length for Anderson acceleration. A value of 1 gives plain Lloyd iterations.
_REMEMBERED_STEPS = 4
# Runs with at most this many centres share a batched nearest-centre search. A per-point search only wins for larger k.
_SMALL_K_THRESHOLD = 32
# Approximate number of point-centre pairs compared per block, sized to fit in a CPU core's cache.
_PAIRS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class KMeansModel:
    """A K-Means model fitted on ``columns``, with clusters numbered in ascending order of their centres.

    Each row is assigned to the nearest of the ``centres``, and ``cost`` is the sum of squared distances to them.
    ``means`` and ``sizes`` describe the resulting clusters. If the run has ``converged``, the means equal the
    centres within its tolerance.
    """

    columns: list[str]
    centres: list[list[float]]
    means: list[list[float]]
    sizes: list[int]
    cost: float
    converged: bool = True

    def transform(
        self, df: DataFrame, inputs: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add each row's ``segment`` and its ``distance`` from that segment's mean.

        If given, ``inputs`` maps each column name to an expression to use in place of that column.
        """
        coordinates = [inputs[name] if inputs else col(name) for name in self.columns]
        centres = np.array(self.centres)
        means = np.array(self.means)

        def assign_clusters(points: np.ndarray) -> np.ndarray:
            nearest = _find_nearest_centres(points, centres)
            return np.column_stack(
                [nearest, np.linalg.norm(points - means[nearest], axis=1)]
            )

        assigned_df = df.withColumn(
            "_assigned", map_matrix(coordinates, assign_clusters)
        )
        result = F.col("_assigned")
        return assigned_df.withColumns(
            {"segment": result[0].cast("int"), "distance": result[1]}
        ).drop("_assigned")


class _LloydStep(NamedTuple):
    """The result of one Lloyd iteration. ``gain`` is the cost reduction from moving the centres to the means."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float
    gain: float

    @classmethod
    def of(cls, centres: np.ndarray, totals: np.ndarray) -> _LloydStep:
        """Build a step from the ``_cluster_totals`` of ``centres``. An empty cluster keeps its current centre."""
        sizes = totals[:, :1]
        squared_norms = totals[:, 1]
        sums = totals[:, 2:]
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        cost = (
            squared_norms.sum()
            - 2 * (centres * sums).sum()
            + (sizes * centres * centres).sum()
        )
        gain = (sizes * (means - centres) ** 2).sum()
        return cls(centres, means, sizes[:, 0], max(float(cost), 0.0), float(gain))

    def settled(self, tolerance: float) -> bool:
        """Check convergence: the relative gain is at most ``tolerance``, or the update is only rounding error."""
        return self.gain <= tolerance * self.cost or np.allclose(
            self.means, self.centres, rtol=1e-12, atol=0
        )


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres * centres).sum(axis=1) / 2
    block_size = max(1, _PAIRS_PER_BLOCK // len(centres))
    nearest = np.empty(len(points), np.intp)
    for start in range(0, len(points), block_size):
        similarity = points[start : start + block_size] @ centres.T
        similarity -= half_sq_norms
        nearest[start : start + block_size] = similarity.argmax(axis=1)
    return nearest


def _point_statistics(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(points)), (points * points).sum(axis=1), points]
    )


def _cluster_totals(
    points: np.ndarray, point_stats: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the point count, sum of squared norms and coordinate sums for each cluster."""
    return (
        _find_nearest_centres(points, centres) == np.arange(len(centres))[:, None]
    ) @ point_stats


def _stacked_cluster_totals(
    points: np.ndarray, point_stats: np.ndarray, runs: np.ndarray
) -> np.ndarray:
    """Return the vertically stacked ``_cluster_totals`` of runs with the same k."""
    num_runs, k, _ = runs.shape
    if k > _SMALL_K_THRESHOLD:
        return np.vstack(
            [_cluster_totals(points, point_stats, centres) for centres in runs]
        )
    centres = np.vstack(runs)
    half_sq_norms = (runs * runs).sum(axis=2, keepdims=True) / 2
    membership = np.empty((num_runs, k, len(points)), bool)
    block_size = max(1, _PAIRS_PER_BLOCK // len(centres))
    for start in range(0, len(points), block_size):
        similarity = (centres @ points[start : start + block_size].T).reshape(
            num_runs, k, -1
        )
        similarity -= half_sq_norms
        is_nearest = similarity == similarity.max(axis=1, keepdims=True)
        # Break ties by assigning the point to the first of its nearest centres.
        if np.count_nonzero(is_nearest) * k != is_nearest.size:
            is_nearest = (
                similarity.argmax(axis=1, keepdims=True) == np.arange(k)[:, None]
            )
        membership[:, :, start : start + block_size] = is_nearest
    return np.vstack([run_membership @ point_stats for run_membership in membership])


def _cluster_totals_for_runs(
    block: np.ndarray, runs: Sequence[np.ndarray]
) -> np.ndarray:
    points = require_complete(block[:, 1:])
    point_stats = _point_statistics(points)
    return np.vstack(
        [
            _stacked_cluster_totals(points, point_stats, np.array(list(group)))
            for _, group in groupby(runs, len)
        ]
    )


def _take_earliest_arrivals(
    arrivals: Iterable[tuple[tuple, float]], count: int
) -> dict[tuple, float]:
    """Return up to ``count`` distinct points with the smallest exponential arrival times, mapped to those times."""
    earliest: dict[tuple, float] = {}
    for point, arrival_time in sorted(arrivals, key=lambda arrival: arrival[::-1]):
        if len(earliest) < count:
            earliest.setdefault(point, arrival_time)
    return earliest


def _sample_by_distance(
    block: np.ndarray, candidates: np.ndarray, draws: int, multiplier: np.uint64
) -> dict[tuple, float]:
    """Sample points weighted by squared distance to the nearest candidate, without needing the total weight.

    Each row gets an exponential arrival time, derived from its row hash, with its weight as the rate.
    """
    points = require_complete(block[:, 1:])
    rates = (
        ((points - candidates[_find_nearest_centres(points, candidates)]) ** 2).sum(
            axis=1
        )
        if len(candidates)
        else 1.0
    )
    hashes = block[:, 0].astype(np.int64).view(np.uint64) * multiplier
    with np.errstate(divide="ignore"):
        arrival_times = -np.log(((hashes >> 12) + 0.5) / 2.0**52) / rates
    earliest: dict[tuple, float] = {}
    for row in np.argsort(arrival_times)[: np.isfinite(arrival_times).sum()]:
        earliest.setdefault(tuple(points[row].tolist()), arrival_times[row])
        if len(earliest) == draws:
            break
    return earliest


def _sample_weighted_candidates(
    blocks: CachedMatrix, draws: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample k-means|| candidates and return the mean and count of the rows nearest to each."""
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 64, size=_SEEDING_ROUNDS + 1, dtype=np.uint64
        )
        | 1
    )
    candidates: list[tuple] = []
    for multiplier in multipliers:
        count = draws if candidates else 1
        sample_block = partial(
            _sample_by_distance,
            candidates=np.array(candidates),
            draws=count,
            multiplier=multiplier,
        )
        candidates += (
            blocks.sum(
                sample_block,
                lambda a, b, count=count: _take_earliest_arrivals(
                    [*a.items(), *b.items()], count
                ),
            )
            or []
        )
    if not candidates:
        return np.zeros((0, 0)), np.zeros(0)
    points = np.array(sorted(set(candidates)))
    clusters = _LloydStep.of(
        points, blocks.sum(partial(_cluster_totals_for_runs, runs=[points]))
    )
    return clusters.means[clusters.sizes > 0], clusters.sizes[clusters.sizes > 0]


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster weighted candidates with greedy k-means++ (Arthur and Vassilvitskii, 2007), then Lloyd iterations."""
    chosen = [rng.choice(len(points), p=weights / weights.sum())]
    sq_distances = ((points - points[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k:
        candidates = rng.choice(
            len(points),
            2 + int(math.log(k)),
            p=weights * sq_distances / (weights @ sq_distances),
        )
        trials = [
            np.minimum(sq_distances, ((points - points[index]) ** 2).sum(axis=1))
            for index in candidates
        ]
        best = int(np.argmin([weights @ trial for trial in trials]))
        chosen.append(candidates[best])
        sq_distances = trials[best]

    point_stats = _point_statistics(points) * weights[:, None]
    centres = points[chosen]
    next_centres = points[chosen]
    cost = math.inf
    while (
        step := _LloydStep.of(
            next_centres, _cluster_totals(points, point_stats, next_centres)
        )
    ).cost < cost and step.sizes.all():
        centres = step.centres
        next_centres = step.means
        cost = step.cost
    return centres


def fit_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    cluster_counts: Iterable[int],
    key: Sequence[str] | None = None,
    n_init: int = 10,
    tolerance: float = 1e-4,
    seed: int = 42,
    max_steps: int = 300,
) -> dict[int, KMeansModel]:
    """Return the lowest-cost model of ``n_init`` runs for each k that does not exceed the number of distinct points.

    ``columns`` must have no missing values and should be standardised. Each run iterates until its relative cost
    reduction is at most ``tolerance``. Runs that reach ``max_steps`` first are logged, and their models have
    ``converged`` set to False. If ``key`` lists columns that uniquely identify a row, duplicate points are sampled
    as candidates in proportion to their frequency.
    """
    cluster_counts = sorted(cluster_counts)
    sampling_hash = F.shiftright(row_hash(key or columns, seed, "kmeans"), 11)
    with CachedMatrix(
        select_matrix_columns(df, [sampling_hash, *map(col, columns)])
    ) as blocks:
        points, weights = _sample_weighted_candidates(
            blocks, max(2 * cluster_counts[-1], _MIN_DRAWS), seed
        )
        initial_centres = [
            _init_centres(
                points, weights, k, np.random.default_rng([seed, k, init_index])
            )
            for k in cluster_counts
            for init_index in range(n_init)
            if k <= len(points)
        ]
        finished = _run_until_converged(blocks, initial_centres, tolerance, max_steps)
    if unconverged := [
        len(step.centres) for step in finished if not step.settled(tolerance)
    ]:
        logger.warning(
            "K-Means runs with k = %s did not converge in %d steps",
            sorted(set(unconverged)),
            max_steps,
        )

    best_models: dict[int, KMeansModel] = {}
    for step in sorted(
        finished, key=lambda step: (len(step.centres), not step.sizes.all(), step.cost)
    ):
        fitted = (
            step.centres.tolist(),
            step.means.tolist(),
            step.sizes.astype(np.int64).tolist(),
        )
        best_models.setdefault(
            len(step.centres),
            KMeansModel(list(columns), *fitted, step.cost, step.settled(tolerance)),
        )
    return best_models


class _KMeansRun(NamedTuple):
    """The state of one run: the ``centres`` to evaluate next and the accepted steps they were derived from."""

    centres: np.ndarray
    history: tuple[_LloydStep, ...] = ()
    stride: float = 1.0

    def overshot(self, step: _LloydStep) -> bool:
        """Check whether extrapolation produced an empty cluster or increased the cost at the cluster means."""
        return len(self.history) > 1 and (
            step.cost - step.gain > self.history[-1].cost - self.history[-1].gain
            or not step.sizes.all()
        )

    def after(self, step: _LloydStep) -> _KMeansRun:
        """Apply Anderson acceleration: combine recent means to minimise the residual weighted by cluster size.

        When leaving a saddle point, the extrapolation points back to it, so step forward with a doubling stride instead.
        """
        history = (*self.history, step)[-_REMEMBERED_STEPS:]
        weights = np.sqrt(step.sizes)[:, None]
        residuals = np.array(
            [((past.means - past.centres) * weights).ravel() for past in history]
        )
        coefficients = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residuals[-1], rcond=1e-6
        )[0]
        correction = -np.tensordot(
            coefficients, np.diff([past.means for past in history], axis=0), axes=1
        )
        if ((correction * weights).ravel() + residuals[-1]) @ residuals[-1] > 0:
            return _KMeansRun(step.means + correction, history)
        return _KMeansRun(
            step.centres + 2 * self.stride * (step.means - step.centres),
            history,
            2 * self.stride,
        )


def _run_until_converged(
    blocks: CachedMatrix,
    initial_centres: list[np.ndarray],
    tolerance: float,
    max_steps: int,
) -> list[_LloydStep]:
    runs, finished, passes = list(map(_KMeansRun, initial_centres)), [], 0
    while runs:
        # Deduplicate runs that have reached identical centres.
        active, runs = (
            list(
                {
                    run.centres[_argsort_centres(run.centres)].tobytes(): run
                    for run in runs
                }.values()
            ),
            [],
        )
        run_centres = [run.centres for run in active]
        passes = passes + 1
        totals = np.split(
            blocks.sum(partial(_cluster_totals_for_runs, runs=run_centres)),
            np.cumsum(list(map(len, run_centres))),
        )
        for run, step in zip(active, map(_LloydStep.of, run_centres, totals)):
            if overshot := run.overshot(step):
                step = run.history[-1]
            if step.settled(tolerance) or passes >= max_steps:
                order = _argsort_centres(step.centres)
                finished.append(
                    _LloydStep(
                        step.centres[order],
                        step.means[order],
                        step.sizes[order],
                        step.cost,
                        step.gain,
                    )
                )
            else:
                runs.append(
                    _KMeansRun(step.means, (step,)) if overshot else run.after(step)
                )
    return finished


def _argsort_centres(centres: np.ndarray) -> np.ndarray:
    return np.lexsort(centres.T[::-1])
