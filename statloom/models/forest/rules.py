"""Node splitting rules, shared by distributed and single-task training so that both produce the same tree.

A split's gain is the reduction in weighted target variance. For a 0/1 target this is half the decrease in Gini
impurity, so one criterion covers classification and regression. Randomness comes from hashing a row or a node's path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Gains within this tolerance (1e-12 in Gini impurity) are tied. Ties go to the first feature, then lowest threshold.
TIE_TOLERANCE = 0.5e-12

_TARGET_STEPS = 2.0**30
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


@dataclass(frozen=True)
class SplitRules:
    """A node is split unless it is pure, its features are all constant, or ``depth`` or ``min_split_rows`` prevents it.

    Each node considers ``features_per_split`` of its non-constant features: a count, ``"sqrt"`` or ``"all"``. With
    ``bootstrap``, each of the ``trees`` samples every row a Poisson-distributed number of times, with mean 1.
    """

    trees: int = 1
    depth: int | None = None
    min_split_rows: int = 2
    features_per_split: int | str = "all"
    bootstrap: bool = False
    seed: int = 42

    def __post_init__(self) -> None:
        is_count = (
            isinstance(self.features_per_split, int) and self.features_per_split > 0
        )
        if self.trees < 1 or not (
            is_count or self.features_per_split in ("all", "sqrt")
        ):
            raise ValueError(
                "There must be a tree, and features_per_split must be 'all', 'sqrt' or a positive count."
            )

    def root_keys(self) -> np.ndarray:
        """Return the random key of each tree's root."""
        return _splitmix64(
            _splitmix64(np.array([self.seed]).astype(np.uint64))
            + np.arange(self.trees, dtype=np.uint64)
        )

    def copies(self, row_hashes: np.ndarray, root_key: np.uint64) -> np.ndarray:
        """Return the number of times each row appears in a tree's sample."""
        if not self.bootstrap:
            return np.ones(len(row_hashes), np.int64)
        return _POISSON_CDF.searchsorted(_splitmix64(row_hashes ^ root_key) / 2.0**64)

    def may_split(
        self,
        depth: int | np.ndarray,
        row_counts: np.ndarray,
        is_impure: np.ndarray,
        varying: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the splittable nodes, given which are impure and which of their features are ``varying``."""
        max_depth = math.inf if self.depth is None else self.depth
        return (
            is_impure
            & varying.any(axis=1)
            & (row_counts >= self.min_split_rows)
            & (depth < max_depth)
        )

    def candidates(self, keys: np.ndarray, varying: np.ndarray) -> np.ndarray:
        """Return each node's sorted candidate feature indices, padded with constant features if too few vary."""
        features = np.arange(varying.shape[1])
        count_by_strategy = {"all": len(features), "sqrt": math.isqrt(len(features))}
        num_candidates = count_by_strategy.get(
            self.features_per_split, self.features_per_split
        )
        if num_candidates >= len(features):
            return np.broadcast_to(features, varying.shape)
        sort_keys = np.where(
            varying,
            _splitmix64(_splitmix64(keys)[:, None] + features.astype(np.uint64)),
            np.iinfo(np.uint64).max,
        )
        return np.sort(sort_keys.argsort(axis=1)[:, :num_candidates], axis=1)


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the random keys of each node's left and right children, interleaved."""
    return _splitmix64(keys[:, None] + np.array([1, 2], np.uint64)).ravel()


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash ``keys`` with the SplitMix64 output function (Steele, Lea and Flood, 2014)."""
    keys = keys + 0x9E3779B97F4A7C15
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def normalise_target(
    target: np.ndarray, target_min: np.ndarray, target_max: np.ndarray
) -> np.ndarray:
    """Scale the target to [0, 1] within its node, quantised to about nine digits so that sums are order-independent."""
    return (
        np.rint((target - target_min) / (target_max - target_min) * _TARGET_STEPS)
        / _TARGET_STEPS
    )


def gain(
    left_weight: np.ndarray,
    left_sum: np.ndarray,
    total_weight: np.ndarray,
    total_sum: np.ndarray,
) -> np.ndarray:
    """Compute a split's gain from the left child's weight and weighted target sum. The gain is convex in these two."""
    centred_sum = left_sum - left_weight * (total_sum / total_weight)
    weight_product = left_weight * (total_weight - left_weight)
    return np.divide(
        centred_sum * centred_sum,
        weight_product,
        out=np.zeros_like(weight_product),
        where=weight_product > 0,
    )


def midpoint(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a threshold that sends ``lower`` left and ``upper`` right, even if they are adjacent doubles."""
    middle = lower / 2 + upper / 2
    return np.where((lower <= middle) & (middle < upper), middle, lower)
