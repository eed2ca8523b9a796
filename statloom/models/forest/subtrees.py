"""Training a subtree whose rows fit in a single task, vectorised across all nodes of a level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from statloom.models.forest.model import LEAF, LEFT, RIGHT
from statloom.models.forest.rules import (
    TIE_TOLERANCE,
    SplitRules,
    child_keys,
    gain,
    midpoint,
    normalise_target,
)


def grow_levels(
    target: np.ndarray,
    weight: np.ndarray,
    values: np.ndarray,
    root_path: str,
    key: np.uint64,
    rules: SplitRules,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each level's node paths, features, thresholds, row counts, target sums, weights and weighted target sums.

    ``values`` has one row per feature. Within a level, the training rows are kept sorted by node.
    """
    ranks = np.array(
        [np.unique(feature, return_inverse=True)[1] for feature in values], np.int32
    )
    rows = np.arange(len(target))
    sizes = np.array([len(target)])
    paths = np.array([root_path], object)
    keys = np.array([key], np.uint64)
    while len(rows):
        starts = np.cumsum(sizes) - sizes
        level_target = target[rows]
        level_ranks = ranks.take(rows, axis=1)
        target_min = np.minimum.reduceat(level_target, starts)
        target_max = np.maximum.reduceat(level_target, starts)
        varying = np.logical_or.reduceat(
            level_ranks != level_ranks[:, starts].repeat(sizes, axis=1), starts, axis=1
        ).T
        can_split = rules.may_split(
            len(paths[0]) - 1, sizes, target_min < target_max, varying
        )
        node_stats = sizes, *np.add.reduceat(
            [level_target, weight[rows], weight[rows] * level_target], starts, axis=1
        )

        feature, threshold = np.full(len(sizes), LEAF), np.full(len(sizes), np.nan)
        rows = rows[can_split.repeat(sizes)]
        node = np.flatnonzero(can_split).repeat(sizes[can_split])
        if len(rows):
            scaled_target = normalise_target(
                target[rows], target_min[node], target_max[node]
            )
            candidates = rules.candidates(keys[can_split], varying[can_split])
            best_features, lower_rows, upper_rows = _find_best_splits(
                ranks, rows, sizes[can_split], candidates, weight[rows], scaled_target
            )
            feature[can_split], threshold[can_split] = best_features, midpoint(
                values[best_features, lower_rows], values[best_features, upper_rows]
            )
        yield paths, feature, threshold, *node_stats

        child = 2 * node + (values[feature[node], rows] > threshold[node])
        rows = rows[child.argsort(kind="stable")]
        sizes = np.bincount(child, minlength=2 * len(can_split))[can_split.repeat(2)]
        paths = (paths[can_split, None] + np.array([LEFT, RIGHT], object)).ravel()
        keys = child_keys(keys[can_split])


def _find_best_splits(
    ranks: np.ndarray,
    rows: np.ndarray,
    sizes: np.ndarray,
    candidates: np.ndarray,
    weight: np.ndarray,
    target: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature among ``candidates`` and the rows immediately below and above the split."""
    starts = np.cumsum(sizes) - sizes
    node = np.arange(len(sizes)).repeat(sizes)
    sort_keys = node * ranks.shape[1] + ranks.take(
        candidates.T.repeat(sizes, axis=1) * ranks.shape[1] + rows
    )
    order = sort_keys.argsort(axis=1)
    sort_keys.sort(axis=1)

    left_sums, node_totals = [], []
    for term in (weight, weight * target):
        totals = np.add.reduceat(term, starts)
        left_sums.append(
            term.take(order).cumsum(axis=1) - (totals.cumsum() - totals)[node]
        )
        node_totals.append(totals[node])
    gains = gain(*left_sums, *node_totals)
    np.putmask(gains, np.diff(sort_keys, append=-1) == 0, -1)
    gains[:, starts + sizes - 1] = -1

    best_gains = np.maximum.reduceat(gains.max(axis=0), starts)
    candidate_indices, positions = np.nonzero(
        gains >= (best_gains - TIE_TOLERANCE)[node]
    )
    first_per_node = np.unique(node[positions], return_index=True)[1]
    candidate_indices = candidate_indices[first_per_node]
    positions = positions[first_per_node]
    return (
        candidates[np.arange(len(sizes)), candidate_indices],
        rows[order[candidate_indices, positions]],
        rows[order[candidate_indices, positions + 1]],
    )
