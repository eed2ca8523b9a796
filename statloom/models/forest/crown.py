"""Distributed split finding for the upper tree levels, whose nodes are too large for a single task.

Rows are never sorted or shuffled. Each pass over the data bins a node's feature intervals into histogram cells and
aggregates them, which gives the exact gain of every threshold between two cells. Since the gain is convex, a cell's
sums also bound the gain of any threshold inside it. Only cells that could still contain the best threshold are
refined, until none remain (Alsabti, Ranka and Singh, 1998). A whole level takes two or three passes. Cells are
merged and evaluated on the executors; only the best thresholds and the unresolved intervals are collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from statloom.models.forest.model import LEAF, find_leaf_indices
from statloom.models.forest.rules import (
    TIE_TOLERANCE,
    SplitRules,
    child_keys,
    gain,
    midpoint,
    normalise_target,
)
from statloom.models.training import TrainingBlock
from statloom.operators.batches import CachedMatrix

# Result of a pass: unique ids, each with a row of sums and a row of minima. Maxima are stored negated, as minima.
Cells = tuple[np.ndarray, np.ndarray, np.ndarray]

_CELLS_PER_PASS = 1 << 18
_FEWEST_CELLS, _MOST_CELLS = 32, 1024
_CELL_BYTES = 56
# A feature range still to be searched in a node, with the cumulative weight and target sum of the rows below it.
_INTERVAL_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("feature", "i8"),
        ("low", "f8"),
        ("high", "f8"),
        ("before", "f8", 2),
    ]
)
_SPLIT_DTYPE = np.dtype(
    [("node", "i8"), ("feature", "i8"), ("threshold", "f8"), ("gain", "f8")]
)


@dataclass(frozen=True)
class PartialForest:
    """The splits made so far, stored as arrays indexed by node, with the roots first."""

    rules: SplitRules
    tree: np.ndarray
    key: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @classmethod
    def of_roots(cls, rules: SplitRules) -> PartialForest:
        """Create a forest that contains only unsplit root nodes."""
        tree_ids = np.arange(rules.trees)
        unset = np.full(rules.trees, LEAF)
        return cls(rules, tree_ids, rules.root_keys(), unset, unset * np.nan, unset)

    def split(
        self, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> PartialForest:
        """Return a new forest with each of ``nodes`` split into two children."""
        unset = np.full(2 * len(nodes), LEAF)
        feature = np.r_[self.feature, unset]
        threshold = np.r_[self.threshold, unset]
        left = np.r_[self.left, unset]
        feature[nodes], threshold[nodes], left[nodes] = (
            features,
            thresholds,
            len(self.tree) + 2 * np.arange(len(nodes)),
        )
        tree = np.r_[self.tree, self.tree[nodes].repeat(2)]
        key = np.r_[self.key, child_keys(self.key[nodes])]
        return PartialForest(self.rules, tree, key, feature, threshold, left)

    def members(
        self, block: TrainingBlock, nodes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (node, row indices, weights in its tree) for each of the unsplit ``nodes`` with rows in ``block``."""
        for tree_id in np.unique(self.tree[nodes]):
            sample_counts = self.rules.copies(block.tickets, self.key[tree_id])
            leaf_indices = find_leaf_indices(
                block.features, tree_id, self.feature, self.threshold, self.left
            )
            rows = np.flatnonzero((sample_counts > 0) & np.isin(leaf_indices, nodes))
            rows = rows[leaf_indices[rows].argsort(kind="stable")]
            nonempty_nodes, starts = np.unique(leaf_indices[rows], return_index=True)
            for node, node_rows in zip(
                nonempty_nodes.tolist(), np.split(rows, starts[1:])
            ):
                yield node, node_rows, block.weight[node_rows] * sample_counts[
                    node_rows
                ]


@dataclass(frozen=True)
class NodeStats:
    """Row count, target sum, weight, weighted target sum, and target and feature ranges per node, sorted by node."""

    nodes: np.ndarray
    sums: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @classmethod
    def take(
        cls,
        blocks: CachedMatrix,
        crown: PartialForest,
        nodes: np.ndarray,
        features: int,
    ) -> NodeStats | None:
        """Compute the statistics in one pass, omitting empty nodes such as the root of a tiny bootstrap sample."""
        cells = blocks.sum(
            partial(_aggregate_node_cells, crown=crown, nodes=nodes),
            _merge_cells,
            16 * (features + 4) * len(nodes),
        )
        return cells and cls(
            *cells[:2], cells[2][:, : features + 1], -cells[2][:, features + 1 :]
        )

    def only(self, mask: np.ndarray) -> NodeStats:
        """Return the statistics of the nodes selected by ``mask``."""
        return NodeStats(
            self.nodes[mask], self.sums[mask], self.least[mask], self.most[mask]
        )

    @property
    def varying(self) -> np.ndarray:
        """Whether the target and each feature take more than one value in each node."""
        return self.least < self.most


def find_best_splits(
    blocks: CachedMatrix, crown: PartialForest, census: NodeStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and exact threshold per node in ``census``. Each node needs a non-constant feature."""
    varying = census.varying[:, 1:]
    is_candidate = np.zeros_like(census.varying[:, 1:])
    np.put_along_axis(
        is_candidate,
        crown.rules.candidates(crown.key[census.nodes], varying),
        True,
        axis=1,
    )
    nodes, features = np.nonzero(is_candidate & varying)
    ranges = census.least[nodes, features + 1], census.most[nodes, features + 1]
    pending = _to_structured_array(
        _INTERVAL_DTYPE, nodes, features, *ranges, np.zeros((len(nodes), 2))
    )

    totals = np.zeros((len(census.nodes), 2))
    best_gains = np.zeros(len(census.nodes))
    splits = np.zeros(0, _SPLIT_DTYPE)
    while len(pending):
        pending, intervals = np.split(pending, [-(_CELLS_PER_PASS // _FEWEST_CELLS)])
        intervals = np.sort(intervals, order=["node", "feature", "low"])
        width = min(_CELLS_PER_PASS // len(intervals), _MOST_CELLS)
        aggregate = partial(
            _aggregate_interval_cells,
            crown=crown,
            census=census,
            intervals=intervals,
            width=width,
        )
        evaluate = partial(
            _evaluate_cells,
            intervals=intervals,
            width=width,
            totals=totals,
            best=best_gains,
        )
        totals, best_gains, new_splits, subintervals = blocks.sum(
            aggregate, _merge_cells, _CELL_BYTES * width * len(intervals), evaluate
        )
        splits = _filter_best_splits(np.r_[splits, new_splits], best_gains)
        pending = np.r_[pending, subintervals]

    splits.sort()
    best_splits = splits[np.unique(splits["node"], return_index=True)[1]]
    return best_splits["feature"], best_splits["threshold"]


def _evaluate_cells(
    cells: Cells,
    intervals: np.ndarray,
    width: int,
    totals: np.ndarray,
    best: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the updated node ``totals`` and ``best`` gains, the splits with those gains, and the cells to refine."""
    (ids, sums, minima), totals, best = cells, totals.copy(), best.copy()
    prefix_sums = np.zeros((len(intervals), width, 2))
    prefix_sums.reshape(-1, 2)[ids] = sums
    prefix_sums = prefix_sums.cumsum(axis=1) + intervals["before"][:, None]
    # A node's first interval covers all its rows, so no later interval has larger sums.
    np.maximum.at(totals, intervals["node"], prefix_sums[:, -1])
    parent_intervals = intervals[ids // width]
    left_sums = prefix_sums.reshape(-1, 2)[ids]
    node = parent_intervals["node"]
    low = minima[:, 0]
    high = -minima[:, 1]

    boundaries = np.flatnonzero(np.diff(ids // width) == 0)
    gains = gain(*left_sums[boundaries].T, *totals[node[boundaries]].T)
    thresholds = midpoint(high[boundaries], low[boundaries + 1])
    np.maximum.at(best, node[boundaries], gains)
    splits = _to_structured_array(
        _SPLIT_DTYPE,
        node[boundaries],
        parent_intervals["feature"][boundaries],
        thresholds,
        gains,
    )

    upper_bound = _gain_upper_bound(
        left_sums - sums, sums, minima[:, 2], -minima[:, 3], totals[node]
    )
    subintervals = _to_structured_array(
        _INTERVAL_DTYPE, node, parent_intervals["feature"], low, high, left_sums - sums
    )
    return (
        totals,
        best,
        _filter_best_splits(splits, best),
        subintervals[(low < high) & (upper_bound >= best[node] - 2 * TIE_TOLERANCE)],
    )


def _filter_best_splits(splits: np.ndarray, best: np.ndarray) -> np.ndarray:
    return splits[splits["gain"] >= best[splits["node"]] - TIE_TOLERANCE]


def _gain_upper_bound(
    before: np.ndarray,
    sums: np.ndarray,
    least: np.ndarray,
    most: np.ndarray,
    totals: np.ndarray,
):
    """Bound the gain within each cell by its best case: all targets at ``least`` or ``most``, sorted either way."""
    weight, target_sum = sums.T
    weight_at_max = np.divide(
        target_sum - weight * least, most - least, out=weight.copy(), where=least < most
    )
    vertices = [
        (0, 0),
        (weight, target_sum),
        (weight_at_max, weight_at_max * most),
        (weight - weight_at_max, (weight - weight_at_max) * least),
    ]
    return np.max(
        [
            gain(before[:, 0] + weight_delta, before[:, 1] + sum_delta, *totals.T)
            for weight_delta, sum_delta in vertices
        ],
        axis=0,
    )


def _to_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.zeros(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _aggregate_node_cells(
    matrix: np.ndarray, crown: PartialForest, nodes: np.ndarray
) -> Cells | None:
    block, summaries = TrainingBlock.of(matrix), []
    for node, rows, weight in crown.members(block, nodes):
        values = np.column_stack([block.target[rows], block.features[rows]])
        sums = (
            len(rows),
            values[:, 0].sum(),
            weight.sum(),
            (weight * values[:, 0]).sum(),
        )
        summaries.append((node, sums, np.r_[values.min(axis=0), -values.max(axis=0)]))
    return _reduce_by_id(*map(np.array, zip(*summaries))) if summaries else None


def _aggregate_interval_cells(
    matrix: np.ndarray,
    crown: PartialForest,
    census: NodeStats,
    intervals: np.ndarray,
    width: int,
) -> Cells | None:
    """Aggregate weight, target sum, and feature and target ranges into ``width`` equal-width cells per interval."""
    block, summaries = TrainingBlock.of(matrix), []
    for node, rows, weight in crown.members(
        block, census.nodes[np.unique(intervals["node"])]
    ):
        stats_index = census.nodes.searchsorted(node)
        target = normalise_target(
            block.target[rows],
            census.least[stats_index, 0],
            census.most[stats_index, 0],
        )
        node_intervals = np.arange(
            *intervals["node"].searchsorted([stats_index, stats_index + 1])
        )
        for feature in np.unique(intervals["feature"][node_intervals]):
            feature_intervals = node_intervals[
                intervals["feature"][node_intervals] == feature
            ]
            values = block.features[rows, feature]
            lows = intervals["low"][feature_intervals]
            highs = intervals["high"][feature_intervals]
            interval_index = lows.searchsorted(values, side="right") - 1
            in_range = np.flatnonzero(
                (interval_index >= 0) & (values <= highs[interval_index])
            )
            values = values[in_range]
            interval_index = interval_index[in_range]
            weights = weight[in_range]
            targets = target[in_range]
            with np.errstate(over="ignore", invalid="ignore"):
                fraction = np.fmin(
                    (values - lows[interval_index]) / (highs - lows)[interval_index], 1
                )
            ids = feature_intervals[interval_index] * width + (
                fraction * (width - 1)
            ).astype(np.int64)
            sums = np.array([weights, weights * targets])
            minima = np.array([values, -values, targets, -targets])
            summaries.append(_reduce_by_id(ids, sums.T, minima.T))
    return _merge_cells(*summaries)


def _merge_cells(*summaries: Cells | None) -> Cells | None:
    nonempty: Sequence[Cells] = [cells for cells in summaries if cells]
    return _reduce_by_id(*map(np.concatenate, zip(*nonempty))) if nonempty else None


def _reduce_by_id(ids: np.ndarray, sums: np.ndarray, minima: np.ndarray) -> Cells:
    order = ids.argsort()
    starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
    sums, minima = (columns.T.take(order, axis=1) for columns in (sums, minima))
    return (
        ids[order[starts]],
        np.add.reduceat(sums, starts, axis=1).T,
        np.minimum.reduceat(minima, starts, axis=1).T,
    )
