"""Regularised second-order gradient boosting on histograms (Chen and Guestrin, 2016).

Features are binned once, to one byte per value, and the binned rows are never shuffled. For each tree level, tasks sum
gradients and Hessians per node, feature and bin, and Spark aggregates these histograms. Their size is independent of
the row count. Only the sibling with the smaller cover is aggregated; the other is derived by subtraction from the
parent histogram. Unless the table is small, split finding runs in a task and only each node's best split is collected.

Gradients and Hessians are quantised so that all their sums are exact. Histogram subtraction therefore introduces no
floating-point error, and the model does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.functions.numbers import sigmoid
from statloom.models.binning import MAX_BINS, compute_bin_edges
from statloom.models.ensemble import Tree, TreeEnsemble
from statloom.models.training import TrainingBlock, TrainingSet, to_feature_expressions
from statloom.operators.batches import CachedBlocks, MultiPassAggregator, to_matrix

LOG_LOSS = "log_loss"
SQUARED_ERROR = "squared_error"

# Total histogram size doubles with each level.
_MAX_DEPTH = 12
_MIN_ROWS_PER_TASK = 15_000
_SAVED_TREE_SCHEMA = """
    tree_id bigint, loss string,
    nodes array<struct<
        feature: string, threshold: double, left_child: int, right_child: int, cover: double, leaf_value: double,
        node_id: int, gain: double
    >>
"""
_NODE_SCHEMA = "node_id int, feature string, threshold double, gain double, cover double, leaf_value double"

# Bin indices, targets, weights and current margins for a block of rows.
_BinnedRows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model whose leaf values sum to the log-odds of class 1 or, for squared error, to the prediction."""

    ensemble: TreeEnsemble
    loss: str = LOG_LOSS

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load a model written by ``save``."""
        trees_df = spark.read.schema(_SAVED_TREE_SCHEMA).parquet(path)
        return cls(
            TreeEnsemble.from_table(trees_df), trees_df.select("loss").first().loss
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees to Parquet in the ``statloom.models.ensemble`` format, including node IDs and gains."""
        rows = [
            (tree_id, self.loss, tree)
            for tree_id, tree in enumerate(self.ensemble.trees)
        ]
        create_local_df(spark, rows, _SAVED_TREE_SCHEMA).coalesce(1).write.parquet(path)

    def predict(
        self, df: DataFrame, features: Sequence[str] | Mapping[str, Column], name: str
    ) -> DataFrame:
        """Add the column ``name`` with the probability of class 1 or, for squared error, the predicted value."""
        feature_exprs = to_feature_expressions(features)
        margin = self.ensemble.margin(
            [feature_exprs[feature] for feature in self.ensemble.features]
        )
        return df.withColumn(name, sigmoid(margin) if self.loss == LOG_LOSS else margin)

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. The root has ID 1; values below node n's threshold go to 2n, others to 2n + 1."""
        column_names = [field.split()[0] for field in _NODE_SCHEMA.split(",")]
        rows = [
            (i, *map(node.get, column_names))
            for i, tree in enumerate(self.ensemble.trees)
            for node in tree
        ]
        return create_local_df(spark, rows, f"tree_id bigint, {_NODE_SCHEMA}")


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting estimator that fits ``trees`` of maximum ``depth``, starting from log-odds 0 or the mean.

    Let G and H (the cover) be the sums of a node's weighted gradients and Hessians. Its score is G^2 / (H + l2) and its
    leaf value is -rate * G / (H + l2). The gain of a split is the sum of the child scores minus the parent score. Each
    node uses the highest-gain split across all features, provided the gain exceeds ``min_gain`` and both child covers
    are at least ``min_cover``. Ties are broken by feature name, then by lowest threshold.
    """

    trees: int = 100
    depth: int = 6
    rate: float = 0.3
    loss: str = LOG_LOSS
    l2: float = 1.0
    min_cover: float = 1.0
    min_gain: float = 1e-6
    bins: int = MAX_BINS

    def __post_init__(self) -> None:
        if self.loss not in (LOG_LOSS, SQUARED_ERROR):
            raise ValueError(f"The loss must be '{LOG_LOSS}' or '{SQUARED_ERROR}'.")
        if (
            self.trees < 1
            or not 1 <= self.depth <= _MAX_DEPTH
            or self.l2 <= 0
            or self.min_gain < 0
        ):
            raise ValueError(
                f"Boosting needs a tree, a depth from 1 to {_MAX_DEPTH}, l2 > 0 and min_gain >= 0."
            )

    def fit(self, training: TrainingSet) -> BoostedTrees:
        """Train on all rows, with one pass over the binned data for each level of each tree."""
        return BoostedTrees(TreeEnsemble(list(self.grow(training))), self.loss)

    def grow(self, training: TrainingSet) -> Generator[Tree, None, None]:
        """Lazily train and yield the same trees as ``fit``. The rows stay cached until the generator is closed."""
        training = training.in_units()
        edges = compute_bin_edges(training.rows, training.feature_columns, self.bins)
        objective = _Objective.of(training, self.loss)
        ends = np.cumsum([len(feature_edges) + 1 for feature_edges in edges])
        bin_batch = partial(_bin_batch, edges=edges, start=objective.start)
        with CachedBlocks(training.dealt(_MIN_ROWS_PER_TASK), bin_batch) as blocks:
            for tree_id in range(self.trees):
                builder = _TreeBuilder(self, ends)
                builder.grow(blocks, objective)
                yield list(
                    builder.nodes(
                        training.features, edges, 0.0 if tree_id else objective.start
                    )
                )
                if tree_id + 1 < self.trees:
                    blocks.update(
                        partial(
                            _update_margins,
                            splits=builder.splits,
                            values=builder.values_at_full_depth(),
                        )
                    )


class _Objective(NamedTuple):
    """The loss, the initial margin (``start``), and the quantisation step sizes for gradients and Hessians."""

    loss: str
    start: float
    steps: tuple[float, float]

    @classmethod
    def of(cls, training: TrainingSet, loss: str) -> _Objective:
        mean = F.sum(F.col("weight") * F.col("target")) / F.sum("weight")
        weight, start, y_min, y_max = training.rows.agg(
            F.sum("weight"), mean, F.min("target"), F.max("target")
        ).first()
        if loss == LOG_LOSS and not 0 <= y_min <= y_max <= 1:
            raise ValueError("Log-loss needs a target of 0 or 1.")
        y_range = 1.0 if loss == LOG_LOSS else y_max - y_min or 1.0
        # Round the mean too, since its last digits depend on the summation order.
        start = (
            0.0
            if loss == LOG_LOSS
            else y_min + y_range * round((start - y_min) / y_range, 9)
        )
        return cls(loss, start, (math.ulp(4 * weight * y_range), math.ulp(4 * weight)))


class _TreeBuilder:
    """Builds one tree level by level. The root has ID 1, and the children of node n are 2n and 2n + 1."""

    def __init__(self, settings: Boosting, ends: np.ndarray) -> None:
        self._settings, self._ends = settings, ends
        self._totals: dict[int, np.ndarray] = {}
        self._gains: dict[int, float] = {}
        # Each node's split feature and the highest bin routed left. Leaves route all rows left.
        self.splits = np.tile([[0], [MAX_BINS]], 1 << settings.depth)

    def grow(self, blocks: CachedBlocks[_BinnedRows], objective: _Objective) -> None:
        hist_kwargs = {
            "splits": self.splits,
            "ends": self._ends,
            "loss": objective.loss,
            "steps": objective.steps,
        }
        split_kwargs = {"l2": self._settings.l2, "min_cover": self._settings.min_cover}
        nodes, smaller, were_split = np.array([1]), np.array([1]), []
        with MultiPassAggregator(blocks) as aggregator:
            while len(nodes) and len(were_split) < self._settings.depth:
                size_bytes = 16 * len(smaller) * int(self._ends[-1])
                hist_fn = partial(_histograms, nodes=smaller, **hist_kwargs)
                split_fn = partial(
                    _find_best_splits,
                    were_split=were_split,
                    ends=self._ends,
                    **split_kwargs,
                )
                were_split.append(
                    is_split := self._split(
                        nodes, *aggregator.extend(hist_fn, size_bytes, split_fn)
                    )
                )
                smaller = np.array(
                    [
                        min(2 * node, 2 * node + 1, key=self._cover)
                        for node in nodes[is_split]
                    ],
                    int,
                )
                nodes = np.r_[smaller, smaller ^ 1]

    def _split(
        self,
        nodes: np.ndarray,
        best_bins: np.ndarray,
        gains: np.ndarray,
        whole: np.ndarray,
        left: np.ndarray,
    ) -> np.ndarray:
        """Apply each node's best split if its gain exceeds ``min_gain``, and return a mask of the split nodes."""
        is_split = gains > self._settings.min_gain
        self._totals.setdefault(1, whole[:, 0])
        for i in np.flatnonzero(is_split):
            node, flat_bin = int(nodes[i]), best_bins[i]
            feature = self._ends.searchsorted(flat_bin, side="right")
            self.splits[:, node] = feature, flat_bin - (
                self._ends[feature - 1] if feature else 0
            )
            self._gains[node] = float(gains[i])
            self._totals.update(
                {2 * node: left[:, i], 2 * node + 1: whole[:, i] - left[:, i]}
            )
        return is_split

    def _cover(self, node: int) -> float:
        return float(self._totals[node][1])

    def _value(self, node: int) -> float:
        return float(
            -self._settings.rate
            * self._totals[node][0]
            / (self._cover(node) + self._settings.l2)
        )

    def values_at_full_depth(self) -> np.ndarray:
        """Return leaf values indexed by the node ID that each leaf's rows reach at the maximum depth."""
        values = np.zeros(2 << self._settings.depth)
        for leaf in self._totals.keys() - self._gains.keys():
            values[leaf << (self._settings.depth + 1 - leaf.bit_length())] = (
                self._value(leaf)
            )
        return values

    def nodes(
        self, features: Sequence[str], edges: Sequence[np.ndarray], offset: float
    ) -> Iterator[dict]:
        """Yield the nodes of the finished ``Tree``, with ``offset`` added to each leaf value."""
        index_by_node = {node: i for i, node in enumerate(sorted(self._totals))}
        for node in index_by_node:
            is_leaf = node not in self._gains
            yield {
                "feature": None if is_leaf else features[self.splits[0, node]],
                "threshold": (
                    None
                    if is_leaf
                    else float(edges[self.splits[0, node]][self.splits[1, node]])
                ),
                "left_child": index_by_node.get(2 * node),
                "right_child": index_by_node.get(2 * node + 1),
                "cover": self._cover(node),
                "leaf_value": self._value(node) + offset if is_leaf else None,
                "node_id": node,
                "gain": self._gains.get(node),
            }


def _find_best_splits(
    levels: Sequence[np.ndarray],
    were_split: Sequence[np.ndarray],
    ends: np.ndarray,
    l2: float,
    min_cover: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the best split's flat bin index, gain, node totals and left-child totals for each node in the last level.

    ``levels`` holds the root histograms, then per level those of the smaller-cover child of each node flagged in
    ``were_split``. The returned bin is the last one routed left.
    """

    def score(totals: np.ndarray) -> np.ndarray:
        return totals[0] * totals[0] / (totals[1] + l2)

    histograms = levels[0]
    for smaller_hists, is_split in zip(levels[1:], were_split):
        histograms = np.hstack([smaller_hists, histograms[:, is_split] - smaller_hists])
    whole = histograms[:, :, : ends[0]].sum(axis=2, keepdims=True)
    # Subtract the node total from each feature's last bin to reset the cumulative sum for the next feature.
    left = histograms.copy()
    left[:, :, ends - 1] -= whole
    left = left.cumsum(axis=2)
    right = whole - left
    gains = score(left) + score(right) - score(whole)
    gains[np.minimum(left[1], right[1]) < min_cover] = 0
    best_bins = gains.argmax(axis=1)
    return (
        best_bins,
        gains.max(axis=1),
        whole[:, :, 0],
        left[:, np.arange(len(best_bins)), best_bins],
    )


def _bin_batch(
    batch: pa.RecordBatch, edges: Sequence[np.ndarray], start: float
) -> _BinnedRows:
    block = TrainingBlock.of(to_matrix(batch.columns))
    bins = [
        feature_edges.searchsorted(values, side="right")
        for feature_edges, values in zip(edges, block.features.T)
    ]
    return (
        np.column_stack(bins).astype(np.uint8),
        block.target,
        block.weight,
        np.full(len(batch), start),
    )


def _assign_nodes(bins: np.ndarray, splits: np.ndarray, levels: int) -> np.ndarray:
    nodes = np.ones(len(bins), np.intp)
    row_offsets = np.arange(len(bins)) * bins.shape[1]
    for _ in range(levels):
        nodes = 2 * nodes + (
            bins.take(row_offsets + splits[0].take(nodes)) > splits[1].take(nodes)
        )
    return nodes


def _update_margins(
    rows: _BinnedRows, splits: np.ndarray, values: np.ndarray
) -> _BinnedRows:
    bins, target, weight, margin = rows
    return (
        bins,
        target,
        weight,
        margin + values[_assign_nodes(bins, splits, splits.shape[1].bit_length() - 1)],
    )


def _histograms(
    rows: _BinnedRows,
    nodes: np.ndarray,
    splits: np.ndarray,
    ends: np.ndarray,
    loss: str,
    steps: tuple[float, float],
) -> np.ndarray:
    """Sum gradients and Hessians per bin for the given nodes of one level, concatenating the bins of all features."""
    level = int(nodes[0]).bit_length() - 1
    slot_by_node = np.full(2 << level, -1)
    slot_by_node[nodes] = np.arange(len(nodes))
    slots = slot_by_node[_assign_nodes(rows[0], splits, level)]
    row_indices = np.flatnonzero(slots >= 0)
    bins, target, weight, margin = (values[row_indices] for values in rows)

    predicted = np.exp(-np.logaddexp(0.0, -margin)) if loss == LOG_LOSS else margin
    grad_hess = weight * (predicted - target), weight * (
        predicted * (1 - predicted) if loss == LOG_LOSS else 1
    )
    flat_indices = (
        bins + np.r_[0, ends[:-1]] + slots[row_indices, None] * ends[-1]
    ).ravel()
    quantised = (
        (np.rint(term / step) * step).repeat(len(ends))
        for term, step in zip(grad_hess, steps)
    )
    sums = [
        np.bincount(flat_indices, term, len(nodes) * ends[-1]) for term in quantised
    ]
    return np.array(sums, np.float64).reshape(2, len(nodes), -1)
