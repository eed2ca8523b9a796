"""Co-locate the rows of each rare feature so that a single task can fit its weight.

A feature is private if it is the rarest feature in every row that contains it, and those rows fit in one block. This
holds for nearly all levels of the highest-cardinality categorical column. A row has at most one private feature, so a
single shuffle co-locates all rows of each private feature. All other features are shared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

from statloom.operators.batches import CachedBlocks

if TYPE_CHECKING:
    from statloom.models.newton import SparseRows

_ROWS_PER_BLOCK = 10_000
_ENTRIES_PER_TASK = 2_000_000


class Cohort(NamedTuple):
    """All rows for a set of private ``features``, stored contiguously by feature.

    ``sizes`` holds the row count per feature and ``values`` holds each row's private feature value. Rows without a
    private feature are assigned feature 0 with value 0. Feature indices in ``shared`` count shared features only.
    """

    shared: SparseRows
    features: np.ndarray
    sizes: np.ndarray
    values: np.ndarray

    def by_row(self, per_feature: np.ndarray) -> np.ndarray:
        """Multiply each row's value by the ``per_feature`` entry for its private feature."""
        return self.values * per_feature.repeat(self.sizes)

    def by_feature(
        self, per_row: np.ndarray | float, power: int = 1, combine: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate ``values ** power * per_row`` by private feature using ``combine`` (sum by default)."""
        return combine.reduceat(
            self.values**power * per_row, self.sizes.cumsum() - self.sizes
        )


def find_private_features(
    blocks: CachedBlocks[SparseRows], feature_counts: np.ndarray
) -> np.ndarray:
    """Compute the private feature mask in one pass, given each feature's row count. The intercept is never private."""
    rank = (
        np.r_[feature_counts[1:].argsort(kind="stable") + 1, 0]
        .argsort()
        .astype(np.int32)
    )
    rarest_counts = blocks.tally(partial(_min_ranks, rank=rank), len(feature_counts))[
        rank
    ]
    return np.r_[
        False,
        ((rarest_counts == feature_counts) & (feature_counts <= _ROWS_PER_BLOCK))[1:],
    ]


def repartition_into_cohorts(
    blocks: CachedBlocks,
    feature_counts: np.ndarray,
    private: np.ndarray,
    min_tasks: int,
) -> None:
    """Repartition blocks of sparse rows into cohorts in place, roughly balancing row counts across tasks."""
    tasks = max(min_tasks, int(feature_counts.sum()) // _ENTRIES_PER_TASK)
    cumulative_counts = np.cumsum(feature_counts * private)
    task_of = (cumulative_counts * tasks // (cumulative_counts[-1] + 1)).astype(
        np.int32
    )
    partitioner = partial(
        _partition_blocks, private=private, task_of=task_of, tasks=tasks
    )
    blocks.regroup(partitioner, partial(_build_cohorts, private=private), tasks)


def _min_ranks(block: SparseRows, rank: np.ndarray) -> np.ndarray:
    labels, rows, features, _ = block
    min_ranks = np.full(len(labels), rank[0])
    np.minimum.at(min_ranks, rows, rank[features])
    return min_ranks


def _partition_blocks(
    blocks: Iterator[SparseRows], private: np.ndarray, task_of: np.ndarray, tasks: int
) -> Iterator[tuple[int, SparseRows]]:
    for block in _coalesce_blocks(blocks):
        private_features, _ = _private_entries(block, private)
        partition_ids = np.where(
            private_features > 0,
            task_of[private_features],
            np.arange(len(private_features)) % tasks,
        )
        block = _sort_block(block, partition_ids)
        ends = np.bincount(partition_ids).cumsum()
        for partition_id, (start, stop) in enumerate(pairwise([0, *ends.tolist()])):
            if start < stop:
                yield partition_id, _slice_block(block, start, stop)


def _coalesce_blocks(blocks: Iterator[SparseRows]) -> Iterator[SparseRows]:
    """Merge small blocks so that their per-partition slices shuffle efficiently even with many tasks."""
    buffer, num_entries = [], 0
    for block in blocks:
        buffer.append(block)
        num_entries += len(block[1])
        if num_entries >= _ENTRIES_PER_TASK:
            yield _concat_blocks(buffer)
            buffer, num_entries = [], 0
    if buffer:
        yield _concat_blocks(buffer)


def _build_cohorts(
    parcels: Sequence[SparseRows], private: np.ndarray
) -> Iterator[Cohort]:
    block = _concat_blocks(parcels)
    block = _sort_block(block, _private_entries(block, private)[0])
    private_features, private_values = _private_entries(block, private)
    labels, rows, features, values = block
    is_shared = ~private[features]
    shared_indices = np.cumsum(~private, dtype=np.int32) - 1
    shared_block = (
        labels,
        rows[is_shared],
        shared_indices[features[is_shared]],
        values[is_shared],
    )

    group_starts = np.where(
        private_features > 0,
        private_features.searchsorted(private_features),
        np.arange(len(private_features)),
    )
    boundaries = np.flatnonzero(
        np.diff(group_starts // _ROWS_PER_BLOCK, prepend=-1, append=-1)
    )
    for start, stop in pairwise(boundaries.tolist()):
        features_and_sizes = np.unique(private_features[start:stop], return_counts=True)
        yield Cohort(
            _slice_block(shared_block, start, stop),
            *features_and_sizes,
            private_values[start:stop],
        )


def _private_entries(
    block: SparseRows, private: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's private feature index and value. Both are 0 for rows without a private feature."""
    labels, rows, features, values = block
    is_private = private[features]
    private_features = np.zeros(len(labels), np.int32)
    private_values = np.zeros(len(labels))
    private_features[rows[is_private]], private_values[rows[is_private]] = (
        features[is_private],
        values[is_private],
    )
    return private_features, private_values


def _concat_blocks(blocks: Sequence[SparseRows]) -> SparseRows:
    labels, rows, features, values = zip(*blocks)
    rows = [
        block_rows + offset
        for block_rows, offset in zip(
            rows, np.cumsum([0, *map(len, labels)], dtype=np.int32)
        )
    ]
    return tuple(map(np.concatenate, (labels, rows, features, values)))


def _sort_block(block: SparseRows, keys: np.ndarray) -> SparseRows:
    """Sort a block's rows by key and its entries by their new row index."""
    labels, rows, features, values = block
    row_order = keys.argsort(kind="stable")
    new_indices = np.empty(len(labels), np.int32)
    new_indices[row_order] = np.arange(len(labels))
    entry_order = new_indices[rows].argsort(kind="stable")
    return (
        labels[row_order],
        new_indices[rows[entry_order]],
        features[entry_order],
        values[entry_order],
    )


def _slice_block(block: SparseRows, start: int, stop: int) -> SparseRows:
    """Return rows ``start:stop`` of a block whose entries are sorted by row."""
    labels, rows, features, values = block
    entry_slice = slice(*rows.searchsorted(np.array([start, stop], rows.dtype)))
    return (
        labels[start:stop],
        rows[entry_slice] - start,
        features[entry_slice],
        values[entry_slice],
    )
