"""MinHash signatures and exact Jaccard similarities for all passages of a token sequence.

A passage is ``width`` consecutive tokens, identified by its start offset. Adjacent passages usually share the same
minimum hash: a node of the Cartesian tree over the token hashes is the minimum of every passage that covers it within
its subtree. Such a group is a compact window (Feng and Deng, 2021), and a text has only about two of them per
``width`` tokens.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from statloom.llm import arrays
from statloom.llm.arrays import GOLDEN_RATIO_64

_POSITION_MASK = np.uint64(0xFFFFFFFF)
# Small enough for a batch of hashes to stay in the CPU cache between operations.
_HASH_BATCH_SIZE = 1 << 14


class CompactWindows(NamedTuple):
    """Ranges of passages that start in ``[start, stop)`` and have their minimum hash at token position ``least``."""

    start: np.ndarray
    stop: np.ndarray
    least: np.ndarray


def build_compact_windows(
    hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    width: int,
    multiplier: np.uint64 | int = 1,
) -> CompactWindows:
    """Build the sorted compact windows of the texts at ``hashes[start:stop]``, with hashes scaled by ``multiplier``.

    All Cartesian trees are built together top-down, stopping at subtrees too small to contain a passage.
    On ties, the leftmost hash is the parent. Repetitive text therefore produces a long chain of equal hashes,
    which is added in one step as soon as a child is found to equal its parent.
    """
    packed = _pack_positions(hashes, multiplier)
    levels = [np.zeros((3, 0), np.int64)]
    parents = np.zeros(len(starts), np.uint64)
    while len(active := np.flatnonzero(stops - starts >= width)):
        starts, stops = starts[active], stops[active]
        minima = _subtree_minima(packed, starts, stops)
        roots = (minima & _POSITION_MASK).view(np.int64)
        values = minima | _POSITION_MASK
        ends = stops
        if len(tied := np.flatnonzero(values == parents[active])):
            lengths = stops[tied] - roots[tied]
            positions = arrays.concat_ranges(roots[tied], lengths)
            tree_ids = tied.repeat(lengths)
            if len(
                matches := np.flatnonzero(packed[positions] <= values[tree_ids])
            ) > len(tied):
                # Replace the first node of each chain with the last. Append the others without a right child.
                positions = positions[matches]
                tree_ids = tree_ids[matches]
                node_starts, has_next = starts[tree_ids], np.append(
                    tree_ids[1:] == tree_ids[:-1], False
                )
                node_starts[1:][has_next[:-1]] = positions[has_next] + 1
                starts[tied], roots[tied] = node_starts[~has_next], positions[~has_next]
                additions = zip(
                    (starts, roots, stops, ends, values),
                    (
                        node_starts,
                        positions,
                        positions + 1,
                        stops[tree_ids],
                        values[tree_ids],
                    ),
                )
                starts, roots, stops, ends, values = (
                    np.concatenate([old, new[has_next]]) for old, new in additions
                )

        levels.append(
            [
                np.maximum(starts, roots - width + 1),
                np.minimum(roots, ends - width) + 1,
                roots,
            ]
        )
        starts = _interleave(starts, roots + 1)
        stops = _interleave(roots, stops)
        parents = _interleave(values, values)
    nodes = np.hstack(levels)
    # Windows are disjoint and their minimum positions are non-decreasing, so each row can be sorted independently.
    return CompactWindows(*np.sort(nodes.compress(nodes[0] < nodes[1], axis=1), axis=1))


def _pack_positions(hashes: np.ndarray, multiplier: np.uint64 | int) -> np.ndarray:
    """Pack each position into its hash's low bits, so a range minimum also gives the argmin. Pad with one element."""
    packed = np.empty(len(hashes) + 1, np.uint64)
    packed[-1], positions = 0, np.arange(_HASH_BATCH_SIZE, dtype=np.uint64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch_slice = slice(start, start + _HASH_BATCH_SIZE)
        batch = np.multiply(
            hashes[batch_slice], multiplier, out=packed[:-1][batch_slice]
        )
        batch &= ~_POSITION_MASK
        batch |= positions[: len(batch)]
        positions += _HASH_BATCH_SIZE
    return packed


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(even), even.dtype)
    interleaved[0::2], interleaved[1::2] = even, odd
    return interleaved


def _subtree_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each subtree's range.

    Upper tree levels use a single scan. Deep levels cover so few values that copying them out first is faster.
    """
    offsets = arrays.lengths_to_offsets(stops - starts)
    if 8 * offsets[-1] < len(values):
        return np.minimum.reduceat(
            values[arrays.concat_ranges(starts, stops - starts)], offsets[:-1]
        )
    return np.minimum.reduceat(values, _interleave(starts, stops))[::2]


def build_signature_windows(
    tokens: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    width: int,
    multipliers: np.ndarray,
) -> tuple[np.ndarray, CompactWindows]:
    """Return signature keys and the ranges of passages that share their MinHash token under every hash function.

    This is the interval join of each function's compact windows. ``least`` comes from the first hash function.
    """
    windows_per_hash = [
        build_compact_windows(tokens, starts, stops, width, multiplier)
        for multiplier in multipliers
    ]
    start = np.sort(np.concatenate([windows.start for windows in windows_per_hash]))
    start = start[arrays.run_start_mask(start)]
    keys = np.full(len(start), multipliers[0])
    stop = np.full(len(start), len(tokens))
    for windows in reversed(windows_per_hash):
        window_indices = arrays.locate(windows.start, start)
        min_positions = windows.least[window_indices]
        stop = np.minimum(stop, windows.stop[window_indices])
        keys = arrays.mix64(keys + tokens[min_positions])
    return keys, CompactWindows(start, stop, min_positions)


def downsample_window_runs(
    keys: np.ndarray, windows: CompactWindows, width: int
) -> tuple[np.ndarray, CompactWindows]:
    """Downsample long runs of windows with the same key, which occur in repetitive text.

    Keep each run's first and last window and one per ``width`` tokens, so the passages still cover the same tokens.
    """
    start, stop, min_positions = windows
    is_run_start = arrays.run_start_mask(keys) | (start != np.roll(stop, 1))
    offset_in_run = start - np.maximum.accumulate(np.where(is_run_start, start, 0))
    keep_mask = (-offset_in_run % width < stop - start) | np.roll(is_run_start, -1)
    return keys[keep_mask], CompactWindows(
        start[keep_mask], stop[keep_mask], min_positions[keep_mask]
    )


def sliding_jaccard(
    tokens: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    counts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute the token-set Jaccard similarity of the passages at ``left_starts + i`` and ``right_starts + i``.

    Each (left start, right start, count) triple gives one result per i < count, and all results are concatenated.
    A token occurrence counts only towards passages that contain it but not the previous occurrence, so set sizes
    are cumulative sums and the cost does not depend on ``width``.
    """
    lengths = counts + width - 1
    token_pairs = np.stack(
        [
            tokens[arrays.concat_ranges(left_starts, lengths)],
            tokens[arrays.concat_ranges(right_starts, lengths)],
        ],
        axis=1,
    )
    keys = (
        token_pairs
        + arrays.lengths_to_segment_ids(lengths).view(np.uint64)[:, None]
        * GOLDEN_RATIO_64
    ).ravel()
    order = arrays.argsort_hashes(keys)
    keys, positions, is_right = keys[order], order >> 1, (order & 1).astype(bool)

    def count_distinct(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        after_previous = np.where(
            arrays.run_start_mask(keys), 0, np.roll(positions, 1) + 1
        )
        increments = np.bincount(
            np.maximum(positions - width + 1, after_previous),
            minlength=len(token_pairs) + 1,
        )
        return np.cumsum(
            increments - np.bincount(positions + 1, minlength=len(token_pairs) + 1)
        )

    passages = arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], counts)
    size_sums = count_distinct(keys[is_right], positions[is_right]) + count_distinct(
        keys[~is_right], positions[~is_right]
    )
    union_sizes = count_distinct(keys, positions)[passages]
    return (size_sums[passages] - union_sizes) / union_sizes
