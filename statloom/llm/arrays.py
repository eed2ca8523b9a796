"""Vectorised array operations that tasks apply to the hashes, positions and spans of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def random_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each defining an independent random permutation of well-mixed hashes."""
    return np.random.default_rng(seed).integers(
        0, 1 << 64, count, dtype=np.uint64
    ) | np.uint64(1)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of a byte array in which element i is the 64-bit word starting at byte i."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all (start, length) pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def locate(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the ID of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size is at most ``target_size`` plus the size of one element."""
    boundaries = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(sizes)]))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of 64-bit hashes.

    Sorting values is several times faster than argsort, so each index is packed into the low bits of its hash.
    A second sort, on nearly sorted data, orders the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


class HashGroups:
    """An array of 64-bit hashes grouped by value. Groups are sorted by ``keys`` in ascending order."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.order = argsort_hashes(hashes)
        sorted_hashes = hashes[self.order]
        self.starts = np.flatnonzero(run_start_mask(sorted_hashes))
        self.keys = sorted_hashes[self.starts]
        self.sizes = np.diff(self.starts, append=len(hashes))

    def firsts(self) -> np.ndarray:
        """Return the index of each group's first element."""
        return self.order[self.starts]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-element values into one value per group."""
        return ufunc.reduceat(values[self.order], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-group values to one value per element, in the original order."""
        result = np.empty(len(self.order), dtype=values.dtype)
        result[self.order] = np.repeat(values, self.sizes)
        return result

    def numbers(self) -> np.ndarray:
        """Return the group ID of each element."""
        return self.spread(np.arange(len(self.keys)))


class HashSet:
    """Sorted distinct 64-bit hashes, with a bitmap prefilter that quickly rejects most non-members."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._shift = np.uint64(64 - min(len(keys).bit_length() + 5, 24))
        self._possible = np.zeros(1 << 64 - int(self._shift), dtype=bool)
        self._possible[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in the set, and their matching indices in ``keys``."""
        candidate_indices = np.flatnonzero(
            self._possible[(hashes >> self._shift).view(np.int64)]
        )
        key_indices = np.searchsorted(self.keys, hashes[candidate_indices]).clip(
            max=len(self.keys) - 1
        )
        is_member = self.keys[key_indices] == hashes[candidate_indices]
        return candidate_indices[is_member], key_indices[is_member]


def range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:stop]``. Ranges must be non-empty and end before the last element.

    ``reduceat`` also reduces the gaps between ranges unless they are in descending order. The ranges are reversed
    internally, so ascending input performs best.
    """
    bounds = np.stack([starts[::-1], stops[::-1]], axis=1).ravel()
    return np.minimum.reduceat(values, bounds)[::2][::-1]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [stops[gaps], stops[-1:]]
    )


SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def build_span_lists(
    lengths: np.ndarray, row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    """Merge the spans within each row and return them as ``SPANS_TYPE``. ``lengths`` gives the length of each row."""
    row_offsets = lengths_to_offsets(lengths + 1)
    starts, stops = merge_spans(
        row_offsets[row_indices] + starts, row_offsets[row_indices] + stops
    )
    base_offsets = row_offsets[locate(row_offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, stops - base_offsets], ["start", "stop"]
    )
    return to_list_array(np.searchsorted(starts, row_offsets), spans)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the ``data`` buffer at the given byte offsets."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a binary array with no nulls into offsets and a byte array. Inverse of ``to_binary_array``."""
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
