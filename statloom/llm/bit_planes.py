"""Bit-plane encoding of integer vectors, with exact dot products computed by popcount.

Plane ``b`` of a vector holds bit ``b`` of every component in two's complement, packed 64 per word. A dot product is
the sum, over all pairs of planes, of both plane weights times the popcount of their bitwise AND. Plane arrays are
indexed by (plane, word, vector) and contain only as many planes as the largest component requires.
"""

from __future__ import annotations

import numpy as np

_WORD_BITS = 64
# Vector pairs compared per tile, kept small so that their counts fit in the CPU cache.
_PAIRS_PER_TILE = 1 << 15


def pack(vectors: np.ndarray) -> np.ndarray:
    """Pack a matrix of 64-bit integers, with one row per vector, into bit planes."""
    num_planes = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % _WORD_BITS)])
    bits = ((padded >> plane).astype(np.uint8) & 1 for plane in range(num_planes))
    return np.stack(
        [
            np.packbits(plane, axis=1, bitorder="little").view(np.uint64).T
            for plane in bits
        ]
    )


def _plane_weights(planes: np.ndarray) -> np.ndarray:
    weights = 1 << np.arange(len(planes), dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products of two bit-plane arrays, broadcasting over the axes after plane and word."""
    total = np.zeros(np.broadcast_shapes(left.shape[2:], right.shape[2:]), np.int64)
    for left_plane, left_weight in zip(left, _plane_weights(left)):
        for right_plane, right_weight in zip(right, _plane_weights(right)):
            for left_word, right_word in zip(left_plane, right_plane):
                total += np.bitwise_count(left_word & right_word) * (
                    left_weight * right_weight
                )
    return total


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and squared distance. Ties go to the lowest index."""
    nearest = np.zeros(vectors.shape[2], np.int32)
    distances = dot(vectors, vectors)
    centroid_norms = dot(centroids, centroids)[:, None]
    tile_size = max(_PAIRS_PER_TILE // centroids.shape[2], 1)
    for tile in (
        slice(start, start + tile_size) for start in range(0, len(nearest), tile_size)
    ):
        partial_distances = centroid_norms - 2 * dot(
            centroids[..., None], vectors[:, :, None, tile]
        )
        nearest[tile] = partial_distances.argmin(axis=0)
        distances[tile] += partial_distances.min(axis=0)
    return nearest, distances


def sum_by_group(
    vectors: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the element-wise sum of the vectors in each group, zero-padded to a multiple of the word size."""
    order = group_ids.argsort()
    nonempty_groups, starts = np.unique(group_ids[order], return_index=True)
    sums = np.zeros((num_groups, vectors.shape[1] * _WORD_BITS), np.int64)
    for plane, weight in zip(vectors, _plane_weights(vectors)):
        bits = np.unpackbits(
            np.ascontiguousarray(plane.T[order]).view(np.uint8),
            axis=1,
            bitorder="little",
        )
        sums[nonempty_groups] += weight * np.add.reduceat(bits, starts, dtype=np.int64)
    return sums
