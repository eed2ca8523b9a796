"""A Bloom filter built in Spark from a table of hashes and applied in Python tasks before they emit rows."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.runtime import limit

# A hash's top bits select a 64-bit cell, and the six bits at each of these offsets select a bit in that cell.
_HASH_SHIFTS = (0, 6, 12, 18)
_MIN_CELLS = 1 << 16


class BloomFilter:
    """Membership test for 64-bit hashes, with no false negatives and few false positives.

    Allocates a cell per member, capped at ``spark.statloom.broadcastBytes``. Beyond that cap, a larger set only
    increases the false positive rate.
    """

    def __init__(self, hashes_df: DataFrame) -> None:
        max_cells = limit(hashes_df.sparkSession, "broadcastBytes") // 8
        index_bits = max(
            min(max(2 * hashes_df.count(), _MIN_CELLS), max_cells).bit_length() - 1, 1
        )
        bitmask = reduce(
            Column.bitwiseOR,
            (
                F.expr(f"shiftleft(1L, int(hash >> {shift} & 63))")
                for shift in _HASH_SHIFTS
            ),
        )
        cells_df = (
            hashes_df.toDF("hash")
            .groupBy(F.shiftrightunsigned("hash", 64 - index_bits))
            .agg(F.bit_or(bitmask))
        )
        cell_indices, cell_values = (
            column.to_numpy() for column in cells_df.toArrow().columns
        )
        self._shift = 64 - index_bits
        self._cells = np.zeros(1 << index_bits, np.uint64)
        self._cells[cell_indices] = cell_values.view(np.uint64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        cells = self._cells[(hashes >> self._shift).view(np.int64)]
        candidates = np.flatnonzero(cells)
        for shift in _HASH_SHIFTS:
            candidates = candidates[
                cells[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates
