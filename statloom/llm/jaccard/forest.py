"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a trie over a few of a document's MinHash values, stored as a sorted list of leaves. The leaves under a
node are contiguous, so the common prefixes of adjacent leaves describe every level at once, with one edge per
leaf. A hot node is just a long range of the list, which range partitioning distributes across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm import arrays
from statloom.llm.blocks import MAX_TASKS
from statloom.runtime import task_count
from statloom.sources.scratch import TempFolder

_LEAVES_PER_TASK = 500_000
_NEIGHBOUR_SCHEMA = "a bigint, b bigint, prefix bigint, path binary"


@dataclass(frozen=True)
class Forest:
    """An LSH forest of ``trees`` tries with ``depth`` MinHash values each, and a target ``recall`` of similar pairs."""

    trees: int = 32
    depth: int = 8
    recall: float = 0.99999
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.trees < 1 << 16 or self.depth < 1 or not 0 < self.recall < 1:
            raise ValueError(
                "A forest needs trees of some depth, and a recall between 0 and 1."
            )

    def hit_rate(
        self, similarity: np.ndarray | float, prefix_len: int
    ) -> np.ndarray | float:
        """Return the probability that two documents with this similarity share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    def prefix_for(self, similarities: np.ndarray, link_counts: np.ndarray) -> int:
        """Return the maximum prefix length that meets the target recall, given the link count at each similarity."""
        for prefix_len in range(self.depth, 0, -1):
            if (
                self.hit_rate(similarities, prefix_len) @ link_counts
                >= self.recall * link_counts.sum()
            ):
                return prefix_len
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold."
        )

    def paths(self, shingles: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Encode each tree's index and MinHash values per document, two bytes each. Documents need at least one shingle."""
        tokens = (arrays.mix64(shingles) >> 32).astype(np.uint32)
        starts = arrays.lengths_to_offsets(counts)[:-1]
        multipliers = arrays.random_odd_multipliers(
            self.trees * self.depth, self.seed
        ).astype(np.uint32)
        paths = np.empty((self.trees, 1 + self.depth, len(counts)), np.uint16)
        permuted = np.empty_like(tokens)
        paths[:, 0] = np.arange(self.trees)[:, None]
        for (tree, level), multiplier in np.ndenumerate(
            multipliers.reshape(self.trees, self.depth)
        ):
            paths[tree, 1 + level] = np.minimum.reduceat(
                np.multiply(tokens, multiplier, out=permuted), starts
            )
        return arrays.to_binary_array(
            np.arange(len(counts) + 1) * self.trees * self._path_bytes,
            paths.transpose(2, 0, 1),
        )

    def neighbours(
        self, signatures: DataFrame, max_rows: int, shortest: int, scratch: TempFolder
    ) -> DataFrame:
        """Return document pairs (``a``, ``b``) adjacent in any tree, with their longest common ``prefix`` length.

        ``signatures`` has ``doc_id`` and ``paths`` in at most ``max_rows`` rows. ``shortest`` is the minimum prefix length.
        """
        path_bytes = self._path_bytes
        path = F.explode(
            F.array(
                [
                    F.substring("paths", 1 + tree * path_bytes, path_bytes)
                    for tree in range(self.trees)
                ]
            )
        )
        n_partitions = min(
            max(
                math.ceil(max_rows * self.trees / _LEAVES_PER_TASK),
                task_count(signatures.sparkSession),
            ),
            MAX_TASKS,
        )

        def link_within_partitions(leaves: DataFrame) -> DataFrame:
            return leaves.sortWithinPartitions("path", "a").mapInArrow(
                partial(_link_adjacent_leaves, shortest), _NEIGHBOUR_SCHEMA
            )

        leaves = signatures.select(F.col("doc_id").alias("a"), path.alias("path"))
        partition_edges = scratch.stash(
            link_within_partitions(leaves.repartitionByRange(n_partitions, "path", "a"))
        )
        # The first and last leaf of each partition are enough to recover edges across partition boundaries.
        boundary_edges = link_within_partitions(
            partition_edges.where("path IS NOT NULL").select("a", "path").repartition(1)
        )
        edges = partition_edges.unionByName(boundary_edges).where("a != b")
        return edges.groupBy("a", "b").agg(F.max("prefix").alias("prefix"))

    @property
    def _path_bytes(self) -> int:
        return 2 * (1 + self.depth)


def _link_adjacent_leaves(
    shortest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between consecutive leaves in a partition, then its first and last leaves with their paths."""
    boundary_leaves = []
    for batch in (batch for batch in batches if batch.num_rows):
        leaves = pa.concat_batches([*boundary_leaves[1:], batch])
        boundary_leaves = [
            boundary_leaves[0] if boundary_leaves else batch[:1],
            batch[-1:],
        ]
        ids = np.asarray(leaves["a"])
        paths = arrays.flatten_binary_array(leaves["path"])[1].view(np.uint16)
        paths = paths.reshape(len(ids), -1)
        prefix_len = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )
        a, b = np.sort(
            [ids[:-1][prefix_len >= shortest], ids[1:][prefix_len >= shortest]], axis=0
        )
        null_paths = pa.nulls(len(a), pa.binary())
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "prefix": prefix_len[prefix_len >= shortest],
                "path": null_paths,
            }
        )
    for leaf in boundary_leaves:
        yield pa.record_batch(
            {"a": leaf["a"], "b": leaf["a"], "prefix": [0], "path": leaf["path"]}
        )
