"""Distributed tree training: passes over all rows split large nodes, then one shuffle sends each small node to a task.

This approach follows Panda et al. (2009). Roots always use distributed split finding, and no task receives a node
larger than ``spark.statloom.subtreeValues``. A large node of identical rows becomes a leaf and is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.models.forest.crown import NodeStats, PartialForest, find_best_splits
from statloom.models.forest.model import LEAF, LEFT, NODE_SCHEMA, RIGHT, ROOT, Forest
from statloom.models.forest.rules import SplitRules
from statloom.models.forest.subtrees import grow_levels
from statloom.models.training import TrainingBlock, TrainingSet
from statloom.operators.batches import CachedMatrix, to_matrix
from statloom.runtime import limit, task_count
from statloom.sources.scratch import stash

_MIN_ROWS_PER_TASK = 20_000
_NODES_PER_PASS = 4_096
_SUBTREES_PER_TASK = 8


@dataclass(frozen=True)
class TreeGrower(SplitRules):
    """Trains trees according to ``SplitRules``, considering every midpoint between adjacent values in a node."""

    def fit(self, training: TrainingSet) -> Forest:
        """Train a forest. The result is independent of partitioning and of which nodes are grown in a single task."""
        spark = training.rows.sparkSession
        schema = StructType.fromDDL(NODE_SCHEMA)
        max_subtree_rows = max(
            limit(spark, "subtreeValues") // max(len(training.features), 1), 1
        )
        writer = _NodeWriter(training.features, to_arrow_schema(schema))
        rebalanced_df = training.dealt(math.ceil(_MIN_ROWS_PER_TASK / self.trees))
        upper_levels = _UpperLevels(
            SplitRules(**asdict(self)), writer, max_subtree_rows
        )
        with CachedMatrix(rebalanced_df) as blocks:
            upper_levels.grow(blocks, limit(spark, "modelNodes"))

        nodes_df = spark.createDataFrame(
            pa.Table.from_batches(upper_levels.finished, writer.schema), schema
        ).coalesce(1)
        if upper_levels.handed_over:
            num_tasks = max(
                task_count(spark),
                int(sum(upper_levels.handed_over.values()))
                // (max_subtree_rows * _SUBTREES_PER_TASK),
            )
            # Sort the nodes by size so that round-robin assignment roughly balances the load across tasks.
            paths = {
                node: upper_levels.paths[node]
                for node in sorted(
                    upper_levels.handed_over, key=upper_levels.handed_over.get
                )
            }
            # Rebalancing costs a shuffle on every use. For this single pass, it only pays off with multiple trees.
            input_df = rebalanced_df if self.trees > 1 else training.rows
            nodes_df = nodes_df.union(
                _grow_subtrees(
                    input_df,
                    upper_levels.crown,
                    paths,
                    writer,
                    min(num_tasks, len(paths)),
                )
            )
        return Forest(stash(nodes_df))


@dataclass(frozen=True)
class _NodeWriter:
    features: Sequence[str]
    schema: pa.Schema

    def batch(
        self,
        trees,
        paths,
        feature,
        threshold,
        rows,
        target_sum,
        weight,
        weighted_target,
    ) -> pa.RecordBatch:
        """Convert per-node arrays to a record batch with the node table's schema."""
        is_leaf = feature == LEAF
        feature_names = pa.array(self.features, pa.string()).take(
            pa.array(feature, mask=is_leaf)
        )
        split_columns = [
            np.full(len(paths), trees),
            paths,
            feature_names,
            pa.array(threshold, mask=is_leaf),
        ]
        return pa.record_batch(
            [
                *split_columns,
                rows.astype(int),
                target_sum,
                weight,
                weighted_target / weight,
            ],
            self.schema,
        )


class _UpperLevels:
    """Grows the upper tree levels, tracking ``finished`` nodes and the row counts of those ``handed_over`` to tasks."""

    def __init__(
        self, rules: SplitRules, writer: _NodeWriter, max_subtree_rows: int
    ) -> None:
        self.crown = PartialForest.of_roots(rules)
        self.paths = [ROOT] * rules.trees
        self.finished: list[pa.RecordBatch] = []
        self.handed_over: dict[int, float] = {}
        self._writer = writer
        self._most_rows = max_subtree_rows

    def grow(self, blocks: CachedMatrix, max_nodes: int) -> None:
        """Visit nodes breadth-first until each is split, is a leaf, or is small enough for a single task."""
        num_visited = 0
        while num_visited < len(self.paths):
            if len(self.paths) > max_nodes:
                raise ValueError(
                    "The top levels exceed spark.statloom.modelNodes. Lower the depth or training rows."
                )
            nodes = np.arange(
                num_visited, min(len(self.paths), num_visited + _NODES_PER_PASS)
            )
            num_visited += len(nodes)
            if node_stats := NodeStats.take(
                blocks, self.crown, nodes, len(self._writer.features)
            ):
                self._visit(blocks, node_stats)

    def _visit(self, blocks: CachedMatrix, census: NodeStats) -> None:
        paths = np.array([self.paths[node] for node in census.nodes], object)
        row_counts = census.sums[:, 0]
        depth = np.array([len(path) - 1 for path in paths])
        can_split = self.crown.rules.may_split(
            depth, row_counts, census.varying[:, 0], census.varying[:, 1:]
        )
        is_local = can_split & (row_counts <= self._most_rows) & (depth > 0)
        self.handed_over.update(
            zip(census.nodes[is_local].tolist(), row_counts[is_local])
        )
        if (is_distributed := can_split & ~is_local).any():
            self.crown = self.crown.split(
                census.nodes[is_distributed],
                *find_best_splits(blocks, self.crown, census.only(is_distributed)),
            )
            self.paths += [
                path + side for path in paths[is_distributed] for side in (LEFT, RIGHT)
            ]
        forest = self.crown
        finished_nodes = census.nodes[~is_local]
        splits = (
            forest.tree[finished_nodes],
            paths[~is_local],
            forest.feature[finished_nodes],
            forest.threshold[finished_nodes],
        )
        self.finished.append(self._writer.batch(*splits, *census.sums[~is_local].T))


def _grow_subtrees(
    rows: DataFrame,
    crown: PartialForest,
    paths: dict[int, str],
    writer: _NodeWriter,
    tasks: int,
) -> DataFrame:
    """Shuffle each small node's rows, serialised per block, to one task and grow its full subtree there."""
    task_by_node = {node: index % tasks for index, node in enumerate(paths)}
    num_features = len(writer.features)

    def assign_rows_to_tasks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (TrainingBlock.of(to_matrix(batch.columns)) for batch in batches):
            for node, node_rows, weight in crown.members(block, np.array(list(paths))):
                payload = np.column_stack(
                    [block.target[node_rows], weight, block.features[node_rows]]
                ).tobytes(order="F")
                yield pa.record_batch(
                    {
                        "task": pa.array([task_by_node[node]], pa.int32()),
                        "node": [node],
                        "rows": [payload],
                    }
                )

    def grow_subtree(group: pa.Table) -> pa.Table:
        node = group["node"][0].as_py()
        columns = np.hstack(
            [
                np.frombuffer(payload.as_buffer()).reshape(num_features + 2, -1)
                for payload in group["rows"]
            ]
        )
        levels = grow_levels(
            columns[0],
            columns[1],
            columns[2:],
            paths[node],
            crown.key[node],
            crown.rules,
        )
        return pa.Table.from_batches(
            [writer.batch(crown.tree[node], *level) for level in levels]
        ).combine_chunks()

    assigned_df = rows.mapInArrow(
        assign_rows_to_tasks, "task int, node bigint, rows binary"
    )
    return (
        assigned_df.repartitionById(tasks, assigned_df["task"])
        .groupBy("task", "node")
        .applyInArrow(grow_subtree, NODE_SCHEMA)
    )
