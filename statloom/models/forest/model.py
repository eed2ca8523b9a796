"""Persistence and prediction for trained forests, stored as a table of nodes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.frames import make_names_unique
from statloom.functions.labels import recode
from statloom.models.training import to_feature_expressions
from statloom.operators.batches import map_matrix
from statloom.runtime import limit
from statloom.sources.files import open_input_file, opens_directly
from statloom.sources.scratch import stash

NODE_SCHEMA = """
    tree_id bigint, path string, feature string, threshold double,
    n bigint, target_sum double, weight double, value double
"""
ROOT, LEFT, RIGHT = "TLR"
LEAF = -1

# Per-node arrays for a batch of trees: feature index, threshold or leaf value, and left child index.
_TreeArrays = tuple[np.ndarray, np.ndarray, np.ndarray]
_NODE_BYTES = 16


@dataclass(frozen=True)
class Forest:
    """One or more trees, whose leaf values are averaged.

    ``nodes`` has one row per node. The root's ``path`` is ``T``; children append ``L`` for ``feature`` values at or
    below the ``threshold`` and ``R`` otherwise. Leaves have a null feature and threshold. ``n`` and ``target_sum``
    count each of the node's training rows once; ``weight`` and ``value`` (the mean target) use the sample weights.
    """

    nodes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a forest written by ``save``."""
        return cls(spark.read.schema(NODE_SCHEMA).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes as Parquet without collecting them on one machine, regardless of model size."""
        self.nodes.write.parquet(path)

    def predict(
        self, df: DataFrame, features: Sequence[str] | Mapping[str, Column], name: str
    ) -> DataFrame:
        """Add each row's mean leaf value to ``df`` as the column ``name``. Missing values go left.

        The trees are sent to every task in batches of at most ``spark.statloom.classifierNodes`` nodes. A larger
        forest takes several passes, and the DataFrame is materialised between them, so ``features`` must refer to
        columns by name. Raises ``ValueError`` if one tree exceeds the limit, or if the forest does when streaming.

        A forest of up to ``spark.statloom.broadcastBytes`` is broadcast. Tasks read a larger one from the shared
        directory, so it is never collected to the driver, provided that PyArrow can open that directory.
        """
        max_nodes = limit(df.sparkSession, "classifierNodes")
        tree_sizes = self._sizes
        if (
            required_nodes := (
                sum(tree_sizes.values()) if df.isStreaming else max(tree_sizes.values())
            )
        ) > max_nodes:
            raise ValueError(
                f"A task needs {required_nodes} nodes, more than {max_nodes}. Lower the depth or training rows."
            )
        feature_exprs = to_feature_expressions(features)
        total_col = make_names_unique([*df.columns, name, "_total"])[-1]
        is_broadcastable = _NODE_BYTES * sum(tree_sizes.values()) <= limit(
            df.sparkSession, "broadcastBytes"
        )
        scored_df = df.withColumn(total_col, F.lit(0.0))
        for batch_index, tree_ids in enumerate(_batch_trees(tree_sizes, max_nodes)):
            if tree_ids not in self._sent:
                self._sent[tree_ids] = _distribute_trees(
                    self.nodes.where(
                        F.col("tree_id").between(tree_ids[0], tree_ids[-1])
                    ),
                    is_broadcastable,
                )
            used_features, arrays = self._sent[tree_ids]
            columns = [
                *(feature_exprs[feature] for feature in used_features),
                F.col(total_col),
            ]
            running_total = map_matrix(
                columns, partial(_add_leaf_values, trees=len(tree_ids), arrays=arrays)
            )[0]
            scored_df = (stash(scored_df) if batch_index else scored_df).withColumn(
                total_col, running_total
            )
        return scored_df.withColumn(name, F.col(total_col) / len(tree_sizes)).drop(
            total_col
        )

    @cached_property
    def _sizes(self) -> dict[int, int]:
        return dict(sorted(self.nodes.groupBy("tree_id").count().collect()))

    @cached_property
    def _sent(
        self,
    ) -> dict[
        tuple[int, ...],
        tuple[list[str], Broadcast[_TreeArrays] | _FileBackedTreeArrays],
    ]:
        return {}


class _FileBackedTreeArrays:
    """A broadcast substitute that lazily loads the sorted nodes from ``files`` when a task first reads ``value``."""

    def __init__(self, files: Sequence[str]) -> None:
        self._files, self._value = files, None

    @property
    def value(self) -> _TreeArrays:
        if self._value is None:
            tables = []
            for path in self._files:
                with open_input_file(path) as file:
                    tables.append(pq.ParquetFile(file).read(use_threads=False))
            self._value = _build_tree_arrays(pa.concat_tables(tables))
        return self._value


def _batch_trees(tree_sizes: Mapping[int, int], most: int) -> Iterator[tuple[int, ...]]:
    """Yield batches of consecutive tree ids, each with a total of no more than ``most`` nodes."""
    batch, num_nodes = (), 0
    for tree_id, size in tree_sizes.items():
        if num_nodes + size > most:
            yield batch
            batch, num_nodes = (), 0
        batch = (*batch, tree_id)
        num_nodes = num_nodes + size
    yield batch


def _distribute_trees(
    nodes: DataFrame, is_broadcastable: bool
) -> tuple[list[str], Broadcast[_TreeArrays] | _FileBackedTreeArrays]:
    """Return the features used by the trees and a broadcast or file-backed handle to their arrays.

    Sorting by depth, tree and path puts the roots first, followed by the children of each internal node in order.
    Spark does the sort, so each node only needs two values: its feature index and its threshold or leaf value.
    """
    used_features = sorted(
        row.feature for row in nodes.select("feature").dropna().distinct().collect()
    )
    feature_index = F.coalesce(
        recode("feature", {name: index for index, name in enumerate(used_features)}),
        F.lit(LEAF),
    )
    sorted_df = nodes.orderBy(F.length("path"), "tree_id", "path")
    encoded_df = sorted_df.select(
        feature_index.cast("int").alias("code"), F.coalesce("threshold", "value")
    )
    if not is_broadcastable:
        files = sorted(map(unquote, stash(encoded_df).inputFiles()))
        if opens_directly(files[0]):
            return used_features, _FileBackedTreeArrays(files)
    return used_features, nodes.sparkSession.sparkContext.broadcast(
        _build_tree_arrays(encoded_df.toArrow())
    )


def _build_tree_arrays(numbers: pa.Table) -> _TreeArrays:
    feature, threshold_or_value = (column.to_numpy() for column in numbers.columns)
    is_internal = feature != LEAF
    return (
        feature,
        threshold_or_value,
        (
            len(is_internal) - 2 * is_internal.sum() + 2 * (is_internal.cumsum() - 1)
        ).astype(np.int32),
    )


def find_leaf_indices(
    values: np.ndarray,
    root: int,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
) -> np.ndarray:
    """Return the leaf index for each row of ``values``. A right child is stored directly after its left sibling."""
    flat_values = values.ravel(order="F")
    num_rows = np.intp(len(values))
    leaves = np.full(num_rows, root)
    nodes = np.full(num_rows, root)
    rows = np.arange(num_rows)
    while len(rows):
        split_features = feature.take(nodes)
        if (is_leaf := split_features == LEAF).any():
            leaves[rows[is_leaf]], active = nodes[is_leaf], np.flatnonzero(~is_leaf)
            rows = rows.take(active)
            nodes = nodes.take(active)
            split_features = split_features.take(active)
        goes_right = flat_values.take(
            split_features * num_rows + rows
        ) > threshold.take(nodes)
        nodes = np.add(left.take(nodes), goes_right, dtype=np.intp)
    return leaves


def _add_leaf_values(
    batch: np.ndarray,
    trees: int,
    arrays: Broadcast[_TreeArrays] | _FileBackedTreeArrays,
) -> np.ndarray:
    """Return each row's running total (the last column of ``batch``) plus its leaf value from every tree."""
    feature, threshold_or_value, left = arrays.value
    return sum(
        (
            threshold_or_value[
                find_leaf_indices(batch, root, feature, threshold_or_value, left)
            ]
            for root in range(trees)
        ),
        batch[:, -1],
    )[:, None]
