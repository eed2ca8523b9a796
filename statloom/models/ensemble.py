"""Scoring rows with an additive tree model that is stored as a table.

The table has one row per tree: ``tree_id`` and ``nodes``, an array with the root first. An internal node has a
``feature``, a ``threshold`` and the array indices of its ``left_child`` and ``right_child``; a value at or
above the threshold goes right, and a lower or missing value goes left. A leaf has a ``leaf_value`` in log-odds.
Every node has a ``cover``, the total weight of the training rows that reached it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import col
from statloom.functions.numbers import sigmoid
from statloom.operators.batches import map_matrix
from statloom.runtime import limit
from statloom.sources.schema import require_columns

TREE_SCHEMA = """
    tree_id bigint,
    nodes array<struct<
        feature: string, threshold: double, left_child: int, right_child: int, cover: double, leaf_value: double
    >>
"""

Tree = list[dict]


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the log-odds of class 1."""

    trees: list[Tree]

    @classmethod
    def from_table(cls, table: DataFrame) -> TreeEnsemble:
        """Load a model, after checking that it is small enough to be sent to every task."""
        num_nodes = table.agg(F.zeroifnull(F.sum(F.size("nodes")))).first()[0]
        if num_nodes > limit(table.sparkSession, "modelNodes"):
            raise ValueError(
                f"A model of {num_nodes} nodes exceeds spark.statloom.modelNodes."
            )
        arrow_table = table.select("tree_id", "nodes").toArrow().sort_by("tree_id")
        return cls(arrow_table.column("nodes").to_pylist())

    @property
    def features(self) -> list[str]:
        """The features that any tree splits on, in alphabetical order."""
        return sorted(
            {node["feature"] for tree in self.trees for node in tree} - {None}
        )

    def inputs(self, df: DataFrame) -> list[Column]:
        """Return the model's feature columns. Raises ``SchemaError`` if any are missing from ``df``."""
        require_columns(df, self.features, "the tree model")
        return [col(name) for name in self.features]

    def margin(self, inputs: Sequence[Column]) -> Column:
        """Return the sum of each row's leaf values, given one input expression per entry in ``features``."""
        return map_matrix(
            inputs or [F.lit(0)],
            partial(_predict_margins, trees=self.trees, features=self.features),
        )[0]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``margin`` (log-odds), ``probability`` and ``predicted`` columns to ``df``."""
        margin = F.col("margin")
        return df.withColumn("margin", self.margin(self.inputs(df))).withColumns(
            {"probability": sigmoid(margin), "predicted": (margin > 0).cast("int")}
        )


def predict_tree(tree: Tree, values: dict[str, np.ndarray]) -> np.ndarray:
    """Return each row's leaf value, given the values of each feature. A single-leaf tree returns a scalar."""
    return np.array([node["leaf_value"] or 0.0 for node in tree])[
        _find_leaf_indices(tree, 0, values)
    ]


def _predict_margins(
    batch: np.ndarray, trees: list[Tree], features: list[str]
) -> np.ndarray:
    values = dict(zip(features, batch.T))
    margins = np.zeros(len(batch))
    for tree in trees:
        margins += predict_tree(tree, values)
    return margins[:, None]


def _find_leaf_indices(
    tree: Tree, node_index: int, values: dict[str, np.ndarray]
) -> np.ndarray:
    """Return the index of the leaf that each row reaches, starting from ``node_index``."""
    node = tree[node_index]
    if node["feature"] is None:
        return np.min_scalar_type(len(tree)).type(node_index)
    left = _find_leaf_indices(tree, node["left_child"], values)
    right = _find_leaf_indices(tree, node["right_child"], values)
    # Selecting with bit operations on narrow integers is several times faster than np.where.
    return left ^ ((left ^ right) * (values[node["feature"]] >= node["threshold"]))
