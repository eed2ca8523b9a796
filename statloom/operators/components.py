"""Connected components of a graph stored as an edge DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import join_lookup
from statloom.runtime import limit, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` (both bigint) to its ``component``, identified by a member's ID.

    Uses distributed graph contraction, merging each node into its neighbour with the lowest random priority
    (Bögeholz, Brand and Todor, 2020). This takes a logarithmic number of iterations even on a long chain. Once
    at most ``spark.statloom.collectRows`` edges remain, they are processed in a single task.
    """
    max_local_edges = limit(edges.sparkSession, "collectRows")
    edges = materialize(_deduplicate_edges(edges))
    merge_mappings = []
    while edges.count() > max_local_edges:
        merge_mappings.append(
            materialize(_choose_merge_targets(edges, len(merge_mappings)))
        )
        edges = materialize(
            _deduplicate_edges(
                relabel(
                    relabel(edges, "a", merge_mappings[-1]), "b", merge_mappings[-1]
                )
            )
        )

    components_df = edges.coalesce(1).mapInArrow(
        _compute_local_components, "node bigint, component bigint"
    )
    for mapping_df in reversed(merge_mappings):
        components_df = relabel(mapping_df, "component", components_df)
    return components_df


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node ID in ``column`` with its component ID, leaving unmatched nodes unchanged."""
    lookup_df = components_df.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    return (
        join_lookup(df, lookup_df, [column], "left")
        .withColumn(column, F.coalesce("_merged", column))
        .drop("_merged")
    )


def lowest_connected(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each node's component, for an in-memory graph with IDs 0 to ``num_nodes`` - 1."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    candidates_df = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, option)"
    )
    priority = F.xxhash64(F.lit(iteration), "option")
    return candidates_df.groupBy("node").agg(
        F.min_by("option", priority).alias("component")
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoint_indices = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    lowest_connected(len(nodes), *np.split(endpoint_indices, 2))
                ],
            }
        )
