"""K-Means on embeddings using exact integer arithmetic, so results are deterministic across runs and clusters.

Components are quantized to integers and stored as bit planes, which for unit vectors at the default scale takes nine
bits instead of 32. Each iteration is one pass that shuffles no vectors: each task assigns its local vectors and
returns one partial sum per centroid. Large clusters and heavily duplicated vectors therefore cause no skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.functions.numbers import is_finite
from statloom.llm.bit_planes import sum_by_group, find_nearest_centroids, pack
from statloom.operators.batches import CachedBlocks
from statloom.runtime import limit
from statloom.sources.scratch import stash

# Up to this squared norm, the squared distance between any two vectors fits in a long.
_MAX_VECTOR_LENGTH = 2.0**60


@dataclass(frozen=True)
class Centroids:
    """Centroids indexed by cluster ID, in the quantized space where a component ``x`` maps to ``floor(scale * x)``."""

    points: list[list[int]]
    dimensions: int
    scale: int

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return the valid rows with their nearest ``cluster`` (lowest ID on ties) and squared ``distance``.

        Existing columns with these names are replaced. The result is empty if there are no centroids.
        """
        dimensions, scale = self.dimensions, self.scale
        centroid_planes = pack(np.array(self.points, np.int64).reshape(-1, dimensions))

        def assign_batch(embeddings: pa.Array) -> pa.Array:
            nearest = find_nearest_centroids(
                _to_bit_planes(embeddings, dimensions, scale), centroid_planes
            )
            return pa.StructArray.from_arrays(nearest, ["cluster", "distance"])

        nearest = F.arrow_udf(assign_batch, "struct<cluster: int, distance: bigint>")(
            "embedding"
        )
        valid_df = _filter_valid_vectors(vectors, dimensions).where(
            F.lit(bool(self.points))
        )
        return valid_df.withColumns(
            {"cluster": nearest.cluster, "distance": nearest.distance}
        )


def fit_centroids(
    vectors: DataFrame,
    k: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: int = 2,
) -> Centroids:
    """Fit centroids to all valid rows with up to ``rounds`` Lloyd iterations; see ``cluster_vectors``."""
    if not 0 < 8 * k * dimensions <= limit(vectors.sparkSession, "broadcastBytes"):
        raise ValueError(
            f"{k} centroids of {dimensions} components are none, or exceed spark.statloom.broadcastBytes."
        )
    valid_df = _filter_valid_vectors(vectors.select("vec_id", "embedding"), dimensions)
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_centroids = [
        row.embedding
        for row in valid_df.orderBy(sample_key.asc_nulls_last(), "embedding").head(k)
    ]
    points = _quantize(
        np.array(initial_centroids, np.float64).reshape(-1, dimensions), scale
    )

    with CachedBlocks(
        valid_df.select("embedding"),
        lambda batch: _to_bit_planes(batch[0], dimensions, scale),
    ) as blocks:
        for _ in range(rounds if initial_centroids else 0):
            totals = blocks.sum(
                partial(_totals, centroids=pack(points)),
                summary_bytes=2 * points.nbytes,
            )
            counts, sums = totals[:, :1], totals[:, 1 : dimensions + 1]
            previous_points, points = points, np.where(
                counts > 0, sums // np.maximum(counts, 1), points
            ).astype(np.int64)
            if np.array_equal(previous_points, points):
                break
    return Centroids(points.tolist(), dimensions, scale)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """Return ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` for each ``vec_id``.

    ``vectors`` must have ``vec_id`` and ``embedding``; other columns are ignored regardless of name. The initial
    centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or all vectors if there are fewer.
    Each iteration assigns every vector to its nearest centroid (lowest ID on ties) and updates each centroid to the
    floor of its cluster's mean. Empty clusters keep their centroid. Inertias are sums of the final squared distances,
    and are null if they overflow a long.

    An embedding is dropped if it is null, has the wrong dimension (however large), or has a null or non-finite
    component. Rows and IDs are not deduplicated. Rows with a null ID are included, but are chosen last as initial
    centroids. Empty input gives an empty result. A vector whose norm exceeds 2**30 after scaling raises an error,
    as its distances may overflow.
    """
    centroids = fit_centroids(vectors, k, rounds, dimensions, scale, seed)
    assigned = stash(
        centroids.assign(vectors.select("vec_id", "embedding")).drop("embedding")
    )
    cluster_inertias = (
        assigned.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(28, 0)")))
        .collect()
    )
    inertia = _long_or_none(sum(int(total) for _, total in cluster_inertias))
    clusters = create_local_df(
        vectors.sparkSession,
        [
            (cluster, _long_or_none(int(total)), inertia, centroids.points[cluster])
            for cluster, total in cluster_inertias
        ],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        *assigned.columns, *clusters.columns[1:]
    )


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return vectors.where(
        (F.size("embedding") == dimensions) & F.forall("embedding", is_finite)
    )


def _quantize(components: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(components.astype(np.float64) * scale)
    if not (np.einsum("ij,ij->i", scaled, scaled) <= _MAX_VECTOR_LENGTH).all():
        raise ValueError(
            "An embedding is too long for exact distances. Normalise it or lower the scale."
        )
    return scaled.astype(np.int64)


def _to_bit_planes(embeddings: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    return pack(
        _quantize(embeddings.flatten().to_numpy().reshape(-1, dimensions), scale)
    )


def _totals(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the vector count and sum per cluster, as Python integers to avoid overflow when merging."""
    labels = find_nearest_centroids(vectors, centroids)[0]
    n_clusters = centroids.shape[2]
    return np.column_stack(
        [
            np.bincount(labels, minlength=n_clusters),
            sum_by_group(vectors, labels, n_clusters),
        ]
    ).astype(object)


def _long_or_none(total: int) -> int | None:
    return total if total < 1 << 63 else None
