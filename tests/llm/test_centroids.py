"""Test bit-plane k-means clustering against an integer-arithmetic reference."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from statloom.frames import create_local_df
from statloom.llm import bit_planes
from statloom.llm.centroids import cluster_vectors, fit_centroids
from statloom.llm.jobs import centroid_clustering
from statloom.plans.equivalent_sql import load_equivalent_sql
from tests.llm.support import with_conflicting_columns
from tests.support import INF, NAN, assert_same_rows, run_sql


def table(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    ).repartition(3)


def reference_kmeans(rows: list[tuple], k: int, n_iterations: int) -> list[tuple]:
    def sort_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def assign_clusters():
        distances = (
            [
                sum((a - b) ** 2 for a, b in zip(point, centroid))
                for centroid in centroids
            ]
            for point in points
        )
        return [
            (point_distances.index(min(point_distances)), min(point_distances))
            for point_distances in distances
        ]

    rows = sorted(rows, key=sort_key)
    points = [[math.floor(256 * x) for x in embedding] for _, embedding in rows]
    centroids = points[:k]
    for _ in range(n_iterations):
        labels = [cluster for cluster, _ in assign_clusters()]
        for cluster in set(labels):
            members = [
                point for point, label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    inertia = Counter()
    for cluster, distance in assign_clusters():
        inertia[cluster] += distance
    return [
        (vec_id, c, d, inertia[c], inertia.total(), centroids[c])
        for (vec_id, _), (c, d) in zip(rows, assign_clusters())
    ]


@pytest.mark.parametrize(
    ("dimensions", "largest"), [(1, 1), (64, 128), (65, 3), (200, 2**25)]
)
def test_popcounts_give_exact_products_distances_and_sums(dimensions, largest):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-largest, largest + 1, (9_000, dimensions))
    centroids = rng.integers(-3, 4, (5, dimensions))
    vectors[:3] = [[0], [-largest], [largest]]
    planes = bit_planes.pack(vectors)
    centroid_planes = bit_planes.pack(centroids)
    assert np.array_equal(
        bit_planes.dot(planes[..., None], centroid_planes[:, :, None]),
        vectors @ centroids.T,
    )

    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    labels, min_distances = bit_planes.find_nearest_centroids(planes, centroid_planes)
    assert np.array_equal(labels, distances.argmin(axis=1)) and np.array_equal(
        min_distances, distances.min(axis=1)
    )
    sums = [vectors[labels == cluster].sum(axis=0) for cluster in range(6)]
    assert np.array_equal(
        bit_planes.sum_by_group(planes, labels, 6)[:, :dimensions], sums
    )


def test_matches_reference_kmeans_with_invalid_vectors_ties_and_skew(spark):
    rng = np.random.default_rng(0)
    valid_rows = list(enumerate((rng.normal(size=(150, 64)) / 8).tolist()))
    valid_rows += (
        [(vec_id, valid_rows[0][1]) for vec_id in range(200, 280)]
        + valid_rows[:5]
        + [(None, [0.5] * 64), (3, [-900.0] * 64)]
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 63,
        [0.0] * 100_000,
        *([value] + [0.0] * 63 for value in (None, NAN, INF, -INF)),
    ]
    result_df = cluster_vectors(
        table(spark, valid_rows + list(enumerate(invalid_vectors, 500))), k=12, rounds=3
    )
    assert_same_rows(result_df, reference_kmeans(valid_rows, 12, 3))


def test_handles_fewer_vectors_than_centroids_and_empty_input(spark):
    rows = [(1, [0.1, -0.1]), (2, [0.1, -0.1]), (None, [3.0, 0.0])]
    assert_same_rows(
        cluster_vectors(table(spark, rows), dimensions=2), reference_kmeans(rows, 40, 5)
    )
    assert (
        cluster_vectors(table(spark, rows)).isEmpty()
        and cluster_vectors(table(spark, [])).isEmpty()
    )


def test_fitted_centroids_assign_new_rows_and_overflow_raises(spark):
    centroids = fit_centroids(table(spark, [(1, [0.0]), (2, [1.0])]), dimensions=1)
    (row,) = centroids.assign(table(spark, [(9, [0.75])])).collect()
    assert (centroids.points[row.cluster], row.distance, row.key) == (
        [256],
        64**2,
        "clash",
    )
    with pytest.raises(ValueError, match="too long"):
        fit_centroids(table(spark, [(1, [1e30])]), dimensions=1)


def test_job_matches_equivalent_sql(spark, medium):
    assert_same_rows(
        centroid_clustering(spark, medium),
        run_sql(load_equivalent_sql(centroid_clustering), medium),
    )
