"""Tests for K-Means and DBSCAN against brute-force reference implementations."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from statloom.models import kmeans
from statloom.models.kmeans import fit_kmeans
from statloom.models.segments import Segmentation
from statloom.plans.customers import segments as jobs
from statloom.plans.customers.data import (
    BEHAVIOUR_COLUMNS,
    CAMPAIGN_CUSTOMERS,
    prepare_customers,
)
from statloom.plans.customers.study import customer_segmentation_study
from tests.support import INF, NAN, assert_same_rows, read_pandas


def load_behaviour_features(folder: str) -> pd.DataFrame:
    table = (
        read_pandas(folder, CAMPAIGN_CUSTOMERS)
        .set_index("id")
        .sort_index()[list(BEHAVIOUR_COLUMNS)]
    )
    table = table.replace([INF, -INF], NAN)
    return table.fillna({"income": table.income.median()}).dropna()


def load_standardised_features(folder: str) -> pd.DataFrame:
    table = load_behaviour_features(folder)
    return (table - table.mean()) / table.std(ddof=0)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - centre) ** 2).sum(axis=1) for centre in centres])


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    costs = []
    for seed in range(10):
        centres = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), k, replace=False
        )
        for _ in range(40):
            labels = squared_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def reference_dbscan(table: pd.DataFrame, eps: float, min_samples: int) -> list[tuple]:
    points = table.sort_index().to_numpy()
    adjacency = np.sqrt(squared_distances(points, points)) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            cluster, frontier = labels.max() + 1, [start]
            while len(frontier):
                reachable = adjacency[frontier].any(axis=0) & (labels < 0)
                labels[reachable] = cluster
                frontier = np.flatnonzero(reachable & is_core)
    return list(zip(sorted(table.index), labels.tolist(), is_core.tolist()))


def test_kmeans_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    df = (
        spark.range(0, 9_000, 1, 4)
        .selectExpr("id", "10 * (id % 3) + randn(1) AS x", "randn(100) AS y")
        .cache()
    )
    models = fit_kmeans(df, ["x", "y"], [1, 3], ["id"])
    np.testing.assert_allclose(models[3].centres, [[0, 0], [10, 0], [20, 0]], atol=0.15)
    assert models[3].sizes == [3_000] * 3
    assert models[1].cost == pytest.approx(
        9_000 * df.selectExpr("var_pop(x) + var_pop(y)").first()[0], rel=1e-9
    )
    np.testing.assert_allclose(
        fit_kmeans(df.repartition(7), ["x", "y"], [3], ["id"])[3].centres,
        models[3].centres,
    )


def test_kmeans_finds_rare_points_and_skips_k_above_distinct_count(spark):
    df = spark.range(200_000).selectExpr("id", "pow(greatest(id - 199997, 0), 12) AS x")
    models = fit_kmeans(df, ["x"], [3, 4], ["id"])
    assert list(models) == [3] and models[3].sizes == [199_998, 1, 1]


def test_extreme_outlier_gets_its_own_cluster(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "id", "if(id = 7, 5000, randn(1)) AS x"
    )
    assert fit_kmeans(df, ["x"], [2], ["id"])[2].sizes == [199_999, 1]


def test_seeds_small_distant_clusters_despite_extreme_outlier(spark):
    x_expr = "CASE WHEN id = 0 THEN 1e7 WHEN id < 4 THEN 3000 WHEN id < 7 THEN -3000 ELSE randn(1) END AS x"
    df = spark.range(0, 300_000, 1, 4).selectExpr("id", x_expr)
    assert fit_kmeans(df, ["x"], [4], ["id"])[4].sizes == [3, 299_993, 3, 1]


def test_kmeans_reports_non_convergence(spark, caplog):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id", "randn(1) AS x", "randn(100) AS y"
    )
    assert not fit_kmeans(df, ["x", "y"], [5], ["id"], tolerance=1e-12, max_steps=1)[
        5
    ].converged
    assert "did not converge" in caplog.text
    assert fit_kmeans(df, ["x", "y"], [5], ["id"]).get(5).converged


def test_extrapolation_reduces_passes_without_increasing_cost(monkeypatch):
    points = np.random.default_rng(0).random((40_000, 2)) * [8, 1]
    initial_centres = points[np.argsort(points[:, 0])[:6_000:1_000]]
    passes = []

    def run_pass(summarise):
        passes.append(summarise)
        return summarise(np.column_stack([np.zeros(len(points)), points]))

    def fit(max_steps: int = 1_000):
        passes.clear()
        return kmeans._run_until_converged(
            SimpleNamespace(sum=run_pass), [initial_centres], 1e-6, max_steps
        )[0], len(passes)

    accelerated, accelerated_passes = fit()
    assert accelerated.cost == pytest.approx(
        squared_distances(points, accelerated.centres).min(axis=1).sum()
    )
    intermediate_models = [fit(steps)[0] for steps in range(1, accelerated_passes + 1)]
    assert (
        np.diff([model.cost - model.gain for model in intermediate_models]) <= 0
    ).all()
    monkeypatch.setattr(kmeans, "_REMEMBERED_STEPS", 1)
    baseline, baseline_passes = fit()
    assert (
        accelerated_passes < 0.6 * baseline_passes
        and accelerated.cost < 1.001 * baseline.cost
    )


def test_batched_lloyd_step_assigns_ties_to_first_centre():
    rng = np.random.default_rng(3)
    block = rng.integers(0, 9, (5_000, 4)).astype(float)
    points, expected = block[:, 1:], []
    runs = [points[rng.choice(len(points), k)] for k in (1, 2, 2, *[9] * 10, 2, 700)]
    for centres in runs:
        labels = squared_distances(points, centres).argmin(axis=1)
        clusters = (points[labels == cluster] for cluster in range(len(centres)))
        expected += [
            [len(members), (members * members).sum(), *members.sum(axis=0)]
            for members in clusters
        ]
    assert kmeans._cluster_totals_for_runs(block, runs).tolist() == expected


def test_nearest_centre_search_uses_bounded_memory():
    points = np.random.default_rng(3).normal(size=(5_000, 3))
    tracemalloc.start()
    labels = kmeans._find_nearest_centres(points, points[:700])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        labels.tolist()
        == squared_distances(points, points[:700]).argmin(axis=1).tolist()
    )
    assert peak_bytes < 5_000_000


def test_segment_jobs(spark, medium, store):
    points = load_standardised_features(medium)
    actual = (
        jobs.customer_kmeans(spark, medium, store.root)
        .toPandas()
        .set_index("id")
        .loc[points.index]
    )
    sq_distances = squared_distances(
        points.to_numpy(), points.groupby(actual.segment).mean().to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance**2, sq_distances[np.arange(len(actual)), actual.segment]
    )
    assert (sq_distances.argmin(axis=1) == actual.segment).mean() >= 0.995
    assert (actual.distance**2).sum() <= 1.02 * best_kmeans_cost(points.to_numpy(), 3)

    reloaded = Segmentation.from_dict(store.read_json("segment_model")).transform(
        prepare_customers(spark, medium)
    )
    assert_same_rows(reloaded.select("id", "segment"), actual.segment.items())
    profile = jobs.segment_complaint_profile(spark, medium).drop(
        "customers", "complaint_rate"
    )
    assert_same_rows(
        profile,
        load_behaviour_features(medium).groupby(actual.segment).mean().itertuples(),
    )


def test_elbow_curve(spark, medium):
    points = load_standardised_features(medium).to_numpy()
    curve = jobs.customer_elbow_curve(spark, medium).toPandas()
    assert curve.k.tolist() == list(range(1, 10)) and (np.diff(curve.wcss) < 0).all()
    assert curve.wcss[0] == pytest.approx(points.size, rel=1e-9)
    for row in curve.itertuples():
        assert row.wcss == pytest.approx(
            squared_distances(points, row.centres).min(axis=1).sum()
        )
        assert row.wcss <= 1.05 * best_kmeans_cost(points, row.k)


def make_edge_case_points() -> pd.DataFrame:
    """Generate sparse noise, a dense blob, a long chain, an eps-spaced grid and one point repeated in a third of rows."""
    rng = np.random.default_rng(5)
    chain = np.column_stack([np.arange(0, 60, 0.25), np.full(240, -9.0)])
    grid = np.indices((8, 8)).reshape(2, -1).T + 40.0
    points = np.vstack(
        [
            rng.uniform(0, 30, (900, 2)),
            rng.normal(15, 1, (500, 2)),
            chain,
            grid,
            [[1e7, 1e7]],
        ]
    )
    points = np.vstack(
        [points, np.tile([3.0, 3.0], (850, 1)), np.tile([-50.0, 0.0], (4, 1))]
    )
    return pd.DataFrame(
        points,
        columns=["x", "y"],
        index=pd.Index(rng.permutation(len(points)) - 9, name="id"),
    )


def test_dbscan_jobs(spark, medium):
    expected = reference_dbscan(load_standardised_features(medium), 1.6, 5)
    assert_same_rows(jobs.customer_dbscan(spark, medium), expected)
    clusters = pd.Series({customer_id: cluster for customer_id, cluster, _ in expected})
    groups = (
        read_pandas(medium, CAMPAIGN_CUSTOMERS)
        .set_index("id")
        .complain[clusters.index]
        .groupby(clusters)
    )
    totals = len(clusters), int((clusters == -1).sum())
    summary = [(cluster, len(rows), rows.mean(), *totals) for cluster, rows in groups]
    assert_same_rows(jobs.dbscan_outlier_summary(spark, medium), summary)


def test_segmentation_study_saves_cluster_labels(spark, disturbed, store):
    result = customer_segmentation_study(spark, disturbed, store.root)
    expected = [
        row[:2]
        for row in reference_dbscan(load_standardised_features(disturbed), 1.6, 5)
    ]
    assert result.count() == len(read_pandas(disturbed, CAMPAIGN_CUSTOMERS))
    assert_same_rows(
        result.where("segment IS NOT NULL").select("id", "density_cluster"), expected
    )
    assert_same_rows(
        store.read("prepared").select("id", "density_cluster").dropna(), expected
    )
    assert {
        "elbow_curve",
        "segment_profiles",
        "segment_plot",
        "outlier_summary",
    } <= set(store.names())
