"""Test decision trees against a recursive reference implementation that tries every midpoint of every feature."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from statloom.models.forest import Forest, TreeGrower, crown, growth, model
from statloom.models.training import TrainingSet
from statloom.session import session_settings
from tests.support import assert_same_rows, track_collected_sizes, physical_plan


def override_subtree_values(spark, count: int):
    return session_settings(spark, {"spark.statloom.subtreeValues": count})


def reference_tree(
    x: pd.DataFrame,
    y: np.ndarray,
    w: np.ndarray,
    depth: float = np.inf,
    path: str = "T",
) -> list[tuple]:
    """Return (path, feature, threshold, count, target sum, mean) for each node of the expected tree.

    Splits are scored by twice the variance, which equals the Gini impurity for 0/1 labels.
    """
    splits, mean = [], w @ y / w.sum()
    for feature in x.columns if np.ptp(y) and len(path) <= depth else ():
        values, centered = np.unique(x[feature]), (y - mean) / np.ptp(y)
        thresholds = (values[:-1] + values[1:]) / 2
        left = x[feature].to_numpy() <= thresholds[:, None]
        sse = sum(
            side @ (w * centered**2) - (side @ (w * centered)) ** 2 / (side @ w)
            for side in (left, ~left)
        )
        splits += [
            (2 * score / w.sum(), feature, float(threshold))
            for score, threshold in zip(sse, thresholds)
        ]
    best_score = min(splits, default=(0,))[0]
    feature, threshold = min(
        (split[1:] for split in splits if split[0] <= best_score + 1e-12),
        default=(None, None),
    )
    nodes = [(path, feature, threshold, len(y), float(y.sum()), float(mean))]
    for side, mask in (
        {"L": x[feature] <= threshold, "R": x[feature] > threshold}.items()
        if feature
        else ()
    ):
        nodes += reference_tree(x[mask], y[mask], w[mask], depth, path + side)
    return nodes


def grown(
    spark, table: pd.DataFrame, grower: TreeGrower, partitions: int = 3
) -> Forest:
    df = spark.createDataFrame(table).repartition(partitions)
    return grower.fit(
        TrainingSet.of(df, "y", list(table.columns.drop(["y", "w"])), "w")
    )


def assert_matches_reference(
    forest: Forest, table: pd.DataFrame, depth: float = np.inf
) -> None:
    expected = reference_tree(
        table.drop(columns=["y", "w"]),
        table.y.to_numpy(),
        table.w.to_numpy(float),
        depth,
    )
    assert_same_rows(forest.nodes.drop("tree_id", "weight"), expected)


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Build training data with noisy labels and tied, distinct, long-tailed, mirrored and constant features.

    Includes rows with identical features but different labels.
    """
    rng = np.random.default_rng(0)
    x = pd.DataFrame(
        {
            "tied": rng.integers(0, 5, 600),
            "b": rng.normal(size=600),
            "tail": rng.lognormal(0, 9, 600),
        }
    )
    x = pd.concat([x, x[:40]], ignore_index=True).assign(
        Mirror=lambda x: -x.b, constant=1.0
    )
    y = (x.b + x.tied / 2 + rng.normal(size=len(x)) > 2).astype(int)
    return x.assign(y=y, w=np.where(y, 3, 1))


@pytest.mark.parametrize(
    "values",
    [10**6, 300],
    ids=["subtrees_below_the_root", "many_levels_on_the_cluster"],
)
def test_weighted_gini_tree_matches_reference(spark, table, monkeypatch, values):
    monkeypatch.setattr(crown, "_MOST_CELLS", 16)
    with override_subtree_values(spark, values):
        assert_matches_reference(grown(spark, table, TreeGrower()), table)


@pytest.mark.parametrize(
    "values", [10**6, 1], ids=["subtrees_below_the_root", "all_levels_on_the_cluster"]
)
def test_regression_tree_matches_reference(spark, table, monkeypatch, values):
    monkeypatch.setattr(crown, "_CELLS_PER_PASS", 1_024)
    regression_pdf = table.assign(y=1e6 + np.sin(3 * table.b) + table.tied + table.y)
    with override_subtree_values(spark, values):
        assert_matches_reference(
            grown(spark, regression_pdf, TreeGrower(depth=4)), regression_pdf, depth=4
        )


def test_allows_unlimited_depth_and_zero_gain_splits(spark):
    alternating_pdf = pd.DataFrame(
        {"x": np.arange(90.0), "y": np.arange(90) % 2, "w": 1}
    )
    tree = grown(spark, alternating_pdf, TreeGrower())
    assert_matches_reference(tree, alternating_pdf)
    assert tree.nodes.selectExpr("max(length(path))").first()[0] == 90
    assert (
        tree.predict(spark.createDataFrame(alternating_pdf), ["x"], "p")
        .where("p != y")
        .isEmpty()
    )

    xor_pdf = pd.DataFrame(
        {"a": [0, 0, 1, 1], "b": [0, 1, 0, 1], "y": [0, 1, 1, 0], "w": 1}
    )
    assert_matches_reference(grown(spark, xor_pdf, TreeGrower()), xor_pdf)


def test_extreme_and_adjacent_values_are_separated(spark):
    pdf = pd.DataFrame(
        {
            "x": [-1.7e308, 0, 5e-324, 1 + 2**-52, 1 + 2**-51, 1.7e308],
            "y": [0, 1] * 3,
            "w": 1,
        }
    )
    with override_subtree_values(spark, 1):
        tree = grown(spark, pdf, TreeGrower())
    assert (
        tree.predict(spark.createDataFrame(pdf), ["x"], "p").where("p != y").isEmpty()
    )


def test_forest_is_deterministic_across_plans_and_averages_tree_predictions(
    spark, table, tmp_path
):
    grower = TreeGrower(12, features_per_split="sqrt", bootstrap=True)
    forest = grown(spark, table, grower)
    with override_subtree_values(spark, 1_000):
        assert_same_rows(
            grown(spark, table[::-1], grower, partitions=5).nodes, forest.nodes
        )

    nodes = {(node.tree_id, node.path): node for node in forest.nodes.collect()}
    roots = [nodes[tree_id, "T"] for tree_id in range(12)]
    assert len({root.feature for root in roots}) > 1
    assert np.mean([root.n for root in roots]) == pytest.approx(
        len(table) * (1 - 1 / np.e), rel=0.05
    )
    assert np.mean([root.weight for root in roots]) == pytest.approx(
        table.w.sum(), rel=0.05
    )

    def get_leaf_value(node, row) -> float:
        while node.feature:
            node = nodes[
                node.tree_id, node.path + "LR"[row[node.feature] > node.threshold]
            ]
        return node.value

    forest.save(spark, str(tmp_path / "forest"))
    reloaded = Forest.load(spark, str(tmp_path / "forest"))
    for row in reloaded.predict(
        spark.createDataFrame(table), list(table), "p"
    ).collect():
        assert row.p == pytest.approx(
            np.mean([get_leaf_value(root, row) for root in roots])
        )


def test_large_node_histograms_are_not_collected_to_driver(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x = pd.DataFrame(rng.random((5_000, 4)), columns=list("abcd"))
    collected_sizes = track_collected_sizes(monkeypatch)
    forest = grown(
        spark,
        x.assign(y=x.c + rng.random(len(x)), w=1),
        TreeGrower(10, depth=1, bootstrap=True),
    )
    assert sum(collected_sizes) < 100_000
    assert [root.feature for root in forest.nodes.where("path = 'T'").collect()] == [
        "c"
    ] * 10


def test_full_depth_fit_collects_small_fraction_of_input(spark, monkeypatch):
    x = pd.DataFrame(np.random.default_rng(2).random((4_000, 20))).add_prefix("x")
    pdf = x.assign(y=((x.x3 > 0.3) & (x.x7 > 0.4) & (x.x11 < 0.8)).astype(int), w=1)
    collected_sizes = track_collected_sizes(monkeypatch)
    with override_subtree_values(spark, 1):
        tree = grown(spark, pdf, TreeGrower())
    assert sum(collected_sizes) < x.to_numpy().nbytes / 10
    assert_same_rows(
        tree.nodes.select("feature"), [("x3",), ("x7",), ("x11",), *[(None,)] * 4]
    )


def test_single_tree_partitions_rows_by_subtree_in_one_shuffle(
    spark, table, monkeypatch, capsys
):
    monkeypatch.setattr(growth, "stash", lambda nodes: nodes)
    assert (
        physical_plan(grown(spark, table, TreeGrower()).nodes, capsys).count("Exchange")
        == 1
    )


def test_predict_collects_two_values_per_node_and_supports_any_tree_count(
    spark, table, monkeypatch
):
    forest = grown(
        spark, table, TreeGrower(20, features_per_split="sqrt", bootstrap=True)
    )
    df = spark.createDataFrame(table.reset_index())
    num_nodes = forest.nodes.count()
    collected_sizes = track_collected_sizes(monkeypatch)
    predictions_df = forest.predict(df, list(table), "p")
    assert 0 < sum(collected_sizes) < 16 * num_nodes
    assert predictions_df.where("round(p) = y").count() > 0.9 * len(table)
    with session_settings(spark, {"spark.statloom.classifierNodes": num_nodes // 2}):
        assert_same_rows(
            forest.predict(df, list(table), "p"), predictions_df, tolerance=0
        )


def test_forest_too_large_to_broadcast_is_not_collected(spark, table, monkeypatch):
    forest = grown(
        spark, table, TreeGrower(20, features_per_split="sqrt", bootstrap=True)
    )
    df = spark.createDataFrame(table.reset_index())
    num_nodes = forest.nodes.count()
    expected = forest.predict(df, list(table), "p").collect()
    limits = {
        "spark.statloom.broadcastBytes": num_nodes,
        "spark.statloom.classifierNodes": num_nodes * 2 // 3,
    }
    with session_settings(
        spark, {**limits, "spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        collected_sizes = track_collected_sizes(monkeypatch)
        assert_same_rows(
            Forest(forest.nodes).predict(df, list(table), "p").collect(),
            expected,
            tolerance=0,
        )
        assert sum(collected_sizes) < num_nodes

        monkeypatch.setattr(model, "opens_directly", lambda path: False)
        assert_same_rows(
            Forest(forest.nodes).predict(df, list(table), "p").collect(),
            expected,
            tolerance=0,
        )
