"""Tests for boosted trees. Each node's best valid split and statistics are recomputed from its training rows."""

from __future__ import annotations

from contextlib import closing

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statloom.models import training as training_sets
from statloom.models.binning import compute_bin_edges
from statloom.models.boosting import LOG_LOSS, SQUARED_ERROR, BoostedTrees, Boosting
from statloom.models.shapley import shap_values
from statloom.models.training import TrainingSet
from statloom.session import session_settings
from tests.support import track_collected_sizes


def compute_bin_thresholds(values: np.ndarray, bins: int = 256) -> np.ndarray:
    distinct = np.unique(values)
    return (
        distinct[1:]
        if len(distinct) <= bins
        else np.unique(np.quantile(values, np.arange(1, bins) / bins))
    )


def verify_nodes_and_get_margins(
    nodes: pd.DataFrame, x: pd.DataFrame, y: np.ndarray, w: np.ndarray, params: Boosting
) -> np.ndarray:
    """Verify each node against its training rows and return the final margin for each row."""
    tolerance = {"rel": 1e-7, "abs": 1e-7}
    base_margin = 0.0 if params.loss == LOG_LOSS else np.average(y, weights=w)
    left_masks = np.vstack(
        [
            x[name].to_numpy() < compute_bin_thresholds(x[name].to_numpy())[:, None]
            for name in x
        ]
    ).astype(float)
    margin = np.full(len(y), base_margin)

    def score(g, h):
        return g * g / (h + params.l2)

    for tree_id, tree in nodes.sort_values("node_id").groupby("tree_id"):
        p = 1 / (1 + np.exp(-margin)) if params.loss == LOG_LOSS else margin.copy()
        node_masks = {1: np.ones(len(y), bool)}
        for node in tree.itertuples():
            in_node = node_masks.pop(node.node_id)
            g, h = in_node * w * (p - y), in_node * w * (
                p * (1 - p) if params.loss == LOG_LOSS else 1
            )
            g_left = left_masks @ g
            h_left = left_masks @ h
            parent_score = score(g.sum(), h.sum())
            gains = (
                score(g_left, h_left)
                + score(g.sum() - g_left, h.sum() - h_left)
                - parent_score
            )
            valid_splits = (
                np.minimum(h_left, h.sum() - h_left) >= params.min_cover
            ) & (gains > params.min_gain)
            assert node.cover == pytest.approx(h.sum(), **tolerance)
            assert pd.isna(node.leaf_value) == (
                valid_splits.any() and node.node_id < 2**params.depth
            )
            if pd.isna(node.leaf_value):
                left = x[node.feature].to_numpy() < node.threshold
                actual_gain = (
                    sum(score(g[side].sum(), h[side].sum()) for side in (left, ~left))
                    - parent_score
                )
                assert [node.gain, actual_gain] == pytest.approx(
                    [gains[valid_splits].max()] * 2, **tolerance
                )
                node_masks |= {
                    2 * node.node_id: in_node & left,
                    2 * node.node_id + 1: in_node & ~left,
                }
            else:
                leaf_value = -params.rate * g.sum() / (h.sum() + params.l2)
                assert node.leaf_value == pytest.approx(
                    leaf_value + (0 if tree_id else base_margin), **tolerance
                )
                margin[in_node] += leaf_value
        assert not node_masks
    assert nodes.tree_id.nunique() == params.trees
    return margin


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    x = pd.DataFrame(
        {"tied": rng.integers(0, 9, 900), "b": rng.normal(size=900), "constant": 1.0}
    )
    x["mostly_zero"] = rng.lognormal(size=900) * (rng.random(900) < 0.4)
    return x.assign(
        signal=x.b * (x.tied - 4) + x.mostly_zero + rng.normal(size=900),
        w=rng.choice([0.5, 3.0], 900),
    )


def test_bin_edges_are_midpoints_or_exact_quantiles(spark, table, both_plans):
    discrete, continuous, constant, skewed = compute_bin_edges(
        spark.createDataFrame(table), list(table)[:4], bins=16
    )
    assert discrete.tolist() == [value + 0.5 for value in range(8)] and not len(
        constant
    )
    np.testing.assert_allclose(continuous, compute_bin_thresholds(table.b, 16))
    np.testing.assert_allclose(skewed, compute_bin_thresholds(table.mostly_zero, 16))


@pytest.mark.parametrize(
    "rules",
    [Boosting(4, 4), Boosting(3, 5, 0.5, SQUARED_ERROR, l2=5, min_cover=9, min_gain=2)],
)
def test_splits_are_optimal_and_shap_values_sum_to_margin(
    spark, table, tmp_path, rules
):
    features = list(table)[:4]
    y = (table.signal > 2) * 1.0 if rules.loss == LOG_LOSS else table.signal + 100
    df = spark.createDataFrame(table.assign(y=y).reset_index())
    rules.fit(TrainingSet.of(df, "y", features, "w")).save(
        spark, str(tmp_path / "model")
    )
    model = BoostedTrees.load(spark, str(tmp_path / "model"))
    margin = verify_nodes_and_get_margins(
        model.node_table(spark).toPandas(),
        table[features],
        y.to_numpy(),
        table.w.to_numpy(),
        rules,
    )

    predictions = model.predict(df, features, "p").toPandas().sort_values("index").p
    np.testing.assert_allclose(
        predictions, 1 / (1 + np.exp(-margin)) if rules.loss == LOG_LOSS else margin
    )
    shap_totals = (
        shap_values(model.ensemble, df, ["index"])
        .groupBy("index")
        .agg(F.sum("shap_value") + F.max("base_value"))
    )
    np.testing.assert_allclose(
        [total for _, total in sorted(shap_totals.collect())], margin, atol=1e-7
    )


def test_model_is_independent_of_batching_and_histogram_merge_strategy(spark, table):
    def fit(pdf: pd.DataFrame) -> BoostedTrees:
        training = TrainingSet.of(
            spark.createDataFrame(pdf), "signal", list(table)[:4], "w"
        )
        return Boosting(2, 3, loss=SQUARED_ERROR).fit(training)

    expected = fit(table)
    with session_settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 70,
            "spark.statloom.collectBytes": 1,
        },
    ):
        assert fit(table[::-1]) == expected


def test_collects_one_histogram_regardless_of_task_count(spark, monkeypatch):
    x = pd.DataFrame(np.random.default_rng(4).random((1_200, 24))).add_prefix("x")
    training = TrainingSet.of(
        spark.createDataFrame(x.assign(y=(x.x5 > 0.5) * 1)), "y", list(x)
    )
    expected = Boosting(1, 1).fit(training)
    monkeypatch.setattr(training_sets, "_LARGEST_PARTITION", 100)
    with closing(Boosting(2, 1).grow(training)) as trees:
        assert [next(trees)] == expected.ensemble.trees
        sizes = track_collected_sizes(monkeypatch)
        next(trees)
    assert 0 < sum(sizes) < 1.1 * 24 * 256 * 16


@pytest.mark.parametrize(
    "limits", [{}, {"spark.statloom.collectBytes": 1}], ids=["one_merge", "merge_tree"]
)
def test_collects_only_splits_with_many_tasks(spark, monkeypatch, limits):
    rng = np.random.default_rng(5)
    x = pd.DataFrame(rng.random((1_200, 24))).add_prefix("x")
    y = (x.x5 + x.x9 + rng.random(len(x)) > 1.5) * 1
    training = TrainingSet.of(spark.createDataFrame(x.assign(y=y)), "y", list(x))
    expected = Boosting(3, 4).fit(training).ensemble.trees
    monkeypatch.setattr(training_sets, "_LARGEST_PARTITION", 300)
    with session_settings(spark, limits), closing(
        Boosting(3, 4).grow(training)
    ) as trees:
        first_tree = next(trees)
        sizes = track_collected_sizes(monkeypatch)
        assert [first_tree, *trees] == expected
    assert all(len(tree) > 15 for tree in expected)
    assert 0 < max(sizes) < 1_000


def test_rejects_invalid_hyperparameters_and_labels(spark):
    with pytest.raises(ValueError, match="depth"):
        Boosting(depth=40)
    with pytest.raises(ValueError, match="0 or 1"):
        Boosting().fit(TrainingSet.of(spark.range(3), "id", ["id"]))
