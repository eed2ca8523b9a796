"""Tests for learning curves and early stopping against a row-by-row reference tree traversal."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from statloom.frames import create_local_df
from statloom.models.boosting import LOG_LOSS, SQUARED_ERROR, BoostedTrees, Boosting
from statloom.models.early_stopping import EarlyStopping, learning_curve
from statloom.models.ensemble import TreeEnsemble
from statloom.models.training import TrainingSet
from tests.support import NAN, assert_same_rows

FEATURES = ["a", "b", "c"]


def reference_losses(trees: list, pdf: pd.DataFrame, loss: str) -> np.ndarray:
    def get_leaf_value(tree: list, row: dict) -> float:
        node = tree[0]
        while node["feature"]:
            node = tree[
                node[
                    (
                        "right_child"
                        if row[node["feature"]] >= node["threshold"]
                        else "left_child"
                    )
                ]
            ]
        return node["leaf_value"]

    records = pdf.to_dict("records")
    y = pdf.target.to_numpy()
    margins = np.cumsum(
        [[get_leaf_value(tree, row) for row in records] for tree in trees], axis=0
    )
    p = 1 / (1 + np.exp(-margins))
    losses = (
        -np.log(np.where(y == 1, p, 1 - p)) if loss == LOG_LOSS else (margins - y) ** 2
    )
    return np.average(losses, axis=1, weights=pdf.weight)


@pytest.mark.parametrize("loss", [LOG_LOSS, SQUARED_ERROR])
def test_stops_after_patience_rounds_and_keeps_best_iteration(spark, monkeypatch, loss):
    rng = np.random.default_rng(3)
    original_grow = Boosting.grow
    grown_trees = []
    pdf = pd.DataFrame(rng.normal(size=(500, 3)), columns=FEATURES).assign(
        weight=rng.choice([1.0, 2.0], 500)
    )
    noisy_signal = pdf.a + pdf.b + rng.normal(size=500)
    df = spark.createDataFrame(
        pdf.assign(
            target=(noisy_signal > 0) * 1.0 if loss == LOG_LOSS else noisy_signal + 5
        )
    )
    dataset = TrainingSet.of(df, "target", FEATURES, "weight")
    boosting = Boosting(60, 2, 0.8, loss)

    def spy_grow(self, rows):
        for tree in original_grow(self, rows):
            grown_trees.append(tree)
            yield tree

    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with monkeypatch.context() as patch:
        patch.setattr(Boosting, "grow", spy_grow)
        model = EarlyStopping(boosting, share=0.3, patience=2).fit(dataset)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before

    train_set, validation_set = dataset.split(0.3)
    assert (
        train_set.rows.count() == train_set.size == 500 - validation_set.size
        and 110 < validation_set.size < 190
    )
    validation_df = validation_set.rows.toDF("ticket", "target", "weight", *FEATURES)
    losses = reference_losses(grown_trees, validation_df.toPandas(), loss)
    num_trees = len(model.ensemble.trees)
    assert 1 < num_trees == losses.argmin() + 1 == len(grown_trees) - 2 < 30
    assert model == replace(boosting, trees=num_trees).fit(train_set)
    assert_same_rows(
        learning_curve(model, validation_df, "target", FEATURES, "weight"),
        enumerate(losses[:num_trees].tolist(), 1),
    )


def test_single_row_trains_all_trees_and_warns(spark, caplog):
    train_set = TrainingSet.of(spark.range(1), "id", ["id"])
    assert len(EarlyStopping(Boosting(2, 1)).fit(train_set).ensemble.trees) == 2
    assert "cannot stop early" in caplog.text


@pytest.mark.parametrize("settings", [{"share": 0}, {"share": 1}, {"patience": 0}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="Early stopping"):
        EarlyStopping(**settings)


def test_learning_curve_skips_invalid_target_or_weight_and_routes_missing_values_left(
    spark,
):
    def make_leaf(value: float) -> dict:
        return {"feature": None, "leaf_value": value}

    split = {
        "feature": "x",
        "threshold": 1.0,
        "left_child": 1,
        "right_child": 2,
        "leaf_value": None,
    }
    model = BoostedTrees(
        TreeEnsemble([[make_leaf(1.0)], [split, make_leaf(-1.0), make_leaf(2.0)]]),
        SQUARED_ERROR,
    )
    valid_rows = [(1.0, 3.0, 1.0), (None, 0.0, 2.0), (NAN, 2.0, 1.0)]
    invalid_rows = [
        (1.0, None, 1.0),
        (1.0, NAN, 1.0),
        (1.0, 9.0, None),
        (1.0, 9.0, 0.0),
        (1.0, 9.0, -1.0),
    ]
    for rows, expected in (
        (valid_rows + invalid_rows, [(1, 7 / 4), (2, 1.0)]),
        (invalid_rows, []),
        ([], []),
    ):
        df = create_local_df(spark, rows, "x double, y double, w double")
        assert_same_rows(learning_curve(model, df, "y", ["x"], "w"), expected)
