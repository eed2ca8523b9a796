"""Test tree ensemble scores and Shapley values against brute-force reference implementations."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from statloom.frames import create_local_df
from statloom.models import shapley
from statloom.models.ensemble import TREE_SCHEMA, TreeEnsemble
from statloom.plans.customers import scoring as jobs
from statloom.session import session_settings
from statloom.sources.schema import SchemaError
from tests.support import INF, NAN, assert_same_rows, physical_plan, collect_rows

FEATURES = ["a", "b", "c", "d", "e"]


def random_tree(rng: np.random.Generator, max_depth: int) -> list[dict]:
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        node = dict.fromkeys(
            ["feature", "threshold", "left_child", "right_child", "leaf_value"]
        )
        nodes.append(node)
        if remaining_depth == 0 or (node_index and rng.random() < 0.2):
            node.update(cover=float(rng.integers(1, 50)), leaf_value=rng.normal())
        else:
            node.update(
                feature=str(rng.choice(FEATURES)), threshold=float(rng.integers(0, 4))
            )
            node.update(
                left_child=build_subtree(remaining_depth - 1),
                right_child=build_subtree(remaining_depth - 1),
            )
            node["cover"] = (
                nodes[node["left_child"]]["cover"] + nodes[node["right_child"]]["cover"]
            )
        return node_index

    build_subtree(max_depth)
    return nodes


def coalition_value(trees: list[list[dict]], coalition: dict) -> float:
    def expected_value(tree: list[dict], node: dict) -> float:
        if node["feature"] is None:
            return node["leaf_value"]
        left = tree[node["left_child"]]
        right = tree[node["right_child"]]
        if node["feature"] not in coalition:
            return (
                left["cover"] * expected_value(tree, left)
                + right["cover"] * expected_value(tree, right)
            ) / node["cover"]
        value = coalition[node["feature"]]
        return expected_value(
            tree, right if value is not None and value >= node["threshold"] else left
        )

    return sum(expected_value(tree, tree[0]) for tree in trees)


def reference_shapley_value(trees: list[list[dict]], row: dict, feature: str) -> float:
    other_features = [name for name in row if name != feature]
    total = 0.0
    for size in range(len(row)):
        for subset in combinations(other_features, size):
            coalition = {name: row[name] for name in subset}
            contribution = coalition_value(
                trees, {**coalition, feature: row[feature]}
            ) - coalition_value(trees, coalition)
            total += contribution / len(row) / math.comb(len(other_features), size)
    return total


@pytest.fixture(scope="module")
def case(spark):
    rng = np.random.default_rng(3)
    trees = [random_tree(rng, depth) for depth in (0, 1, 4, 6, 9)]
    choices = [None, NAN, -INF, INF, 0.0, 1.0, 2.0, 2.5, 3.0]
    rows = [
        {name: choices[rng.integers(len(choices))] for name in FEATURES}
        for _ in range(15)
    ]
    schema = ", ".join(["id int", *(f"{name} double" for name in FEATURES)])
    df = create_local_df(
        spark, [(row_id, *row.values()) for row_id, row in enumerate(rows)], schema
    )
    return (
        trees,
        rows,
        TreeEnsemble.from_table(create_local_df(spark, enumerate(trees), TREE_SCHEMA)),
        df,
    )


def test_margins_match_reference(case):
    trees, rows, ensemble, df = case
    assert_same_rows(
        ensemble.score(df).select("id", "margin"),
        enumerate(coalition_value(trees, row) for row in rows),
    )


@pytest.mark.parametrize("tabulated", [8, 2])
def test_shapley_values_match_reference(case, monkeypatch, tabulated):
    monkeypatch.setattr(shapley, "_TABULATED_FEATURES", tabulated)
    trees, rows, ensemble, df = case
    expected = [
        (
            row_id,
            name,
            value if value == value else None,
            reference_shapley_value(trees, row, name),
            coalition_value(trees, {}),
        )
        for row_id, row in enumerate(rows)
        for name, value in row.items()
    ]
    assert_same_rows(shapley.shap_values(ensemble, df, ["id"]), expected)


@pytest.mark.parametrize(("tests", "features"), [(10, 8), (4, 2), (0, 0)])
def test_shapley_values_are_independent_of_lookup_table_size(
    case, monkeypatch, tests, features
):
    monkeypatch.setattr(shapley, "_TABULATED_TESTS", tests)
    monkeypatch.setattr(shapley, "_TABULATED_FEATURES", features)
    trees, rows, ensemble, _ = case
    actual = shapley._TreeExplainer(ensemble)(
        np.array([list(row.values()) for row in rows], float)
    )
    expected = [
        [reference_shapley_value(trees, row, name) for name in FEATURES] for row in rows
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_path_conditions_are_evaluated_per_subtree_not_per_leaf(monkeypatch):
    tree = max(
        (random_tree(np.random.default_rng(seed), 6) for seed in range(20)), key=len
    )
    ensemble = TreeEnsemble([tree])
    original_met_by = shapley._PathCondition.met_by
    calls = []
    monkeypatch.setattr(
        shapley._PathCondition,
        "met_by",
        lambda *args: calls.append(args) or original_met_by(*args),
    )
    shapley._TreeExplainer(ensemble)(np.zeros((3, len(ensemble.features))))
    assert len(calls) < 2 * sum(node["feature"] is None for node in tree)


def test_scoring_and_shap_each_use_one_arrow_eval_and_no_shuffle(case, capsys):
    *_, ensemble, df = case
    for result_df in (ensemble.score(df), shapley.shap_values(ensemble, df)):
        plan = physical_plan(result_df, capsys)
        assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_model_without_splits_has_constant_margin_and_no_shapley_values(case):
    trees, _, _, df = case
    constant_model = TreeEnsemble(trees[:1])
    assert set(collect_rows(constant_model.score(df).select("margin"))) == {
        (trees[0][0]["leaf_value"],)
    }
    assert shapley.shap_values(constant_model, df).isEmpty()


def test_rejects_missing_features_and_oversized_models(spark, case):
    trees, _, ensemble, df = case
    with pytest.raises(SchemaError, match="tree model: b, d"):
        ensemble.score(df.drop("b", "d"))
    with session_settings(spark, {"spark.statloom.modelNodes": 10}), pytest.raises(
        ValueError, match="exceeds"
    ):
        TreeEnsemble.from_table(create_local_df(spark, enumerate(trees), TREE_SCHEMA))


def test_stored_model_shapley_values_match_margins_and_feature_importance(
    spark, disturbed
):
    shap_pdf = jobs.complaint_shap_values(spark, disturbed).toPandas()
    expected_margins = shap_pdf.groupby("id").shap_value.sum() + shap_pdf.base_value[0]
    assert_same_rows(
        jobs.complaint_model_scores(spark, disturbed).select("id", "margin"),
        expected_margins.items(),
    )
    top_features = (
        shap_pdf.shap_value.abs().groupby(shap_pdf.feature).mean().nlargest(20)
    )
    assert_same_rows(
        jobs.complaint_shap_importance(spark, disturbed),
        zip(top_features.index, top_features, range(1, 21)),
    )
