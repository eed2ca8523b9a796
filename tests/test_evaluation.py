"""Tests for evaluation metrics against hand-computed values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.operators import evaluation
from tests.support import NAN, assert_same_rows, collect_rows


def test_regression_metrics(spark):
    rows = [
        ("varies", 1.0, 2.0),
        ("varies", 5.0, 5.0),
        ("flat", 0.1, 0.2),
        ("flat", 0.1, 0.2),
        ("flat", 0.1, None),
    ]
    df = create_local_df(spark, rows, "model string, y double, guess double")
    expected = [("varies", 2, 0.875, 0.5, math.sqrt(0.5)), ("flat", 2, None, 0.1, 0.1)]
    assert_same_rows(
        evaluation.regression_metrics(df, "y", "guess", by=["model"]), expected
    )


def test_roc_auc_counts_ties_as_half(spark, both_plans):
    rows = [
        (0, 0.1),
        (0, 0.5),
        (1, 0.5),
        (1, 0.9),
        (1, None),
        (0, NAN),
        (2, 0.7),
        (None, 0.2),
    ]
    df = create_local_df(spark, rows, "y int, score double")
    assert collect_rows(evaluation.roc_auc(df, "y", "score")) == [(2, 2, 0.875)]
    assert_same_rows(
        evaluation.binary_metrics(df, "y", "score"),
        [(1, 0, 1, 2, 0.75, 1.0, 0.5, 2 / 3, 0.875)],
    )


def test_metrics_without_both_classes(spark):
    df = create_local_df(spark, [(0, 0.1)], "y int, score double")
    assert collect_rows(evaluation.binary_metrics(df, "y", "score")) == [
        (0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0, None)
    ]
    assert collect_rows(evaluation.approx_roc_auc(df.limit(0), "y", "score")) == [
        (0, 0, None)
    ]


@pytest.mark.parametrize("scale", [1.0, 1e-7], ids=["spread", "crowded"])
def test_approx_roc_auc_is_within_error_bound(spark, scale):
    df = spark.range(0, 20_000, 1, 4).withColumn("y", F.col("id") % 2)
    df = df.withColumn("score", (F.randn(3) + F.col("y")) * scale)
    exact, estimate = (
        metric(df, "y", "score").first()
        for metric in (evaluation.roc_auc, evaluation.approx_roc_auc)
    )
    assert estimate == (10_000, 10_000, pytest.approx(exact.auc, abs=0.005))


def test_approx_roc_auc_subdivides_clustered_scores_without_ranking(spark, monkeypatch):
    # The scores include nested clusters, tied values that cannot be subdivided, and both infinities.
    score_expr = "CASE id % 5 WHEN 0 THEN 7 WHEN 1 THEN double('inf') * (id % 3 - 0.5) ELSE 1 + id % 7 * 1e-4 + noise END"
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id", "id % 2 AS y", "(randn(3) + id % 2) * 1e-12 AS noise"
    )
    df = df.selectExpr("y", f"{score_expr} AS score")
    exact = evaluation.roc_auc(df, "y", "score").first().auc
    monkeypatch.delattr(evaluation.GroupedTable, "rank")
    assert evaluation.approx_roc_auc(
        df, "y", "score", 1e-4
    ).first().auc == pytest.approx(exact, abs=1e-4)


def test_reports_classes_present_only_in_labels_or_predictions(spark):
    df = create_local_df(
        spark,
        [("a", "a"), ("a", "c"), ("a", "a"), ("b", "a"), ("b", None)],
        "y string, guess string",
    )
    counts = {("a", "a"): 2, ("a", "c"): 1, ("b", "a"): 1}
    cells = [
        (actual, predicted, counts.get((actual, predicted), 0))
        for actual in "abc"
        for predicted in "abc"
    ]
    assert_same_rows(evaluation.confusion_matrix(df, "y", "guess"), cells)
    assert_same_rows(
        evaluation.classification_report(df, "y", "guess"),
        [
            ("a", 2 / 3, 2 / 3, 2 / 3, 3),
            ("b", 0.0, 0.0, 0.0, 1),
            ("c", 0.0, 0.0, 0.0, 0),
            ("accuracy", None, None, 0.5, 4),
            ("macro avg", 2 / 9, 2 / 9, 2 / 9, 4),
            ("weighted avg", 0.5, 0.5, 0.5, 4),
        ],
    )
