"""Test logistic regression against a dense NumPy reference implementation."""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
import pytest

from statloom.frames import create_local_df
from statloom.models import cohorts, logistic, newton
from statloom.models.newton import build_sparse_rows
from statloom.plans.bookings.data import CATEGORICAL, HOTEL_BOOKINGS, LABEL, NUMERIC
from statloom.plans.bookings.models import (
    booking_cancellation_study,
    cancellation_odds_ratios,
)
from statloom.plans.bookings.streams import stream_cancellation_scores
from statloom.studies import LogisticStudy
from tests.support import INF, NAN, track_collected_sizes, read_pandas


def encode(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> pd.DataFrame:
    columns = {"intercept": 1.0}
    for name in NUMERIC:
        mean = train_pdf[name].mean()
        columns[f"num__{name}"] = (pdf[name].fillna(mean) - mean) / (
            train_pdf[name].fillna(mean).std(ddof=0) or 1
        )
    for name in CATEGORICAL:
        for level in train_pdf[name].dropna().unique():
            suffix = level if isinstance(level, str) else int(level)
            columns[f"cat__{name}_{suffix}"] = (
                pdf[name].fillna(train_pdf[name].mode()[0]) == level
            )
    return pd.DataFrame(columns).astype(float)


def fit_reference_weights(train_pdf: pd.DataFrame) -> pd.Series:
    encoded_pdf = encode(train_pdf, train_pdf)
    x = encoded_pdf.to_numpy()
    y = train_pdf[LABEL].to_numpy()
    weights = np.zeros(x.shape[1])
    penalty = np.r_[0, np.ones(x.shape[1] - 1)]
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= (
            np.linalg.solve(
                (x.T * p * (1 - p)) @ x + np.diag(penalty),
                x.T @ (p - y) + penalty * weights,
            )
            / 2
        )
    return pd.Series(weights, encoded_pdf.columns)


def reference_probabilities(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    return (
        1
        / (
            1 + np.exp(-encode(pdf, train_pdf) @ fit_reference_weights(train_pdf))
        ).to_numpy()
    )


@pytest.fixture(scope="module")
def bookings(disturbed) -> pd.DataFrame:
    return read_pandas(disturbed, HOTEL_BOOKINGS).replace(
        {"adr": {INF: NAN, -INF: NAN}}
    )


@pytest.fixture(scope="module")
def labelled(bookings) -> pd.DataFrame:
    return bookings[bookings[LABEL].isin([0, 1])].drop_duplicates()


def test_odds_ratios(spark, disturbed, labelled):
    actual = cancellation_odds_ratios(spark, disturbed).toPandas().set_index("feature")
    assert actual.coefficient.to_dict() == pytest.approx(
        fit_reference_weights(labelled).drop("intercept").to_dict(), abs=1e-6
    )
    np.testing.assert_allclose(actual.odds_ratio, np.exp(actual.coefficient))
    assert actual.sort_values("sort_order").coefficient.is_monotonic_decreasing
    assert ((actual.effect == "increases") == (actual.coefficient > 0)).all()


def test_streamed_scores_cover_every_row(spark, disturbed, bookings, labelled):
    actual = stream_cancellation_scores(spark, disturbed).toPandas()
    np.testing.assert_allclose(
        np.sort(actual.probability),
        np.sort(reference_probabilities(bookings, labelled)),
        rtol=1e-5,
    )


def test_cancellation_study(spark, disturbed, labelled, store):
    pdf = booking_cancellation_study(spark, disturbed, store.root).toPandas()
    assert len(pdf) == 2 * labelled[LABEL].sum() == 2 * pdf[LABEL].sum()
    test_pdf = pdf[pdf.is_test]
    assert (
        len(test_pdf) == math.ceil(len(pdf) / 5)
        and abs(test_pdf[LABEL].sum() - len(test_pdf) / 2) < 1
    )
    np.testing.assert_allclose(
        pdf.probability, reference_probabilities(pdf, pdf[~pdf.is_test]), atol=1e-6
    )
    assert store.read("metrics").first().accuracy == pytest.approx(
        (test_pdf[LABEL] == test_pdf.predicted).mean()
    )
    assert {
        "prepared",
        "counts_by_month",
        "class_shares",
        "odds_ratios",
        "confusion_matrix",
    } <= {*store.names()}


def test_exact_and_hessian_free_steps_converge_to_same_optimum(spark, monkeypatch):
    df = spark.range(0, 300, 1, 2).selectExpr("id % 4 AS kind", "randn(1) AS x")
    df = df.selectExpr("*", "int(x + kind + randn(50) > 2) AS y")
    exact = logistic.fit_logistic(df, "y", ["x"], ["kind"], c=0.5)
    monkeypatch.setattr(newton, "_FREQUENT_FEATURES", 1)
    truncated = logistic.fit_logistic(df, "y", ["x"], ["kind"], c=0.5)
    assert [truncated.intercept, *truncated.weights] == pytest.approx(
        [exact.intercept, *exact.weights], abs=1e-4
    )


@pytest.mark.parametrize(
    "frequent_features", [128, 6], ids=["exact_steps", "hessian_free_steps"]
)
def test_rare_feature_weights_are_optimal_and_collected_once(
    spark, monkeypatch, frequent_features
):
    rng = np.random.default_rng(5)
    num_rows = 40_000
    num_products = 40_000
    c = 2.0
    product_ids = np.where(
        rng.random(num_rows) < 0.2, 0, rng.integers(0, num_products, num_rows)
    )
    features = np.column_stack(
        [np.zeros(num_rows, int), rng.integers(1, 6, num_rows), 6 + product_ids]
    )
    values = np.column_stack(
        [
            rng.normal(size=num_rows),
            np.ones(num_rows),
            rng.choice([1, -0.5, 30], num_rows),
        ]
    )
    y = (values[:, 0] + product_ids % 3 + rng.logistic(size=num_rows) > 2) * 1.0

    def to_sparse_rows(batch):
        ids = batch["id"].to_numpy()
        return build_sparse_rows(
            y[ids],
            np.arange(len(ids)).repeat(3),
            features[ids].ravel(),
            values[ids].ravel(),
        )

    monkeypatch.setattr(newton, "_FREQUENT_FEATURES", frequent_features)
    monkeypatch.setattr(cohorts, "_ROWS_PER_BLOCK", 1_000)
    collected_sizes = track_collected_sizes(monkeypatch)
    solution = newton.fit_weights(
        spark.range(0, num_rows, 1, 4), to_sparse_rows, 6 + num_products, c
    )

    errors = (
        1 / (1 + np.exp(-solution[0] - (values * solution[1:][features]).sum(axis=1)))
        - y
    )
    gradient = (
        np.bincount(
            features.ravel(), (values * errors[:, None]).ravel(), 6 + num_products
        )
        + solution[1:] / c
    )
    np.testing.assert_allclose([errors.sum(), *gradient], 0, atol=1e-4)
    assert sum(collected_sizes) < 5 * solution.nbytes


@pytest.mark.parametrize("frequent_features", [512, 1], ids=["narrow", "wide"])
def test_fit_raises_when_not_converged(spark, monkeypatch, frequent_features):
    df = spark.range(0, 300, 1, 2).selectExpr(
        "id % 4 AS kind", "id AS x", "int(id + 50 * (id % 7) > 300) AS y"
    )
    for name, value in {
        "_FREQUENT_FEATURES": frequent_features,
        "_MOST_STEPS": 2,
    }.items():
        monkeypatch.setattr(newton, name, value)
    with pytest.raises(ArithmeticError, match="did not converge"):
        logistic.fit_logistic(df, "y", ["x"], ["kind"])


def test_separable_classes_converge_and_single_class_returns_none(spark):
    df = spark.range(2_000).selectExpr("id AS x", "int(id >= 1990) AS y")
    assert logistic.fit_logistic(df, "y", ["x"]).weights[0] > 1
    assert logistic.fit_logistic(df.where("y = 0"), "y", ["x"]) is None
    assert logistic.score(None, df).isEmpty()


def test_warns_on_collinear_features(spark, store, caplog):
    df = create_local_df(
        spark, [(x, 2 * x + x % 2, x % 2) for x in range(20)], "a int, b int, y int"
    )
    with caplog.at_level(logging.WARNING):
        LogisticStudy("y", ("a", "b")).run(df, store, ["prepare", "balance"])
    assert "Variance inflation exceeds 10" in caplog.text


def test_split_before_balancing_preserves_test_class_distribution(spark, store):
    df = spark.range(500).selectExpr("id AS x", "int(id % 5 > 0) AS y")
    LogisticStudy("y", ("x",), balance_first=False).run(
        df, store, ["prepare", "balance"]
    )
    pdf = store.read("balanced").toPandas()
    assert pdf.groupby("is_test").y.mean().tolist() == [0.5, 0.8]
    assert not set(pdf[pdf.is_test].x) & set(pdf[~pdf.is_test].x)
