"""Test pipeline stages against dense NumPy reference fits and with MLlib stages and tuning."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from statloom.frames import create_local_df
from statloom.ml import NewtonLogistic, TabularEncoder, logistic_pipeline
from statloom.ml.persistence import saved_pipeline
from statloom.plans.bookings.data import CATEGORICAL, HOTEL_BOOKINGS, LABEL, NUMERIC
from statloom.plans.bookings.models import (
    EXCLUDED_COLUMNS,
    cancellation_overfitting_study,
)
from statloom.plans.retail import refunds
from statloom.plans.retail.data import typed_lines
from statloom.studies.overfitting import load_pipeline
from tests.support import INF, NAN, assert_same_rows, read_pandas, collect_rows


@pytest.fixture(scope="module")
def visits(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"id": range(400), "x": rng.normal(size=400), "kind": rng.integers(0, 12, 400)}
    )
    return spark.createDataFrame(
        pdf.assign(label=(pdf.x + pdf.kind % 3 + rng.normal(size=400) > 1) * 1.0)
    )


def predict_probabilities(model, df):
    return model.transform(df).select("id", vector_to_array("probability")[1])


def test_encoder_matches_hand_computed_vectors(spark, both_plans):
    schema = "id int, `a.b` double, gone double, code int, _level string, unused string"
    train_rows = [
        (1, 1.0, None, 10, "b", None),
        (2, 3.0, NAN, 9, "b", None),
        *[(3, INF, None, None, "B", None)] * 2,
    ]
    encoder = TabularEncoder(
        numericCols=["a.b", "gone"],
        categoricalCols=["code", "unused", "_level"],
        outputCol="v",
    )
    model = encoder.fit(create_local_df(spark, train_rows, schema))
    feature_names = [
        "num__a.b",
        "num__gone",
        "cat__code_9",
        "cat__code_10",
        "cat___level_B",
        "cat___level_b",
    ]
    assert sorted(collect_rows(model.feature_names())) == list(enumerate(feature_names))

    encoded_df = model.transform(
        create_local_df(
            spark, [train_rows[0], (4,), (5, 4.0, 7.0, 11, "b ", "new")], schema
        )
    )
    assert encoded_df.columns == ["id", "a.b", "gone", "code", "_level", "unused", "v"]
    expected = [[-(2**0.5), 0, 0, 1, 0, 1], [0, 0, 1, 0, 1, 0], [8**0.5, 0, 0, 0, 0, 0]]
    np.testing.assert_allclose(
        [row.v.toArray() for row in sorted(encoded_df.collect())], expected
    )


def test_pipelines_round_trip_and_match_mllib(visits, tmp_path):
    logistic_pipeline("label", ["x"], ["kind"], c=0.5).save(str(tmp_path / "recipe"))
    pipeline = Pipeline.load(str(tmp_path / "recipe"))
    newton_model = pipeline.fit(visits)
    mllib_lr = LogisticRegression(
        regParam=1 / (0.5 * 400), standardization=False, tol=1e-12
    )
    for name, model in {
        "own": newton_model,
        "mixed": Pipeline(stages=[newton_model.stages[0], mllib_lr]).fit(
            visits.coalesce(1)
        ),
    }.items():
        model.save(str(tmp_path / name))
        reloaded = PipelineModel.load(str(tmp_path / name))
        assert_same_rows(
            predict_probabilities(reloaded, visits),
            predict_probabilities(newton_model, visits),
            0 if model is newton_model else 1e-4,
        )


def test_regularization_can_be_tuned_on_dense_and_sparse_vectors(visits):
    flags_df = visits.selectExpr(
        "label", "x", *(f"int(kind % {n} = 2) AS k{n}" for n in (3, 4, 5, 6))
    ).coalesce(2)
    vectors_df = VectorAssembler(
        inputCols=flags_df.columns[1:], outputCol="features"
    ).transform(flags_df)
    assert len({type(row.features) for row in vectors_df.collect()}) == 2
    logistic = NewtonLogistic()
    param_grid = ParamGridBuilder().addGrid(logistic.c, [1e-6, 1.0]).build()
    tuner = TrainValidationSplit(
        estimator=logistic,
        estimatorParamMaps=param_grid,
        evaluator=BinaryClassificationEvaluator(),
    )
    tuned_model = tuner.setSeed(1).fit(vectors_df)
    assert (
        tuned_model.bestModel.getC() == 1.0 and max(tuned_model.validationMetrics) > 0.8
    )
    with pytest.raises(ValueError, match="both classes"):
        logistic.fit(vectors_df.where("label = 1"))


def test_fit_converges_with_high_cardinality_features(spark):
    rng = np.random.default_rng(1)
    num_levels = 100_000
    pdf = pd.DataFrame(
        {"agent": np.r_[np.arange(num_levels), rng.zipf(1.3, 60_000) % num_levels]}
    )
    pdf = pdf.assign(town=rng.integers(0, 2_000, len(pdf)), x=rng.normal(size=len(pdf)))
    pdf["y"] = (
        pdf.x + pdf.agent % 3 + pdf.town % 2 + rng.logistic(size=len(pdf)) > 2
    ).astype(int)

    encoder, logistic = (
        logistic_pipeline("y", ["x"], ["agent", "town"])
        .fit(spark.createDataFrame(pdf))
        .stages
    )

    assert encoder.numFeatures == 1 + num_levels + 2_000
    weights = logistic.table.toPandas().sort_values("index").coefficient.to_numpy()
    x = pdf.x - pdf.x.mean()
    agent_idx = pdf.agent + 1
    town_idx = pdf.town + 1 + num_levels
    x = x / x.std(ddof=0)
    residuals = (
        1
        / (
            1
            + np.exp(
                -logistic.getIntercept()
                - weights[0] * x
                - weights[agent_idx]
                - weights[town_idx]
            )
        )
        - pdf.y
    )
    gradient = (
        np.r_[
            residuals @ x,
            np.bincount(pdf.agent, residuals),
            np.bincount(pdf.town, residuals),
        ]
        + weights
    )
    assert np.abs(np.r_[residuals.sum(), gradient]).max() < 1e-4


def test_large_preconditioner_can_be_inverted_after_fork():
    script = """
import subprocess, sys, numpy as np
from statloom.models.newton import _inverse
subprocess.run([sys.executable, "-V"], preexec_fn=lambda: None)
matrix = np.diag(np.logspace(0, 8, 128)) + 0.5
assert np.allclose(_inverse(matrix) @ matrix, np.eye(128))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=60,
    )


def test_refund_odds_ratios_converge_over_all_products(spark, disturbed, empty, store):
    coefficients = (
        refunds.refund_odds_ratios(spark, disturbed, store.root)
        .toPandas()
        .set_index("feature")
        .coefficient
    )
    lines_pdf = typed_lines(spark, disturbed).toPandas().dropna(subset="invoice")
    log_price = np.log(lines_pdf.price.where(lines_pdf.price > 0))
    centred = (log_price - log_price.mean()).fillna(0)
    scaled_price = (centred / centred.std(ddof=0)).to_numpy()
    levels = [
        f"cat__{name}_" + lines_pdf[name].fillna(lines_pdf[name].mode()[0])
        for name in refunds.CATEGORICAL
    ]

    intercept = saved_pipeline(store, refunds.MODEL_NAME).stages[1].getIntercept()
    margins = (
        intercept
        + coefficients["num__log_price"] * scaled_price
        + sum(coefficients[level].to_numpy() for level in levels)
    )
    residuals = 1 / (1 + np.exp(-margins)) - lines_pdf.invoice.str.startswith("R")
    gradient = pd.concat(
        [
            pd.Series({"num__log_price": residuals @ scaled_price}),
            *(residuals.groupby(level).sum() for level in levels),
        ]
    )
    assert set(gradient.index) == set(coefficients.index) and len(coefficients) > 128
    assert max(abs(residuals.sum()), (gradient + coefficients).abs().max()) < 1e-4
    assert refunds.refund_odds_ratios(spark, empty).isEmpty()


def dense_log_odds(
    pdf: pd.DataFrame, is_training: pd.Series, categorical_cols: tuple
) -> tuple[np.ndarray, int]:
    train_pdf = pdf[is_training]
    columns = [np.ones(len(pdf))]
    for name in NUMERIC:
        mean = train_pdf[name].mean()
        columns.append(
            (pdf[name].fillna(mean) - mean)
            / (train_pdf[name].fillna(mean).std(ddof=0) or 1)
        )
    for name in categorical_cols:
        imputed = pdf[name].fillna(train_pdf[name].mode()[0])
        columns += [imputed == level for level in train_pdf[name].dropna().unique()]
    x = np.array(columns, float).T
    x_train = x[is_training]
    y = train_pdf[LABEL]
    weights = np.zeros(len(columns))
    penalty = np.arange(len(columns)) > 0
    for _ in range(60):
        p = 1 / (1 + np.exp(-x_train @ weights))
        hessian = (x_train.T * p * (1 - p)) @ x_train + np.diag(penalty)
        weights -= np.linalg.solve(hessian, x_train.T @ (p - y) + penalty * weights) / 2
    return x @ weights, len(columns) - 1


def test_overfitting_study(spark, disturbed, empty, store):
    pdf = read_pandas(disturbed, HOTEL_BOOKINGS).replace({"adr": {INF: NAN, -INF: NAN}})
    pdf = pdf[pdf[LABEL].isin([0, 1])].drop_duplicates()
    is_training = pdf.arrival_date_year < pdf.arrival_date_year.max()
    expected = []
    for model_name, categorical_cols in {
        "base": CATEGORICAL,
        "wide": CATEGORICAL + EXCLUDED_COLUMNS,
    }.items():
        log_odds, num_features = dense_log_odds(pdf, is_training, categorical_cols)
        for split, mask in {"train": is_training, "test": ~is_training}.items():
            z = log_odds[mask]
            y = pdf[LABEL][mask].to_numpy() == 1
            auc = (np.sign(z[y, None] - z[~y]).mean() + 1) / 2
            expected.append(
                (
                    model_name,
                    split,
                    len(z),
                    num_features,
                    float(np.mean(np.logaddexp(0, z) - y * z)),
                    float(auc),
                )
            )

    assert_same_rows(
        cancellation_overfitting_study(spark, disturbed, store.root), expected, 1e-5
    )
    odds_ratios = store.read("wide_odds_ratios").toPandas().sort_values("sort_order")
    assert (
        len(odds_ratios) == num_features
        and odds_ratios.coefficient.is_monotonic_decreasing
    )
    assert store.read("confusion_matrices").groupBy().sum("n").first()[0] == 2 * len(z)
    bookings_df = HOTEL_BOOKINGS.read(spark, disturbed)
    assert (
        load_pipeline(store, "wide")
        .transform(bookings_df)
        .where("prediction IN (0, 1)")
        .count()
        == bookings_df.count()
    )
    assert cancellation_overfitting_study(spark, empty).isEmpty()
