"""Test least squares and Lasso against NumPy reference solutions computed from row-level data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from statloom.frames import create_local_df
from statloom.models.linear import (
    Design,
    fit_ols,
    predict,
    regression_diagnostics,
    variance_inflation,
)
from statloom.plans.bookings.data import NUMERIC, booking_dedup
from statloom.plans.bookings.profile import booking_variance_inflation
from statloom.plans.houses.data import HOUSE_SALES, PRICE_STUDY
from tests.support import INF, NAN, assert_same_rows, read_pandas, collect_rows

SIX_ROWS = [(1, 2, 5), (2, 1, 4), (3, 4, 11), (4, 3, 10), (5, 6, 18), (6, 5, 15)]
CATEGORICAL_COLUMNS = list(PRICE_STUDY.coded)


@pytest.fixture
def six(spark):
    return create_local_df(spark, SIX_ROWS, "x1 int, x2 int, y int")


@pytest.fixture(scope="module")
def sales(disturbed) -> pd.DataFrame:
    pdf = read_pandas(disturbed, HOUSE_SALES).replace([INF, -INF], NAN)
    return pdf.dropna(subset=pdf.columns.difference(["id", "sale_date", "zipcode"]))


def encode_dummies(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.get_dummies(
        pdf.astype(dict.fromkeys(CATEGORICAL_COLUMNS, int)),
        columns=CATEGORICAL_COLUMNS,
        drop_first=True,
    ).astype(float)


def least_squares(x, y) -> tuple[float, np.ndarray]:
    x, y = np.asarray(x, float), np.asarray(y, float)
    slopes = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    return y.mean() - x.mean(axis=0) @ slopes, slopes


def variance_inflation_factors(x: np.ndarray) -> list[float]:
    regressions = ((x[:, j], np.delete(x, j, axis=1)) for j in range(x.shape[1]))
    return [
        y @ y / np.sum((y - predictors @ np.linalg.lstsq(predictors, y)[0]) ** 2)
        for y, predictors in regressions
    ]


def assert_lasso_optimal(x, y, slopes, alpha):
    """Assert that the slopes satisfy the Lasso KKT conditions.

    The absolute covariance with the residual equals alpha for active features and is at most alpha for the rest.
    """
    x = np.asarray(x - x.mean())
    y = np.asarray(y - y.mean())
    slopes = np.asarray(slopes)
    residual_cov = x.T @ (y - x @ slopes) / len(y)
    np.testing.assert_allclose(
        residual_cov[slopes != 0], alpha * np.sign(slopes[slopes != 0]), rtol=1e-5
    )
    assert np.abs(residual_cov).max() <= alpha * (1 + 1e-5)


def test_ols_and_vif_match_known_values(six):
    model = fit_ols(six, "y", Design.fit(six, ["x1", "x2"]))
    assert [model.intercept, *model.slopes] == pytest.approx(
        [0, 2 / 3, 7 / 3], abs=1e-9
    )
    assert_same_rows(
        variance_inflation(six, ["x1", "x2"]),
        [(x, 15.420857, True) for x in ("x1", "x2")],
    )
    assert variance_inflation(
        six, ["x1", "x2"], centered=True
    ).first().vif == pytest.approx(3.190104)


def test_collinear_terms(six):
    df = six.selectExpr(
        "*",
        "1000 * x1 - x2 AS mix",
        "0.1D AS constant",
        "0 AS zero",
        "int(NULL) AS empty",
    )
    terms = ["x1", "x2", "mix", "constant"]
    model = fit_ols(df, "y", Design.fit(df, terms))
    pdf = df.toPandas()
    assert model.slopes == pytest.approx(least_squares(pdf[terms], pdf.y)[1], abs=1e-8)
    vifs = {
        row[0]: row[1:]
        for row in collect_rows(variance_inflation(df, [*terms, "zero", "empty"]))
    }
    assert vifs["mix"] == (None, True) and vifs["zero"] == vifs["empty"] == (None, None)
    assert vifs["constant"][0] == pytest.approx(
        variance_inflation_factors(pdf[["constant", "x1", "x2"]].to_numpy())[0]
    )


def test_residual_diagnostics_are_null_for_perfect_fit(six):
    df = six.selectExpr("x1", "0.3D * x1 + 0.1D AS y")
    assert collect_rows(regression_diagnostics(df, "y", Design.fit(df, ["x1"]))) == [
        (6, *[None] * 4, 1.0, None, False)
    ]


def test_fit_ols_raises_on_missing_values(spark):
    df = create_local_df(spark, [(1, 1), (None, 2)], "x int, y int")
    with pytest.raises(Exception, match="Drop or fill"):
        fit_ols(df, "y", Design.fit(df, ["x"]))


def coordinate_descent(
    x: np.ndarray, y: np.ndarray, alpha: float
) -> tuple[float, np.ndarray]:
    centered = x - x.mean(axis=0)
    slopes = np.zeros(x.shape[1])
    gram = centered.T @ centered / len(y)
    target_cov = centered.T @ y / len(y)
    for _ in range(3000):
        for j in np.flatnonzero(np.diag(gram) > 1e-20):
            partial_residual_cov = (
                target_cov[j] - gram[j] @ slopes + gram[j, j] * slopes[j]
            )
            slopes[j] = (
                math.copysign(
                    max(abs(partial_residual_cov) - alpha, 0), partial_residual_cov
                )
                / gram[j, j]
            )
    return y.mean() - x.mean(axis=0) @ slopes, slopes


def test_booking_variance_inflation(spark, disturbed):
    features = booking_dedup(spark, disturbed).select(*NUMERIC).toPandas()
    vifs = variance_inflation_factors(features.fillna(features.mean()).to_numpy())
    expected = [(name, vif, bool(vif > 10)) for name, vif in zip(NUMERIC, vifs)]
    assert_same_rows(booking_variance_inflation(spark, disturbed), expected)
