"""Least-squares regression and diagnostics. Fitting takes a single pass over the table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.frames import col, create_local_df
from statloom.functions.distributions import f_p_value
from statloom.functions.labels import SIGNIFICANT_ALPHA
from statloom.functions.numbers import weighted_sum
from statloom.operators.features import GapFiller, IndicatorEncoder
from statloom.operators.moments import (
    SINGULARITY_TOLERANCE,
    Moments,
    solve_least_squares,
    compute_moments,
)
from statloom.operators.normality import ks_normality
from statloom.runtime import run_concurrently

# Conventional variance inflation factor (VIF) threshold above which a feature is considered collinear.
VIF_LIMIT = 10.0

_DIAGNOSTICS_SCHEMA = (
    "n bigint, ks_d double, lm double, f_value double, df bigint, max_vif double"
)


@dataclass(frozen=True)
class Design:
    """Design matrix terms: numeric columns, then one-hot encoded categoricals with the first level dropped."""

    numeric: list[str]
    indicators: IndicatorEncoder

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()
    ) -> Design:
        """Learn the levels of the categorical columns."""
        return cls(
            list(numeric), IndicatorEncoder.fit(df, categorical, drop_first=True)
        )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Design:
        """Restore a design from the output of ``dataclasses.asdict``."""
        return cls(data["numeric"], IndicatorEncoder(**data["indicators"]))

    def names(self) -> list[str]:
        """Return the term names."""
        return [*self.numeric, *self.indicators.names()]

    def columns(self) -> list[Column]:
        """Return a column expression for each term."""
        return [*map(col, self.numeric), *self.indicators.flags()]


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one slope per term."""

    design: Design
    intercept: float
    slopes: list[float]

    @classmethod
    def through_means(
        cls, design: Design, slopes: np.ndarray, moments: Moments
    ) -> LinearModel:
        """Build a model, deriving the intercept from the means. The last column of ``moments`` is the target."""
        return cls(
            design,
            float(moments.mean[-1] - moments.mean[:-1] @ slopes),
            slopes.tolist(),
        )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> LinearModel:
        """Restore a model from the output of ``dataclasses.asdict``."""
        return cls(Design.from_dict(data["design"]), data["intercept"], data["slopes"])

    def prediction(self) -> Column:
        """Return the prediction expression, on the scale of the training target."""
        return weighted_sum(self.design.columns(), self.slopes, self.intercept)


def fit_ols(df: DataFrame, target: str, design: Design) -> LinearModel | None:
    """Fit ordinary least squares with an intercept on complete rows, or return None if there are none.

    If terms are collinear, return the solution whose slopes have the minimum Euclidean norm.
    """
    moments = compute_moments(df, [*design.columns(), col(target)])
    return moments and LinearModel.through_means(
        design, _regress_last_column(moments.covariance)[0], moments
    )


def _regress_last_column(cross_products: np.ndarray) -> tuple[np.ndarray, int, float]:
    """Regress the last column on the others and return the slopes, rank and unexplained fraction (1 - R^2)."""
    slopes, rank = solve_least_squares(
        cross_products[:-1, :-1], cross_products[:-1, -1]
    )
    total = cross_products[-1, -1]
    unexplained = 1 - slopes @ cross_products[:-1, -1] / total if total > 0 else 0.0
    return (
        slopes,
        rank,
        (
            float(unexplained)
            if unexplained > SINGULARITY_TOLERANCE * len(cross_products)
            else 0.0
        ),
    )


def predict(model: LinearModel | None, df: DataFrame) -> DataFrame:
    """Add a ``predicted`` column, which is null if ``model`` is None."""
    return df.withColumn(
        "predicted", model.prediction() if model else F.lit(None).cast("double")
    )


def coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return a DataFrame with the ``intercept`` and the coefficient of each term."""
    rows = (
        [("intercept", model.intercept), *zip(model.design.names(), model.slopes)]
        if model
        else []
    )
    return create_local_df(spark, rows, "term string, coefficient double")


def selected_coefficients(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return the non-zero coefficients (the terms selected by Lasso) in descending order."""
    slopes = zip(model.design.names(), model.slopes) if model else []
    selected = sorted(
        ((term, slope) for term, slope in slopes if slope),
        key=lambda pair: (-pair[1], pair[0]),
    )
    rows = [(*pair, position) for position, pair in enumerate(selected, 1)]
    return create_local_df(
        spark, rows, "term string, coefficient double, sort_order int"
    )


def _variance_inflation_factors(cross_products: np.ndarray) -> list[float | None]:
    """Return each column's VIF: infinite if it is perfectly collinear, None if its sum of squares is zero."""
    vifs = []
    for index in range(len(cross_products)):
        order = [
            *(other for other in range(len(cross_products)) if other != index),
            index,
        ]
        unexplained = _regress_last_column(cross_products[np.ix_(order, order)])[2]
        vifs.append(
            None
            if cross_products[index, index] == 0
            else 1 / unexplained if unexplained else np.inf
        )
    return vifs


def variance_inflation(
    df: DataFrame,
    features: Sequence[str],
    threshold: float = VIF_LIMIT,
    centered: bool = False,
) -> DataFrame:
    """Compute the VIF of each mean-imputed feature and flag values above ``threshold`` as ``too_high``.

    The regressions have no intercept unless ``centered`` is set. A perfectly collinear feature has a null
    ``vif`` and is flagged. For an all-zero or all-missing feature, both ``vif`` and ``too_high`` are null.
    """
    imputed_df = GapFiller.fit(df, mean=features).transform(df)
    moments = compute_moments(
        imputed_df, [F.zeroifnull(col(name)) for name in features]
    )
    vifs = (
        _variance_inflation_factors(moments.covariance if centered else moments.raw)
        if moments
        else [None] * len(features)
    )
    rows = [
        (name, None if vif == np.inf else vif, None if vif is None else vif > threshold)
        for name, vif in zip(features, vifs)
    ]
    return create_local_df(
        df.sparkSession, rows, "feature string, vif double, too_high boolean"
    )


def regression_diagnostics(df: DataFrame, target: str, design: Design) -> DataFrame:
    """Return one row of OLS diagnostics for residual normality, heteroscedasticity and multicollinearity.

    ``ks_d`` is the Kolmogorov-Smirnov statistic of the standardised residuals. ``lm``, ``f_value`` and ``f_p``
    are the Breusch-Pagan test results, and ``max_vif`` is the largest uncentred variance inflation factor.
    """
    moments = compute_moments(df, [*design.columns(), col(target)])
    row = (
        _compute_diagnostics(df, target, design, moments)
        if moments
        else (0, None, None, None, None, None)
    )
    return (
        create_local_df(df.sparkSession, [row], _DIAGNOSTICS_SCHEMA)
        .withColumn("f_p", f_p_value("f_value", "df", F.col("n") - F.col("df") - 1))
        .select("n", "ks_d", "lm", "f_value", "f_p", "max_vif")
        .withColumns(
            {
                "unequal_spread": F.col("f_p") < SIGNIFICANT_ALPHA,
                "collinear": F.col("max_vif") > VIF_LIMIT,
            }
        )
    )


def _compute_diagnostics(
    df: DataFrame, target: str, design: Design, moments: Moments
) -> tuple:
    n = int(moments.n)
    largest = max(
        (vif for vif in _variance_inflation_factors(moments.raw[:-1, :-1]) if vif),
        default=np.inf,
    )
    max_vif = None if largest == np.inf else largest
    slopes, _, unexplained = _regress_last_column(moments.covariance)
    if not unexplained:
        return n, None, None, None, None, max_vif

    residual = (
        col(target) - LinearModel.through_means(design, slopes, moments).prediction()
    )
    results = run_concurrently(
        df.sparkSession,
        {
            "normality": lambda: ks_normality(
                df.select(residual.alias("residual")), ["residual"]
            ).first(),
            "spread": lambda: compute_moments(
                df, [*design.columns(), residual * residual]
            ),
        },
    )
    auxiliary_moments = results["spread"]
    _, rank, unexplained = _regress_last_column(auxiliary_moments.covariance)
    has_variance = (
        auxiliary_moments.covariance[-1, -1]
        > (SINGULARITY_TOLERANCE * auxiliary_moments.mean[-1]) ** 2
    )
    lm = n * (1 - unexplained) if has_variance else None
    is_testable = has_variance and rank and unexplained and n > rank + 1
    f_value = (
        (1 - unexplained) / rank / (unexplained / (n - rank - 1))
        if is_testable
        else None
    )
    return n, results["normality"].ks_d, lm, f_value, rank, max_vif
