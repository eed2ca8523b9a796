"""L2-regularised logistic regression, bundled with its fitted preprocessing."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.frames import quote_columns, col, create_local_df
from statloom.functions.labels import recode
from statloom.functions.numbers import sigmoid, weighted_sum
from statloom.models.newton import SparseRows, fit_weights, build_sparse_rows
from statloom.operators.batches import select_matrix_columns, to_matrix
from statloom.operators.cleaning import filter_binary_labels
from statloom.operators.features import FeatureEncoder
from statloom.sources.store import ResultStore


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with an intercept and one weight per encoded feature."""

    encoder: FeatureEncoder
    intercept: float
    weights: list[float]

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> LogisticModel:
        """Restore a model from the output of ``dataclasses.asdict``."""
        return cls(
            FeatureEncoder.from_dict(data["encoder"]),
            data["intercept"],
            data["weights"],
        )

    def log_odds(self, df: DataFrame) -> Column:
        """Return the log-odds of class 1 for the raw rows of ``df``. Levels unseen in training contribute zero."""
        weights = iter(self.weights)
        imputed = self.encoder.filler.filled(df)
        scaled = [
            F.zeroifnull(value)
            for value in self.encoder.scaler.scores(imputed).values()
        ]
        margin = weighted_sum(scaled, [next(weights) for _ in scaled], self.intercept)
        for name, levels in self.encoder.indicators.levels.items():
            if levels:
                margin += F.zeroifnull(
                    recode(imputed[name], dict(zip(levels, weights)))
                )
        return margin


def fit_logistic(
    df: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    c: float = 1.0,
) -> LogisticModel | None:
    """Fit a model by minimising ``c * sum(log_loss) + sum(weights**2) / 2``. The intercept is not penalised.

    Rows whose label is not 0 or 1 are ignored. Return None if either class is missing, and raise
    ``ArithmeticError`` if the fit does not converge. For high-cardinality categoricals, use the same solver through
    ``statloom.ml.logistic_pipeline``.
    """
    train_df = filter_binary_labels(df, label).select(
        quote_columns([label, *numeric, *categorical])
    )
    encoder = FeatureEncoder.fit(train_df, numeric, categorical)
    column_levels = {
        name: levels for name, levels in encoder.indicators.levels.items() if levels
    }
    # Pass categoricals as level indices, without expanding them into one-hot columns.
    codes = [
        recode(name, {level: index for index, level in enumerate(levels)})
        for name, levels in column_levels.items()
    ]
    columns = [col(label), *(F.zeroifnull(col(name)) for name in numeric), *codes]
    cardinalities = [len(levels) for levels in column_levels.values()]

    matrix_df = select_matrix_columns(encoder.prepare(train_df), columns)
    solution = fit_weights(
        matrix_df,
        partial(_entries, numbers=len(numeric), widths=cardinalities),
        len(encoder.names()),
        c,
    )
    return (
        None
        if solution is None
        else LogisticModel(encoder, float(solution[0]), solution[1:].tolist())
    )


def _entries(batch: pa.RecordBatch, numbers: int, widths: list[int]) -> SparseRows:
    """Build sparse rows from a label, ``numbers`` numeric columns and category codes with cardinalities ``widths``."""
    labels, scaled, codes = np.split(to_matrix(batch.columns), [1, numbers + 1], axis=1)
    feature_indices = np.c_[
        np.broadcast_to(np.arange(numbers), scaled.shape),
        codes + np.cumsum([numbers, *widths])[:-1],
    ]
    row_indices = np.arange(len(batch)).repeat(feature_indices.shape[1])
    return build_sparse_rows(
        labels[:, 0],
        row_indices,
        feature_indices.ravel(),
        np.c_[scaled, np.ones_like(codes)].ravel(),
    )


def load_logistic(store: ResultStore, name: str) -> LogisticModel | None:
    """Load a model saved as JSON, or return None if training produced no model."""
    data = store.read_json(name)
    return data and LogisticModel.from_dict(data)


def score(model: LogisticModel | None, df: DataFrame) -> DataFrame:
    """Add class 1 ``probability`` and ``predicted`` to raw batch or streaming rows. Return no rows without a model."""
    probability = sigmoid(model.log_odds(df)) if model else F.lit(None).cast("double")
    scored_df = df.where(F.lit(model is not None)).withColumn(
        "probability", probability
    )
    return scored_df.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


def odds_ratios(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return each feature's coefficient and odds ratio, ranked by descending coefficient."""
    pairs = (
        sorted(
            zip(model.encoder.names(), model.weights),
            key=lambda pair: (-pair[1], pair[0]),
        )
        if model
        else []
    )
    rows = [
        (
            feature,
            weight,
            math.exp(weight),
            "increases" if weight > 0 else "reduces",
            position,
        )
        for position, (feature, weight) in enumerate(pairs, 1)
    ]
    schema = "feature string, coefficient double, odds_ratio double, effect string, sort_order int"
    return create_local_df(spark, rows, schema)
