"""Training data for tree models, and the interfaces shared by learners and trained models."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.frames import col
from statloom.functions.hashing import row_hash
from statloom.operators.batches import require_complete
from statloom.runtime import task_count
from statloom.sources.scratch import stash

_NON_FEATURE_COLUMNS = ("ticket", "target", "weight")
_LARGEST_PARTITION = 1_000_000
# The widest integer, in bits, that a double represents exactly.
_RANDOM_KEY_BITS = 53


class TrainingBlock(NamedTuple):
    """A batch of training rows. ``tickets`` holds the random key that seeds all random draws for each row."""

    tickets: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> TrainingBlock:
        """Create a view of a matrix that has the column layout of ``TrainingSet.rows``."""
        random_keys, target, weight = require_complete(matrix).T[
            : len(_NON_FEATURE_COLUMNS)
        ]
        return cls(
            random_keys.astype(np.uint64),
            target,
            weight,
            matrix[:, len(_NON_FEATURE_COLUMNS) :],
        )


@dataclass(frozen=True)
class TrainingSet:
    """A materialised table of random key (``ticket``), target, weight and the ``features``, sorted by name.

    Regularised learners count a row with weight ``unit`` as one observation.
    """

    rows: DataFrame
    features: list[str]
    size: int
    unit: float = 1.0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        target: str | Column,
        features: Sequence[str] | Mapping[str, Column],
        weight: str | Column | None = None,
        key: Sequence[str] | None = None,
        unit: float = 1.0,
    ) -> TrainingSet:
        """Build a training set from features given as column names or named expressions.

        Features must have no missing values, and weights must be positive. Rows with the same ``key`` (all columns
        by default) are drawn into a bootstrap sample together.
        """
        feature_exprs = dict(sorted(to_feature_expressions(features).items()))
        random_key = F.shiftrightunsigned(
            row_hash(key or df.columns, "training"), 64 - _RANDOM_KEY_BITS
        )
        columns = [
            random_key,
            col(target),
            F.lit(1) if weight is None else col(weight),
            *feature_exprs.values(),
        ]
        names = [
            *_NON_FEATURE_COLUMNS,
            *(f"x{index}" for index in range(len(feature_exprs))),
        ]
        train_df = stash(
            df.select([column.cast("double") for column in columns]).toDF(*names)
        )
        return cls(train_df, list(feature_exprs), train_df.count(), unit)

    @property
    def feature_columns(self) -> list[str]:
        """The names of the feature columns in ``rows``."""
        return self.rows.columns[len(_NON_FEATURE_COLUMNS) :]

    def in_units(self) -> TrainingSet:
        """Return a copy with the weights rescaled so that ``unit`` is 1."""
        return replace(
            self,
            rows=self.rows.withColumn("weight", F.col("weight") / self.unit),
            unit=1.0,
        )

    def split(self, share: float) -> tuple[TrainingSet, TrainingSet]:
        """Split into (training, holdout) sets, holding out about ``share`` of the rows.

        Rows with the same key stay in the same set.
        """
        is_holdout = F.col("ticket") < share * 2.0**_RANDOM_KEY_BITS
        holdout_df = self.rows.where(is_holdout)
        train_df = self.rows.where(~is_holdout)
        holdout_size = holdout_df.count()
        return replace(self, rows=train_df, size=self.size - holdout_size), replace(
            self, rows=holdout_df, size=holdout_size
        )

    def dealt(self, min_rows_per_task: int) -> DataFrame:
        """Repartition evenly: one partition per core given enough rows, and more if needed to cap partition size."""
        parallelism = min(
            self.size // min_rows_per_task, task_count(self.rows.sparkSession)
        )
        return self.rows.repartition(
            max(2, parallelism, math.ceil(self.size / _LARGEST_PARTITION))
        )


def to_feature_expressions(
    features: Sequence[str] | Mapping[str, Column],
) -> Mapping[str, Column]:
    """Return a mapping from feature name to expression, resolving plain names to columns."""
    return (
        features
        if isinstance(features, Mapping)
        else {name: col(name) for name in features}
    )


class Predictor(Protocol):
    """A trained model. For a 0/1 target, it predicts the probability of class 1."""

    def predict(
        self, df: DataFrame, features: Sequence[str] | Mapping[str, Column], name: str
    ) -> DataFrame:
        """Return ``df`` with the predictions in the column ``name``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Predictor:
        """Load a model written by ``save``."""


class Learner(Protocol):
    """An estimator that holds the hyperparameters for one model type."""

    def fit(self, training: TrainingSet) -> Predictor:
        """Train on all rows of a non-empty training set."""
