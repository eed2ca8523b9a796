"""L2-regularised logistic regression as a pipeline stage, for feature vectors of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.frames import col
from statloom.functions.numbers import sigmoid
from statloom.ml.encoder import TabularEncoder
from statloom.ml.persistence import TableModel
from statloom.models.newton import SparseRows, fit_weights, build_sparse_rows
from statloom.operators.groups import number_rows


class _LogisticParams(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
):
    c = Param(
        Params._dummy(),
        "c",
        "weight of the summed log-loss against the penalty",
        TypeConverters.toFloat,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(c=1.0)

    def getC(self) -> float:
        return self.getOrDefault(self.c)


class NewtonLogistic(
    Estimator, _LogisticParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Minimises ``c * sum(log_loss) + 0.5 * sum(weights ** 2)``. The intercept is not regularised.

    Labels must be 0 or 1, and both classes must be present. See ``statloom.models.newton`` for the solver.
    """

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NewtonLogisticModel:
        features_col = self.getFeaturesCol()
        num_attrs = (
            dataset.schema[features_col].metadata.get("ml_attr", {}).get("num_attrs")
        )
        num_features = num_attrs or sum(
            len(row[0]) for row in dataset.select(col(features_col)).head(1)
        )
        labelled_df = dataset.select(
            col(self.getLabelCol()).cast("double"), F.unwrap_udt(col(features_col))
        ).toDF("y", "x")
        solution = fit_weights(
            labelled_df, _to_labelled_rows, num_features, self.getC()
        )
        if solution is None:
            raise ValueError("A logistic regression needs rows of both classes.")
        coefficients = pa.table(
            {
                "index": np.arange(num_features, dtype=np.int32),
                "coefficient": solution[1:],
            }
        )
        model = NewtonLogisticModel(
            dataset.sparkSession.createDataFrame(coefficients), intercept=solution[0]
        )
        return self._copyValues(model._resetUid(self.uid))


class NewtonLogisticModel(TableModel, _LogisticParams):
    """A fitted ``NewtonLogistic``. ``table`` stores the ``coefficient`` for each feature ``index``.

    Adds the columns that MLlib evaluators expect: per-class log-odds, per-class probabilities and the prediction.
    """

    intercept = Param(
        Params._dummy(),
        "intercept",
        "log-odds of class 1 for a zero vector",
        TypeConverters.toFloat,
    )

    def getIntercept(self) -> float:
        return self.getOrDefault(self.intercept)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Fitting already verified that the coefficient vector is small enough to broadcast.
        sorted_coefficients = (
            self.table.toArrow().sort_by("index")["coefficient"].to_numpy()
        )
        bc_coefficients = dataset.sparkSession.sparkContext.broadcast(
            sorted_coefficients
        )
        intercept = self.getIntercept()

        def log_odds(vectors):
            row_indices, feature_indices, values = _entries(vectors)
            return pa.array(
                np.bincount(
                    row_indices,
                    values * bc_coefficients.value[feature_indices],
                    len(vectors),
                )
                + intercept
            )

        margin = F.arrow_udf(log_odds, "double")(
            F.unwrap_udt(col(self.getFeaturesCol()))
        )
        return dataset.withColumns(
            {
                self.getRawPredictionCol(): array_to_vector(F.array(-margin, margin)),
                self.getProbabilityCol(): array_to_vector(
                    F.array(sigmoid(-margin), sigmoid(margin))
                ),
                self.getPredictionCol(): (margin > 0).cast("double"),
            }
        )


def logistic_pipeline(
    label: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    c: float = 1.0,
) -> Pipeline:
    """Build a pipeline that encodes raw columns and fits a logistic regression."""
    encoder = TabularEncoder(
        numericCols=list(numeric_cols), categoricalCols=list(categorical_cols)
    )
    return Pipeline(stages=[encoder, NewtonLogistic(labelCol=label, c=c)])


def pipeline_odds_ratios(pipeline_model: PipelineModel) -> DataFrame:
    """Return the odds ratio of each feature in a fitted ``logistic_pipeline``, ranked from highest to lowest."""
    encoder, logistic = pipeline_model.stages
    effects_df = (
        encoder.feature_names()
        .join(logistic.table, "index")
        .selectExpr(
            "feature",
            "coefficient",
            "exp(coefficient) AS odds_ratio",
            "if(coefficient > 0, 'increases', 'reduces') AS effect",
        )
    )
    return number_rows(effects_df, [F.desc("coefficient"), "feature"])


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse or dense vectors to COO format: the row index, feature index and value of each stored entry."""
    values = vectors.field("values")
    indices = vectors.field("indices")
    lengths = pc.list_value_length(values).to_numpy()
    row_indices = np.arange(len(vectors)).repeat(lengths)
    feature_indices = (
        np.arange(len(row_indices)) - (lengths.cumsum() - lengths)[row_indices]
    )
    feature_indices[indices.is_valid().to_numpy(zero_copy_only=False)[row_indices]] = (
        indices.flatten().to_numpy()
    )
    return row_indices, feature_indices, values.flatten().to_numpy()


def _to_labelled_rows(batch: pa.RecordBatch) -> SparseRows:
    return build_sparse_rows(
        batch["y"].to_numpy(zero_copy_only=False), *_entries(batch["x"])
    )
