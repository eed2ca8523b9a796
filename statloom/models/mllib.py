"""Adapter for comparing any probabilistic MLlib classifier with this package's learners."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models.training import TrainingSet, to_feature_expressions
from statloom.runtime import limit, materialize

# Training rows per partition. The partition count depends only on the data, never on the cluster size.
_MIN_ROWS_PER_PARTITION = 3_000
_LARGEST_PARTITION = 250_000
_SMALL_PARTITION_COUNT = 8


@dataclass(frozen=True)
class MllibModel:
    """A trained MLlib classifier whose feature vector is ordered by feature name."""

    model: Model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MllibModel:
        """Load a model written by ``save``."""
        return cls(DefaultParamsReader.loadParamsInstance(path, spark))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model in MLlib's format."""
        self.model.save(path)

    def predict(
        self,
        df: DataFrame,
        features: Sequence[str] | Mapping[str, Column],
        output_col: str,
    ) -> DataFrame:
        """Add the class 1 probability as ``output_col``. Null features become 0 because vectors cannot hold nulls."""
        num_nodes = getattr(self.model, "totalNumNodes", None) or getattr(
            self.model, "numNodes", 0
        )
        if num_nodes > (max_nodes := limit(df.sparkSession, "classifierNodes")):
            raise ValueError(
                f"The model has {num_nodes} nodes, more than {max_nodes}. Lower its depth or training rows."
            )
        values = [
            F.coalesce(value, F.lit(0.0))
            for _, value in sorted(to_feature_expressions(features).items())
        ]
        features_df = df.select(
            F.struct("*").alias("row"),
            array_to_vector(F.array(values)).alias("features"),
        )
        scored_row = F.col("row").withField(
            output_col, vector_to_array(F.col("probability"))[1]
        )
        return (
            self.model.transform(features_df)
            .withColumn("row", scored_row)
            .select("row.*")
        )


@dataclass(frozen=True)
class MllibLearner:
    """A learner wrapping an MLlib classifier with default column names. Sample weights are passed if supported."""

    estimator: Estimator

    def fit(self, training: TrainingSet) -> MllibModel:
        """Train on all rows."""
        num_rows = training.size
        num_partitions = max(
            num_rows // _LARGEST_PARTITION,
            min(num_rows // _MIN_ROWS_PER_PARTITION, _SMALL_PARTITION_COUNT),
            1,
        )
        # MLlib sampling depends on partitioning and row order. Making both deterministic gives the same model for
        # a seed regardless of input layout, and lets a lost partition be recomputed identically.
        partitioned_df = (
            training.in_units()
            .rows.repartition(num_partitions, "ticket")
            .sortWithinPartitions("ticket")
        )
        vector = array_to_vector(F.array(training.feature_columns)).alias("features")
        weight_params = (
            {self.estimator.weightCol: "weight"}
            if self.estimator.hasParam("weightCol")
            else {}
        )
        train_df = materialize(
            partitioned_df.select(vector, F.col("target").alias("label"), "weight")
        )
        return MllibModel(self.estimator.fit(train_df, weight_params))
