"""Test whether extra categorical features improve a logistic model on out-of-time data or cause overfitting."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns, col, create_local_df
from statloom.ml import logistic_pipeline, pipeline_odds_ratios
from statloom.ml.persistence import save_pipeline, saved_pipeline
from statloom.models.logistic import odds_ratios
from statloom.operators.cleaning import drop_duplicates, filter_binary_labels
from statloom.operators.evaluation import binary_metrics, confusion_matrix, log_loss
from statloom.operators.sampling import class_sizes
from statloom.operators.shaping import union_all
from statloom.runtime import run_concurrently
from statloom.sources.schema import require_columns
from statloom.sources.store import ResultStore
from statloom.studies.base import Study

_SCORES_SCHEMA = "model string, weights bigint, part string, actual int, log_odds double, predicted int"


@dataclass(frozen=True)
class OverfittingStudy(Study):
    """Compare a ``base`` model out of time with a ``wide`` model that adds ``candidates`` as categorical features.

    Rows are deduplicated. Those whose ``period`` is before the latest form the ``train`` split, and all others the
    ``test`` split. Each model is saved under ``<name>_model`` as an MLlib ``PipelineModel`` that accepts raw rows.
    """

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    candidates: tuple[str, ...]
    period: str
    c: float = 1.0

    STEPS: ClassVar = {
        "prepare": (),
        "fit": ("prepare",),
        "evaluate": ("prepare", "fit"),
    }

    @property
    def categories(self) -> dict[str, tuple[str, ...]]:
        """The categorical columns of each model."""
        return {"base": self.categorical, "wide": (*self.categorical, *self.candidates)}

    def prepare(self, df: DataFrame, store: ResultStore) -> None:
        """Save the deduplicated labelled rows, with their train/test split in the ``part`` column."""
        columns = [self.label, *self.numeric, *self.categories["wide"]]
        require_columns(df, [*columns, self.period], "the overfitting study")
        labelled_df = filter_binary_labels(df, self.label)
        latest_period = labelled_df.agg(F.max(col(self.period))).first()[0]
        split_col = F.when(col(self.period) < F.lit(latest_period), "train").otherwise(
            "test"
        )
        store.write(
            "prepared",
            drop_duplicates(labelled_df).select(
                *quote_columns(columns), split_col.alias("part")
            ),
        )

    def fit(self, store: ResultStore) -> None:
        """Fit and save each model with its preprocessing, or save a marker if the training data lacks a class."""
        train_df = store.read("prepared").where("part = 'train'")
        has_both_classes = len(class_sizes(train_df, self.label)) == 2

        def train(name: str) -> None:
            pipeline = logistic_pipeline(
                self.label, self.numeric, self.categories[name], self.c
            )
            save_pipeline(
                pipeline.fit(train_df) if has_both_classes else None,
                store,
                f"{name}_model",
            )

        run_concurrently(
            store.spark, {name: partial(train, name) for name in self.categories}
        )

    def evaluate(self, store: ResultStore) -> None:
        """Reload the models and write their scores, train and test metrics, test confusion matrices and odds ratios."""
        loaded = run_concurrently(
            store.spark,
            {name: partial(load_pipeline, store, name) for name in self.categories},
        )
        models = {name: model for name, model in loaded.items() if model}
        score_dfs = [
            self._scores(name, model, store.read("prepared"))
            for name, model in models.items()
        ]
        scores_df = store.write(
            "scores",
            union_all([create_local_df(store.spark, [], _SCORES_SCHEMA), *score_dfs]),
        )

        def compute_metrics() -> DataFrame:
            keys = ["model", "part", "weights"]
            return log_loss(scores_df, "actual", "log_odds", keys).join(
                binary_metrics(scores_df, "actual", "log_odds", 0, keys), keys
            )

        def compute_odds_ratios(name: str) -> DataFrame:
            return (
                pipeline_odds_ratios(models[name])
                if name in models
                else odds_ratios(store.spark, None)
            )

        test_scores_df = scores_df.where("part = 'test'")
        store.write_all(
            {
                "metrics": compute_metrics,
                "confusion_matrices": partial(
                    confusion_matrix, test_scores_df, "actual", "predicted", ["model"]
                ),
                **{
                    f"{name}_odds_ratios": partial(compute_odds_ratios, name)
                    for name in self.categories
                },
            }
        )

    def _scores(self, name: str, model: PipelineModel, df: DataFrame) -> DataFrame:
        return model.transform(df).select(
            F.lit(name).alias("model"),
            F.lit(model.stages[0].numFeatures).alias("weights"),
            "part",
            col(self.label).cast("int").alias("actual"),
            vector_to_array(F.col("rawPrediction"))[1].alias("log_odds"),
            F.col("prediction").cast("int").alias("predicted"),
        )


def load_pipeline(store: ResultStore, name: str) -> PipelineModel | None:
    """Load the study's ``base`` or ``wide`` model, or return None if its training data lacked a class."""
    return saved_pipeline(store, f"{name}_model")
