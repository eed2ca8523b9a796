"""Scoring, evaluation and SHAP explanations for a pretrained complaint model stored as a table of trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.models.boosting import BoostedTrees
from statloom.models.early_stopping import learning_curve
from statloom.models.ensemble import TREE_SCHEMA, TreeEnsemble
from statloom.models.shapley import shap_importance, shap_values
from statloom.operators.evaluation import (
    approx_roc_auc,
    binary_metrics,
    classification_report,
)
from statloom.plans.customers.data import (
    CAMPAIGN_CUSTOMERS,
    LABEL,
    read_labelled_customers,
)
from statloom.runtime import spread
from statloom.sources.tables import Table

COMPLAINT_TREES = Table("complaint_trees", TREE_SCHEMA)


def _model(spark: SparkSession, source: str) -> TreeEnsemble:
    return TreeEnsemble.from_table(COMPLAINT_TREES.read(spark, source))


def _score_labelled_customers(spark: SparkSession, source: str) -> DataFrame:
    return _model(spark, source).score(read_labelled_customers(spark, source))


def complaint_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's log-odds, probability and predicted class from the raw feature values."""
    scored = _model(spark, source).score(CAMPAIGN_CUSTOMERS.read(spark, source))
    return scored.select("id", "margin", "probability", "predicted")


def complaint_model_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the model's confusion matrix counts, accuracy, precision, recall, F1 and exact ROC AUC."""
    return binary_metrics(
        _score_labelled_customers(spark, source), LABEL, "margin", threshold=0.0
    )


def approx_complaint_auc(spark: SparkSession, source: str) -> DataFrame:
    """Approximate the model's ROC AUC to within 0.005, without ranking the scores."""
    return approx_roc_auc(_score_labelled_customers(spark, source), LABEL, "margin")


def complaint_classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the model's precision, recall and F1 per class, with accuracy and averages."""
    return classification_report(
        _score_labelled_customers(spark, source), LABEL, "predicted"
    )


def complaint_model_learning_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute log-loss on the labelled customers after each boosting round, to help choose the number of trees."""
    model = _model(spark, source)
    return learning_curve(
        BoostedTrees(model),
        read_labelled_customers(spark, source),
        LABEL,
        model.features,
    )


def complaint_shap_values(spark: SparkSession, source: str) -> DataFrame:
    """Compute SHAP values per customer and feature, on the log-odds scale."""
    return shap_values(
        _model(spark, source),
        spread(CAMPAIGN_CUSTOMERS.read(spark, source)),
        keep=["id"],
    )


def complaint_shap_importance(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 features by mean absolute SHAP value."""
    return shap_importance(complaint_shap_values(spark, source)).drop("mean_shap")


JOBS = (
    complaint_model_scores,
    complaint_model_metrics,
    approx_complaint_auc,
    complaint_classification_report,
    complaint_model_learning_curve,
    complaint_shap_values,
    complaint_shap_importance,
)
