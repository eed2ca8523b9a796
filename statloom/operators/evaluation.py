"""Regression and classification metrics. Use ``by`` to evaluate several models in one pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import (
    quote_columns,
    any_of,
    col,
    collect_at_most,
    literal_array,
    create_local_df,
)
from statloom.functions.numbers import ratio_or_zero
from statloom.operators.batches import to_matrix
from statloom.operators.cleaning import drop_missing, filter_binary_labels
from statloom.operators.groups import (
    PRECEDING_COUNT_COL,
    ROW_COUNT_COL,
    GroupedTable,
    tally,
)
from statloom.operators.shaping import VALUE_COL, stack_numbers, add_empty_column_rows
from statloom.runtime import limit, materialize
from statloom.sources.scratch import TempFolder

# Score buckets per unit of log(1 + |score|). The full double range maps to fewer than 400,000 buckets.
_BUCKETS_PER_UNIT = 256
# Maximum number of buckets split per refinement pass, and the number of sub-buckets for each.
_SUBDIVIDED_AT_ONCE, _PARTS = 32, 1024


def with_residuals(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Add a ``residual`` column, computed as actual minus predicted."""
    return df.withColumn("residual", col(actual) - col(predicted))


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, R squared (null for a constant target), MAE and RMSE."""
    target = col(actual)
    error = target - col(predicted)
    mse = F.avg(error * error)
    return (
        drop_missing(df, [actual, predicted])
        .groupBy(quote_columns(by))
        .agg(
            F.count(error).alias("n"),
            F.when(
                F.min(target) < F.max(target), 1 - F.try_divide(mse, F.var_pop(target))
            ).alias("r2"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
        )
    )


def _confusion_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    pairs_df = df.select(
        *quote_columns(by),
        col(actual).alias("actual"),
        col(predicted).alias("predicted"),
    )
    # Drop incomplete pairs after aggregating: filtering first would make Spark compute the predictions twice.
    return drop_missing(materialize(tally(pairs_df)), ["actual", "predicted"])


def confusion_matrix(
    df: DataFrame,
    actual: str,
    predicted: str,
    by: Sequence[str] = (),
    count_name: str = "n",
) -> DataFrame:
    """Count every (actual, predicted) pair of the classes seen in either column, including zero counts."""
    counts_df = _confusion_counts(df, actual, predicted, by)
    classes_df = counts_df.select(
        *quote_columns(by), F.explode(F.array("actual", "predicted")).alias("actual")
    ).distinct()
    class_rows = collect_at_most(
        classes_df.select("actual").distinct(),
        limit(df.sparkSession, "levels"),
        "classes",
    )
    class_type = classes_df.schema["actual"].dataType.simpleString()
    all_classes = literal_array(row.actual for row in class_rows).cast(
        f"array<{class_type}>"
    )
    if num_partitions := len(class_rows) ** 2 // limit(df.sparkSession, "windowRows"):
        classes_df = classes_df.repartition(num_partitions)
    zero_counts_df = classes_df.withColumn(
        "predicted", F.explode(all_classes)
    ).withColumn(ROW_COUNT_COL, F.lit(0))
    return (
        zero_counts_df.unionByName(counts_df)
        .groupBy(*quote_columns(by), "actual", "predicted")
        .agg(F.sum(ROW_COUNT_COL).alias(count_name))
    )


def classification_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows.

    Ratios with a zero denominator are 0. The accuracy row stores its value in ``f1``.
    """
    label = F.col("label")
    row_count = F.col(ROW_COUNT_COL)
    is_actual = label == F.col("actual")
    is_predicted = label == F.col("predicted")
    tp, support, predicted_count = (
        F.sum(F.when(condition, row_count).otherwise(0))
        for condition in (is_actual & is_predicted, is_actual, is_predicted)
    )
    class_metrics_df = (
        _confusion_counts(df, actual, predicted)
        .withColumn(
            "label", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy(label)
        .agg(
            ratio_or_zero(tp, predicted_count).alias("precision_score"),
            ratio_or_zero(tp, support).alias("recall_score"),
            ratio_or_zero(2 * tp, support + predicted_count).alias("f1"),
            support.alias("support"),
        )
    )
    # Every row of the report is a weighted mean over classes. Accuracy is recall weighted by support.
    entries_df = class_metrics_df.selectExpr(
        "*",
        "stack(4, 'class', CAST(label AS string), 1L, 'accuracy', 'accuracy', support, "
        "'mean', 'macro avg', 1L, 'mean', 'weighted avg', support) AS (kind, entry, weight)",
    )
    precision, recall, f1 = (
        F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
        for name in ("precision_score", "recall_score", "f1")
    )
    is_accuracy = F.col("kind") == "accuracy"
    return (
        entries_df.groupBy("kind", "entry")
        .agg(
            F.when(~is_accuracy, precision).alias("precision_score"),
            F.when(~is_accuracy, recall).alias("recall_score"),
            F.when(is_accuracy, recall).otherwise(f1).alias("f1"),
            F.sum("support").alias("support"),
        )
        .drop("kind")
    )


def _class_counts_by_score(
    df: DataFrame, label: str, score: Column, by: Sequence[str]
) -> GroupedTable:
    """Count positives and negatives per score. ``PRECEDING_COUNT_COL`` counts the negatives with lower scores."""
    is_positive = col(label) == 1
    counts_df = (
        filter_binary_labels(df, label)
        .groupBy(*quote_columns(by), score.alias("_score"))
        .agg(
            F.count_if(is_positive).alias("_positives"),
            F.count_if(~is_positive).alias("_negatives"),
        )
    )
    return (
        GroupedTable.of(counts_df, by)
        .where("NOT isnan(_score) AND _score IS NOT NULL")
        .rank("_score", weight="_negatives")
    )


def _auc_aggregates() -> dict[str, Column]:
    positives = F.zeroifnull(F.sum("_positives"))
    negatives = F.zeroifnull(F.sum("_negatives"))
    mann_whitney_u = F.sum(
        F.col("_positives") * (F.col(PRECEDING_COUNT_COL) + F.col("_negatives") / 2)
    )
    return {
        "positives": positives,
        "negatives": negatives,
        "auc": F.try_divide(mann_whitney_u, positives * 1.0 * negatives),
    }


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return _class_counts_by_score(df, label, col(score), by).summarise(
        **_auc_aggregates()
    )


def feature_auc(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` using each ``feature`` as the score, in a single scan."""
    auc_df = roc_auc(
        stack_numbers(df, features, "feature", keep=[label]),
        label,
        VALUE_COL,
        by=["feature"],
    )
    return add_empty_column_rows(auc_df, "feature", features).fillna(
        0, ["positives", "negatives"]
    )


def approx_roc_auc(
    df: DataFrame, label: str, score: str, tolerance: float = 0.005
) -> DataFrame:
    """Approximate ``roc_auc`` from a score histogram, with error guaranteed to be within ``tolerance``.

    Only pairs within a bucket holding multiple distinct scores can be misranked, and each is off by at most one
    half, which bounds the error. Buckets contributing most to that bound are split until it is within tolerance.
    The scores are computed once and never sorted.
    """
    score_col = F.col("score")
    is_positive = F.col("positive")

    def compute_histogram(scores_df: DataFrame, bucket: Column) -> np.ndarray:
        counts_df = scores_df.groupBy(bucket).agg(
            F.min(score_col),
            F.max(score_col),
            F.count_if(is_positive),
            F.count_if(~is_positive),
        )
        return to_matrix(counts_df.toArrow().columns[1:])

    scores_df = (
        filter_binary_labels(df, label)
        .select(col(score).cast("double"), col(label) == 1)
        .toDF("score", "positive")
    )
    with TempFolder(df.sparkSession) as temp_folder:
        scores_df = temp_folder.stash(scores_df).where(
            score_col.isNotNull() & ~F.isnan(score_col)
        )
        buckets = compute_histogram(
            scores_df,
            F.rint(F.signum(score_col) * F.log1p(F.abs(score_col)) * _BUCKETS_PER_UNIT),
        )
        while True:
            buckets = buckets[buckets[:, 0].argsort()]
            low, high, positives, negatives = buckets.T
            error_bounds, num_pairs = (
                low < high
            ) * positives * negatives / 2, positives.sum() * negatives.sum()
            if error_bounds.sum() <= tolerance * num_pairs:
                break
            split_indices = np.argsort(-error_bounds, kind="stable")[
                : min(np.count_nonzero(error_bounds), _SUBDIVIDED_AT_ONCE)
            ]
            split_ranges = buckets[split_indices, :2].tolist()
            sub_bucket_exprs = [
                F.when(
                    score_col.between(*bounds),
                    F.width_bucket(score_col, *map(F.lit, bounds), _PARTS),
                )
                for bounds in split_ranges
            ]
            sub_buckets = compute_histogram(
                scores_df.where(any_of(expr.isNotNull() for expr in sub_bucket_exprs)),
                F.array(sub_bucket_exprs),
            )
            buckets = np.vstack(
                [np.delete(buckets, split_indices, axis=0), sub_buckets]
            )

    auc = (
        positives @ (negatives.cumsum() - negatives / 2) / num_pairs
        if num_pairs
        else None
    )
    summary = int(positives.sum()), int(negatives.sum()), auc
    return create_local_df(
        df.sparkSession, [summary], "positives bigint, negatives bigint, auc double"
    )


def binary_metrics(
    df: DataFrame,
    label: str,
    score: str,
    threshold: float = 0.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and exact ROC AUC in one pass over the scores.

    Scores above ``threshold`` predict class 1. Ratios with a zero denominator are 0.
    """
    is_predicted_positive = F.col("_score") > threshold
    tp, fp, fn, tn = (
        F.zeroifnull(F.sum(F.when(condition, F.col(count_col))))
        for condition in (is_predicted_positive, ~is_predicted_positive)
        for count_col in ("_positives", "_negatives")
    )
    return _class_counts_by_score(df, label, col(score), by).summarise(
        tp=tp,
        fp=fp,
        fn=fn,
        tn=tn,
        accuracy=ratio_or_zero(tp + tn, tp + fp + fn + tn),
        precision_score=ratio_or_zero(tp, tp + fp),
        recall_score=ratio_or_zero(tp, tp + fn),
        f1=ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        auc=_auc_aggregates()["auc"],
    )


def log_loss(
    df: DataFrame, label: str, log_odds: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and mean log loss, working from log-odds to avoid overflow."""
    negative_margin = col(log_odds) * (1 - 2 * col(label))
    loss = F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
    grouped = filter_binary_labels(df, label).groupBy(quote_columns(by))
    return grouped.agg(F.count(loss).alias("n"), F.avg(loss).alias("log_loss"))
