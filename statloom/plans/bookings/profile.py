"""Profiling jobs for the deduplicated bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.functions.dates import MONTH_NAMES
from statloom.functions.labels import recode
from statloom.models.linear import variance_inflation
from statloom.operators.evaluation import confusion_matrix, feature_auc
from statloom.operators.profile import counts_by_level, cross_counts, value_counts
from statloom.operators.quantiles import box_tukey, describe
from statloom.operators.shaping import rename_columns
from statloom.plans.bookings.data import (
    CATEGORICAL,
    LABEL,
    NUMERIC,
    booking_dedup,
    labelled_bookings,
)
from statloom.sources.scratch import stash

_STATUS_LABELS = {0: "not cancelled", 1: "cancelled"}


def booking_summary_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for every numeric column."""
    return describe(booking_dedup(spark, source))


def cancellation_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and percentage of bookings by cancellation status."""
    statuses = labelled_bookings(spark, source).select(
        recode(LABEL, _STATUS_LABELS).alias("status")
    )
    return value_counts(statuses, "status", "bookings")


def cancellations_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Count bookings by cancellation status for each value of each categorical feature, including hotel."""
    return cross_counts(
        labelled_bookings(spark, source), CATEGORICAL, LABEL, "bookings"
    )


def cancellations_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count bookings by cancellation status for all twelve arrival months, including zero counts."""
    return count_by_month(booking_dedup(spark, source))


def count_by_month(bookings: DataFrame) -> DataFrame:
    """Compute ``cancellations_by_month`` for bookings that are already deduplicated."""
    counts = counts_by_level(
        bookings, "arrival_date_month", MONTH_NAMES, LABEL, [0, 1], "bookings"
    )
    return rename_columns(
        counts, {"position": "month_no", "arrival_date_month": "month_name"}
    )


def booking_lead_time_boxes(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics and outlier counts of lead time by cancellation status."""
    return box_tukey(labelled_bookings(spark, source), ["lead_time"], by=[LABEL]).drop(
        "column_name"
    )


def room_type_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the confusion matrix of reserved versus assigned room types, including zero counts."""
    bookings = booking_dedup(spark, source)
    return confusion_matrix(
        bookings, "reserved_room_type", "assigned_room_type", count_name="bookings"
    )


def booking_feature_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each numeric feature as a predictor of cancellation."""
    return feature_auc(labelled_bookings(spark, source), LABEL, NUMERIC)


def booking_variance_inflation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each numeric feature and flag collinear features."""
    return variance_inflation(
        stash(booking_dedup(spark, source).select(*NUMERIC)), NUMERIC
    )


JOBS = (
    booking_summary_statistics,
    cancellation_shares,
    cancellations_by_category,
    cancellations_by_month,
    booking_lead_time_boxes,
    room_type_confusion_matrix,
    booking_feature_auc,
    booking_variance_inflation,
)
