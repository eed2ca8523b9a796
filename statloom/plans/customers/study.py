"""The three customer study jobs, which share one prepared table when given the same ``output``."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import parse_date
from statloom.operators.correlation import correlation_matrix
from statloom.operators.histograms import histogram_fixed, kde, scatter_grid
from statloom.operators.profile import column_totals
from statloom.operators.quantiles import box_tukey
from statloom.plans.customers.data import (
    BEHAVIOUR_COLUMNS,
    CAMPAIGN_CUSTOMERS,
    CATEGORICAL,
    CHANNEL_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    with_derived_columns,
)
from statloom.plans.customers.profile import (
    PRODUCT_COLUMNS,
    PROMOTION_COLUMNS,
    compare_by_complaint,
    correlate_with_complaint,
    describe_by_subject,
)
from statloom.sources.store import Reports, ResultStore
from statloom.studies import CustomerStudy

logger = logging.getLogger(__name__)


class CampaignStudy(CustomerStudy):
    """Customer study with preprocessing and reports specific to the campaign table."""

    def prepare(self, df: DataFrame, store: ResultStore) -> None:
        """Report unparseable enrolment dates, and save the customers with imputed values and derived columns."""
        is_unparseable = (
            F.col("dt_customer").isNotNull()
            & parse_date("dt_customer", day_first=True).isNull()
        )
        if count := store.write(
            "unreadable_dates", df.where(is_unparseable).select("id", "dt_customer")
        ).count():
            logger.warning(
                "%d enrolment dates are unreadable; see %s",
                count,
                store.path("unreadable_dates"),
            )
        super().prepare(with_derived_columns(df), store)

    def profile_reports(self, df: DataFrame) -> Reports:
        """Return reports on demographics, products, promotions and channels, and their relation to complaints."""
        return {
            **super().profile_reports(df),
            "summary_statistics": partial(describe_by_subject, df),
            "campaign_totals": partial(column_totals, df, PROMOTION_COLUMNS),
            "age_histogram": partial(histogram_fixed, df, "age"),
            "age_density": partial(kde, df, "age"),
            "spending_boxes": partial(box_tukey, df, PRODUCT_COLUMNS),
            "boxes_by_complaint": partial(compare_by_complaint, df),
            "income_spend_grid": partial(
                scatter_grid, df, "income", "total_spent", hue=LABEL
            ),
            "channel_correlations": partial(correlation_matrix, df, CHANNEL_COLUMNS),
            "label_correlations": partial(correlate_with_complaint, df),
        }


CAMPAIGN_STUDY = CampaignStudy(
    "id",
    LABEL,
    NUMERIC_COLUMNS,
    CATEGORICAL,
    BEHAVIOUR_COLUMNS,
    segment_plot=("income", "mnt_wines"),
    median_filled=("income",),
)


def _run_study(
    spark: SparkSession, source: str, output: str | None, *steps: str
) -> ResultStore:
    store = ResultStore(spark, output)
    CAMPAIGN_STUDY.run(
        CAMPAIGN_CUSTOMERS.read(spark, source), store, ["prepare", *steps]
    )
    return store


def customer_preparation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Prepare, save and profile the customers, and return the imputed, parsed and derived columns."""
    prepared = _run_study(spark, source, output, "profile").read("prepared")
    return prepared.select(
        "id", "income", "dt_customer", "age", "total_children", "total_spent"
    )


def customer_complaint_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and compare a decision tree, random forest and boosted model on one split, and explain the last."""
    comparison = _run_study(spark, source, output, "classify", "explain").read(
        "model_comparison"
    )
    metric_columns = [
        "tp",
        "fp",
        "fn",
        "tn",
        "accuracy",
        "precision_score",
        "recall_score",
        "f1",
        "auc",
    ]
    return comparison.select(
        "model", "n_train", "n_test", *metric_columns, "sort_order"
    )


def customer_segmentation_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each customer's K-Means segment and DBSCAN cluster (null if a behaviour feature is missing)."""
    store = _run_study(spark, source, output, "segment", "density")
    segments = store.read("segments").select("id", "segment")
    return (
        store.read("prepared")
        .join(segments, "id", "left")
        .select("id", "segment", "density_cluster")
    )


JOBS = (customer_preparation, customer_complaint_study, customer_segmentation_study)
