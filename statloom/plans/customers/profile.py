"""Descriptive statistics for the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.labels import recode
from statloom.operators.correlation import correlation_matrix, correlation_with_target
from statloom.operators.histograms import histogram_fixed, kde, scatter_grid
from statloom.operators.profile import column_totals, value_counts
from statloom.operators.quantiles import box_tukey, describe
from statloom.operators.shaping import rename_columns, sort_by
from statloom.plans.customers.data import (
    CAMPAIGN_CUSTOMERS,
    CAMPAIGN_COLUMNS,
    CATEGORICAL,
    CHANNEL_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    SPENDING,
    prepare_customers,
    with_derived_columns,
)

PROMOTION_COLUMNS = (*CAMPAIGN_COLUMNS, "num_deals_purchases")
PRODUCT_COLUMNS = (*SPENDING, "total_spent")
_DEMOGRAPHIC_COLUMNS = (
    "age",
    "income",
    "kidhome",
    "teenhome",
    "total_children",
    "recency",
)
_COMPARISON_COLUMNS = (
    "income",
    "age",
    "total_spent",
    "total_children",
    "recency",
    "num_web_visits_month",
)


def campaign_acceptance_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of accepted offers per campaign and the total number of discounted purchases."""
    return column_totals(CAMPAIGN_CUSTOMERS.read(spark, source), PROMOTION_COLUMNS)


def complaint_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and percentage of customers per complaint label, sorted by descending count."""
    label_counts = value_counts(
        CAMPAIGN_CUSTOMERS.read(spark, source), LABEL, "customers"
    )
    return sort_by(label_counts, "customers", tie_break=[LABEL])


def customer_age_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a histogram of age with 20 equal-width bins."""
    return histogram_fixed(
        with_derived_columns(CAMPAIGN_CUSTOMERS.read(spark, source)), "age"
    )


def customer_age_density(spark: SparkSession, source: str) -> DataFrame:
    """Compute a kernel density estimate of age, including values scaled to overlay the histogram."""
    return kde(with_derived_columns(CAMPAIGN_CUSTOMERS.read(spark, source)), "age")


def customer_spending_boxes(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for spending per product category and in total."""
    return box_tukey(
        with_derived_columns(CAMPAIGN_CUSTOMERS.read(spark, source)), PRODUCT_COLUMNS
    )


def customer_channel_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of purchases and visits across sales channels."""
    return correlation_matrix(CAMPAIGN_CUSTOMERS.read(spark, source), CHANNEL_COLUMNS)


def customer_boxes_by_complaint(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for six customer measures, grouped by complaint label."""
    return compare_by_complaint(prepare_customers(spark, source))


def compare_by_complaint(prepared: DataFrame) -> DataFrame:
    """Compute ``customer_boxes_by_complaint`` from an already prepared DataFrame."""
    box_stats = box_tukey(
        prepared.where(F.col(LABEL).isNotNull()), _COMPARISON_COLUMNS, by=[LABEL]
    )
    return rename_columns(box_stats, {"column_name": "measure"})


def complaint_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation of each raw, derived and encoded feature with the complaint label."""
    return correlate_with_complaint(prepare_customers(spark, source))


def correlate_with_complaint(prepared: DataFrame) -> DataFrame:
    """Compute ``complaint_correlations`` from an already prepared DataFrame."""
    customers = prepared.withColumn("dt_customer", F.unix_date("dt_customer"))
    return correlation_with_target(
        customers, [*NUMERIC_COLUMNS, "year_birth", "dt_customer"], LABEL, CATEGORICAL
    )


def describe_by_subject(prepared: DataFrame) -> DataFrame:
    """Compute summary statistics for the prepared customers, tagging each column with its ``subject`` group."""
    column_groups = {
        "people": _DEMOGRAPHIC_COLUMNS,
        "products": PRODUCT_COLUMNS,
        "promotions": PROMOTION_COLUMNS,
        "channels": CHANNEL_COLUMNS,
    }
    subject_by_column = {
        name: subject for subject, names in column_groups.items() for name in names
    }
    return describe(prepared, list(subject_by_column)).select(
        recode("column_name", subject_by_column).alias("subject"), "*"
    )


def income_spend_grid(spark: SparkSession, source: str) -> DataFrame:
    """Bin total spending against income on a 50x50 grid, counting customers per cell and complaint label."""
    customers = rename_columns(
        prepare_customers(spark, source), {"total_spent": "spend"}
    )
    return scatter_grid(customers, "income", "spend", hue=LABEL, count_name="customers")


JOBS = (
    campaign_acceptance_totals,
    complaint_shares,
    customer_age_histogram,
    customer_age_density,
    customer_spending_boxes,
    customer_channel_correlations,
    customer_boxes_by_complaint,
    complaint_correlations,
    income_spend_grid,
)
