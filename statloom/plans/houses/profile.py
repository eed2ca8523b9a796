"""Descriptive statistics for house sales. Duplicate rows are included; missing values are skipped per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.correlation import correlation_matrix
from statloom.operators.histograms import histogram_nice
from statloom.operators.quantiles import (
    approx_describe,
    box_stats_by_category,
    describe,
)
from statloom.operators.shaping import drop_columns, select_by_type
from statloom.plans.houses.data import HOUSE_SALES, PRICE_STUDY


def house_summary_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric column."""
    return describe(HOUSE_SALES.read(spark, source))


def approx_house_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate the quartiles of every numeric column to a relative rank error of 0.001, without ranking."""
    return approx_describe(HOUSE_SALES.read(spark, source))


def house_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns except ``id``, using pairwise-complete rows."""
    return correlation_matrix(
        select_by_type(drop_columns(HOUSE_SALES.read(spark, source), ["id"]))
    )


def house_histograms(
    spark: SparkSession, source: str, columns: Sequence[str] = PRICE_STUDY.histograms
) -> DataFrame:
    """Compute histograms with round-number bin edges for ``columns`` (by default, the seven main measures)."""
    return histogram_nice(HOUSE_SALES.read(spark, source), columns)


def house_price_boxes(
    spark: SparkSession, source: str, columns: Sequence[str] = PRICE_STUDY.boxes_by
) -> DataFrame:
    """Compute five-number summaries of price by each of ``columns`` (by default, bedrooms, bathrooms and floors)."""
    return box_stats_by_category(HOUSE_SALES.read(spark, source), "price", columns)


JOBS = (
    house_summary_statistics,
    approx_house_quartiles,
    house_correlation_matrix,
    house_histograms,
    house_price_boxes,
)
