"""Profiling and descriptive statistics jobs for the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.groups import number_rows
from statloom.operators.normality import approx_probability_plot, probability_plot
from statloom.operators.profile import (
    approx_count_distinct_by_group,
    count_distinct_by_group,
    missing_profile,
    monthly_totals,
)
from statloom.operators.quantiles import box_tukey, describe, quantile_table
from statloom.operators.shaping import union_all
from statloom.plans.bookings.data import HOTEL_BOOKINGS, booking_dedup
from statloom.plans.retail.data import INVOICE_LINES, typed_lines

PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def missing_value_report(spark: SparkSession, source: str) -> DataFrame:
    """Report columns with missing values in invoice lines and deduplicated bookings, most missing first per table."""
    tables = {
        INVOICE_LINES.name: INVOICE_LINES.read(spark, source),
        HOTEL_BOOKINGS.name: booking_dedup(spark, source),
    }
    return union_all(
        [
            missing_profile(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        ]
    )


def invoice_summary_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of quantity, price and customer ID."""
    return describe(typed_lines(spark, source))


def monthly_quantity_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum the units sold per calendar month, net of refunds."""
    return monthly_totals(
        INVOICE_LINES.read(spark, source), "invoice_date", "quantity"
    ).drop("line_count")


def _count_products_by_country(spark: SparkSession, source: str) -> DataFrame:
    return count_distinct_by_group(
        INVOICE_LINES.read(spark, source), "country", "stock_code", "products"
    )


def products_per_country(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact count of distinct products sold to each country, with rows numbered by descending count."""
    return number_rows(
        _count_products_by_country(spark, source), [F.desc("products"), "country"]
    )


def approx_products_per_country(spark: SparkSession, source: str) -> DataFrame:
    """Return the line count and approximate distinct product count for each country."""
    return approx_count_distinct_by_group(
        INVOICE_LINES.read(spark, source), "country", "stock_code", "products"
    )


def country_products_probability_plot(spark: SparkSession, source: str) -> DataFrame:
    """Return normal probability plot data for the product counts per country."""
    return probability_plot(
        _count_products_by_country(spark, source), "products", labels=["country"]
    )


def price_probability_plot(spark: SparkSession, source: str) -> DataFrame:
    """Return normal probability plot data for every price, including the fitted line."""
    return probability_plot(typed_lines(spark, source), "price")


def approx_price_probability_plot(spark: SparkSession, source: str) -> DataFrame:
    """Return normal probability plot data for 999 approximate price quantiles."""
    return approx_probability_plot(typed_lines(spark, source), "price")


def product_quantity_boxes(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers, outlier count) of the ordered quantity per product."""
    lines = INVOICE_LINES.read(spark, source).where("stock_code IS NOT NULL")
    return box_tukey(lines, ["quantity"], by=["stock_code"]).drop("column_name")


def country_line_value_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact percentiles of quantity times price per country, including the tails that quartiles miss."""
    lines = typed_lines(spark, source).where("country IS NOT NULL")
    line_values = lines.selectExpr("country", "quantity * price AS line_value")
    return quantile_table(
        line_values, ["line_value"], PERCENTILES, by=["country"]
    ).drop("column_name")


JOBS = (
    missing_value_report,
    invoice_summary_statistics,
    monthly_quantity_totals,
    products_per_country,
    approx_products_per_country,
    country_products_probability_plot,
    price_probability_plot,
    approx_price_probability_plot,
    product_quantity_boxes,
    country_line_value_percentiles,
)
