"""Hypothesis tests of quantity and price by country. Each skips rows where its response or the country is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.functions.numbers import snap_to_zero
from statloom.operators.anova import anova_oneway, anova_table, group_residuals
from statloom.operators.comparison import GroupComparison
from statloom.operators.pairwise import dunn_test
from statloom.plans.retail.data import (
    COUNTRY_STUDY,
    INVOICE_LINES,
    RESPONSES,
    typed_lines,
)
from statloom.sources.store import ResultStore


def _compare_by_country(spark: SparkSession, source: str) -> GroupComparison:
    return GroupComparison(typed_lines(spark, source), RESPONSES, "country")


def country_anova(spark: SparkSession, source: str) -> DataFrame:
    """Compute one-way ANOVA tables for quantity and price by country."""
    return anova_table(
        anova_oneway(typed_lines(spark, source), RESPONSES, "country"), "country"
    )


def country_residuals(spark: SparkSession, source: str) -> DataFrame:
    """Compute each invoice line's quantity and price residuals from the country mean."""
    return group_residuals(
        typed_lines(spark, source), RESPONSES, "country", keep=["invoice", "stock_code"]
    )


def country_residual_qq(spark: SparkSession, source: str) -> DataFrame:
    """Compute normal Q-Q plot points for about 1,000 exactly ranked residuals per response."""
    return _compare_by_country(spark, source).residual_qq()


def country_residual_grid(spark: SparkSession, source: str) -> DataFrame:
    """Return residuals against fitted values as counts per country and bin, to reveal heteroscedasticity."""
    return _compare_by_country(spark, source).residual_grid()


def country_residual_normality(spark: SparkSession, source: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test to check the ANOVA assumption of normally distributed residuals."""
    return _compare_by_country(spark, source).normality()


def country_variance_test(spark: SparkSession, source: str) -> DataFrame:
    """Run the Breusch-Pagan test to check the ANOVA assumption of equal variance across countries."""
    return _compare_by_country(spark, source).equal_variance()


def country_kruskal_wallis(spark: SparkSession, source: str) -> DataFrame:
    """Compare countries with the Kruskal-Wallis test, which assumes neither normality nor equal variance."""
    return _compare_by_country(spark, source).kruskal_wallis()


def country_pairwise_differences(spark: SparkSession, source: str) -> DataFrame:
    """Run Dunn's post hoc test to find which pairs of countries differ, and in which direction."""
    return dunn_test(typed_lines(spark, source), RESPONSES, "country")


def product_country_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run ANOVA and Kruskal-Wallis tests of quantity by country for each product sold in two or more countries.

    The p-values are not corrected for multiple comparisons.
    """
    comparison = GroupComparison(
        INVOICE_LINES.read(spark, source), ["quantity"], "country", by=["stock_code"]
    )
    return (
        comparison.both_tests()
        .where("levels >= 2")
        .withColumns({name: snap_to_zero(name) for name in ("anova_f", "kruskal_h")})
        .withColumnRenamed("levels", "countries")
        .drop("response")
    )


def retail_country_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the full country study, and return the ANOVA and Kruskal-Wallis results with the recommended test."""
    store = ResultStore(spark, output)
    COUNTRY_STUDY.run(INVOICE_LINES.read(spark, source), store)
    return store.read("verdict").selectExpr(
        "response",
        "n",
        "levels AS countries",
        "anova_f",
        "anova_p",
        "significance",
        "ks_d",
        "variance_p",
        "recommended",
        "kruskal_h",
        "kruskal_p",
    )


JOBS = (
    country_anova,
    country_residuals,
    country_residual_qq,
    country_residual_grid,
    country_residual_normality,
    country_variance_test,
    country_kruskal_wallis,
    country_pairwise_differences,
    product_country_tests,
    retail_country_study,
)
