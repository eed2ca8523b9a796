"""Check hypothesis tests against hand-computed statistics for three small groups."""

from __future__ import annotations

from statistics import NormalDist

import pytest

from statloom.frames import create_local_df
from statloom.operators.anova import anova_oneway, group_residuals
from statloom.operators.comparison import GroupComparison
from statloom.operators.normality import ks_normality, probability_plot, qq_plot
from tests.support import NAN, assert_same_rows, collect_rows

GROUPS = {"A": [1, 2, 3], "B": [2, 4, 6], "C": [5, 8, 14]}


def make_grouped_df(spark, groups):
    return create_local_df(
        spark,
        [(name, y) for name, values in groups.items() for y in values],
        "g string, y double",
    )


def test_three_group_comparison(spark, both_plans):
    comparison = GroupComparison(
        make_grouped_df(spark, {**GROUPS, None: [99], "D": [None, NAN]}), ["y"], "g"
    )
    assert comparison.verdict().first().asDict() == pytest.approx(
        {
            "response": "y",
            "n": 9,
            "levels": 3,
            "anova_f": 4.5,
            "anova_p": 0.064,
            "significance": "not significant",
            "kruskal_h": 5.400560,
            "kruskal_p": 0.067187,
            "ks_d": 1 / 6,
            "ks_p": pytest.approx(0.930395, abs=0.01),
            "variance_p": 0.122045,
            "recommended": "anova",
        },
        abs=1e-6,
    )


def test_sums_of_squares_and_residuals(spark):
    df = make_grouped_df(spark, GROUPS)
    assert_same_rows(
        anova_oneway(df, ["y"], "g"), [("y", 9, 3, 78.0, 52.0, 4.5, 0.064)]
    )
    residuals = sorted(
        row.residual for row in group_residuals(df, ["y"], "g").collect()
    )
    assert residuals == pytest.approx([-4, -2, -1, -1, 0, 0, 1, 2, 5])
    expected = [("y", 9, 2, 4.535740, 0.103532, 3.048035, 0.122045, False)]
    assert_same_rows(
        GroupComparison(df, ["y"], "g").equal_variance(), expected, tolerance=1e-5
    )


def test_large_offset_does_not_change_f_statistic(spark):
    shifted_df = make_grouped_df(
        spark, {name: [1e9 + y for y in values] for name, values in GROUPS.items()}
    )
    assert anova_oneway(shifted_df, ["y"], "g").first().f_value == pytest.approx(4.5)


def test_rounding_error_is_not_treated_as_variance(spark):
    df = make_grouped_df(spark, {"A": [0.1] * 7, "B": [0.7] * 3})
    result = GroupComparison(df, ["y"], "g").verdict().first()
    assert (result.anova_f, result.ks_d, result.variance_p, result.recommended) == (
        None,
    ) * 4
    assert result.kruskal_h == pytest.approx(9)
    assert anova_oneway(df.repartition(3), ["y"], "g").first().ss_within == 0


def test_equal_variance_f_statistic_is_null_for_two_row_groups(spark):
    result = (
        GroupComparison(
            make_grouped_df(spark, {"A": [0.1, 0.8], "B": [10.3, 12.9]}), ["y"], "g"
        )
        .equal_variance()
        .first()
    )
    assert (result.lm, result.f_value, result.violated) == (
        pytest.approx(4),
        None,
        None,
    )


def test_plots_rank_ties_consecutively(spark, both_plans):
    df = make_grouped_df(spark, {"A": [3, 1, 1, 2, 1]})
    positions = [
        1 - 0.5**0.2,
        *((rank - 0.3175) / 5.365 for rank in (2, 3, 4)),
        0.5**0.2,
    ]
    expected = zip(
        range(1, 6), [1.0, 1.0, 1.0, 2.0, 3.0], map(NormalDist().inv_cdf, positions)
    )
    assert_same_rows(probability_plot(df, "y").drop("slope", "intercept"), expected)
    assert_same_rows(
        probability_plot(df, "y", max_points=3),
        probability_plot(df, "y").where("point_no % 2 = 1"),
    )
    downsampled_df = qq_plot(df, ["y"], intervals=2).select("point_no", "value")
    assert sorted(collect_rows(downsampled_df)) == [(1, 1.0), (3, 1.0), (5, 3.0)]


def test_ks_normality_distinguishes_normal_from_skewed(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "randn(1) AS normal", "exp(randn(2)) AS skewed"
    )
    assert dict(
        collect_rows(ks_normality(df, df.columns).select("column_name", "violated"))
    ) == {
        "normal": False,
        "skewed": True,
    }
