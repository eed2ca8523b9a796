"""Test counts, density estimates, class weights and group comparisons against hand-computed values."""

from __future__ import annotations

import math

import pytest

from statloom.frames import create_local_df
from statloom.operators import profile
from statloom.operators.comparison import GroupComparison
from statloom.operators.correlation import correlation_with_target
from statloom.operators.histograms import kde
from statloom.operators.quantiles import box_stats_by_category
from statloom.operators.sampling import balanced_weight, class_sizes, positive_weight
from statloom.plans.retail import inference
from statloom.plans.retail.data import INVOICE_LINES
from statloom.plans.retail.workbooks import workbooks_to_country_tests
from tests.samples import build_workbook
from tests.support import NAN, assert_same_rows, collect_rows, write_table


@pytest.fixture(scope="module")
def shop(spark):
    rows = [
        ("a", 0, 1.0, 1),
        ("a", 0, 3.0, 1),
        ("b", 0, 5.0, 1),
        ("b", 1, 11.0, 2),
        (None, None, NAN, None),
    ]
    return create_local_df(spark, rows, "kind string, y int, x double, size int")


def test_counts_and_totals(shop):
    assert_same_rows(profile.value_counts(shop, "y"), [(0, 3, 75.0), (1, 1, 25.0)])
    cross_counts = [
        ("kind", "a", 0, 2),
        ("kind", "b", 0, 1),
        ("kind", "b", 1, 1),
        ("size", "1", 0, 3),
        ("size", "2", 1, 1),
    ]
    assert_same_rows(profile.cross_counts(shop, ["kind", "size"], "y"), cross_counts)
    level_counts = [(1, "c", 0, 0), (1, "c", 1, 0), (2, "a", 0, 2), (2, "a", 1, 0)]
    assert_same_rows(
        profile.counts_by_level(shop, "kind", ["c", "a"], "y", [0, 1]), level_counts
    )
    assert_same_rows(
        profile.column_totals(shop, ["x", "size"]), [("x", 20.0), ("size", 5.0)]
    )
    assert_same_rows(
        profile.count_distinct_by_group(shop, "kind", "size"), [("a", 1), ("b", 2)]
    )


def test_class_weights(shop):
    sizes = class_sizes(shop, "y")
    weights_df = (
        shop.dropna()
        .select("y", balanced_weight("y", sizes), positive_weight("y", sizes))
        .distinct()
    )
    assert_same_rows(weights_df, [(0, 2 / 3, 1.0), (1, 2.0, 3.0)])


def test_box_stats_by_category(shop):
    stats_df = box_stats_by_category(shop, "x", ["size"]).select(
        "category", "n", "min_value", "q1", "median", "q3", "max_value"
    )
    assert_same_rows(
        stats_df, [(1.0, 3, 1.0, 2.0, 3.0, 4.0, 5.0), (2.0, 1, *[11.0] * 5)]
    )


def test_correlation_with_target(shop):
    # Centred sums of squares are 3/4 for y, 56 for x and 1 for kind_b; the cross-products with y are 6 and 1/2.
    expected = [
        ("y", 4, 1.0, 1),
        ("x", 4, 6 / math.sqrt(42), 2),
        ("kind_b", 4, 1 / math.sqrt(3), 3),
    ]
    assert_same_rows(correlation_with_target(shop, ["x"], "y", ["kind"]), expected)


def test_kde_of_two_values(shop):
    bandwidth = math.sqrt(2) * 2**-0.2
    kernel_0, kernel_1, kernel_2 = (
        math.exp(-((distance / bandwidth) ** 2) / 2) / (bandwidth * math.sqrt(math.tau))
        for distance in range(3)
    )
    densities = enumerate(
        [(kernel_0 + kernel_2) / 2, kernel_1, (kernel_0 + kernel_2) / 2], 1
    )
    expected = [
        (point, float(point), density, density * 4) for point, density in densities
    ]
    assert_same_rows(kde(shop.where("kind = 'a'"), "x", points=3, bins=1), expected)


def test_residual_grid(shop):
    grid_df = GroupComparison(shop, ["x"], "kind").residual_grid(bins=4)
    expected = [
        ("b", 0, 8.0, -3.0, 1),
        ("a", 1, 2.0, -1.5, 1),
        ("a", 2, 2.0, 0.0, 1),
        ("b", 3, 8.0, 1.5, 1),
    ]
    assert_same_rows(
        grid_df.select("kind", "residual_bin", "fitted", "residual_start", "n"),
        expected,
    )


def test_comparisons_run_per_grouping_key(shop, both_plans):
    # For store 1, the sums of squares are 36 between groups and 20 within groups; the rank sums are 3 and 7.
    store1_df = shop.selectExpr("1 AS store", "kind", "x")
    store2_df = shop.selectExpr("2", "kind", "double(size)")
    result_df = GroupComparison(
        store1_df.union(store2_df), ["x"], "kind", by=["store"]
    ).both_tests()
    assert_same_rows(
        result_df.select("store", "n", "anova_f", "kruskal_h"),
        [(1, 4, 3.6, 2.4), (2, 4, 1.0, 1.0)],
    )


@pytest.mark.parametrize("lines", [4, 0], ids=["no_readable_price", "no_lines"])
def test_response_without_valid_values_still_has_output_row(spark, tmp_path, lines):
    rows = [
        {"quantity": line, "price": "3,75", "country": "AB"[line % 2]}
        for line in range(lines)
    ]
    write_table(tmp_path, INVOICE_LINES, rows)
    sheet = [["quantity", "price", "country"], *(list(row.values()) for row in rows)]
    (tmp_path / "retail_workbooks").mkdir()
    (tmp_path / "retail_workbooks" / "sales.xlsx").write_bytes(
        build_workbook({"sales": sheet})
    )
    expected_by_job = {
        inference.country_kruskal_wallis: (0, None, None, None, None),
        inference.country_residual_normality: (0, None, None, None),
        inference.country_variance_test: (0, *[None] * 6),
        inference.retail_country_study: (0, 0, *[None] * 8),
        workbooks_to_country_tests: (0, 0, None, None, None, None),
    }
    for job, expected in expected_by_job.items():
        actual = {
            response: tuple(stats)
            for response, *stats in collect_rows(job(spark, str(tmp_path)))
        }
        assert actual["price"] == expected and actual["quantity"][0] == lines
        assert lines or actual["quantity"] == expected
