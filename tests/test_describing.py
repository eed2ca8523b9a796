"""Tests for cleaning, profiling and distribution summaries on small DataFrames."""

from __future__ import annotations

import re
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statloom.frames import create_local_df
from statloom.operators import cleaning, profile, shaping
from statloom.operators.correlation import correlation_matrix
from statloom.operators.histograms import histogram_fixed, histogram_nice, scatter_grid
from statloom.operators.normality import approx_probability_plot
from statloom.operators.quantiles import (
    approx_describe,
    box_minmax,
    box_tukey,
    column_quantiles,
    describe,
)
from statloom.sources.schema import SchemaError
from tests.support import INF, NAN, assert_same_rows, physical_plan, collect_rows

NINE_VALUES = [1.0, 2.0, 3.0, 2.0, 4.0, 6.0, 5.0, 8.0, 14.0]


def values(spark, numbers):
    return create_local_df(spark, zip(numbers), "y double")


def test_column_selection(spark):
    df = create_local_df(spark, [("a", 1, 2.0)], "`s.t` string, i int, d double")
    assert shaping.select_by_type(df).columns == ["i", "d"]
    assert shaping.select_by_type(df, StringType).columns == ["s.t"]
    assert shaping.select_features(
        df, ["s.t", "i"], categorical=["s.t"], target="d"
    ).columns == ["i", "s.t", "d"]
    assert shaping.rename_columns(df, {"i": "d", "d": "i"}).columns == ["s.t", "d", "i"]
    assert shaping.drop_columns(df, ["s.t", "absent"]).columns == ["i", "d"]
    with pytest.raises(SchemaError, match="absent"):
        shaping.drop_columns(df, ["absent"], strict=True)


def test_union_sort_and_preview(spark):
    combined_df = shaping.union_all(
        [values(spark, [1.0, 1.0, 3.0]), create_local_df(spark, [("x",)], "s string")]
    )
    assert collect_rows(shaping.sort_by(combined_df, "y")) == [
        (3.0, None),
        (1.0, None),
        (1.0, None),
        (None, "x"),
    ]
    assert collect_rows(shaping.sort_by(combined_df, "y", descending=False))[-1] == (
        None,
        "x",
    )
    assert collect_rows(shaping.preview(combined_df, ["s"], rows=2)) == [
        (None, "x"),
        (1.0, None),
    ]


def test_deduplication_compares_unselected_columns(spark):
    strings = [None, "", " ", ",", '"', '""', '","', "a", "a,", ",a", "A"]
    rows = [
        (1, a, b, y) for a in strings for b in strings for y in (None, NAN, 0.0, -0.0)
    ]
    df = create_local_df(spark, rows * 2, "_line int, a string, `b.c` string, y double")
    assert cleaning.drop_duplicates(df, keep=["_line"]).count() == 2 * len(strings) ** 2
    for output_columns in (["y", "a"], df.columns):
        expected = shaping.select_features(cleaning.drop_duplicates(df), output_columns)
        assert_same_rows(cleaning.drop_duplicates(df, output_columns), expected)
    assert cleaning.drop_duplicates(df.limit(0), keep=["y"]).isEmpty()


def test_deduplication_packs_unselected_strings_into_one_shuffle_key(spark, capsys):
    df = create_local_df(
        spark,
        [(n, "a", "b", "c") for n in range(9)],
        "n int, a string, b string, c string",
    )
    shuffle_keys = re.search(
        r"hashpartitioning\((.*)\)",
        physical_plan(cleaning.drop_duplicates(df, keep=["n"]), capsys),
    )[1]
    assert re.findall(r"(\w+)#", shuffle_keys) == ["n", "_line"]


def test_null_nan_and_infinity_are_treated_as_missing(spark):
    df = values(spark, [None, NAN, INF, -INF, 0.0, -0.0, -1.0, 1.0])
    assert_same_rows(cleaning.drop_duplicates(df), [(None,), (0.0,), (-1.0,), (1.0,)])
    assert cleaning.drop_missing(df).count() == 4
    assert collect_rows(cleaning.log_transform(df, "y", "log")) == [(1.0, 0.0)]
    assert collect_rows(profile.missing_profile(df)) == [("y", 4, 50.0, 1)]
    assert collect_rows(profile.count_where(df, negative=F.col("y") < 0)) == [(8, 2)]


def test_summary_statistics_match_known_values(spark, both_plans):
    df = values(spark, [*NINE_VALUES, None, NAN, INF])
    assert_same_rows(
        describe(df), [("y", 9, 5.0, 4.031128874149275, 1.0, 2.0, 4.0, 6.0, 14.0)]
    )
    assert_same_rows(box_minmax(df, ["y"]), [("y", 9, 1.0, 2.0, 4.0, 6.0, 14.0)])
    assert_same_rows(box_tukey(df, ["y"]), [("y", 9, 2.0, 4.0, 6.0, 1.0, 8.0, 1)])
    assert_same_rows(cleaning.remove_outliers_iqr(df), zip(NINE_VALUES[:-1]))


def test_stddev_is_numerically_stable_with_large_offset(spark):
    assert describe(values(spark, [1e12 + y for y in NINE_VALUES])).first()[
        "std"
    ] == pytest.approx(4.031128874, rel=1e-9)


@given(
    numbers=st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0]), min_size=1, max_size=40
    )
)
def test_quantiles_match_numpy(spark, numbers):
    probabilities = [0, 0.1, 0.5, 0.75, 1]
    assert column_quantiles(values(spark, numbers), ["y"], probabilities)[
        "y"
    ] == pytest.approx(np.quantile(numbers, probabilities))


def test_approx_quantiles_are_within_rank_error_bound(spark):
    n = 200_000
    df = spark.range(0, n, 1, 7).select((F.col("id") * 7919 % n).alias("y"))
    (summary,) = approx_describe(df).collect()
    assert (summary.n, summary.min_value, summary.max_value) == (n, 0, n - 1)
    assert [summary.q1, summary.median, summary.q3] == pytest.approx(
        [n / 4, n / 2, 3 * n / 4], abs=0.001 * n
    )
    plot = approx_probability_plot(df, "y").toPandas()
    assert (
        plot.point_no.tolist() == list(range(1, 1000))
        and plot.normal_quantile[499] == 0
    )
    assert np.abs(plot.y + 1 - plot.point_no * n / 1000).max() <= 0.0002 * n + 1


def test_approx_distinct_counts_are_invariant_to_duplicates_and_partitioning(spark):
    edge_cases_df = create_local_df(
        spark, [("blank", ""), ("none", None), (None, "x")], "k string, v string"
    )
    df = (
        spark.range(150_000)
        .selectExpr("'many' AS k", "string(id) AS v")
        .union(edge_cases_df)
    )
    baseline_counts = dict(
        collect_rows(
            profile.approx_count_distinct_by_group(df, "k", "v").select("k", "n")
        )
    )
    assert baseline_counts == {
        "many": pytest.approx(150_000, rel=0.03),
        "blank": 1,
        "none": 0,
    }
    counts_with_duplicates_df = profile.approx_count_distinct_by_group(
        df.union(df).repartition(3), "k", "v"
    )
    assert (
        dict(collect_rows(counts_with_duplicates_df.select("k", "n")))
        == baseline_counts
    )


@pytest.mark.parametrize("partitions", [1, 5, 130])
def test_correlations_are_pairwise_complete(spark, partitions):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(400, 3)).cumsum(axis=1) + [1e6, 0, 0], columns=list("abc")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf = pdf.assign(
        constant=0.1,
        empty=NAN,
        constant_with_a=np.where(pdf.a.isna(), rng.random(400), 0.3),
    )
    actual = correlation_matrix(
        spark.createDataFrame(pdf).repartition(partitions), list(pdf)
    ).toPandas()
    matrix = actual.pivot(
        index="column_a", columns="column_b", values="correlation"
    ).loc[list(pdf), list(pdf)]
    np.testing.assert_allclose(matrix, pdf.corr(), atol=1e-9)
    assert (
        actual.n.tolist()
        == (pdf.notna().T.astype(int) @ pdf.notna()).to_numpy().ravel().tolist()
    )


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        (
            [0.3, 0.6, 1.4, 8.3],
            [(1, 0.2, 0.4, 1), (3, 0.6, 0.8, 1), (7, 1.4, 1.6, 1), (41, 8.2, 8.4, 1)],
        ),
        ([-1.0, 38.0, 39.0], [(-1, -1.0, 0.0, 1), (38, 38.0, 39.0, 2)]),
        ([4.0, 4.0], [(40, 4.0, 4.1, 2)]),
        ([0.0], [(0, 0.0, 0.05, 1)]),
        ([NAN], []),
    ],
)
def test_histogram_edges_are_decimal(spark, numbers, expected):
    assert_same_rows(
        histogram_nice(values(spark, numbers), ["y"]).drop("column_name"),
        expected,
        tolerance=0,
    )


def test_equal_width_bins_match_exact_arithmetic(spark):
    numbers = [0.1 + step * 0.035 for step in range(21)]
    low = Fraction(numbers[0])
    span = Fraction(numbers[-1]) - Fraction(numbers[0])
    expected = np.bincount(
        [min(20 * (Fraction(y) - low) // span, 19) for y in numbers], minlength=20
    )
    assert [
        row[-1]
        for row in sorted(collect_rows(histogram_fixed(values(spark, numbers), "y")))
    ] == expected.tolist()


def test_constant_columns_fall_into_one_bin(spark):
    df = create_local_df(spark, [(7, 0.0), (7, 1.0), (7, NAN)], "x int, y double")
    assert_same_rows(histogram_fixed(df, "x").where("n > 0"), [(11, 7.0, 7.05, 3)])
    assert_same_rows(
        scatter_grid(df, "x", "y"), [(0, 0, 7.0, 0.0, 1), (0, 49, 7.0, 0.98, 1)]
    )
