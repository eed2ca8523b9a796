"""Test column expressions against hand-computed values and the standard library."""

from __future__ import annotations

import math
from datetime import date, datetime
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import Column

from statloom.frames import col, create_local_df
from statloom.functions import dates, distributions, labels, numbers
from statloom.session import session_settings
from tests.support import INF, NAN, collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Evaluate an expression over columns a, b and c in a non-UTC time zone, with ANSI mode on and off."""

    def run(expression, types: str, *rows):
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip("abc", types.split())
        )
        df = create_local_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        result = (
            df.select(expression)
            if isinstance(expression, Column)
            else expression(df, "z", "a").select("z")
        )
        return [value for (value,) in collect_rows(result)]

    overrides = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    with session_settings(spark, overrides):
        yield run


def test_to_numeric_accepts_only_finite_decimals(evaluate):
    valid = {
        " 2.50": 2.5,
        "+4.10 ": 4.1,
        ".85": 0.85,
        "1.2e1": 12.0,
        "-3.": -3.0,
        "1" + "0" * 20: 1e20,
    }
    invalid = [
        "3,75",
        "inf",
        "NaN",
        "",
        ".",
        "1d",
        "0x1p3",
        "1e999",
        "5\n",
        "\t5",
        "٣",
        "1 2",
        None,
    ]
    assert evaluate(numbers.to_numeric("a"), "string", *valid, *invalid) == [
        *valid.values()
    ] + [None] * len(invalid)
    assert evaluate(numbers.to_numeric("a", padded=False), "string", " 1", "1") == [
        None,
        1.0,
    ]


def test_integer_parsing(evaluate):
    texts = ["+7", "12.0", "1.2e1", "2.5", "9007199254740993", "1e30", "x"]
    assert (
        evaluate(numbers.to_integer("a", "int"), "string", *texts) == [7] + [None] * 6
    )
    assert evaluate(numbers.to_whole_number("a"), "string", *texts) == [
        7,
        12,
        12,
        None,
        2**53 + 1,
        None,
        None,
    ]


def test_finite_or_null(evaluate):
    assert evaluate(numbers.finite_or_null("a"), "double", -1.5, NAN, INF, -INF) == [
        -1.5,
        None,
        None,
        None,
    ]


def test_rounding_matches_numpy(evaluate):
    values = [0.125, 1.015, 2.675, -0.375]
    assert (
        evaluate(numbers.round_half_even("a", 2), "double", *values)
        == np.round(values, 2).tolist()
    )


def test_row_sum(evaluate):
    rows = [(1, 2), (None, 2), (None, None), (2**31 - 1, 1)]
    assert evaluate(numbers.row_sum(["a", "b"]), "int int", *rows) == [
        3,
        None,
        None,
        None,
    ]
    assert evaluate(
        numbers.row_sum(["a", "b"], skip_missing=True), "int int", *rows
    ) == [3, 2, 0, 2**31]


def test_weighted_sum_and_sigmoid(evaluate):
    assert evaluate(
        numbers.weighted_sum([col("a")] * 4, [1, 2, 3, 4], 0.5), "int", 2
    ) == [20.5]
    assert evaluate(numbers.sigmoid("a"), "double", -1e4, 0.0, 1e4) == [0.0, 0.5, 1.0]


def test_labels(evaluate):
    assert evaluate(labels.recode("a", {0: "no", 1: "yes"}), "int", 0, 1, 2, None) == [
        "no",
        "yes",
        None,
        None,
    ]
    assert evaluate(labels.null_if_token("a"), "string", "NA", "na", " ", "") == [
        None,
        "na",
        " ",
        None,
    ]
    expected = ["very significant", "significant", "not significant", None]
    assert (
        evaluate(labels.significance_label("a"), "double", 0.0009, 0.001, 0.05, None)
        == expected
    )


def test_month_parsing_and_formatting(evaluate):
    assert evaluate(
        dates.parse_month_name("a"), "string", "December", "july", " May", None
    ) == [12, None, None, None]
    timestamps = [datetime(2023, 12, 31, 23, 59), datetime(2024, 1, 1), None]
    assert evaluate(dates.to_year_month("a"), "timestamp_ntz", *timestamps) == [
        "2023-12",
        "2024-01",
        None,
    ]


def test_assemble_date_and_subtract_days(evaluate):
    parts = [
        (2024, 2, 29),
        (1582, 10, 10),
        (2023, 2, 29),
        (0, 1, 1),
        (10_000, 1, 1),
        (2024, None, 1),
    ]
    expected = [date(2024, 2, 29), date(1582, 10, 10), None, None, None, None]
    assert (
        evaluate(dates.assemble_date("a", "b", "c"), "int int int", *parts) == expected
    )
    rows = [(date(2024, 3, 1), days) for days in (1, 2**31 - 1, -(2**31), None)]
    assert evaluate(dates.subtract_days("a", "b"), "date int", *rows) == [
        date(2024, 2, 29),
        None,
        None,
        None,
    ]


def test_parse_date(evaluate):
    texts = [
        "07-03-2024",
        "7-3-2024",
        "31-04-2024",
        "2024-03-07",
        "7-3-24",
        "7-3-2024 ",
        "soon",
    ]
    expected = date(2024, 3, 7)
    assert (
        evaluate(dates.parse_date("a", day_first=True), "string", *texts)
        == [expected, expected] + [None] * 5
    )
    assert evaluate(dates.parse_date("a"), "string", "2024-03-07", "2024-3-7") == [
        expected,
        None,
    ]


def test_parse_timestamp(evaluate):
    # This local time falls in a daylight saving gap in the session time zone.
    gap_time = datetime(2018, 11, 4, 0, 30)
    assert evaluate(
        dates.parse_timestamp("a"), "string", "2018-11-04 00:30:00", "2018"
    ) == [gap_time, None]
    assert evaluate(
        dates.parse_timestamp("a", "d-M-yyyy H:m"), "string", "4-11-2018 0:30", "x"
    ) == [gap_time, None]
    assert evaluate(dates.parse_timestamp("a", strict=True), "string", None) == [None]
    with pytest.raises(Exception, match="Unreadable timestamp: soon"):
        evaluate(dates.parse_timestamp("a", strict=True), "string", "soon")


def test_from_serial_days(evaluate):
    expected = [datetime(2023, 2, 24, 16, 29), datetime(1899, 12, 30), None, None]
    assert (
        evaluate(
            dates.from_serial_days("a"), "double", 44981.68680555555, 0.0, 1e300, NAN
        )
        == expected
    )


def test_age_from_year(evaluate):
    assert evaluate(dates.age_from_year("a"), "int", 1990, None) == [35, None]


def test_normal_distribution(evaluate):
    probabilities = [1e-300, 1e-12, 1e-5, 0.05, 0.075, 0.3, 0.5, 0.9, 0.999999]
    expected = [
        pytest.approx(NormalDist().inv_cdf(p), rel=1e-14) for p in probabilities
    ] + [None] * 3
    actual = evaluate(
        distributions.with_normal_quantile, "double", *probabilities, 0.0, 1.0, None
    )
    assert actual == expected
    z_scores = [-1e9, *np.linspace(-9, 9, 73).tolist(), 1e200]
    expected = [NormalDist().cdf(z) for z in z_scores] + [None]
    assert evaluate(
        distributions.with_normal_cdf, "double", *z_scores, None
    ) == pytest.approx(expected, abs=1e-14)


def test_f_and_chi2_p_values_match_closed_forms(evaluate):
    rows = [
        (4.5, 2, 6),
        (3.0, 2, 10**9),
        (0.0, 2, 6),
        (900.0, 2, 10**6),
        (1.0, 0, 6),
        (None, 2, 6),
    ]
    expected = [0.064, math.exp(-3), 1.0, 0.0, None, None]
    assert evaluate(
        distributions.f_p_value("a", "b", "c"), "double long long", *rows
    ) == pytest.approx(expected)
    actual = evaluate(
        distributions.chi2_p_value("a", "b"),
        "double long",
        (5.0, 2),
        (4.0, 1),
        (1.0, 0),
    )
    assert actual == pytest.approx([math.exp(-2.5), math.erfc(math.sqrt(2)), None])


def exact_kolmogorov_tail(d: float, n: int) -> float:
    """Return the exact Kolmogorov-Smirnov p-value.

    Steck's determinant gives the probability that all uniform order statistics lie within their bounds.
    """
    lower = [max((i + 1) / n - d, 0) for i in range(n)]
    upper = [min(i / n + d, 1) for i in range(n)]
    matrix = [
        [
            (
                max(upper[i] - lower[j], 0) ** (j - i + 1) / math.factorial(j - i + 1)
                if j >= i - 1
                else 0
            )
            for j in range(n)
        ]
        for i in range(n)
    ]
    return 1 - math.factorial(n) * np.linalg.det(matrix)


def test_kolmogorov_p_value_is_accurate_across_sample_sizes(evaluate):
    cases = [(d / 50, n) for n in (1, 2, 3, 4, 5, 9, 20, 21, 30) for d in range(1, 51)]
    expected = [exact_kolmogorov_tail(*case) for case in cases]
    assert evaluate(
        distributions.kolmogorov_p_value("a", "b"), "double long", *cases
    ) == pytest.approx(expected, abs=0.01)
