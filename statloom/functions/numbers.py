"""Numeric parsing, cleaning and rounding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from statloom.frames import col

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_SHORT_DECIMAL_PATTERN = r"\A-?\d{1,18}+(?:\.\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def is_finite(value: str | Column) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return F.abs(col(value).cast("double")) < math.inf


def finite_or_null(value: str | Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), col(value))


def to_numeric(text: str | Column, padded: bool = True) -> Column:
    """Parse ``text`` as a finite decimal number; null if invalid. ``padded`` allows leading and trailing spaces.

    This is stricter than a cast, which also accepts ``inf``, ``NaN``, ``1d`` and hexadecimal notation.
    """
    text = col(text)
    padding = " *" if padded else ""
    number = text.try_cast("double")
    # Fast path: most values are too short to overflow, so they skip the finite check and its second parse.
    return F.when(text.rlike(_SHORT_DECIMAL_PATTERN), number).when(
        text.rlike(rf"\A{padding}{_DECIMAL_PATTERN}{padding}\z"), finite_or_null(number)
    )


def to_integer(text: str | Column, data_type: str | DataType = "bigint") -> Column:
    """Parse optionally signed digits as an integer. Return null for any other string or on overflow."""
    text = col(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_whole_number(text: str | Column, data_type: str | DataType = "bigint") -> Column:
    """Parse like ``to_integer``, but also accept whole numbers in other notations, such as ``12.0``."""
    number = to_numeric(text)
    return F.coalesce(
        to_integer(text, data_type),
        F.when(number == F.rint(number), number.try_cast(data_type)),
    )


def round_half_even(value: str | Column, digits: int) -> Column:
    """Round half to even by scaling, rounding and unscaling in double precision, matching NumPy and pandas."""
    scale = 10.0**digits
    return F.rint(col(value) * scale) / scale


def percentage(part: str | Column, total: str | Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return round_half_even(F.try_divide(col(part), col(total)) * 100, 2)


def snap_to_zero(value: str | Column, tolerance: float = 1e-9) -> Column:
    """Set values within ``tolerance`` of zero to 0, so that floating-point error does not produce a spurious sign."""
    value = col(value)
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def exact_mean_if_constant(
    mean: Column, min_value: Column, max_value: Column
) -> Column:
    """Return ``mean``, or the exact value if all values are equal, so rounding error is not mistaken for variance."""
    return F.when(min_value == max_value, min_value).otherwise(mean)


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(col(numerator), col(denominator)), F.lit(0.0))


def sigmoid(log_odds: str | Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-col(log_odds)))


def row_sum(values: Sequence[str | Column], skip_missing: bool = False) -> Column:
    """Sum across columns. Nulls propagate unless ``skip_missing`` is set, which treats them as 0."""
    terms = [col(value) for value in values]
    if skip_missing:
        zero = F.lit(0).cast("bigint")
        terms = [F.coalesce(term, zero) for term in terms]
    return reduce(F.try_add, terms)


def weighted_sum(
    values: Sequence[Column], weights: Sequence[float], offset: float = 0.0
) -> Column:
    """Return the weighted sum of ``values`` plus ``offset``."""
    terms = [
        F.lit(float(offset)),
        *(value * float(weight) for value, weight in zip(values, weights)),
    ]
    # Pairwise summation keeps the expression tree shallow even with many terms.
    while len(terms) > 1:
        unpaired = terms[-1:] if len(terms) % 2 else []
        terms = [
            left + right for left, right in zip(terms[::2], terms[1::2])
        ] + unpaired
    return terms[0]
