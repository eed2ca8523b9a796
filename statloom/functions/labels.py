"""Map codes and p-values to labels, and missing-value tokens to null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.frames import col, literal_array

# Strings that represent missing values in source files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# p-value thresholds below which a result is labelled significant or very significant.
SIGNIFICANT_ALPHA = 0.05
VERY_SIGNIFICANT_ALPHA = 0.001


def recode(value: str | Column, mapping: Mapping) -> Column:
    """Look up each value in ``mapping``. Unmapped values become null."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.map_from_arrays(literal_array(mapping), literal_array(mapping.values())),
        col(value),
    )


def null_if_token(text: str | Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace strings that exactly match one of ``tokens`` with null, leaving the rest unchanged."""
    text = col(text)
    return F.when(~text.isin(*tokens), text)


def significance_label(
    p_value: str | Column,
    thresholds: tuple[float, float] = (VERY_SIGNIFICANT_ALPHA, SIGNIFICANT_ALPHA),
) -> Column:
    """``very significant``, ``significant`` or ``not significant``; null without a p-value."""
    p_value = col(p_value)
    return (
        F.when(p_value < thresholds[0], "very significant")
        .when(p_value < thresholds[1], "significant")
        .when(p_value.isNotNull(), "not significant")
    )
