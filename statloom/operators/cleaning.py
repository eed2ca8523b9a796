"""Data cleaning operators that remove incomplete rows, duplicates and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statloom.frames import quote_columns, col, make_names_unique
from statloom.functions.numbers import is_finite
from statloom.operators.quantiles import column_quantiles
from statloom.operators.shaping import (
    floating_columns,
    nullify_non_finite,
    numeric_columns,
)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    # Separate IS NOT NULL predicates are pushed down to the scan, unlike the single predicate of ``dropna``.
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_columns(columns)) or "true"
    )


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or non-finite value in ``subset`` (all columns by default)."""
    required_cols = df.columns if subset is None else subset
    float_cols = [name for name in floating_columns(df) if name in required_cols]
    complete_df = df.where(
        reduce(and_, map(is_finite, float_cols), all_not_null(required_cols))
    )
    return nullify_non_finite(complete_df, skip=float_cols)


def drop_duplicates(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows, treating all missing values as equal and comparing strings exactly.

    If ``keep`` is given, only those columns are returned. Rows are still compared on all columns, but the other
    string columns are concatenated into one CSV record, which is smaller to shuffle than separate fields.
    """
    if keep is None:
        return nullify_non_finite(df).distinct()
    string_cols = [
        field.name
        for field in df.schema
        if field.dataType == StringType() and field.name not in keep
    ]
    record_col = make_names_unique([*df.columns, "_line"])[-1]
    return drop_duplicates(
        df.withColumn(record_col, _to_csv_record(string_cols)).drop(*string_cols)
    ).select(quote_columns(keep))


def _to_csv_record(string_cols: Sequence[str]) -> Column:
    """Encode string columns as a CSV record. All non-null values are quoted, so distinct inputs never collide."""
    fields = [
        f"""coalesce('"' || replace({name}, '"', '""') || '"', '')"""
        for name in quote_columns(string_cols)
    ]
    return F.concat_ws(",", *map(F.expr, fields))


def filter_binary_labels(df: DataFrame, label: str) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return df.where(col(label).isin(0, 1))


def log_transform(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Keep rows where ``column`` is finite and positive, and add its natural logarithm as ``output_col``."""
    return df.where(is_finite(column) & (col(column) > 0)).withColumn(
        output_col, F.log(col(column))
    )


def remove_outliers_iqr(
    df: DataFrame, columns: Sequence[str] | None = None, multiplier: float = 1.5
) -> DataFrame:
    """Keep rows within ``multiplier`` IQRs of the quartiles in all ``columns`` (all numeric columns by default).

    All bounds are computed from the unfiltered DataFrame, so column order does not matter. Rows with a missing
    value in any of these columns are dropped.
    """
    columns = numeric_columns(df) if columns is None else columns
    if not columns:
        return df
    quartiles = column_quantiles(df, columns, [0.25, 0.75])
    within_bounds = [
        col(name).between(q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))
        for name, (q1, q3) in quartiles.items()
    ]
    return df.where(reduce(and_, within_bounds, F.lit(len(quartiles) == len(columns))))
