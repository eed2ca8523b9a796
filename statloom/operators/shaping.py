"""Helpers to select, sort, unpivot and union DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from statloom.frames import quote_columns, col, quote_column, create_local_df
from statloom.functions.numbers import finite_or_null, is_finite
from statloom.sources.schema import require_columns

# The numeric value column of an unpivoted DataFrame.
VALUE_COL = "_value"


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns whose type is one of ``data_types``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return columns_of_type(df, NumericType)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN."""
    return columns_of_type(df, DoubleType, FloatType)


def select_by_type(df: DataFrame, *data_types: type[DataType]) -> DataFrame:
    """Select the columns whose type is one of ``data_types`` (numeric by default)."""
    return df.select(
        quote_columns(columns_of_type(df, *(data_types or (NumericType,))))
    )


def select_features(
    df: DataFrame,
    features: Sequence[str],
    categorical: Sequence[str] = (),
    target: str | None = None,
) -> DataFrame:
    """Select the numeric ``features`` first, then the ``categorical`` ones, then the target."""
    names = sorted(features, key=lambda name: name in categorical) + (
        [target] if target else []
    )
    require_columns(df, names, "the feature selection")
    return df.select(quote_columns(names))


def drop_columns(
    df: DataFrame, names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Drop the named columns. With ``strict``, a missing column raises an error."""
    if strict:
        require_columns(df, names, "a strict drop")
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one step, so that two names can be swapped. Missing columns are ignored."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def nullify_non_finite(df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Replace NaN and infinities with null, so that missing values have a single representation."""
    cleaned = {
        name: finite_or_null(name) for name in floating_columns(df) if name not in skip
    }
    return df.withColumns(cleaned) if cleaned else df


def stack_numbers(
    df: DataFrame, columns: Sequence[str], variable_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per finite value.

    The result holds the ``keep`` columns, the source column name in ``variable_col``, and ``VALUE_COL``.
    Statistics on it need only one scan and one plan, regardless of the number of columns.
    """
    require_columns(df, [*keep, *columns], "this statistic")
    id_aliases = [f"_keep_{index}" for index in range(len(keep))]
    wide_df = df.selectExpr(
        *[
            f"{quote_column(column)} AS {alias}"
            for column, alias in zip(keep, id_aliases)
        ],
        *[f"CAST({column} AS double) AS {column}" for column in quote_columns(columns)],
    )
    unpivoted_df = wide_df.unpivot(
        id_aliases, quote_columns(columns), "_name", VALUE_COL
    ).toDF(*keep, variable_col, VALUE_COL)
    return unpivoted_df.where(is_finite(VALUE_COL))


def add_empty_column_rows(
    summary: DataFrame, variable_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each empty column to a summary with one row per unpivoted column."""
    names_df = create_local_df(
        summary.sparkSession, zip(columns), f"{quote_column(variable_col)} string"
    )
    return names_df.join(F.broadcast(summary), variable_col, "left")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sort_by(
    df: DataFrame,
    column: str | Column,
    descending: bool = True,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Sort by one column, with nulls last in either direction."""
    sort_key = col(column)
    return df.orderBy(
        sort_key.desc_nulls_last() if descending else sort_key.asc_nulls_last(),
        *quote_columns(tie_break),
    )


def preview(df: DataFrame, order_by: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the first rows in the given order. The remaining columns break ties, so the result is deterministic."""
    sort_columns = [*order_by, *(name for name in df.columns if name not in order_by)]
    return df.orderBy(
        [F.asc_nulls_last(name) for name in quote_columns(sort_columns)]
    ).limit(rows)
