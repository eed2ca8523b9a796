"""Data profiling: counts, percentages, totals and means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import (
    quote_columns,
    col,
    literal_array,
    alias_columns,
    quote_column,
)
from statloom.functions.dates import to_year_month
from statloom.functions.numbers import percentage
from statloom.operators.cleaning import drop_missing
from statloom.operators.groups import (
    ROW_COUNT_COL,
    GROUP_TOTAL_COL,
    GroupedTable,
    tally,
)
from statloom.operators.shaping import nullify_non_finite

UNKNOWN_MONTH = "unknown"


def count_where(df: DataFrame, **predicates: Column) -> DataFrame:
    """Return one row with the total ``row_count`` and the number of rows matching each predicate."""
    counts = {name: F.count_if(predicate) for name, predicate in predicates.items()}
    return df.agg(F.count(F.lit(1)).alias("row_count"), *alias_columns(counts))


def missing_profile(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any, ranked by descending count."""
    null_counts_sql = ", ".join(
        f"count(1) - count({name})" for name in quote_columns(df.columns)
    )
    counts_df = nullify_non_finite(df).selectExpr(
        "count(1) AS row_count", f"array({null_counts_sql}) AS gaps"
    )
    entries = F.zip_with(
        "gaps",
        literal_array(df.columns),
        lambda null_count, name: F.struct(
            (-null_count).alias("deficit"), name.alias("name")
        ),
    )
    missing_count = -F.col("entry.deficit")
    return (
        counts_df.select(
            "row_count", F.posexplode(F.sort_array(entries)).alias("position", "entry")
        )
        .where(missing_count > 0)
        .select(
            F.col("entry.name").alias("column_name"),
            missing_count.alias("missing"),
            percentage(missing_count, "row_count").alias("percentage"),
            (F.col("position") + 1).alias("sort_order"),
        )
    )


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Return the count and percentage of each value. Missing values are excluded from both."""
    counts = GroupedTable.of(tally(drop_missing(df, [column]), [column])).annotate(
        **{GROUP_TOTAL_COL: F.sum(ROW_COUNT_COL)}
    )
    return counts.rows().select(
        quote_column(column),
        F.col(ROW_COUNT_COL).alias(count_name),
        percentage(ROW_COUNT_COL, GROUP_TOTAL_COL).alias("percentage"),
    )


def cross_counts(
    df: DataFrame, columns: Sequence[str], hue: str, count_name: str = "n"
) -> DataFrame:
    """Count each observed combination of ``category`` and ``hue`` per ``column_name``."""
    cast_exprs = [
        f"CAST({name} AS string) AS {name}" for name in quote_columns(columns)
    ]
    unpivoted_df = (
        nullify_non_finite(df)
        .selectExpr(f"{quote_column(hue)} AS _hue", *cast_exprs)
        .unpivot("_hue", quote_columns(columns), "column_name", "category")
    )
    counts_df = tally(unpivoted_df.dropna(), ["column_name", "category", "_hue"])
    return counts_df.withColumnsRenamed({"_hue": hue, ROW_COUNT_COL: count_name})


def counts_by_level(
    df: DataFrame,
    column: str,
    levels: Sequence,
    hue: str,
    hues: Sequence,
    count_name: str = "n",
) -> DataFrame:
    """Count every combination of ``levels`` and ``hues``, with ``position`` following the order of ``levels``.

    Combinations that never occur get a count of 0, and unlisted values are excluded.
    """
    combinations_df = (
        df.sparkSession.range(0, 1, 1, 1)
        .select(F.posexplode(literal_array(levels)).alias("position", column))
        .withColumn(hue, F.explode(literal_array(hues)))
    )
    filtered_df = df.where(col(column).isin(*levels) & col(hue).isin(*hues))
    # There is at most one count per combination, which bounds the broadcast size.
    return combinations_df.join(
        F.broadcast(tally(filtered_df, [column, hue])), [column, hue], "left"
    ).select(
        (F.col("position") + 1).alias("position"),
        *quote_columns([column, hue]),
        F.zeroifnull(ROW_COUNT_COL).alias(count_name),
    )


def monthly_totals(df: DataFrame, moment: str, column: str) -> DataFrame:
    """Return the row count and ``total_<column>`` per calendar month, for a batch or streaming DataFrame.

    Rows without a date are grouped under ``unknown``, so the monthly totals add up to the overall total.
    """
    month = F.coalesce(to_year_month(moment), F.lit(UNKNOWN_MONTH)).alias("year_month")
    total = F.zeroifnull(F.sum(quote_column(column))).alias(f"total_{column}")
    return (
        nullify_non_finite(df)
        .groupBy(month)
        .agg(F.count(F.lit(1)).alias("line_count"), total)
    )


def count_distinct_by_group(
    df: DataFrame, key: str, column: str, count_name: str = "n"
) -> DataFrame:
    """Return the exact distinct count of ``column`` for each ``key``, ignoring missing values."""
    return (
        drop_missing(df, [key])
        .groupBy(quote_column(key))
        .agg(F.count_distinct(quote_column(column)).alias(count_name))
    )


def approx_count_distinct_by_group(
    df: DataFrame, key: str, column: str, count_name: str = "n"
) -> DataFrame:
    """Approximate ``count_distinct_by_group``, shuffling one small sketch per key, and add the exact ``line_count``.

    The distinct count is exact up to 16,384 values and has a standard error of 0.8% above that. It depends only on
    the set of values, not on duplicates or partitioning.
    """
    value = col(column)
    # Hash the values first because the sketch ignores empty strings, which count as values here.
    sketch = F.theta_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)
    return (
        drop_missing(df, [key])
        .groupBy(quote_column(key))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.theta_sketch_estimate(sketch).alias(count_name),
        )
    )


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the sum of each column as one row per ``column_name``. A column with no values sums to 0."""
    quoted_cols = quote_columns(columns)
    totals_df = nullify_non_finite(df).selectExpr(
        *[f"zeroifnull(sum({name})) AS {name}" for name in quoted_cols]
    )
    return totals_df.unpivot([], quoted_cols, "column_name", "total")


def group_means(
    df: DataFrame, key: str, columns: Sequence[str], count_name: str = "n"
) -> DataFrame:
    """Return the row count and column means for each group. The mean of a 0/1 column is a rate."""
    means = [F.expr(f"avg({name}) AS {name}") for name in quote_columns(columns)]
    return (
        drop_missing(df, [key])
        .groupBy(quote_column(key))
        .agg(F.count(F.lit(1)).alias(count_name), *means)
    )
