"""Exact quantiles and quantile-based summary statistics.

Spark's ``percentile`` keeps every distinct value of a group in one buffer that cannot spill. These
operators rank value counts instead, and only those near a quantile; see ``statloom.operators.selection``. Most
scan their input twice. Quantiles interpolate linearly at position ``(n - 1) * p``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns, alias_columns
from statloom.functions.numbers import exact_mean_if_constant
from statloom.operators.groups import ROW_COUNT_COL, GROUP_TOTAL_COL, GroupedTable
from statloom.operators.joins import join_lookup
from statloom.operators.selection import (
    MEAN_COL,
    MAX_VALUE_COL,
    QuantileSelection,
    neighbours,
)
from statloom.operators.shaping import (
    VALUE_COL,
    numeric_columns,
    stack_numbers,
    add_empty_column_rows,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _select_around_quantiles(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float] = (*QUARTILES.values(),),
) -> QuantileSelection:
    """Build a ``QuantileSelection`` over unpivoted values for each ``column_name`` and group."""
    if by:
        return QuantileSelection.of_groups(values, ["column_name", *by], probabilities)
    return QuantileSelection.of_columns(values, "column_name", probabilities)


def _interpolate(
    lower: Column, upper: Column, total: Column, probability: float
) -> Column:
    return lower + (upper - lower) * ((total - 1) * float(probability) % 1)


def _quantile(probability: float) -> Column:
    return _interpolate(*neighbours(probability), F.max(GROUP_TOTAL_COL), probability)


def _five_number_summary() -> dict[str, Column]:
    quartiles = {
        name: _quantile(probability) for name, probability in QUARTILES.items()
    }
    return {
        "min_value": F.min(VALUE_COL),
        **quartiles,
        "max_value": F.max(MAX_VALUE_COL),
    }


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles for each column. Columns with no finite values are omitted."""
    if not columns:
        return {}
    selection = QuantileSelection.of_columns(
        stack_numbers(df, columns, "column_name"), "column_name", probabilities
    )
    return dict(
        selection.ranked.summarise(
            quantiles=F.array(*map(_quantile, probabilities))
        ).collect()
    )


def quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column, group and ``probability``, with the count ``n`` and the exact ``quantile``.

    Supports any number of groups of any size. Groups with no finite values are omitted.
    """
    if not (
        probabilities and all(0 <= probability <= 1 for probability in probabilities)
    ):
        raise ValueError(
            "Quantiles need at least one probability, and each must lie between 0 and 1."
        )
    ranked = _select_around_quantiles(
        stack_numbers(df, columns, "column_name", keep=by), by, probabilities
    ).ranked
    entries = [
        F.struct(
            *alias_columns({"probability": F.lit(float(p)), "quantile": _quantile(p)})
        )
        for p in probabilities
    ]
    summary = ranked.summarise(n=F.sum(ROW_COUNT_COL), _entries=F.array(entries))
    return summary.select("column_name", *quote_columns(by), "n", F.inline("_entries"))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles for each (numeric) column."""
    columns = numeric_columns(df) if columns is None else columns
    values = stack_numbers(df, columns, "column_name")
    deviation = F.col(VALUE_COL) - F.col(MEAN_COL)
    moment_aggs = {"_centre": F.max(MEAN_COL), "_squares": F.sum(deviation * deviation)}
    ranked = QuantileSelection.of_columns(
        values, "column_name", list(QUARTILES.values()), **moment_aggs
    ).ranked
    n = F.sum(ROW_COUNT_COL)
    min_value = F.min(VALUE_COL)
    max_value = F.max(MAX_VALUE_COL)
    variance = F.try_divide(
        F.when(min_value < max_value, F.sum("_squares")).otherwise(0.0), n - 1
    )
    mean = exact_mean_if_constant(F.max("_centre"), min_value, max_value)
    summary = ranked.summarise(
        n=n, mean=mean, std=F.sqrt(variance), **_five_number_summary()
    )
    return add_empty_column_rows(summary, "column_name", columns).fillna(0, "n")


def describe_counts(
    counts: DataFrame, by: Sequence[str], small: bool = False, **aggregates: Column
) -> DataFrame:
    """Compute ``describe`` statistics and extra ``aggregates`` per group from counts of finite ``VALUE_COL`` values.

    Rows used only by the extra aggregates have a null value and a ``ROW_COUNT_COL`` of 0. Set ``small`` to skip
    checkpointing and size checks when the groups are known to be small.
    """
    value = F.col(VALUE_COL)
    row_count = F.col(ROW_COUNT_COL)
    n = F.col(GROUP_TOTAL_COL)
    mean = F.when(row_count == n, value).when(row_count > 0, F.col("_sum") / n)
    variance = F.try_divide(
        F.sum(row_count * (value - mean) * (value - mean)), F.max(n) - 1
    )
    groups = GroupedTable.small(counts, by) if small else GroupedTable.of(counts, by)
    ranked = groups.rank(VALUE_COL, _sum=row_count * value).derive(
        **{MAX_VALUE_COL: value}
    )
    return ranked.summarise(
        n=F.max(n),
        mean=F.max(mean),
        std=F.sqrt(variance),
        **_five_number_summary(),
        **aggregates,
    )


def approx_describe(
    df: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 1e-3
) -> DataFrame:
    """Compute exact count, min and max plus approximate quartiles in one scan, using fixed-size sketches."""
    columns = numeric_columns(df) if columns is None else columns
    summary = (
        stack_numbers(df, columns, "column_name")
        .groupBy("column_name")
        .agg(
            F.count(VALUE_COL).alias("n"),
            F.min(VALUE_COL).alias("min_value"),
            sketch_quantiles(VALUE_COL, list(QUARTILES.values()), rank_error).alias(
                "_quartiles"
            ),
            F.max(VALUE_COL).alias("max_value"),
        )
    )
    quartiles = [
        f"_quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    summary = summary.selectExpr(
        "column_name", "n", "min_value", *quartiles, "max_value"
    )
    return add_empty_column_rows(summary, "column_name", columns).fillna(0, "n")


def sketch_quantiles(
    column: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Build an aggregate that estimates quantiles within ``rank_error``, with a margin for merging sketches."""
    probability_array = F.expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    return F.percentile_approx(column, probability_array, round(2 / rank_error))


def box_minmax(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and five-number summary per column and group, for a box plot with min/max whiskers."""
    values = stack_numbers(df, columns, "column_name", keep=by)
    return _select_around_quantiles(values, by).ranked.summarise(
        n=F.sum(ROW_COUNT_COL), **_five_number_summary()
    )


def box_stats_by_category(
    df: DataFrame, column: str, categories: Sequence[str]
) -> DataFrame:
    """Compute ``box_minmax`` of ``column`` for each value (``category``) of each numeric column in ``categories``."""
    unpivoted_df = stack_numbers(
        df, categories, "_grouping", keep=[column]
    ).withColumnRenamed(VALUE_COL, "category")
    box_stats = box_minmax(unpivoted_df, [column], ["_grouping", "category"])
    return box_stats.drop("column_name").withColumnRenamed("_grouping", "column_name")


def box_tukey(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), reach: float = 1.5
) -> DataFrame:
    """Compute quartiles, Tukey whiskers and the outlier count per column and group.

    The fences lie ``reach`` interquartile ranges below Q1 and above Q3. Each whisker ends at the most extreme value
    within its fence, and values beyond the fences count as outliers.
    """
    value = F.col(VALUE_COL)
    q1 = F.col("q1")
    q3 = F.col("q3")
    within_fences = value.between(q1 - reach * (q3 - q1), q3 + reach * (q3 - q1))
    box_aggs = {
        "n": F.sum(ROW_COUNT_COL),
        **{name: F.max(name) for name in QUARTILES},
        "whisker_low": F.least(F.min(F.when(within_fences, value)), F.max(q1)),
        "whisker_high": F.greatest(F.max(F.when(within_fences, value)), F.max(q3)),
        "outliers": F.sum(F.when(within_fences, 0).otherwise(F.col(ROW_COUNT_COL))),
    }
    counts = _with_quartiles(stack_numbers(df, columns, "column_name", keep=by), by)
    return counts.groupBy("column_name", *quote_columns(by)).agg(
        *alias_columns(box_aggs)
    )


def _with_quartiles(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return counts of all unpivoted values with their group's quartiles. Takes an extra pass if any were binned."""
    selection = _select_around_quantiles(values, by)
    if selection.lumped:
        quartiles = selection.ranked.summarise(
            **{name: _quantile(p) for name, p in QUARTILES.items()}
        )
        return join_lookup(values, quartiles, ["column_name", *by]).withColumn(
            ROW_COUNT_COL, F.lit(1)
        )
    neighbour_aggs, interpolated = {}, {}
    for name, probability in QUARTILES.items():
        lower_col = f"_below_{name}"
        upper_col = f"_above_{name}"
        neighbour_aggs[lower_col], neighbour_aggs[upper_col] = neighbours(probability)
        interpolated[name] = _interpolate(
            F.col(lower_col), F.col(upper_col), F.col(GROUP_TOTAL_COL), probability
        )
    return selection.ranked.annotate(**neighbour_aggs).derive(**interpolated).rows()
