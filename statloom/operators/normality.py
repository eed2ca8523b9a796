"""Normality diagnostics: probability plots and the Kolmogorov-Smirnov test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns, col, quote_column
from statloom.functions.distributions import (
    kolmogorov_p_value,
    with_normal_cdf,
    with_normal_quantile,
)
from statloom.functions.labels import SIGNIFICANT_ALPHA
from statloom.functions.numbers import is_finite, snap_to_zero
from statloom.operators.groups import (
    PRECEDING_COUNT_COL,
    ROW_COUNT_COL,
    GROUP_TOTAL_COL,
    GroupedTable,
    tally,
    explode_counts,
)
from statloom.operators.quantiles import sketch_quantiles
from statloom.operators.shaping import VALUE_COL, stack_numbers
from statloom.runtime import materialize


def probability_plot(
    df: DataFrame,
    column: str,
    labels: Sequence[str] = (),
    max_points: int | None = None,
) -> DataFrame:
    """Return each value with its ascending rank, its normal quantile and the least-squares line through the points.

    ``labels`` are included in the output and break ties. Plotting positions follow Filliben (1975). For charts,
    ``max_points`` limits the output to that many evenly spaced ranks; the line is still fitted to all values.
    """
    # Drop missing values after counting: filtering first would make Spark compute a derived column three times.
    ranked_df = materialize(
        GroupedTable.of(tally(df, [column, *labels]))
        .where(is_finite(column))
        .rank(column, *labels)
        .rows()
    )
    rank = F.col("point_no")
    n = F.col(GROUP_TOTAL_COL)
    # Rank from the nearer tail so that the upper tail is as precise as the lower one.
    tail_rank = F.least(rank, n + 1 - rank)
    plotting_position = F.when(
        tail_rank == 1, -F.expm1(F.log(F.lit(0.5)) / n)
    ).otherwise((tail_rank - 0.3175) / (n + 0.365))
    points_df = (
        explode_counts(ranked_df, "_copy")
        .withColumn("point_no", F.col(PRECEDING_COUNT_COL) + F.col("_copy") + 1)
        .transform(with_normal_quantile, "_quantile", plotting_position)
        .withColumn("_quantile", F.sign(n + 1 - 2 * rank) * F.col("_quantile"))
    )
    value = col(column)
    # The quantiles are symmetric around 0, so the line's intercept is the mean of the values.
    coefficients = points_df.agg(
        F.regr_slope(value, "_quantile"), F.when(F.count(value) > 1, F.avg(value))
    ).first()
    slope, intercept = (
        snap_to_zero(F.lit(coefficient).cast("double")) for coefficient in coefficients
    )
    if max_points:
        stride = F.greatest(F.try_divide(n - 1, F.lit(max_points - 1)), F.lit(1.0))
        points_df = points_df.where(
            F.round(F.round((rank - 1) / stride) * stride) == rank - 1
        )
    return points_df.select(
        *quote_columns(labels),
        "point_no",
        quote_column(column),
        snap_to_zero("_quantile").alias("normal_quantile"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )


def approx_probability_plot(
    df: DataFrame, column: str, points: int = 999, rank_error: float = 2e-4
) -> DataFrame:
    """Pair evenly spaced approximate quantiles with normal quantiles, using a single scan and no sort."""
    probabilities = [point / (points + 1) for point in range(1, points + 1)]
    sketch_df = stack_numbers(df, [column], "column_name").agg(
        F.count(VALUE_COL).alias("n"),
        sketch_quantiles(VALUE_COL, probabilities, rank_error).alias("_quantiles"),
    )
    return (
        sketch_df.select("n", F.posexplode("_quantiles").alias("_index", column))
        .withColumn("point_no", F.col("_index") + 1)
        .transform(
            with_normal_quantile, "normal_quantile", F.col("point_no") / (points + 1)
        )
        .select("point_no", "n", "normal_quantile", quote_column(column))
    )


def ks_normality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run a two-sided Kolmogorov-Smirnov test of each standardised column against the standard normal."""
    return ks_from_counts(_count_values_by_column(df, columns))


def qq_plot(df: DataFrame, columns: Sequence[str], intervals: int = 1000) -> DataFrame:
    """Return a downsampled normal Q-Q plot for each column, based on exact ranks over all of its values."""
    return qq_from_counts(_count_values_by_column(df, columns), "value", intervals)


def _count_values_by_column(df: DataFrame, columns: Sequence[str]) -> GroupedTable:
    return GroupedTable.of(
        tally(stack_numbers(df, columns, "column_name")), ["column_name"]
    )


def _rank_with_mean_and_std(
    counts: GroupedTable,
) -> tuple[GroupedTable, Column, Column]:
    """Rank a ``VALUE_COL`` frequency table and return it with expressions for its mean and population standard deviation."""
    value = F.col(VALUE_COL)
    row_count = F.col(ROW_COUNT_COL)
    n = F.col(GROUP_TOTAL_COL)
    ranked = counts.rank(VALUE_COL, _sum=row_count * value)
    mean = F.when(row_count == n, value).otherwise(F.col("_sum") / n)
    ranked = ranked.annotate(
        _squares=F.sum(row_count * (value - mean) * (value - mean))
    )
    return ranked, mean, F.sqrt(F.col("_squares") / n)


def ks_from_counts(counts: GroupedTable) -> DataFrame:
    """Compute ``ks_normality`` for each group of a ``VALUE_COL`` frequency table.

    The mean and standard deviation are estimated from the same values, and the p-value is not corrected for that
    (no Lilliefors correction). The results are null if all values in a group are equal.
    """
    ranked, mean, stddev = _rank_with_mean_and_std(counts)
    preceding_count = F.col(PRECEDING_COUNT_COL)
    row_count = F.col(ROW_COUNT_COL)
    n = F.col(GROUP_TOTAL_COL)
    expected_cdf = F.col("_expected")
    cdf_distance = F.greatest(
        (preceding_count + row_count) / n - expected_cdf,
        expected_cdf - preceding_count / n,
    )
    return (
        with_normal_cdf(
            ranked.rows(), "_expected", F.try_divide(F.col(VALUE_COL) - mean, stddev)
        )
        .groupBy(quote_columns(counts.by))
        .agg(F.sum(row_count).alias("n"), F.max(cdf_distance).alias("ks_d"))
        .withColumn("ks_p", kolmogorov_p_value("ks_d", "n"))
        .withColumn("violated", F.col("ks_p") < SIGNIFICANT_ALPHA)
    )


def qq_from_counts(
    counts: GroupedTable, value_name: str, intervals: int = 1000
) -> DataFrame:
    """Compute ``qq_plot`` for each group of a ``VALUE_COL`` frequency table.

    Points are taken at ranks ``1 + floor(j * (n - 1) / intervals)`` and paired with the normal quantile of
    ``rank / (n + 1)``. ``line_value`` is the corresponding quantile of a normal distribution with the same mean
    and standard deviation.
    """
    ranked, mean, stddev = _rank_with_mean_and_std(counts)
    # With fewer values than points, every rank appears once. Each row computes the steps within its own rank range.
    rank_span = f"greatest({GROUP_TOTAL_COL} - 1, 1)"
    num_steps = f"least({rank_span}, {int(intervals)})"
    first_step = F.expr(
        f"({PRECEDING_COUNT_COL} * {num_steps} + {rank_span} - 1) DIV {rank_span}"
    )
    last_step = F.expr(
        f"least((({PRECEDING_COUNT_COL} + {ROW_COUNT_COL}) * {num_steps} - 1) DIV {rank_span}, {num_steps})"
    )
    quantile = F.col("_quantile")
    return (
        ranked.rows()
        .where(first_step <= last_step)
        .withColumn("_step", F.explode(F.sequence(first_step, last_step)))
        .withColumn("point_no", F.expr(f"1 + (_step * {rank_span}) DIV {num_steps}"))
        .transform(
            with_normal_quantile,
            "_quantile",
            F.col("point_no") / (F.col(GROUP_TOTAL_COL) + 1),
        )
        .select(
            *quote_columns(counts.by),
            "point_no",
            snap_to_zero(VALUE_COL).alias(value_name),
            snap_to_zero(quantile).alias("normal_quantile"),
            snap_to_zero(mean + stddev * quantile).alias("line_value"),
        )
    )
