"""Histograms, density curves and scatter grids: bounded-size aggregates for distribution charts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns, col, quote_column, create_local_df
from statloom.functions.numbers import snap_to_zero
from statloom.operators.cleaning import drop_missing
from statloom.operators.groups import ROW_COUNT_COL, tally
from statloom.operators.shaping import VALUE_COL, stack_numbers


@dataclass(frozen=True)
class _UniformBins:
    """Equal-width bins. Bin ``i`` starts at ``edges[i]``, and the last bin includes its upper edge."""

    edges: list[float]
    first_number: int = 0

    @classmethod
    def equal(cls, low: float, high: float, bins: int) -> _UniformBins:
        """Split a range into equal-width bins. Edges are rounded up so that comparisons match exact arithmetic."""
        exact_edges = [
            Fraction(low) + (Fraction(high) - Fraction(low)) * index / bins
            for index in range(bins + 1)
        ]
        return cls(
            [
                float(e) if float(e) >= e else math.nextafter(float(e), math.inf)
                for e in exact_edges
            ]
        )

    @classmethod
    def nice(cls, low: float, high: float, max_bins: int) -> _UniformBins:
        """Create bins aligned to the smallest sufficiently wide step of 1, 2 or 5 times a power of ten."""
        start = Fraction(repr(low))
        end = Fraction(repr(high))
        min_step = (end - start or abs(start) or 1) / Fraction(max_bins)
        powers = count(math.floor(math.log10(min_step)) - 1)
        steps = (
            digit * Fraction(10) ** power for power in powers for digit in (1, 2, 5)
        )
        step = next(step for step in steps if step >= min_step)
        first_index = math.floor(start / step)
        last_index = max(math.ceil(end / step), first_index + 1)
        return cls(
            [float(index * step) for index in range(first_index, last_index + 1)],
            first_index,
        )

    def literal(self) -> Column:
        """Return the edges as an array expression."""
        return F.expr(f"array({', '.join(f'{edge!r}D' for edge in self.edges)})")


def _bin_index(value: Column, edges: Column) -> Column:
    """Return the bin index of an in-range value, estimated by division and corrected against the adjacent edges."""
    num_bins = F.size(edges) - 1
    low = F.get(edges, 0)
    high = F.element_at(edges, -1)
    approx_index = F.least(
        F.floor((value - low) / (high - low) * num_bins), num_bins - 1
    ).cast("int")
    return (
        F.when(low == high, 0)
        .when(value == high, num_bins - 1)
        .when(value < F.get(edges, approx_index), approx_index - 1)
        .otherwise(approx_index + (value >= F.get(edges, approx_index + 1)).cast("int"))
    )


def _compute_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum finite value of each column, omitting columns with no finite values."""
    ranges_df = (
        stack_numbers(df, columns, "column_name")
        .groupBy("column_name")
        .agg(F.min(VALUE_COL), F.max(VALUE_COL))
    )
    return {name: (low, high) for name, low, high in ranges_df.collect()}


def histogram_nice(
    df: DataFrame, columns: Sequence[str], max_bins: int = 40
) -> DataFrame:
    """Return each column's non-empty bins, with round-number edges. ``bin_no`` is the bin start divided by its width."""
    bins_by_column = {
        name: _UniformBins.nice(low, high, max_bins)
        for name, (low, high) in _compute_column_ranges(df, columns).items()
    }
    bin_specs_df = F.broadcast(
        create_local_df(
            df.sparkSession,
            [
                (name, bin_spec.first_number, bin_spec.edges)
                for name, bin_spec in bins_by_column.items()
            ],
            "column_name string, first_number bigint, edges array<double>",
        )
    )
    values_df = stack_numbers(df, columns, "column_name").join(
        bin_specs_df, "column_name"
    )
    counts_df = tally(
        values_df.select(
            "column_name", _bin_index(F.col(VALUE_COL), F.col("edges")).alias("place")
        )
    )
    return counts_df.join(bin_specs_df, "column_name").selectExpr(
        "column_name",
        "first_number + place AS bin_no",
        "edges[place] AS bin_start",
        "edges[place + 1] AS bin_end",
        f"{ROW_COUNT_COL} AS n",
    )


def histogram_fixed(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Count values in equal-width bins over a column's range. Bins are numbered from 1, and empty bins are included."""
    schema = "bin_no int, bin_start double, bin_end double"
    value_range = _compute_column_ranges(df, [column]).get(column)
    if value_range is None:
        return create_local_df(df.sparkSession, [], f"{schema}, n bigint")
    low, high = value_range
    bin_spec = (
        _UniformBins.equal(low - 0.5, high + 0.5, bins)
        if low == high
        else _UniformBins.equal(low, high, bins)
    )
    bins_df = create_local_df(
        df.sparkSession, zip(count(1), bin_spec.edges, bin_spec.edges[1:]), schema
    )
    bin_no = _bin_index(col(column), bin_spec.literal()) + 1
    counts_df = tally(drop_missing(df, [column]).select(bin_no.alias("bin_no")))
    return (
        bins_df.join(F.broadcast(counts_df), "bin_no", "left")
        .withColumn("n", F.zeroifnull(ROW_COUNT_COL))
        .drop(ROW_COUNT_COL)
    )


def kde(df: DataFrame, column: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Compute a Gaussian kernel density estimate over a column's range, using Scott's rule for the bandwidth.

    ``scaled_count`` is the density scaled to overlay a histogram with ``bins`` bins. The result is empty unless
    the column has at least two distinct values.
    """
    values_df = stack_numbers(df, [column], "column_name")
    n, stddev, low, high = values_df.agg(
        F.count(VALUE_COL), F.stddev(VALUE_COL), F.min(VALUE_COL), F.max(VALUE_COL)
    ).first()
    if low == high:
        schema = f"point_no int, {quote_column(column)} double, density double, scaled_count double"
        return create_local_df(df.sparkSession, [], schema)

    bandwidth = stddev * n**-0.2
    point_no = F.col("point_no")
    position = F.when(point_no == points, high).otherwise(
        low + (point_no - 1) * ((high - low) / (points - 1))
    )
    distance = (position - F.col(VALUE_COL)) / bandwidth
    density = F.sum(F.col(ROW_COUNT_COL) * F.exp(distance * distance / -2)) / (
        n * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        tally(values_df, [VALUE_COL])
        .withColumn("point_no", F.explode(F.sequence(F.lit(1), F.lit(points))))
        .groupBy(point_no)
        .agg(
            position.alias(column),
            snap_to_zero(density).alias("density"),
            snap_to_zero(density * (n * (high - low) / bins)).alias("scaled_count"),
        )
    )


def scatter_grid(
    df: DataFrame,
    x: str,
    y: str,
    hue: str | None = None,
    bins: int = 50,
    count_name: str = "n",
) -> DataFrame:
    """Bin a scatter plot into a 2D histogram, with one row per ``hue`` and non-empty cell.

    Both axes are divided into ``bins`` equal-width bins, numbered from 0. Each cell has ``<x>_bin``,
    ``<y>_bin`` and its lower edges ``<x>_start`` and ``<y>_start``.
    """
    hue_cols = [hue] if hue else []
    points_df = drop_missing(df.select(quote_columns([*hue_cols, x, y])))
    ranges = _compute_column_ranges(points_df, [x, y])
    edges_by_axis = {
        axis: _UniformBins.equal(*ranges.get(axis, (0.0, 0.0)), bins).literal()
        for axis in (x, y)
    }
    binned_df = points_df.select(
        *quote_columns(hue_cols),
        *[
            _bin_index(col(axis), edges).alias(f"{axis}_bin")
            for axis, edges in edges_by_axis.items()
        ],
    )
    return tally(binned_df).select(
        *quote_columns(binned_df.columns),
        *[
            F.get(edges, col(f"{axis}_bin")).alias(f"{axis}_start")
            for axis, edges in edges_by_axis.items()
        ],
        F.col(ROW_COUNT_COL).alias(count_name),
    )
