"""Exact order statistics without a full sort (based on Floyd and Rivest, 1975).

The first pass builds a quantile sketch per group to find two values that bracket each target rank. The second pass
counts each distinct value inside a bracket and collapses the values between two brackets into one bin. Counts are
aggregated map-side, so only the brackets, about 0.05% of the rows each, are shuffled and ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns, any_of, alias_columns, create_local_df
from statloom.operators.groups import (
    PRECEDING_COUNT_COL,
    ROW_COUNT_COL,
    GROUP_TOTAL_COL,
    GroupedTable,
    tally,
)
from statloom.operators.joins import join_lookup
from statloom.operators.shaping import VALUE_COL
from statloom.runtime import limit, materialize

# Upper bound of a ranked row, which represents ``ROW_COUNT_COL`` values starting at ``VALUE_COL``.
MAX_VALUE_COL = "_top"
# The group mean, computed in the first pass.
MEAN_COL = "_mean"

_RANK_ERROR = 1e-4
# Margin on each side of the target rank, so that the bracket still contains it despite sketch error.
_MARGIN = 2 * _RANK_ERROR
# In smaller groups the margin would not cover rank rounding, so all their values are ranked.
_MIN_SKETCH_ROWS = round(2 / _RANK_ERROR)
_BRACKETS_COL = "_brackets"


@dataclass(frozen=True)
class QuantileSelection:
    """Ranked counts of finite ``VALUE_COL`` per group: exact near target quantiles, binned elsewhere if ``lumped``."""

    ranked: GroupedTable
    lumped: bool

    @classmethod
    def of_columns(
        cls,
        values: DataFrame,
        key: str,
        probabilities: Sequence[float],
        **aggregates: Column,
    ) -> QuantileSelection:
        """Build a selection for a few groups (one per column), adding ``aggregates`` that may use ``MEAN_COL``."""
        spark = values.sparkSession
        sketch_df = _sketch_by_group(
            values, [key], probabilities, **{MEAN_COL: F.avg(VALUE_COL)}
        )
        sketch_rows = sketch_df.collect()
        brackets = create_local_df(spark, sketch_rows, sketch_df.schema).drop(
            GROUP_TOTAL_COL
        )
        sizes = [row[GROUP_TOTAL_COL] for row in sketch_rows]
        counts = _count_by_bracket(
            values.join(F.broadcast(brackets), key),
            [key],
            len(probabilities),
            **aggregates,
        )

        bracket_fraction = 2 * (_MARGIN + _RANK_ERROR) * len(probabilities)
        max_rows_to_rank = max(
            (
                size * bracket_fraction if size >= _MIN_SKETCH_ROWS else size
                for size in sizes
            ),
            default=0,
        )
        groups = (
            GroupedTable.small(counts, [key])
            if max_rows_to_rank <= limit(spark, "windowRows")
            else GroupedTable.of(counts, [key])
        )
        return cls(groups.rank(VALUE_COL), lumped=True)

    @classmethod
    def of_groups(
        cls, values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
    ) -> QuantileSelection:
        """Build a selection for any number of groups.

        An initial pass estimates cardinality, so groups whose distinct values one task can sort skip the sketch.
        """
        cardinalities = values.groupBy(quote_columns(keys)).agg(
            F.approx_count_distinct(VALUE_COL, 0.15).alias("_levels")
        )
        high_cardinality_groups = cardinalities.where(
            F.col("_levels") > limit(values.sparkSession, "windowRows")
        ).drop("_levels")
        if (high_cardinality_groups := materialize(high_cardinality_groups)).isEmpty():
            counts = tally(values, [*keys, VALUE_COL]).withColumn(
                MAX_VALUE_COL, F.col(VALUE_COL)
            )
            return cls(GroupedTable.small(counts, keys).rank(VALUE_COL), lumped=False)
        brackets = _sketch_by_group(
            join_lookup(values, high_cardinality_groups, keys), keys, probabilities
        ).drop(GROUP_TOTAL_COL)
        counts = _count_by_bracket(
            join_lookup(values, brackets, keys, "left"), keys, len(probabilities)
        )
        return cls(GroupedTable.of(counts, keys).rank(VALUE_COL), lumped=True)


def neighbours(probability: float) -> tuple[Column, Column]:
    """Return aggregates over ranked rows for the values at the floor and ceiling of ``(n - 1) * probability``."""
    position = (F.col(GROUP_TOTAL_COL) - 1) * float(probability)
    preceding_count = F.col(PRECEDING_COUNT_COL)
    # The sketch's error bound rules out a missed rank, but check anyway so exactness never relies on an estimate.
    value = F.when(
        F.col(VALUE_COL) == F.col(MAX_VALUE_COL), F.col(VALUE_COL)
    ).otherwise(F.raise_error("A bracket missed its rank."))
    lower_offset = F.floor(position) - preceding_count
    upper_offset = F.ceil(position) - preceding_count
    return tuple(
        F.max(F.when(offset.between(0, F.col(ROW_COUNT_COL) - 1), value))
        for offset in (lower_offset, upper_offset)
    )


def _sketch_by_group(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    **aggregates: Column,
) -> DataFrame:
    bounds = [
        min(max(probability + offset, 0.0), 1.0)
        for probability in probabilities
        for offset in (-_MARGIN, _MARGIN)
    ]
    size = F.count(VALUE_COL)
    sketch = F.percentile_approx(VALUE_COL, bounds, round(1 / _RANK_ERROR))
    columns = {
        GROUP_TOTAL_COL: size,
        _BRACKETS_COL: F.when(size >= _MIN_SKETCH_ROWS, sketch),
        **aggregates,
    }
    return values.groupBy(quote_columns(keys)).agg(*alias_columns(columns))


def _count_by_bracket(
    values: DataFrame, keys: Sequence[str], num_brackets: int, **aggregates: Column
) -> DataFrame:
    """Count rows per distinct value inside a bracket (or in a group with none), and per gap between brackets."""
    value = F.col(VALUE_COL)
    bounds = F.col(_BRACKETS_COL)
    intervals = [
        (bounds[2 * index], bounds[2 * index + 1]) for index in range(num_brackets)
    ]
    needs_exact_count = bounds.isNull() | any_of(
        value.between(*interval) for interval in intervals
    )
    gap_index = sum((value > upper).cast("int") for _, upper in intervals)
    grouped = values.groupBy(
        *quote_columns(keys),
        F.when(needs_exact_count, value).alias("_exact"),
        gap_index.alias("_stretch"),
    )
    columns = {
        VALUE_COL: F.min(value),
        MAX_VALUE_COL: F.max(value),
        ROW_COUNT_COL: F.count("*"),
        **aggregates,
    }
    return grouped.agg(*alias_columns(columns)).drop("_exact", "_stretch")
