"""Feature imputation, scaling and encoding.

Each transformer learns its statistics with ``fit`` and applies them to any batch or streaming DataFrame with
``transform``, which is a plain projection. Fitted transformers are small and can be serialised as JSON.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import (
    quote_columns,
    col,
    collect_at_most,
    make_names_unique,
    literal_array,
)
from statloom.functions.numbers import exact_mean_if_constant, finite_or_null
from statloom.operators.groups import ROW_COUNT_COL
from statloom.operators.quantiles import column_quantiles
from statloom.operators.shaping import (
    VALUE_COL,
    floating_columns,
    nullify_non_finite,
    stack_numbers,
)
from statloom.runtime import run_concurrently, limit


class _ColumnStats(NamedTuple):
    n: int
    mean: float
    deviation: float


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, _ColumnStats]:
    """Compute the count, mean and population standard deviation of each column with at least one finite value."""
    if not columns:
        return {}
    mean = exact_mean_if_constant(F.avg(VALUE_COL), F.min(VALUE_COL), F.max(VALUE_COL))
    stddev = F.when(
        F.min(VALUE_COL) < F.max(VALUE_COL), F.stddev_pop(VALUE_COL)
    ).otherwise(0.0)
    stats_df = (
        stack_numbers(df, columns, "column_name")
        .groupBy("column_name")
        .agg(F.count(VALUE_COL), mean, stddev)
    )
    return {name: _ColumnStats(*stats) for name, *stats in stats_df.collect()}


def aggregate_by_level(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per level of each column, leaving the other columns null so each keeps its type."""
    quoted_cols = quote_columns(columns)
    return (
        nullify_non_finite(df)
        .groupingSets([[name] for name in quoted_cols], *quoted_cols)
        .agg(*aggregates)
    )


def _compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    if not columns:
        return {}
    mode_exprs = [
        f"min_by({c}, struct(-{ROW_COUNT_COL}, {c})) FILTER (WHERE {c} IS NOT NULL)"
        for c in quote_columns(columns)
    ]
    return dict(
        zip(
            columns,
            aggregate_by_level(df, columns, F.count("*").alias(ROW_COUNT_COL))
            .selectExpr(*mode_exprs)
            .first(),
        )
    )


def level_statistics(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> dict[str, dict[Any, tuple]]:
    """Collect the aggregates for every level of each column, in ascending level order (strings by code point)."""
    if not columns:
        return {}
    max_levels = limit(df.sparkSession, "levels")
    rows = collect_at_most(
        aggregate_by_level(df, columns, *aggregates),
        max_levels,
        f"levels in {', '.join(columns)}",
    )
    return {
        name: dict(
            sorted(
                (row[index], row[len(columns) :])
                for row in rows
                if row[index] is not None
            )
        )
        for index, name in enumerate(columns)
    }


@dataclass(frozen=True)
class GapFiller:
    """Impute missing values with a per-column fill value. A fill value of None leaves them null."""

    values: dict[str, Any]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        mean: Sequence[str] = (),
        median: Sequence[str] = (),
        mode: Sequence[str] = (),
    ) -> GapFiller:
        """Learn each column's mean, exact interpolated median or mode (the smallest value on ties)."""
        strategies = {
            "mean": lambda: {
                name: stats.mean
                for name, stats in _compute_column_stats(df, mean).items()
            },
            "median": lambda: {
                name: median_value
                for name, (median_value,) in column_quantiles(df, median, [0.5]).items()
            },
            "mode": lambda: _compute_modes(df, mode),
        }
        fill_values = ChainMap(*run_concurrently(df.sparkSession, strategies).values())
        return cls({name: fill_values.get(name) for name in [*mean, *median, *mode]})

    def filled(self, df: DataFrame) -> dict[str, Column]:
        """Return an imputation expression per fitted column. Mean- and median-imputed columns become double."""
        float_cols = floating_columns(df)
        return {
            name: F.coalesce(
                finite_or_null(name) if name in float_cols else col(name), F.lit(value)
            )
            for name, value in self.values.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace missing values with the fitted fill values."""
        return df.withColumns(self.filled(df))


@dataclass(frozen=True)
class Scaler:
    """Standardise columns using a (mean, scale) pair for each. The pair is None for a column that had no values."""

    scales: dict[str, Sequence[float] | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Learn means and population standard deviations. A constant column gets scale 1, so it becomes 0."""
        scales = {
            name: (stats.mean, stats.deviation or 1.0)
            for name, stats in _compute_column_stats(df, columns).items()
        }
        return cls({name: scales.get(name) for name in columns})

    def scores(self, values: Mapping[str, Column] | None = None) -> dict[str, Column]:
        """Return the z-score of each column, or of the corresponding expression in ``values``."""
        values = values or {name: col(name) for name in self.scales}
        return {
            name: (
                (values[name] - params[0]) / params[1]
                if params
                else F.lit(None).cast("double")
            )
            for name, params in self.scales.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their z-scores."""
        return nullify_non_finite(df).withColumns(self.scores())


@dataclass(frozen=True)
class IndicatorEncoder:
    """One-hot encode the given levels of each column. Any other value, including null, encodes as all zeros."""

    levels: dict[str, list]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], drop_first: bool = False
    ) -> IndicatorEncoder:
        """Learn the sorted levels. ``drop_first`` makes each column's lowest level the reference category."""
        level_counts = level_statistics(df, columns, F.count("*"))
        return cls(
            {
                name: list(levels)[1 if drop_first else 0 :]
                for name, levels in level_counts.items()
            }
        )

    def names(self) -> list[str]:
        """Return the indicator names, formatted as ``<column>_<level>``."""
        return [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    def flags(self) -> list[Column]:
        """Return the indicator expressions in the same order as ``names``."""
        return [
            column.eqNullSafe(level).cast("int")
            for column, levels in zip(map(col, self.levels), self.levels.values())
            for level in levels
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with their indicator columns.

        Conflicting names get a trailing underscore. Names are compared case-insensitively, as in Spark.
        """
        passthrough_cols = [name for name in df.columns if name not in self.levels]
        return df.select(*quote_columns(passthrough_cols), *self.flags()).toDF(
            *make_names_unique([*passthrough_cols, *self.names()])
        )

    def stack(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot to one row per input row and indicator, with the ``keep`` columns, ``feature`` and ``flag``."""
        pairs = F.arrays_zip(
            literal_array(self.names()).alias("feature"), self.array().alias("flag")
        )
        return df.select(*quote_columns(keep), F.inline(pairs))

    def array(self) -> Column:
        """Return all indicators as one array, using one expression per column regardless of cardinality."""

        def encode_column(name: str) -> Column:
            return F.transform(
                literal_array(self.levels[name]),
                lambda level: col(name).eqNullSafe(level).cast("int"),
            )

        return F.concat(
            F.array().cast("array<int>"),
            *[encode_column(name) for name in self.levels if self.levels[name]],
        )


@dataclass(frozen=True)
class FeatureEncoder:
    """Mean-impute and standardise numeric columns; mode-impute and one-hot encode categorical columns.

    Levels are inlined as literals in a projection. For more than ``spark.statloom.levels`` levels, or for
    ``pyspark.ml`` pipelines, use ``statloom.ml.TabularEncoder``, which joins a lookup table instead.
    """

    filler: GapFiller
    scaler: Scaler
    indicators: IndicatorEncoder

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> FeatureEncoder:
        """Fit all three transformers with two aggregations: one for numeric and one for categorical columns."""
        results = run_concurrently(
            df.sparkSession,
            {
                "scales": lambda: _compute_column_stats(
                    df.withColumn(ROW_COUNT_COL, F.lit(1)),
                    [*numeric_cols, ROW_COUNT_COL],
                ),
                "levels": lambda: level_statistics(df, categorical_cols, F.count("*")),
            },
        )
        fill_values = dict.fromkeys(numeric_cols)
        scales = dict.fromkeys(numeric_cols)
        for name in numeric_cols:
            if stats := results["scales"].get(name):
                # Mean-imputed values increase the row count but not the sum of squared deviations.
                stddev = stats.deviation * math.sqrt(
                    stats.n / results["scales"][ROW_COUNT_COL].n
                )
                fill_values[name], scales[name] = stats.mean, (
                    stats.mean,
                    stddev or 1.0,
                )
        modes = {
            name: max(counts, key=counts.get, default=None)
            for name, counts in results["levels"].items()
        }
        levels = {name: list(counts) for name, counts in results["levels"].items()}
        return cls(
            GapFiller({**fill_values, **modes}),
            Scaler(scales),
            IndicatorEncoder(levels),
        )

    @classmethod
    def from_dict(cls, state: Mapping[str, Any]) -> FeatureEncoder:
        """Restore an encoder from the output of ``dataclasses.asdict``."""
        return cls(
            GapFiller(**state["filler"]),
            Scaler(**state["scaler"]),
            IndicatorEncoder(**state["indicators"]),
        )

    def names(self) -> list[str]:
        """Return the feature names, such as ``num__price`` and ``cat__colour_red``."""
        return [f"num__{name}" for name in self.scaler.scales] + [
            f"cat__{name}" for name in self.indicators.names()
        ]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Impute and scale ``df`` without encoding its categorical columns."""
        return self.filler.transform(df).withColumns(self.scaler.scores())

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and scale ``df``, replacing its categorical columns with a single ``indicators`` array."""
        return (
            self.prepare(df)
            .withColumn("indicators", self.indicators.array())
            .drop(*self.indicators.levels)
        )
