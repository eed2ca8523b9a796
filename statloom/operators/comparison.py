"""Group comparison tests: one-way ANOVA, its assumption checks, and the nonparametric Kruskal-Wallis test."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns
from statloom.functions.distributions import chi2_p_value
from statloom.functions.labels import SIGNIFICANT_ALPHA, significance_label
from statloom.functions.numbers import exact_mean_if_constant
from statloom.operators.anova import anova_from_moments, stack_responses
from statloom.operators.cleaning import drop_missing
from statloom.operators.groups import ROW_COUNT_COL, GroupedTable, tally
from statloom.operators.normality import ks_from_counts, qq_from_counts
from statloom.operators.quantiles import describe_counts
from statloom.operators.shaping import VALUE_COL, add_empty_column_rows


class GroupComparison:
    """Test whether ``responses`` differ between the levels of ``factor``.

    The input is scanned once and aggregated into counts per response, level and value. Every test is exact and
    uses only those counts. Each returns one row per response, or per response and ``by`` group when running
    several comparisons at once. Rows with a missing response are skipped for that response only. Without
    ``by``, a response with no data still gets a row, with ``n`` 0 and null statistics, in every test except
    ``anova``.
    """

    def __init__(
        self,
        df: DataFrame,
        responses: Sequence[str],
        factor: str,
        by: Sequence[str] = (),
    ) -> None:
        self.factor = factor
        self.keys = [*by, "response"]
        self._responses = list(responses)
        self._cells = GroupedTable.of(
            tally(stack_responses(drop_missing(df, by), responses, factor, by)),
            self.keys,
        )

    def anova(self) -> DataFrame:
        """Run a one-way ANOVA."""
        return anova_from_moments(self._levels)

    def normality(self) -> DataFrame:
        """Run the Kolmogorov-Smirnov normality test on the residuals from the level means."""
        return self._completed(ks_from_counts(self._residual_counts))

    def residual_qq(self, intervals: int = 1000) -> DataFrame:
        """Return downsampled points for a normal Q-Q plot of the residuals."""
        return qq_from_counts(self._residual_counts, "residual", intervals)

    def residual_grid(self, bins: int = 50) -> DataFrame:
        """Return residuals-vs-fitted plot data as counts per level and equal-width residual bin."""
        residual = F.col("_residual")
        low = F.col("_low")
        high = F.col("_high")
        bucket = F.coalesce(F.width_bucket(residual, low, high, bins), F.lit(1))
        return (
            self._residuals.annotate(_low=F.min(residual), _high=F.max(residual))
            .derive(residual_bin=(F.least(bucket, F.lit(bins)) - 1).cast("int"))
            .collapse(
                [self.factor, "residual_bin"],
                fitted=F.max("_fitted"),
                residual_start=F.max(low + F.col("residual_bin") * (high - low) / bins),
                n=F.sum(ROW_COUNT_COL),
            )
            .rows()
        )

    def equal_variance(self) -> DataFrame:
        """Run Koenker's version of the Breusch-Pagan test, an ANOVA of the squared residuals.

        ``violated`` is based on the F statistic, which controls the type I error rate better than ``lm``.
        """
        mean_square = F.col("level_squares") / F.col("level_n")
        sum_fourth_powers = F.col("level_fourths")
        centred_ss = sum_fourth_powers - F.col("level_squares") * mean_square
        # If all squared residuals in a level are equal, the subtraction leaves only floating-point error.
        squared_residual_moments = self._levels.derive(
            level_mean=mean_square,
            level_squares=F.when(
                centred_ss > 1e-14 * sum_fourth_powers, centred_ss
            ).otherwise(0.0),
        )
        r_squared = F.try_divide("ss_between", F.col("ss_between") + F.col("ss_within"))
        return self._completed(
            anova_from_moments(squared_residual_moments)
            .withColumns({"df": F.col("levels") - 1, "lm": F.col("n") * r_squared})
            .withColumns({"lm_p": chi2_p_value("lm", "df"), "f_p": F.col("p_value")})
            .withColumn("violated", F.col("f_p") < SIGNIFICANT_ALPHA)
            .select(*self.keys, "n", "df", "lm", "lm_p", "f_value", "f_p", "violated")
        )

    def kruskal_wallis(self) -> DataFrame:
        """Run the tie-corrected Kruskal-Wallis test. The result is null with only one level or distinct value."""
        level_stats = self._cells.mid_rank(VALUE_COL, "_rank").collapse(
            [self.factor], level_n=F.sum(ROW_COUNT_COL), **_rank_sums()
        )
        return self._completed(
            level_stats.summarise(
                n=F.sum("level_n"), df=F.count("level_n") - 1, h=_kruskal_h()
            )
            .withColumn("p_value", chi2_p_value("h", "df"))
            .withColumn("significant", F.col("p_value") < SIGNIFICANT_ALPHA)
        )

    def level_ranks(self) -> DataFrame:
        """Return each level's size ``n``, ``median`` and ``mean_rank``, with the pooled ranks centred on zero.

        Each row also includes its response's number of ``levels`` and the sample variance of the pooled ranks.
        """
        level_stats = self._cells.mid_rank(VALUE_COL, "_rank").collapse(
            [self.factor], n=F.sum(ROW_COUNT_COL), **_rank_sums()
        )
        rank_stats = level_stats.annotate(
            levels=F.count("n"), _n=F.sum("n"), _squares=F.sum("rank_squares")
        ).derive(
            mean_rank=F.col("rank_sum") / F.col("n"),
            rank_variance=F.try_divide("_squares", F.col("_n") - 1),
        )
        level_keys = [*self.keys, self.factor]
        medians_df = describe_counts(self._cells.rows(), level_keys).select(
            *quote_columns(level_keys), "median"
        )
        return medians_df.join(
            rank_stats.rows().select(
                *quote_columns(level_keys), "n", "mean_rank", "levels", "rank_variance"
            ),
            level_keys,
        )

    def both_tests(self) -> DataFrame:
        """Run ANOVA and the Kruskal-Wallis test in a single pass over the counts."""
        level_stats = self._residuals.mid_rank(VALUE_COL, "_rank").collapse(
            [self.factor], **_residual_sums(), **_rank_sums()
        )
        results_df = anova_from_moments(level_stats, kruskal_h=_kruskal_h()).select(
            *self.keys,
            "n",
            "levels",
            F.col("f_value").alias("anova_f"),
            F.col("p_value").alias("anova_p"),
            significance_label("p_value").alias("significance"),
            "kruskal_h",
            chi2_p_value("kruskal_h", F.col("levels") - 1).alias("kruskal_p"),
        )
        return self._completed(results_df).fillna(0, "levels")

    def verdict(self) -> DataFrame:
        """Return both test results, both assumption checks, and the ``recommended`` test based on those checks."""
        assumptions_violated = (F.col("ks_p") < SIGNIFICANT_ALPHA) | (
            F.col("variance_p") < SIGNIFICANT_ALPHA
        )
        return (
            self.both_tests()
            .join(self._pick(self.normality(), ks_d="ks_d", ks_p="ks_p"), self.keys)
            .join(self._pick(self.equal_variance(), variance_p="f_p"), self.keys)
            .withColumn(
                "recommended",
                F.when(assumptions_violated, "kruskal_wallis").when(
                    ~assumptions_violated, "anova"
                ),
            )
        )

    def _completed(self, results_df: DataFrame) -> DataFrame:
        return (
            results_df
            if len(self.keys) > 1
            else add_empty_column_rows(results_df, "response", self._responses).fillna(
                0, "n"
            )
        )

    def _pick(self, results_df: DataFrame, **columns: str) -> DataFrame:
        return results_df.select(
            *self.keys, *[F.col(column).alias(name) for name, column in columns.items()]
        )

    @cached_property
    def _residuals(self) -> GroupedTable:
        """Value counts with added ``_fitted`` (the level mean) and ``_residual`` columns."""
        value = F.col(VALUE_COL)
        value_counts = self._cells.annotate(
            [self.factor],
            _n=F.sum(ROW_COUNT_COL),
            _sum=F.sum(F.col(ROW_COUNT_COL) * value),
            _least=F.min(value),
            _most=F.max(value),
        )
        fitted = exact_mean_if_constant(
            F.col("_sum") / F.col("_n"), F.col("_least"), F.col("_most")
        )
        return value_counts.derive(_fitted=fitted, _residual=value - fitted)

    @cached_property
    def _residual_counts(self) -> GroupedTable:
        """Row counts per distinct residual, pooled across levels."""
        return self._residuals.derive(**{VALUE_COL: F.col("_residual")}).collapse(
            [VALUE_COL], **{ROW_COUNT_COL: F.sum(ROW_COUNT_COL)}
        )

    @cached_property
    def _levels(self) -> GroupedTable:
        """The ``_residual_sums`` aggregates, one row per level."""
        return self._residuals.collapse([self.factor], **_residual_sums())


def _residual_sums() -> dict[str, Column]:
    """Build aggregates for a level's count, mean, and sums of squared and fourth-power residuals."""
    row_count = F.col(ROW_COUNT_COL)
    squared_residual = F.col("_residual") * F.col("_residual")
    return {
        "level_n": F.sum(row_count),
        "level_mean": F.max("_fitted"),
        "level_squares": F.sum(row_count * squared_residual),
        "level_fourths": F.sum(row_count * squared_residual * squared_residual),
    }


def _rank_sums() -> dict[str, Column]:
    row_count = F.col(ROW_COUNT_COL)
    rank = F.col("_rank")
    return {
        "rank_sum": F.sum(row_count * rank),
        "rank_squares": F.sum(row_count * rank * rank),
    }


def _kruskal_h() -> Column:
    """Compute the Kruskal-Wallis H statistic from centred ranks as (n - 1) * SS_between / SS_total.

    This form includes the tie correction and avoids catastrophic cancellation.
    """
    ss_between = F.sum(F.col("rank_sum") * F.col("rank_sum") / F.col("level_n"))
    return F.when(
        F.count("level_n") > 1,
        (F.sum("level_n") - 1) * F.try_divide(ss_between, F.sum("rank_squares")),
    )
