"""Group comparison study that tests whether response variables differ across the levels of a factor."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from statloom.functions.dates import to_year_month
from statloom.functions.numbers import to_numeric
from statloom.operators.anova import anova_oneway, anova_table
from statloom.operators.cleaning import all_not_null
from statloom.operators.comparison import GroupComparison
from statloom.operators.normality import probability_plot
from statloom.operators.profile import (
    count_distinct_by_group,
    missing_profile,
    monthly_totals,
)
from statloom.operators.quantiles import describe
from statloom.operators.shaping import columns_of_type, nullify_non_finite
from statloom.sources.schema import require_columns
from statloom.sources.store import ResultStore
from statloom.studies.base import Study, save_row_counts


@dataclass(frozen=True)
class ComparisonStudy(Study):
    """Profile a table, run a one-way ANOVA, check its assumptions and run the rank test.

    String response columns are parsed as numbers. If the timestamp column ``moment`` is set, the first response
    is also summed by month. If ``item`` is set, its distinct values are counted per factor level. Each response
    in ``plotted`` gets a probability plot.
    """

    responses: tuple[str, ...]
    factor: str
    moment: str | None = None
    item: str | None = None
    plotted: tuple[str, ...] = ()

    STEPS: ClassVar = {
        "prepare": (),
        "profile": ("prepare",),
        "anova": ("prepare",),
        "verdict": ("prepare",),
    }

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse responses as numbers and add ``year_month`` if ``moment`` is set. Accepts batch or streaming input."""
        string_columns = columns_of_type(df, StringType)
        parsed_columns = {
            name: to_numeric(name) for name in self.responses if name in string_columns
        }
        month_column = {"year_month": to_year_month(self.moment)} if self.moment else {}
        return nullify_non_finite(df).withColumns({**parsed_columns, **month_column})

    def prepare(self, df: DataFrame, store: ResultStore) -> None:
        """Write the typed rows and a missing-value profile of the raw input."""
        require_columns(
            df,
            filter(None, [*self.responses, self.factor, self.moment, self.item]),
            "the study",
        )
        tables = store.write_all(
            {
                "prepared": partial(self.typed, df),
                "missing_values": partial(missing_profile, df),
            }
        )
        save_row_counts(
            store, tables["prepared"], all_not_null([self.responses[0], self.factor])
        )

    def profile(self, store: ResultStore) -> None:
        """Write summary statistics, monthly totals, item counts and probability plots."""
        df = store.read("prepared")
        reports = {"summary_statistics": partial(describe, df)}
        reports.update(
            {
                f"{name}_probability_plot": partial(probability_plot, df, name)
                for name in self.plotted
            }
        )
        if self.moment:
            reports["monthly_totals"] = partial(
                monthly_totals, df, self.moment, self.responses[0]
            )
        if self.item:
            reports["items_probability_plot"] = partial(
                self._plot_item_counts, df, store
            )
        store.write_all(reports)

    def anova(self, store: ResultStore) -> None:
        """Write the ANOVA table for each response."""
        anova_results = anova_oneway(
            store.read("prepared"), self.responses, self.factor
        )
        store.write("anova", anova_table(anova_results, self.factor))

    def verdict(self, store: ResultStore) -> None:
        """Write the residual plots, the ANOVA and rank test results, and the recommended test."""
        comparison = GroupComparison(
            store.read("prepared"), self.responses, self.factor
        )
        store.write_all(
            {
                "residual_qq": comparison.residual_qq,
                "residuals_against_fitted": comparison.residual_grid,
                "verdict": comparison.verdict,
            }
        )

    def _plot_item_counts(self, df: DataFrame, store: ResultStore) -> DataFrame:
        counts_df = store.write(
            "items_per_level",
            count_distinct_by_group(df, self.factor, self.item, "items"),
        )
        return probability_plot(counts_df, "items", labels=[self.factor])
