"""Logistic regression study that estimates how features affect the probability of a binary outcome."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame

from statloom.frames import quote_columns, col
from statloom.models.linear import VIF_LIMIT, variance_inflation
from statloom.models.logistic import fit_logistic, load_logistic, odds_ratios, score
from statloom.operators.cleaning import drop_duplicates, filter_binary_labels
from statloom.operators.evaluation import (
    binary_metrics,
    classification_report,
    confusion_matrix,
)
from statloom.operators.profile import cross_counts, missing_profile
from statloom.operators.quantiles import box_minmax, box_tukey, describe
from statloom.operators.sampling import rebalance, train_test_split
from statloom.sources.schema import require_columns
from statloom.sources.store import Reports, ResultStore
from statloom.studies.base import Study, save_row_counts

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticStudy(Study):
    """Deduplicate, profile, balance the classes, then fit, evaluate and explain a logistic regression model.

    With ``balance_first``, classes are balanced before the train/test split, so the metrics reflect a balanced
    population. Otherwise only the training set is balanced, and the metrics reflect the original class distribution.
    ``boxes`` lists the numeric columns to compare in per-class box plots (all by default).
    """

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    boxes: tuple[str, ...] = ()
    balance_first: bool = True
    test_share: float = 0.2
    seed: int = 42

    STEPS: ClassVar = {
        "prepare": (),
        "profile": ("prepare",),
        "balance": ("prepare",),
        "fit": ("balance",),
        "explain": ("fit",),
    }

    def prepare(self, df: DataFrame, store: ResultStore) -> None:
        """Write the deduplicated rows."""
        require_columns(df, self._model_columns(), "the logistic study")
        prepared_df = store.write("prepared", drop_duplicates(df))
        save_row_counts(
            store, prepared_df, col(self.label).isin(0, 1), rows_read=df.count()
        )

    def profile(self, store: ResultStore) -> None:
        """Write the tables defined by ``profile_reports``."""
        store.write_all(self.profile_reports(store.read("prepared")))

    def profile_reports(self, df: DataFrame) -> Reports:
        """Return reports for summary statistics, missing values and feature distributions by class."""
        labelled_df = filter_binary_labels(df, self.label)
        box_columns = self.boxes or self.numeric
        reports = {
            "summary_statistics": partial(describe, df),
            "missing_values": partial(missing_profile, df),
            "boxes_by_class": partial(
                box_tukey, labelled_df, box_columns, [self.label]
            ),
            "ranges_by_class": partial(
                box_minmax, labelled_df, box_columns, [self.label]
            ),
        }
        if self.categorical:
            reports["counts_by_category"] = partial(
                cross_counts, labelled_df, self.categorical, self.label
            )
        return reports

    def balance(self, store: ResultStore) -> None:
        """Write the balanced and split rows, class proportions before and after, and the collinearity check."""
        labelled_df = filter_binary_labels(store.read("prepared"), self.label)
        columns = quote_columns(self._model_columns())
        # The prepared rows are deduplicated, so all columns together form a unique key.
        balance = partial(
            rebalance, label=self.label, key=labelled_df.columns, seed=self.seed
        )
        split = partial(
            train_test_split,
            test_share=self.test_share,
            stratify=self.label,
            seed=self.seed,
        )
        if self.balance_first:
            balanced = balance(labelled_df)
            df = split(balanced.rows.select(columns))
        else:
            split_df = split(labelled_df, key=labelled_df.columns)
            balanced = balance(split_df.where("NOT is_test"))
            df = balanced.rows.union(split_df.where("is_test")).select(
                *columns, "is_test"
            )

        df = store.write("balanced", df)
        vif_input_df = df if self.balance_first else df.where("NOT is_test")
        tables = store.write_all(
            {
                "class_shares": lambda: balanced.report,
                "variance_inflation": partial(
                    variance_inflation, vif_input_df, self.numeric
                ),
            }
        )
        if collinear_features := [
            row.feature
            for row in tables["variance_inflation"].where("too_high").collect()
        ]:
            logger.warning(
                "Variance inflation exceeds %g for: %s",
                VIF_LIMIT,
                ", ".join(collinear_features),
            )

    def fit(self, store: ResultStore) -> None:
        """Fit and save the model, score every row of the ``balanced`` table, and write the test set metrics."""
        df = store.read("balanced")
        model = fit_logistic(
            df.where("NOT is_test"), self.label, self.numeric, self.categorical
        )
        store.write_json("model", model and asdict(model))
        test_df = store.write("predictions", score(model, df)).where("is_test")
        store.write_all(
            {
                "metrics": partial(binary_metrics, test_df, self.label, "probability"),
                "confusion_matrix": partial(
                    confusion_matrix, test_df, self.label, "predicted"
                ),
                "classification_report": partial(
                    classification_report, test_df, self.label, "predicted"
                ),
            }
        )

    def explain(self, store: ResultStore) -> None:
        """Reload the model and write its coefficients and odds ratios."""
        store.write(
            "odds_ratios", odds_ratios(store.spark, load_logistic(store, "model"))
        )

    def _model_columns(self) -> list[str]:
        return [*self.numeric, *self.categorical, self.label]
