"""Logistic regression model of booking cancellations."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statloom.models.logistic import LogisticModel, fit_logistic, odds_ratios
from statloom.plans.bookings.data import (
    CATEGORICAL,
    HOTEL_BOOKINGS,
    LABEL,
    NUMERIC,
    labelled_bookings,
)
from statloom.plans.bookings.profile import count_by_month
from statloom.sources.scratch import stash
from statloom.sources.store import Reports, ResultStore
from statloom.studies import LogisticStudy, OverfittingStudy

MODEL = "cancellation_model"


class CancellationStudy(LogisticStudy):
    """A ``LogisticStudy`` that adds monthly counts to its profiling reports."""

    def profile_reports(self, df: DataFrame) -> Reports:
        """Return the base reports plus cancellation counts by arrival month."""
        return {
            **super().profile_reports(df),
            "counts_by_month": partial(count_by_month, df),
        }


CANCELLATION_STUDY = CancellationStudy(
    LABEL, NUMERIC, CATEGORICAL, boxes=("lead_time",)
)
# Columns excluded from the cancellation model even though they are known at booking or arrival time.
EXCLUDED_COLUMNS = (
    "country",
    "agent",
    "company",
    "reserved_room_type",
    "assigned_room_type",
)
OVERFITTING_STUDY = OverfittingStudy(
    LABEL, NUMERIC, CATEGORICAL, EXCLUDED_COLUMNS, period="arrival_date_year"
)


def train_cancellation_model(
    spark: SparkSession, source: str, store: ResultStore
) -> LogisticModel | None:
    """Fit the model on all labelled bookings without class rebalancing, and save it."""
    bookings = stash(
        labelled_bookings(spark, source).select(LABEL, *NUMERIC, *CATEGORICAL)
    )
    model = fit_logistic(bookings, LABEL, NUMERIC, CATEGORICAL)
    store.write_json(MODEL, model and asdict(model))
    return model


def cancellation_odds_ratios(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and save the cancellation model, and return the odds ratio of each feature."""
    return odds_ratios(
        spark, train_cancellation_model(spark, source, ResultStore(spark, output))
    )


def booking_cancellation_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the full cancellation study and return the balanced bookings with their predictions."""
    store = ResultStore(spark, output)
    CANCELLATION_STUDY.run(HOTEL_BOOKINGS.read(spark, source), store)
    return store.read("predictions")


def cancellation_overfitting_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Evaluate whether country, agent, company and room types improve the model on the latest year's arrivals."""
    store = ResultStore(spark, output)
    OVERFITTING_STUDY.run(HOTEL_BOOKINGS.read(spark, source), store)
    return store.read("metrics").select(
        "model", "part", "n", "weights", "log_loss", "auc"
    )


JOBS = (
    cancellation_odds_ratios,
    booking_cancellation_study,
    cancellation_overfitting_study,
)
