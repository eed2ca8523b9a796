"""The bookings schema, its feature and label columns, and the ingestion and preprocessing jobs.

The table has no primary key and contains exact duplicate rows, so nearly every job starts from ``booking_dedup``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import assemble_date, subtract_days, parse_month_name
from statloom.functions.numbers import snap_to_zero
from statloom.operators.cleaning import drop_duplicates, filter_binary_labels
from statloom.operators.features import FeatureEncoder, GapFiller
from statloom.operators.sampling import rebalance
from statloom.sources.delimited import load_files
from statloom.sources.deliveries import FileSource
from statloom.sources.scratch import stash
from statloom.sources.store import ResultStore
from statloom.sources.tables import Table

HOTEL_BOOKINGS = Table(
    "hotel_bookings",
    """
    hotel string, is_canceled int, lead_time int, arrival_date_year int, arrival_date_month string,
    arrival_date_week_number int, arrival_date_day_of_month int, stays_in_weekend_nights int,
    stays_in_week_nights int, adults int, children int, babies int, meal string, country string,
    market_segment string, distribution_channel string, is_repeated_guest int, previous_cancellations int,
    previous_bookings_not_canceled int, reserved_room_type string, assigned_room_type string,
    booking_changes int, deposit_type string, agent string, company string, days_in_waiting_list int,
    customer_type string, adr double, required_car_parking_spaces int, total_of_special_requests int,
    reservation_status string, reservation_status_date date
    """,
)
BOOKING_FILES = FileSource("booking_files")

LABEL = "is_canceled"
# Cancellation model features: columns known at booking time, excluding those that
# are mostly null or have high cardinality.
NUMERIC = (
    "lead_time",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "babies",
    "previous_cancellations",
    "previous_bookings_not_canceled",
    "booking_changes",
    "days_in_waiting_list",
    "adr",
    "required_car_parking_spaces",
    "total_of_special_requests",
)
CATEGORICAL = (
    "hotel",
    "meal",
    "market_segment",
    "distribution_channel",
    "is_repeated_guest",
    "deposit_type",
    "customer_type",
)


def booking_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the source CSV files into a typed, deduplicated table and quarantine malformed records."""
    files = BOOKING_FILES.read(spark, source)
    store = ResultStore(spark, output)
    return load_files(
        files, HOTEL_BOOKINGS.schema, store, HOTEL_BOOKINGS.name, distinct=True
    )


def booking_dedup(
    spark: SparkSession, source: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Read and deduplicate the bookings.

    ``keep`` lists the columns to return (all by default). Deduplication always compares all columns.
    """
    return drop_duplicates(HOTEL_BOOKINGS.read(spark, source), keep)


def labelled_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Return the deduplicated bookings that have a valid cancellation label."""
    return filter_binary_labels(booking_dedup(spark, source), LABEL)


def booking_arrival_dates(spark: SparkSession, source: str) -> DataFrame:
    """Derive the arrival date and booking date of each booking. Invalid dates are null."""
    return (
        booking_dedup(spark, source)
        .select(
            "arrival_date_year",
            "arrival_date_month",
            "arrival_date_day_of_month",
            "lead_time",
        )
        .withColumn("arrival_month_num", parse_month_name("arrival_date_month"))
        .withColumn(
            "arrival_date",
            assemble_date(
                "arrival_date_year", "arrival_month_num", "arrival_date_day_of_month"
            ),
        )
        .withColumn("booking_date", subtract_days("arrival_date", "lead_time"))
    )


def booking_gap_filling(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute numeric features with the mean and categorical features with the mode, and save the fill values."""
    features = stash(booking_dedup(spark, source).select(*NUMERIC, *CATEGORICAL))
    imputer = GapFiller.fit(features, mean=NUMERIC, mode=CATEGORICAL)
    ResultStore(spark, output).write_json("fill_values", asdict(imputer))
    return imputer.transform(features).selectExpr(
        *[f"double({name}) AS {name}" for name in NUMERIC], *CATEGORICAL
    )


def booking_feature_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a feature encoder on bookings before the latest arrival year, save it, and encode all bookings."""
    latest_year = (
        HOTEL_BOOKINGS.read(spark, source).agg(F.max("arrival_date_year")).first()[0]
    )
    is_train = F.coalesce(F.col("arrival_date_year") < latest_year, F.lit(False)).alias(
        "is_train"
    )
    required_columns = ["arrival_date_year", *NUMERIC, *CATEGORICAL]
    bookings = stash(
        booking_dedup(spark, source, required_columns).select(
            is_train, *NUMERIC, *CATEGORICAL
        )
    )
    encoder = FeatureEncoder.fit(bookings.where("is_train"), NUMERIC, CATEGORICAL)
    ResultStore(spark, output).write_json(
        "encoder", {**asdict(encoder), "features": encoder.names()}
    )
    return encoder.transform(bookings).withColumns(
        {name: snap_to_zero(name) for name in NUMERIC}
    )


def booking_class_rebalance(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Resample non-cancelled bookings to match the cancelled count, and save the class counts before and after."""
    bookings = labelled_bookings(spark, source)
    balanced = rebalance(bookings, LABEL, key=bookings.columns, seed=seed)
    ResultStore(spark, output).write("class_counts", balanced.report)
    return balanced.rows


JOBS = (
    booking_csv_load,
    booking_dedup,
    booking_arrival_dates,
    booking_gap_filling,
    booking_feature_matrix,
    booking_class_rebalance,
)
