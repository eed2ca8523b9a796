"""Streaming jobs for incoming bookings. Rerun a job with the same ``output`` to resume it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models.logistic import load_logistic, score
from statloom.operators.cleaning import filter_binary_labels
from statloom.plans.bookings.data import HOTEL_BOOKINGS, LABEL
from statloom.plans.bookings.models import MODEL, train_cancellation_model
from statloom.sources.store import ResultStore
from statloom.streaming.dedup import deduplicate_stream
from statloom.streaming.sinks import TriggerConfig, append_stream, write_stream_snapshot


def stream_booking_cancellations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a running cancellation rate per hotel over the deduplicated booking stream."""
    booking_stream = filter_binary_labels(
        HOTEL_BOOKINGS.read_stream(spark, source, pace.files_per_batch), LABEL
    )
    rates = (
        deduplicate_stream(
            booking_stream.where("hotel IS NOT NULL"), keep=["hotel", LABEL]
        )
        .groupBy("hotel")
        .agg(F.count(LABEL).alias("bookings"), F.sum(LABEL).alias("cancelled"))
        .withColumn("cancellation_rate", F.col("cancelled") / F.col("bookings"))
    )
    return write_stream_snapshot(
        rates,
        ResultStore(spark, output),
        "cancellation_rates",
        every=pace.every,
        growing_state=True,
    )


def stream_cancellation_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each incoming booking's cancellation probability to a table. The model is trained on the first run."""
    store = ResultStore(spark, output)
    columns = ["hotel", "lead_time", "deposit_type", LABEL, "probability"]
    if not (store.current(MODEL) and load_logistic(store, MODEL)):
        train_cancellation_model(spark, source, store)
    model = load_logistic(store, MODEL)
    if model is None:
        # Do not start the stream, so that these bookings are still scored once a later run can train a model.
        return score(None, HOTEL_BOOKINGS.read(spark, source)).select(columns)
    booking_stream = HOTEL_BOOKINGS.read_stream(spark, source, pace.files_per_batch)
    return append_stream(
        score(model, booking_stream).select(columns),
        store,
        "cancellation_scores",
        every=pace.every,
    )


JOBS = (stream_booking_cancellations, stream_cancellation_scores)
