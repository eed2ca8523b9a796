"""Test that streaming results match batch results across micro-batches, restarts and replays."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from statloom.operators.profile import monthly_totals
from statloom.plans.bookings.data import HOTEL_BOOKINGS
from statloom.plans.bookings.models import MODEL
from statloom.plans.bookings.streams import (
    stream_booking_cancellations,
    stream_cancellation_scores,
)
from statloom.plans.equivalent_sql import load_equivalent_sql
from statloom.plans.retail.data import INVOICE_LINES
from statloom.plans.retail.streams import stream_country_anova, stream_monthly_totals
from statloom.streaming.sinks import TriggerConfig, write_stream_snapshot
from tests.support import INF, NAN, assert_same_rows, collect_rows, run_sql, write_table


def write_input_parts(source_dir: str, table, input_dir: Path, *parts: int) -> int:
    """Randomly split a sample table in three, write ``parts`` to ``input_dir``, and return the full row count."""
    arrow_table = pq.read_table(f"{source_dir}/{table.name}.parquet")
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    for part in parts:
        row_indices = np.random.default_rng(0).permutation(arrow_table.num_rows)[
            part::3
        ]
        pq.write_table(arrow_table.take(row_indices), table_dir / f"{part}.parquet")
    return arrow_table.num_rows


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_monthly_totals, INVOICE_LINES),
        (stream_country_anova, INVOICE_LINES),
        (stream_booking_cancellations, HOTEL_BOOKINGS),
    ],
)
def test_stream_matches_batch_result_across_restarts(
    spark, disturbed, tmp_path, store, job, table
):
    write_input_parts(disturbed, table, tmp_path)
    assert job(spark, str(tmp_path), store.root).isEmpty()
    for parts in ([2], [0, 1], []):
        write_input_parts(disturbed, table, tmp_path, *parts)
        result_df = job(
            spark, str(tmp_path), store.root, TriggerConfig(files_per_batch=1)
        )
        assert_same_rows(result_df, run_sql(load_equivalent_sql(job), str(tmp_path)))


def test_batch_replayed_after_state_commit_is_counted_once(
    spark, small, tmp_path, store
):
    def collect_and_fail(batch_df):
        batch_df.collect()
        raise OSError("the output is unreachable")

    write_input_parts(small, INVOICE_LINES, tmp_path, 0, 1, 2)
    totals_df = monthly_totals(
        INVOICE_LINES.read_stream(spark, str(tmp_path), 2), "invoice_date", "quantity"
    )
    with pytest.raises(StreamingQueryException):
        write_stream_snapshot(totals_df, store, "totals", finish=collect_and_fail)
    assert_same_rows(
        write_stream_snapshot(totals_df, store, "totals"),
        run_sql(load_equivalent_sql(stream_monthly_totals), small),
    )


def test_running_stream_processes_new_files_until_stopped(
    spark, small, tmp_path, store
):
    write_input_parts(small, INVOICE_LINES, tmp_path, 0)
    (tmp_path / "staged").mkdir()
    write_input_parts(small, INVOICE_LINES, tmp_path / "staged", 1, 2)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_monthly_totals,
            spark,
            str(tmp_path),
            store.root,
            TriggerConfig(every="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            for path in (tmp_path / "staged").glob("*/*.parquet"):
                path.rename(tmp_path / path.parent.name / path.name)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        future.result(), run_sql(load_equivalent_sql(stream_monthly_totals), small)
    )


def test_stream_deduplicates_bookings(spark, tmp_path):
    booking = {"hotel": "Inn", "is_canceled": 1}
    duplicate_rows = [{**booking, "adr": rate} for rate in (None, NAN, INF, 0.0, -0.0)]
    distinct_rows = [
        {**booking, "agent": ""},
        {**booking, "company": ""},
        {**booking, "is_canceled": 0},
    ]
    write_table(tmp_path, HOTEL_BOOKINGS, duplicate_rows + distinct_rows)
    assert collect_rows(stream_booking_cancellations(spark, str(tmp_path))) == [
        ("Inn", 5, 4, 0.8)
    ]


def test_scoring_resumes_with_the_same_model(spark, small, tmp_path, store):
    write_input_parts(small, HOTEL_BOOKINGS, tmp_path, 0)
    initial_scores = collect_rows(
        stream_cancellation_scores(spark, str(tmp_path), store.root)
    )
    model_path = store.path(MODEL)
    num_rows = write_input_parts(small, HOTEL_BOOKINGS, tmp_path, 1, 2)
    final_scores = collect_rows(
        stream_cancellation_scores(
            spark, str(tmp_path), store.root, TriggerConfig(files_per_batch=1)
        )
    )
    assert (
        len(final_scores) == num_rows
        and set(initial_scores) <= set(final_scores)
        and store.path(MODEL) == model_path
    )
