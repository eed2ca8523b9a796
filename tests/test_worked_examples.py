"""Test jobs on small synthetic inputs against results calculated by hand, independently of the jobs' SQL."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from statloom.plans.bookings import data as bookings
from statloom.plans.bookings.data import HOTEL_BOOKINGS
from statloom.plans.bookings.profile import (
    cancellations_by_month,
    room_type_confusion_matrix,
)
from statloom.plans.customers.data import (
    CAMPAIGN_CUSTOMERS,
    complaint_class_weights,
    customer_dummy_encoding,
)
from statloom.plans.customers.study import customer_preparation
from statloom.plans.retail.data import INVOICE_LINES
from statloom.plans.retail.profile import monthly_quantity_totals, products_per_country
from tests.support import INF, NAN, assert_same_rows, write_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on a table with only the given columns populated."""

    def run_job(job, table, columns: str, rows: list[tuple]):
        write_table(
            tmp_path,
            table,
            [dict(zip(columns.split(), row, strict=True)) for row in rows],
        )
        return job(spark, str(tmp_path))

    return run_job


def test_dedup_treats_non_finite_values_as_null_and_is_case_sensitive(run):
    rows = [
        ("City", 80.0),
        ("City", 80.0),
        ("city", 80.0),
        ("City ", 80.0),
        (None, None),
        (None, NAN),
        (None, INF),
    ]
    result_df = run(bookings.booking_dedup, HOTEL_BOOKINGS, "hotel adr", rows)
    assert_same_rows(result_df.select("hotel", "adr"), rows[1:5])


def test_arrival_dates_handle_leap_years_and_are_null_when_invalid(run):
    expected = [
        (2024, "February", 29, 60, 2, date(2024, 2, 29), date(2023, 12, 31)),
        (2023, "February", 29, 1, 2, None, None),
        (2023, "march", 1, 1, None, None, None),
        (2023, "March", 1, None, 3, date(2023, 3, 1), None),
        (2023, "March", 1, -1, 3, date(2023, 3, 1), date(2023, 3, 2)),
        (2023, "March", 1, 2**31 - 1, 3, date(2023, 3, 1), None),
        (10_000, "January", 1, 1, 1, None, None),
    ]
    columns = "arrival_date_year arrival_date_month arrival_date_day_of_month lead_time"
    result_df = run(
        bookings.booking_arrival_dates,
        HOTEL_BOOKINGS,
        columns,
        [row[:4] for row in expected] * 2,
    )
    assert_same_rows(result_df, expected)


def test_imputes_mean_and_smallest_mode_of_deduplicated_bookings(run):
    rows = [(1, "BB"), (1, "BB"), (1, "BB"), (4, ""), (None, None)]
    result_df = run(bookings.booking_gap_filling, HOTEL_BOOKINGS, "adults meal", rows)
    expected = [(1.0, "BB", None, None), (4.0, "", None, None), (2.5, "", None, None)]
    assert_same_rows(result_df.select("adults", "meal", "adr", "hotel"), expected)


def test_feature_matrix_has_no_leakage_from_holdout_year(run):
    rows = [
        (2022, 10, 2, "City"),
        (2023, 30, 2, "Resort"),
        (2024, 1020, 5, "Airport"),
        (2024, None, None, None),
    ]
    result_df = run(
        bookings.booking_feature_matrix,
        HOTEL_BOOKINGS,
        "arrival_date_year lead_time adults hotel",
        rows,
    )
    expected = [
        (True, -1.0, 0.0, [1, 0]),
        (True, 1.0, 0.0, [0, 1]),
        (False, 100.0, 3.0, [0, 0]),
    ]
    expected.append((False, 0.0, 0.0, [1, 0]))
    assert_same_rows(
        result_df.select("is_train", "lead_time", "adults", "indicators"), expected
    )


def test_cancellations_include_all_months_and_exclude_invalid_month_names(run):
    rows = [
        (2022, "May", 1),
        (2023, "May", 1),
        (2023, "May", 1),
        (2023, "July", 0),
        (2023, "may", 0),
        (2023, "May", 2),
    ]
    result_df = run(
        cancellations_by_month,
        HOTEL_BOOKINGS,
        "arrival_date_year arrival_date_month is_canceled",
        rows,
    )
    monthly_counts = result_df.collect()
    assert len({row[:3] for row in monthly_counts}) == len(monthly_counts) == 24
    assert_same_rows(
        [row for row in monthly_counts if row.bookings != 0],
        [(5, "May", 1, 2), (7, "July", 0, 1)],
    )


def test_confusion_matrix_includes_room_types_assigned_but_never_reserved(run):
    rows = [("A", "A", 1), ("A", "B", 1), ("A", "B", 2), ("A", "B", 2), ("C", None, 1)]
    result_df = run(
        room_type_confusion_matrix,
        HOTEL_BOOKINGS,
        "reserved_room_type assigned_room_type adults",
        rows,
    )
    assert_same_rows(
        result_df, [("A", "A", 1), ("A", "B", 2), ("B", "A", 0), ("B", "B", 0)]
    )


def test_monthly_totals_are_net_of_refunds_and_include_null_dates(run):
    year_end = datetime(2023, 12, 31, 23, 59, 59)
    new_year = datetime(2024, 1, 1)
    rows = [(year_end, 5), (year_end, 5), (year_end, -12), (new_year, None), (None, 7)]
    result_df = run(
        monthly_quantity_totals, INVOICE_LINES, "invoice_date quantity", rows
    )
    assert_same_rows(result_df, [("2023-12", -2), ("2024-01", 0), ("unknown", 7)])


def test_product_count_ties_are_broken_by_country_in_code_point_order(run):
    rows = [
        ("Peru", "a"),
        ("Peru", "A"),
        ("Peru", "a"),
        ("chad", "a"),
        ("Mali", "a"),
        ("Oman", None),
        (None, "a"),
    ]
    result_df = run(products_per_country, INVOICE_LINES, "country stock_code", rows)
    assert_same_rows(
        result_df, [("Peru", 2, 1), ("Mali", 1, 2), ("chad", 1, 3), ("Oman", 0, 4)]
    )


def test_class_weights_exclude_null_and_invalid_labels(run):
    result_df = run(
        complaint_class_weights,
        CAMPAIGN_CUSTOMERS,
        "id complain",
        list(enumerate([0, 0, 0, 1, None, 2])),
    )
    assert_same_rows(
        result_df,
        [(0, 0, 2 / 3, 1.0), (1, 0, 2 / 3, 1.0), (2, 0, 2 / 3, 1.0), (3, 1, 2.0, 3.0)],
    )


def test_dummy_encoding_maps_reference_level_and_null_to_zeros(run):
    rows = [(1, "", "Single"), (2, "PhD", "Single"), (3, None, None)]
    result_df = run(
        customer_dummy_encoding, CAMPAIGN_CUSTOMERS, "id education marital_status", rows
    )
    assert_same_rows(
        result_df,
        [(1, "education_PhD", 0), (2, "education_PhD", 1), (3, "education_PhD", 0)],
    )


def test_customer_preparation_imputes_median_and_parses_day_first_dates(run):
    rows = [
        (1, 10.0, "3-2-2021", 1990, 1, 2, 2**31 - 1, 1),
        (2, 25.0, "31-04-2021", 1890, None, 1, None, 4),
        (3, NAN, "2021-02-03", None, 0, 0, None, None),
    ]
    columns = "id income dt_customer year_birth kidhome teenhome mnt_wines mnt_fruits"
    expected = [
        (1, 10.0, date(2021, 2, 3), 35, 3, 2**31),
        (2, 25.0, None, 135, None, 4),
        (3, 17.5, None, None, 0, 0),
    ]
    assert_same_rows(
        run(customer_preparation, CAMPAIGN_CUSTOMERS, columns, rows), expected
    )
