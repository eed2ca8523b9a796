"""Test that splits and resamples are exact in size, deterministic and unbiased."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.operators import sampling
from statloom.plans.bookings.data import booking_class_rebalance, labelled_bookings
from statloom.plans.customers.data import (
    CAMPAIGN_CUSTOMERS,
    complaint_oversample,
    customer_stratified_split,
)
from statloom.plans.houses.data import HOUSE_SALES, house_train_test_split
from tests.support import assert_same_rows, physical_plan, collect_rows


def make_labelled_df(spark, num_negatives: int, num_positives: int):
    return spark.range(num_negatives + num_positives).withColumn(
        "label", (F.col("id") >= num_negatives).cast("int")
    )


def test_stratified_split_is_exact_and_deterministic(spark, both_plans):
    df = make_labelled_df(spark, 9_001, 998)

    def collect_test_rows(input_df, seed=42):
        return set(
            collect_rows(
                sampling.train_test_split(input_df, 0.25, ["id"], "label", seed).where(
                    "is_test"
                )
            )
        )

    test_rows = collect_test_rows(df)
    assert Counter(label for _, label, _ in test_rows) == {0: 2_250, 1: 250}
    assert (
        test_rows
        == collect_test_rows(df.orderBy(F.desc("id")).repartition(3))
        != collect_test_rows(df, seed=1)
    )
    decile_rates = np.bincount([row[0] // 1000 for row in test_rows]) / 1000
    assert np.abs(decile_rates - 0.25).max() < 2 / math.sqrt(1000)


def test_keyed_split_avoids_shuffle(spark, capsys):
    assert "Exchange" not in physical_plan(
        sampling.train_test_split(spark.range(100), key=["id"]), capsys
    )


def test_duplicate_rows_are_sampled_individually(spark):
    rows = (
        [(1, 1)] * 3_000
        + [(None, value) for value in range(500)]
        + [(value, None) for value in range(501)]
    )
    split_rows = collect_rows(
        sampling.train_test_split(create_local_df(spark, rows, "a int, b int"))
    )
    assert Counter(row[:2] for row in split_rows) == Counter(rows)
    assert sum(row[2] for row in split_rows) == 801
    assert Counter(split_rows)[1, 1, True] == pytest.approx(600, abs=60)


@pytest.mark.parametrize(
    ("rows", "share", "size"),
    [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7), (5, 0, 0), (5, 1, 5)],
)
def test_split_size_rounds_up_exactly(spark, rows, share, size):
    assert (
        sampling.train_test_split(spark.range(rows), share, ["id"])
        .where("is_test")
        .count()
        == size
    )


def test_split_rejects_non_unique_key(spark):
    with pytest.raises(ValueError, match="does not identify"):
        sampling.train_test_split(make_labelled_df(spark, 10, 0), key=["label"])


def test_fold_assignment(spark, both_plans):
    fold_sizes_df = (
        sampling.assign_random_folds(spark.range(5_003), key=["id"])
        .groupBy("fold")
        .count()
    )
    assert sorted(collect_rows(fold_sizes_df)) == [
        (0, 1001),
        (1, 1001),
        (2, 1001),
        (3, 1000),
        (4, 1000),
    ]
    sorted_rows = [(None, 9), (1, None), (1, 1), (1, 1), (1, 1), (1, 2), (2, 0), (3, 0)]
    df = create_local_df(spark, reversed(sorted_rows), "a int, b int")
    expected = [
        (*row, fold) for row, fold in zip(sorted_rows, [0, 0, 0, 1, 1, 1, 2, 2])
    ]
    assert_same_rows(sampling.assign_consecutive_folds(df, 3), expected)


def test_undersampling_reduces_every_class_to_minority_size(spark):
    df = create_local_df(
        spark, enumerate([*"a" * 7, *"b" * 30, *"c" * 60, None]), "id int, k string"
    )
    rows = collect_rows(sampling.undersample(df, "k", ["id"]))
    assert (
        Counter(label for _, label in set(rows)) == {"a": 7, "b": 7, "c": 7}
        and len(rows) == 21
    )


def test_oversampling_draws_uniformly_with_replacement(spark, both_plans):
    df = make_labelled_df(spark, 4_200, 200)
    rows = collect_rows(sampling.oversample(df, "label", ["id"]))
    assert sorted(row[0] for row in rows if not row[2]) == list(range(4_400))
    copy_counts = np.bincount([row[0] - 4_200 for row in rows if row[2]], minlength=200)
    assert copy_counts.sum() == 4_000 and copy_counts.var() == pytest.approx(
        20, rel=0.35
    )
    assert_same_rows(sampling.oversample(df.repartition(5), "label", ["id"]), rows)


@pytest.mark.parametrize(
    ("zeros", "ones", "kept_zeros"), [(30, 8, 8), (3, 8, 8), (8, 8, 8), (5, 0, 5)]
)
def test_rebalance_resamples_only_the_negative_class(spark, zeros, ones, kept_zeros):
    invalid_labels_df = create_local_df(
        spark, [(-1, None), (-2, 7)], "id bigint, label int"
    )
    rows = collect_rows(
        sampling.rebalance(
            make_labelled_df(spark, zeros, ones).union(invalid_labels_df), "label"
        ).rows
    )
    assert sorted(key for key, label in rows if label == 1) == list(
        range(zeros, zeros + ones)
    )
    assert (
        len(rows) == kept_zeros + ones
        and len(set(rows)) == min(zeros, kept_zeros) + ones
    )


def test_split_jobs_write_complete_tables(spark, disturbed, store):
    sales_df = HOUSE_SALES.read(spark, disturbed)
    assert house_train_test_split(spark, disturbed, store.root).where(
        "is_test"
    ).count() == math.ceil(sales_df.count() / 5)
    output_df = store.read("training").union(store.read("test"))
    assert (
        output_df.exceptAll(sales_df).isEmpty()
        and output_df.count() == sales_df.count()
    )

    split_pdf = customer_stratified_split(spark, disturbed, store.root).toPandas()
    assert (
        split_pdf.is_test.sum()
        == math.ceil(len(split_pdf) / 4)
        == store.read("test").count()
    )
    assert (
        abs(
            split_pdf[split_pdf.is_test].complain.sum()
            - split_pdf.complain.mean() * split_pdf.is_test.sum()
        )
        < 1
    )
    assert store.read("training").columns == CAMPAIGN_CUSTOMERS.schema.names


def test_resampling_jobs(spark, disturbed, store):
    balanced_df = booking_class_rebalance(spark, disturbed, store.root)
    bookings_df = labelled_bookings(spark, disturbed)
    num_cancelled = bookings_df.where("is_canceled = 1").count()
    assert (
        balanced_df.exceptAll(bookings_df).isEmpty()
        and balanced_df.count() == 2 * num_cancelled
    )
    counts_before = [
        ("before", 0, bookings_df.count() - num_cancelled),
        ("before", 1, num_cancelled),
    ]
    counts_after = [("after", 0, num_cancelled), ("after", 1, num_cancelled)]
    assert_same_rows(
        store.read("class_counts").drop("share"), counts_before + counts_after
    )

    oversampled_pdf = complaint_oversample(spark, disturbed, store.root).toPandas()
    assert (
        oversampled_pdf.complain.mean() == 0.5
        and oversampled_pdf[~oversampled_pdf.is_copy].id.is_unique
    )
    assert store.read("oversampled").columns == [
        *CAMPAIGN_CUSTOMERS.schema.names,
        "is_copy",
    ]
