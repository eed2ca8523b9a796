"""End-to-end tests for profiling, studies and scoring on delivered files. Files written by the tests are synthetic."""

from __future__ import annotations

import csv
import io
import math
import re
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.functions.labels import NULL_TOKENS
from statloom.models.forest import Forest
from statloom.models.linear import Design
from statloom.models.trees import Classifier, Inputs, save_classifier
from statloom.operators.features import GapFiller
from statloom.operators.file_profile import profile_columns
from statloom.plans.customers import deliveries
from statloom.plans.customers.data import (
    CAMPAIGN_CUSTOMERS,
    campaign_tsv_load,
    prepare_customers,
)
from statloom.plans.customers.study import CAMPAIGN_STUDY
from statloom.plans.delivered_files import delivered_file_profile
from statloom.plans.houses.data import HOUSE_SALES, house_csv_export
from statloom.session import session_settings
from statloom.sources import delimited
from statloom.sources.tables import Table
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    track_collected_sizes,
    physical_plan,
    read_pandas,
    collect_rows,
    write_table,
)

SEPARATORS = {"house_files": ",", "booking_files": ",", "campaign_files": "\t"}


def files_table(name: str) -> Table:
    return Table(name, "file_name string, delivered_at timestamp_ntz, content string")


def deliver(folder, table_name: str, *files: tuple[str, int, str]) -> None:
    rows = [
        {"file_name": file, "delivered_at": datetime(2024, 1, day), "content": text}
        for file, day, text in files
    ]
    write_table(folder, files_table(table_name), rows)


@pytest.fixture
def few_trees(monkeypatch):
    monkeypatch.setattr(deliveries, "CAMPAIGN_STUDY", replace(CAMPAIGN_STUDY, trees=3))


def describe_column(fields: list[str | None]) -> tuple:
    values = [
        field for field in fields if field is not None and field not in NULL_TOKENS
    ]
    counts = len(values), len(fields) - len(values)
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if not values or not all(
        re.fullmatch(decimal_pattern, value) and math.isfinite(float(value))
        for value in values
    ):
        return "string" if values else None, *counts, *[None] * 7
    is_bigint = all(
        re.fullmatch(r"[+-]?\d+", value) and -(2**63) <= int(value) < 2**63
        for value in values
    )
    numbers = np.array(values, dtype=float)
    stddev = float(numbers.std(ddof=1)) if len(numbers) > 1 else None
    quartiles = np.quantile(numbers, [0, 0.25, 0.5, 0.75, 1]).tolist()
    return (
        "bigint" if is_bigint else "double",
        *counts,
        float(numbers.mean()),
        stddev,
        *quartiles,
    )


def test_file_profile_matches_csv_module(spark, small, tmp_path, store):
    edge_cases = [
        "",
        "only,a,header",
        "a,a,,pad,huge\n1,2.5,NA, 1,9223372036854775808\n+3\n1,2,3,4,5,6\n1,1e999,,2,1",
    ]
    expected, overlong = [], []
    for table, sep in SEPARATORS.items():
        files = dict(
            read_pandas(small, files_table(table))[["file_name", "content"]].itertuples(
                index=False
            )
        )
        files |= {
            f"odd{i}.csv": text.replace(",", sep) for i, text in enumerate(edge_cases)
        }
        deliver(tmp_path, table, *((name, 1, text) for name, text in files.items()))
        for name, text in files.items():
            rows = csv.reader(
                io.StringIO(text.removeprefix("﻿"), newline=""), delimiter=sep
            )
            header, *records = list(filter(None, rows)) or [[]]
            overlong += [
                (table, name, i)
                for i, record in enumerate(records, 1)
                if len(record) > len(header)
            ]
            padded = [
                record + [None] * len(header)
                for record in records
                if len(record) <= len(header)
            ]
            for i, column_name in enumerate(header):
                expected.append(
                    (
                        table,
                        name,
                        i + 1,
                        column_name,
                        *describe_column([record[i] for record in padded]),
                    )
                )

    assert_same_rows(delivered_file_profile(spark, str(tmp_path), store.root), expected)
    assert_same_rows(
        store.read("overlong_records").select("table_name", "file_name", "record_no"),
        overlong,
    )


def test_profiling_small_files_shuffles_records_once(spark, capsys):
    files_df = spark.createDataFrame(
        [("a", "x,y\n1,2\n3,"), ("b", "x\n4")], "file_name string, content string"
    )
    profile_df = profile_columns(
        delimited.split_files(files_df, ",", together=True), ["file_name"]
    )
    plan_after_explode = physical_plan(profile_df, capsys).partition(
        "Generate posexplode(_lines"
    )[0]
    assert plan_after_explode.count("Exchange") == 1
    assert_same_rows(
        profile_df.select("file_name", "column_no", "median"),
        [("a", 1, 2.0), ("a", 2, 2.0), ("b", 1, 4.0)],
    )


def test_profile_handles_large_files_and_duplicate_or_null_names(
    spark, both_plans, monkeypatch
):
    monkeypatch.setattr(delimited, "_LARGE_FILE_BYTES", 30)
    large_csv = "x,y\n" + "".join(f"{i},0.1\n" for i in range(9))
    rows = [
        ("mixed", large_csv),
        ("mixed", "z\n3.0"),
        *[("twice", "x,y\n1\n2,")] * 2,
        (None, "x\n5"),
        ("no", None),
        ("o", ""),
    ]
    files_df = spark.createDataFrame(rows, "file_name string, content string")
    records_df = delimited.split_files(files_df, ",", together=True)
    assert {
        row.file_name
        for row in records_df.where(~F.col(delimited.BATCH_PARSED)).collect()
    } == {"mixed"}

    expected = [
        ("mixed", 1, "z", *describe_column([*"012345678", "3.0"])),
        ("mixed", 2, "y", "double", 9, 0, 0.1, 0.0, *[0.1] * 5),
        ("twice", 1, "x", *describe_column([*"1212"])),
        ("twice", 2, "y", *describe_column([None] * 4)),
        (None, 1, "x", "bigint", 1, 0, *[None] * 7),
    ]
    assert_same_rows(profile_columns(records_df, ["file_name"]), expected)
    assert_same_rows(
        profile_columns(delimited.split_files(files_df, ","), ["file_name"]), expected
    )


def test_sales_export_round_trip(spark, tmp_path, store):
    sales = [
        {
            "id": -(2**63),
            "sale_date": ' a,"b"\\\r\né ',
            "price": 0.1 + 0.2,
            "floors": 2.0,
            "lat": 1e300,
        },
        *[
            {
                "id": 2**63 - 1,
                "sale_date": "NA",
                "price": NAN,
                "floors": 1e7,
                "lat": -INF,
                "grade": 7,
            }
        ]
        * 2,
    ]
    write_table(tmp_path, HOUSE_SALES, sales)
    exported_df = house_csv_export(spark, str(tmp_path), store.root)
    assert {dtype for _, dtype in exported_df.dtypes} == {"bigint", "double", "string"}
    non_null_fields = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in exported_df.collect()
    ]
    assert (
        sorted(non_null_fields, key=len)
        == [{"id": 2**63 - 1, "floors": 1e7, "grade": 7}] * 2 + sales[:1]
    )

    write_table(tmp_path, HOUSE_SALES, [])
    empty_df = house_csv_export(spark, str(tmp_path), store.root)
    assert empty_df.isEmpty() and empty_df.dtypes == exported_df.dtypes


def test_load_keeps_latest_record_per_customer_and_preserves_dates(
    spark, tmp_path, store
):
    header = "id\tdt_customer\trecency\n"
    deliver(
        tmp_path,
        "campaign_files",
        ("z.csv", 1, header + "1\t\t10\n3\t7-3-2024\t30\n\t\t0\n\t\t0"),
        ("a.csv", 2, header + "1\t01-02-0987\t11\n2\t\t20\n3\tsoon\t31"),
        ("b.csv", 2, header + "2\t\t21\n2\t\t22"),
    )
    assert campaign_tsv_load(spark, str(tmp_path), store.root).count() == 8
    latest_df = prepare_customers(spark, store.root).select(
        "id", "dt_customer", "recency"
    )
    assert_same_rows(
        latest_df, [(1, date(987, 2, 1), 11), (2, None, 22), (3, date(2024, 3, 7), 30)]
    )
    excluded = [(name, "superseded") for name in ("z.csv", "a.csv", "b.csv")] + [
        ("z.csv", "no id")
    ] * 2
    assert_same_rows(
        store.read("customers_set_aside").select("file_name", "reason"), excluded
    )


def test_study_runs_end_to_end_on_delivered_customers(spark, medium, store, few_trees):
    result_df = deliveries.campaign_files_to_customer_study(spark, medium, store.root)
    records_pdf = store.read("loaded_customers").where("id IS NOT NULL").toPandas()
    latest_pdf = (
        records_pdf.sort_values(["delivered_at", "file_name", "record_no"])
        .groupby("id")
        .tail(1)
    )
    expected = latest_pdf.fillna({"income": latest_pdf.income.median()})[
        ["id", "file_name", "dt_customer", "income"]
    ]
    assert_same_rows(
        result_df.select(*expected.columns), expected.itertuples(index=False)
    )
    held_out_df = (
        store.read("held_out_predictions")
        .where("model = 'boosted_trees'")
        .select("id", "probability")
    )
    assert_same_rows(
        result_df.where("is_test").select("id", "probability"), held_out_df
    )
    assert_same_rows(
        result_df.select("id", "segment").dropna(),
        store.read("segments").select("id", "segment"),
    )
    assert not held_out_df.isEmpty() and store.read("unreadable_dates").isEmpty()
    assert {
        "model_comparison",
        "shap_importance",
        "elbow_curve",
        "outlier_summary",
    } <= set(store.names())


def test_reloaded_models_reproduce_scores_for_delivered_customers(
    spark, small, tmp_path, store, few_trees
):
    customers_df = CAMPAIGN_CUSTOMERS.read(spark, small).withColumns(
        {
            "complain": F.expr("int(income > 60000 OR recency > 80)"),
            "income": F.expr("if(id % 4 = 0, NULL, nanvl(income, NULL))"),
            "kidhome": F.expr("if(id % 9 = 0, NULL, kidhome)"),
        }
    )
    customers_df.write.parquet(str(tmp_path / "campaign_customers.parquet"))
    unlabelled_df = customers_df.drop("complain", "dt_customer")
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t").writerows(
        [unlabelled_df.columns, *collect_rows(unlabelled_df)]
    )
    deliver(tmp_path, "campaign_files", ("again.csv", 1, buffer.getvalue()))

    scores_df = deliveries.complaint_model_rescoring(spark, str(tmp_path), store.root)

    held_out_df = store.read("held_out_predictions").select(
        "id", "model", "probability", "predicted"
    )
    assert_same_rows(
        scores_df.join(held_out_df, "id", "semi").select(held_out_df.columns),
        held_out_df,
    )
    prepared_pdf = store.read("prepared").toPandas()
    expected = zip(
        prepared_pdf.id,
        prepared_pdf.income,
        prepared_pdf[list(CAMPAIGN_STUDY.numeric)].isna().any(axis=1),
    )
    assert_same_rows(
        scores_df.select("id", "income", F.isnull("probability")), list(expected) * 3
    )
    with pytest.raises(FileNotFoundError, match="neural_net"):
        deliveries.score_delivered_customers(
            spark, str(tmp_path), store, ["neural_net"]
        )


def test_scoring_does_not_collect_large_saved_forest(
    spark, tmp_path, store, monkeypatch
):
    num_trees = 2_000
    # Tree i predicts 1 when recency > i, so the forest predicts recency / num_trees.
    stumps_df = spark.range(num_trees).selectExpr(
        "id AS tree_id",
        "stack(3, 'T', 'recency', double(id), 0.5D, 'TL', NULL, NULL, 0D, 'TR', NULL, NULL, 1D)"
        " AS (path, feature, threshold, value)",
    )
    preprocessor = Inputs.unscaled(
        Design.fit(spark.range(1).toDF("recency"), ["recency"]), GapFiller({})
    )
    save_classifier(Classifier(preprocessor, Forest(stumps_df)), store, "stumps")
    deliver(
        tmp_path, "campaign_files", ("new.csv", 1, "id\trecency\n1\t10\n2\t1500\n3\t")
    )

    collected_sizes = track_collected_sizes(monkeypatch)
    with session_settings(spark, {"spark.statloom.broadcastBytes": 10 * num_trees}):
        scores_df = deliveries.score_delivered_customers(
            spark, str(tmp_path), store, ["stumps"]
        )
    assert sum(collected_sizes) < 3 * num_trees
    assert_same_rows(
        scores_df.select("id", "probability", "predicted"),
        [(1, 0.005, 0), (2, 0.75, 1), (3, None, None)],
    )
