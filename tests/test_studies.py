"""Test study step selection, dependency validation, result reuse and resumption."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import ClassVar

import pytest
from pyspark.sql import functions as F
from statloom.frames import create_local_df
from statloom.operators import batches
from statloom.plans.customers import segments
from statloom.plans.customers.data import CAMPAIGN_CUSTOMERS
from statloom.plans.customers.study import CAMPAIGN_STUDY
from statloom.sources.tables import Table
from statloom.studies import MissingStepError, Study
from tests.support import NAN, write_table

# Small ensembles are enough: these tests cover step orchestration, which does not depend on ensemble size.
SMALL_ENSEMBLES = replace(CAMPAIGN_STUDY, trees=3)

ROW_COUNTS_SQL = """
SELECT 'houses', 1, count(*), (
    SELECT count(*) FROM house_sales WHERE isfinite(COLUMNS(* EXCLUDE (id, sale_date, zipcode))::DOUBLE)
) FROM house_sales
UNION ALL
SELECT 'bookings', 2, count(*), (
    SELECT count(*) FROM (SELECT DISTINCT * REPLACE (if(isfinite(adr), adr, NULL) AS adr) FROM hotel_bookings)
    WHERE is_canceled IN (0, 1)
) FROM hotel_bookings
UNION ALL
SELECT 'retail', 3, count(*), count(quantity || country) FROM invoice_lines
UNION ALL
SELECT 'customers', 4, count(*), (
    SELECT count(*) FROM campaign_customers WHERE complain IN (0, 1)
    AND COLUMNS(* EXCLUDE (education, marital_status, dt_customer, income, z_cost_contact, z_revenue)) IS NOT NULL
) FROM campaign_customers
"""


@dataclass(frozen=True)
class ScalingStudy(Study):
    factor: int = 2

    STEPS: ClassVar = {"prepare": (), "scale": ("prepare",), "total": ("scale",)}

    def prepare(self, df, store):
        store.write_json("count", df.count())

    def scale(self, store):
        store.write_json("scaled", store.read_json("count") * self.factor)

    def total(self, store):
        store.write_json("total", store.read_json("scaled") + 1)


def test_steps_run_in_order_and_only_when_stale(spark, store):
    df = spark.range(3)
    assert ScalingStudy().run(df, store, ["scale", "prepare"]) == ["prepare", "scale"]
    assert ScalingStudy().run(df, store) == ["total"]
    assert ScalingStudy().run(df, store, ["scale"], rerun=True) == ["scale"]
    assert ScalingStudy().run(df, store) == ["total"]
    assert ScalingStudy(factor=10).run(df, store) == ["prepare", "scale", "total"]
    assert store.read_json("total") == 31


def test_modified_input_file_invalidates_completed_steps(spark, store, tmp_path):
    path = tmp_path / "new rows.csv"
    for num_rows in (1, 2):
        path.write_text("x\n" * num_rows)
        assert ScalingStudy().run(spark.read.csv(str(path)), store, ["prepare"]) == [
            "prepare"
        ]
        assert ScalingStudy().run(spark.read.csv(str(path)), store, ["prepare"]) == []


def test_study_resumes_with_csv_input(spark, store, tmp_path):
    (tmp_path / "items.csv").mkdir()
    for name, text in {
        "plain.csv": "id,note\n1,a\n2,b,c\n",
        "tangled.csv": 'id,note\n3,"a\nb"\n',
    }.items():
        (tmp_path / "items.csv" / name).write_text(text)
        for expected_steps in (["prepare"], []):
            assert (
                ScalingStudy().run(
                    Table("items", "id int").read(spark, str(tmp_path)),
                    store,
                    ["prepare"],
                )
                == expected_steps
            )
    assert store.read_json("count") == 2


def test_changed_filter_or_in_memory_input_invalidates_completed_steps(
    spark, small, store
):
    def run_and_check_prepare(df) -> bool:
        return (
            ScalingStudy().run(df, store, ["prepare"]) == ["prepare"]
            and store.read_json("count") == df.count()
        )

    for condition in ("true", "recency > 50", "recency > 60", "kidhome > 60"):
        assert run_and_check_prepare(
            CAMPAIGN_CUSTOMERS.read(spark, small).where(condition)
        )
        assert not run_and_check_prepare(
            CAMPAIGN_CUSTOMERS.read(spark.newSession(), small).where(condition)
        )
    for num_rows in (1, 2):
        assert run_and_check_prepare(create_local_df(spark, [(0,)] * num_rows, "x int"))
        assert run_and_check_prepare(
            spark.range(5).where(
                F.udf(lambda key, num_rows=num_rows: key < num_rows, "boolean")("id")
            )
        )


def test_missing_dependency_is_rejected_before_any_step_runs(spark, store):
    with pytest.raises(MissingStepError, match="'total' needs step 'scale'"):
        ScalingStudy().run(spark.range(3), store, ["prepare", "total"])
    assert store.names() == []
    with pytest.raises(ValueError, match="polish"):
        ScalingStudy().run(spark.range(3), store, ["polish"])


def test_failed_rerun_is_not_marked_complete(spark, store, monkeypatch):
    ScalingStudy().run(spark.range(3), store)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ScalingStudy, "scale", lambda self, store: 1 / 0)
        ScalingStudy().run(spark.range(3), store, ["scale"], rerun=True)
    assert ScalingStudy().run(spark.range(3), store) == ["scale", "total"]


def test_segment_risk_drivers_cover_all_customers_and_rank_known_driver_first(
    spark, disturbed, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "CAMPAIGN_STUDY", SMALL_ENSEMBLES)
    customers_df = CAMPAIGN_CUSTOMERS.read(spark, disturbed).withColumn(
        "complain", F.expr("int(recency > 70)")
    )
    customers_df.write.parquet(str(tmp_path / "campaign_customers.parquet"))

    result_pdf = segments.segment_risk_drivers(spark, str(tmp_path)).toPandas()

    groups = result_pdf.groupby(["segment", "is_outlier"], dropna=False).first()
    assert groups.customers.sum() == customers_df.count()
    assert groups.complaints.sum() == customers_df.where("complain = 1").count()
    assert groups.complaint_share.sum() == pytest.approx(1)
    for _, group_pdf in result_pdf.groupby(["segment", "is_outlier"]):
        ranked = group_pdf.sort_values("sort_order")
        assert (
            ranked.sort_order.tolist() == list(range(1, len(group_pdf) + 1))
            and ranked.importance.is_monotonic_decreasing
        )
        assert ranked.feature.iloc[0] == "recency"


@pytest.mark.parametrize(
    ("incomes", "modelled"), [([None, NAN, 1.0], 2), ([None, NAN, None], 0)]
)
def test_customers_are_modelled_if_any_income_is_known(
    spark, tmp_path, store, incomes, modelled
):
    int_defaults = {
        field.name: 1
        for field in CAMPAIGN_CUSTOMERS.schema
        if field.dataType.typeName() == "integer"
    }
    rows = [
        {**int_defaults, "id": key, "complain": key, "income": income}
        for key, income in enumerate(incomes)
    ]
    write_table(tmp_path, CAMPAIGN_CUSTOMERS, rows)
    CAMPAIGN_STUDY.run(
        CAMPAIGN_CUSTOMERS.read(spark, str(tmp_path)), store, ["prepare"]
    )
    assert store.read_json("row_counts") == {"rows_read": 3, "rows_modelled": modelled}
