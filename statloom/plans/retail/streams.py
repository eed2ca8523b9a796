"""Structured Streaming jobs for retail sales. Rerun a job with the same ``output`` to resume it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.numbers import to_whole_number
from statloom.operators.anova import anova_by_response, level_moments
from statloom.operators.profile import monthly_totals
from statloom.plans.retail.data import COUNTRY_STUDY, INVOICE_LINES, RESPONSES
from statloom.plans.retail.workbooks import MAX_ROWS_PER_SHEET, RETAIL_WORKBOOKS
from statloom.sources.store import ResultStore
from statloom.sources.workbooks import (
    parse_cell_timestamp,
    report_truncated_sheets,
    row_status,
    read_sheet_rows,
)
from statloom.streaming.sinks import TriggerConfig, append_stream, write_stream_snapshot


def stream_monthly_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain running line counts and unit totals per month. Late-arriving lines still update their own month."""
    totals = monthly_totals(
        INVOICE_LINES.read_stream(spark, source, pace.files_per_batch),
        "invoice_date",
        "quantity",
    )
    return write_stream_snapshot(
        totals, ResultStore(spark, output), "monthly_totals", every=pace.every
    )


def stream_country_anova(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the ANOVA by country. The state holds only a few aggregates per response and country."""

    def compute_f_tests(moments: DataFrame) -> DataFrame:
        return anova_by_response(moments).withColumnRenamed("levels", "countries")

    lines = COUNTRY_STUDY.typed(
        INVOICE_LINES.read_stream(spark, source, pace.files_per_batch)
    )
    moments = level_moments(lines, RESPONSES, "country")
    return write_stream_snapshot(
        moments,
        ResultStore(spark, output),
        "country_anova",
        finish=compute_f_tests,
        every=pace.every,
    )


def stream_workbook_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    max_rows_per_sheet: int | None = MAX_ROWS_PER_SHEET,
) -> DataFrame:
    """Append each new workbook to the merged table exactly once, and return a summary per file and sheet.

    Unreadable workbooks and truncated sheets are recorded in the ``status=unreadable`` and ``status=truncated``
    partitions, in the same commit as the invoice lines. Truncated sheets are also listed in ``truncated_sheets``.
    """
    workbooks = RETAIL_WORKBOOKS.read_stream(spark, source, pace.files_per_batch)
    rows = read_sheet_rows(
        workbooks, INVOICE_LINES.schema.names, max_rows_per_sheet
    ).withColumns(
        {
            "quantity": to_whole_number("quantity"),
            "invoice_date": parse_cell_timestamp("invoice_date"),
            "customer_id": to_whole_number("customer_id"),
            "status": row_status(),
        }
    )
    store = ResultStore(spark, output)
    merged = append_stream(
        rows, store, "merged_lines", partition_by=["status"], every=pace.every
    )
    report_truncated_sheets(merged.where("status = 'truncated'"), store)
    return (
        merged.where("status = 'merged'")
        .groupBy("file_name", "sheet_name")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.zeroifnull(F.sum("quantity")).alias("total_quantity"),
            F.max("invoice_date").alias("last_invoice_date"),
        )
    )


JOBS = (stream_monthly_totals, stream_country_anova, stream_workbook_merge)
