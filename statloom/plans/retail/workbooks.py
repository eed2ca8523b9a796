"""Jobs that merge the sales workbooks into one CSV dataset of invoice lines and test for differences by country."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statloom.functions.numbers import to_numeric, to_whole_number
from statloom.operators.comparison import GroupComparison
from statloom.plans.retail.data import INVOICE_LINES, RESPONSES
from statloom.sources.delimited import read_csv_unchecked
from statloom.sources.deliveries import FileSource
from statloom.sources.store import ResultStore
from statloom.sources.workbooks import filter_data_rows, merge_to_csv, read_sheet_rows
from statloom.studies import Study

RETAIL_WORKBOOKS = FileSource("retail_workbooks", content_type="binary")

# Default limit on the data rows merged from each sheet. None means no limit.
MAX_ROWS_PER_SHEET = 538_171


def _merge_workbooks(
    workbooks: DataFrame, store: ResultStore, max_rows_per_sheet: int | None
) -> str:
    columns = INVOICE_LINES.schema.names
    return merge_to_csv(
        workbooks,
        columns,
        store,
        INVOICE_LINES.csv_name,
        ["invoice_date"],
        max_rows_per_sheet,
    )


def retail_workbook_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_rows_per_sheet: int | None = MAX_ROWS_PER_SHEET,
) -> DataFrame:
    """Merge all workbook sheets into CSV and read it back. ``output`` can be used as input to the country study."""
    folder = _merge_workbooks(
        RETAIL_WORKBOOKS.read(spark, source),
        ResultStore(spark, output),
        max_rows_per_sheet,
    )
    return read_csv_unchecked(spark, folder, INVOICE_LINES.schema).withColumn(
        "price", to_numeric("price")
    )


def workbook_sheet_preview(
    spark: SparkSession, source: str, rows: int = 5
) -> DataFrame:
    """Preview the first rows of every sheet with their source location, without fully decompressing the workbooks."""
    columns = ["invoice", "stock_code", "description", "quantity", "country"]
    return (
        filter_data_rows(
            read_sheet_rows(
                RETAIL_WORKBOOKS.read(spark, source), columns, max_rows_per_sheet=rows
            )
        )
        .withColumn("quantity", to_whole_number("quantity"))
        .select("file_name", "sheet_no", "row_no", "sheet_name", *columns)
    )


@dataclass(frozen=True)
class _MergeAndCompareStudy(Study):
    max_rows_per_sheet: int | None

    STEPS: ClassVar = {"prepare": (), "compare": ("prepare",)}

    def prepare(self, df: DataFrame, store: ResultStore) -> None:
        _merge_workbooks(df, store, self.max_rows_per_sheet)

    def compare(self, store: ResultStore) -> None:
        schema = StructType.fromDDL("quantity double, price double, country string")
        lines = read_csv_unchecked(
            store.spark, store.path(INVOICE_LINES.csv_name), schema
        )
        test_results = GroupComparison(lines, RESPONSES, "country").both_tests()
        store.write(
            "country_tests",
            test_results.withColumnRenamed("levels", "countries").drop("significance"),
        )


def workbooks_to_country_tests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_rows_per_sheet: int | None = MAX_ROWS_PER_SHEET,
) -> DataFrame:
    """Merge the workbooks, then test for differences by country using only the CSV. A completed merge is reused."""
    store = ResultStore(spark, output)
    _MergeAndCompareStudy(max_rows_per_sheet).run(
        RETAIL_WORKBOOKS.read(spark, source), store
    )
    return store.read("country_tests")


JOBS = (retail_workbook_merge, workbook_sheet_preview, workbooks_to_country_tests)
