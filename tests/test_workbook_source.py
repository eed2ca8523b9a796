"""Test per-sheet decoding in the workbook data source, using synthetic valid and corrupt workbooks."""

from __future__ import annotations

import io
import tracemalloc

import pytest
from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.plans.retail.workbooks import RETAIL_WORKBOOKS
from statloom.session import session_settings
from statloom.sources.workbook_source import SheetDecoder, WorkbookSource
from statloom.sources.workbooks import (
    filter_data_rows,
    read_sheet_rows,
    unreadable_workbooks,
)
from tests.samples import build_workbook
from tests.support import assert_same_rows, collect_rows

SHEETS = {
    "2023": [["a", "b"], [1, "x"], [2, "y"]],
    "2024": [["b", "c"], ["z", 3]],
    "2025": [["a"], [4]],
}
ROWS = [
    (1, "2023", 1, "1", "x"),
    (1, "2023", 2, "2", "y"),
    (2, "2024", 1, None, "z"),
    (3, "2025", 1, "4", None),
]
FILES = {
    "one [1].xlsx": build_workbook(SHEETS),
    "two.xlsx": build_workbook(SHEETS, shared_strings=False),
    "cut off.xlsx": build_workbook(SHEETS)[:-40],
    "last sheet broken.xlsx": build_workbook(
        SHEETS, replace={"xl/worksheets/sheet1.xml": "<row>"}
    ),
    "strings broken.xlsx": build_workbook(SHEETS, replace={"xl/strings.xml": "<sst>"}),
}


@pytest.fixture
def inbox(spark, tmp_path):
    spark.dataSource.register(WorkbookSource)
    (tmp_path / RETAIL_WORKBOOKS.name).mkdir()
    for name, content in {**FILES, "_SUCCESS": b"-"}.items():
        (tmp_path / RETAIL_WORKBOOKS.name / name).write_bytes(content)
    return tmp_path / RETAIL_WORKBOOKS.name


def test_partitions_large_workbooks_by_sheet_and_coalesces_small_workbooks(
    spark, inbox
):
    df = (
        spark.read.format("xlsx")
        .option("workbookBytes", 100)
        .load(f"{inbox}/[ot]*.xlsx")
    )
    assert df.columns[5:] == ["a", "b", "c"]
    sheet_partitions = set(
        collect_rows(df.select("file_name", "sheet_no", F.spark_partition_id()))
    )
    assert (
        len(sheet_partitions)
        == len({partition_id for *_, partition_id in sheet_partitions})
        == 6
    )

    coalesced_df = (
        spark.read.format("xlsx").option("columns", '["a", "b"]').load(str(inbox))
    )
    assert (
        coalesced_df.rdd.getNumPartitions() == 1
        and unreadable_workbooks(coalesced_df).count() == 3
    )
    single_file_df = spark.read.format("xlsx").load(f"{inbox}/one [1].xlsx")
    assert_same_rows(single_file_df.drop("file_name", "error", "c"), ROWS)
    assert spark.read.format("xlsx").load(f"{inbox}/*.none").isEmpty()


@pytest.mark.parametrize("loose", [True, False])
def test_corrupt_sheet_in_another_partition_invalidates_entire_workbook(
    spark, inbox, loose
):
    binary_df = create_local_df(
        spark, FILES.items(), "file_name string, content binary"
    )
    with session_settings(spark, {"spark.statloom.workbookBytes": 100}):
        df = read_sheet_rows(
            RETAIL_WORKBOOKS.read(spark, str(inbox.parent)) if loose else binary_df,
            ["a", "b"],
        )
    assert_same_rows(
        filter_data_rows(df), [(name, *row) for name in list(FILES)[:2] for row in ROWS]
    )
    assert_same_rows(unreadable_workbooks(df).select("file_name"), zip(list(FILES)[2:]))
    assert len(df.inputFiles()) > 1


def test_peak_memory_does_not_grow_with_sheet_row_count():
    def measure_peak_bytes(num_rows: int) -> int:
        sheet_xml = f'<worksheet xmlns="main"><sheetData>{"<row><c><v>1</v></c></row>" * (num_rows + 1)}</sheetData></worksheet>'
        file = io.BytesIO(
            build_workbook({"s": []}, replace={"xl/worksheets/sheet1.xml": sheet_xml})
        )
        tracemalloc.start()
        try:
            assert (
                sum(map(len, SheetDecoder(("1",)).batches("long.xlsx", file)))
                == num_rows
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_bytes = measure_peak_bytes(25_000)
    assert measure_peak_bytes(100_000) < 1.2 * baseline_bytes
