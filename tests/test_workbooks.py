"""Test workbook ingestion, using synthetic valid and corrupt workbooks."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pytest

from statloom.cli import main
from statloom.plans.retail import workbooks as jobs
from statloom.plans.retail.data import INVOICE_LINES
from statloom.plans.retail.inference import country_anova
from statloom.plans.retail.streams import stream_workbook_merge
from statloom.sources import xlsx
from statloom.sources.workbooks import filter_data_rows, read_workbooks
from statloom.streaming.sinks import TriggerConfig
from tests.samples import RawCell, build_workbook
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_TEXT = ' "tin", 5\\6\r\nécru 茶 '
FIRST_WORKBOOK_SHEETS = {
    "2023": [
        [
            "country",
            "quantity",
            "remark",
            "price",
            "stock_code",
            "invoice_date",
            "description",
        ],
        ["Aland", 3, "ignored", 2.5, 85123.0, 44981.68680555555, EDGE_CASE_TEXT],
        [],
        ["Aland", "4", None, " 1.2e1", 1.5, "soon", "NA"],
        ["Beland", 2.5, None, "3,75", "007", 45000.9999999],
    ],
    "empty": [],
    "header only": [["invoice"]],
    "2024": [
        ["invoice", "Country", "customer_id"],
        *[["R1", "Celand", 8_000_030_537]] * 6,
    ],
}
EXPECTED_LINES = [
    (
        None,
        "85123",
        EDGE_CASE_TEXT,
        3,
        datetime(2023, 2, 24, 16, 29),
        2.5,
        None,
        "Aland",
    ),
    (None, "1.5", None, 4, None, 12.0, None, "Aland"),
    (None, "007", None, None, datetime(2023, 3, 16), None, None, "Beland"),
    *[("R1", None, None, None, None, None, 8_000_030_537, None)] * 6,
]


@pytest.fixture
def inbox(tmp_path) -> Path:
    input_dir = tmp_path / "retail_workbooks"
    input_dir.mkdir()
    (input_dir / "first.xlsx").write_bytes(build_workbook(FIRST_WORKBOOK_SHEETS))
    (input_dir / "again.xlsx").write_bytes(
        build_workbook(FIRST_WORKBOOK_SHEETS, shared_strings=False)
    )
    (input_dir / "cut off.xlsx").write_bytes(
        build_workbook(FIRST_WORKBOOK_SHEETS)[:-40]
    )
    (input_dir / "last sheet broken.xlsx").write_bytes(
        build_workbook(
            FIRST_WORKBOOK_SHEETS, replace={"xl/worksheets/sheet1.xml": "<row>"}
        )
    )
    return input_dir


def test_decodes_cell_types():
    cells = [
        't="inlineStr"><is><r><rPr/><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>',
        't="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is>',
        't="str"><f>A1</f><v>formula</v>',
        't="b"><v>1</v>',
        't="e"><v>#DIV/0!</v>',
        "><v>1.2E+3</v>",
        's="1">',
        "><v>3,75</v>",
    ]
    ((row,),) = (
        list(rows)
        for _, rows in xlsx.iter_sheets(
            build_workbook({"s": [list(map(RawCell, cells))]})
        )
    )
    assert row == {
        1: "rich",
        2: "a\rb_x0041_",
        3: "formula",
        4: "True",
        6: "1200",
        8: "3,75",
    }


def test_detects_corruption_beyond_row_limit():
    unclosed_xml = (
        '<worksheet xmlns="main"><sheetData>' + "<row><c><v>1</v></c></row>" * 5_000
    )
    content = build_workbook(
        {"s": []}, replace={"xl/worksheets/sheet1.xml": unclosed_xml}
    )
    with pytest.raises(xlsx.CorruptWorkbookError):
        [list(rows) for _, rows in xlsx.iter_sheets(content, max_rows=5)]


def test_byte_corruption_raises_only_corrupt_workbook_error():
    valid_content = build_workbook(FIRST_WORKBOOK_SHEETS)
    for offset in range(len(valid_content)):
        for mask in (0x01, 0xFF):
            corrupt_content = bytearray(valid_content)
            corrupt_content[offset] ^= mask
            with suppress(xlsx.CorruptWorkbookError):
                [list(rows) for _, rows in xlsx.iter_sheets(bytes(corrupt_content))]


def test_merge_preserves_text_and_reports_corrupt_workbooks(spark, inbox, store):
    assert_same_rows(
        jobs.retail_workbook_merge(spark, str(inbox.parent), store.root),
        EXPECTED_LINES * 2,
    )
    corrupt_files = sorted(
        row.file_name for row in store.read("unreadable_workbooks").collect()
    )
    assert corrupt_files == ["cut off.xlsx", "last sheet broken.xlsx"]


def test_preview_returns_first_rows_of_each_sheet(spark, inbox):
    preview_df = jobs.workbook_sheet_preview(spark, str(inbox.parent))
    row_metadata = [(1, row_no, "2023") for row_no in (1, 2, 3)] + [
        (4, row_no, "2024") for row_no in range(1, 6)
    ]
    expected = [
        (*metadata, *line[:4], line[-1])
        for metadata, line in zip(row_metadata, EXPECTED_LINES)
    ]
    assert_same_rows(
        preview_df,
        [(name, *row) for name in ("first.xlsx", "again.xlsx") for row in expected],
    )


def test_infers_columns_and_applies_row_limit_per_sheet(spark, inbox):
    df = filter_data_rows(
        read_workbooks(spark, f"{inbox}/[cf]*.xlsx", max_rows_per_sheet=2)
    )
    assert {"remark", "customer_id", "description"} <= set(df.columns)
    assert sorted(collect_rows(df.select("sheet_name", "row_no"))) == [
        ("2023", 1),
        ("2023", 2),
        ("2024", 1),
        ("2024", 2),
    ]


def test_stream_ingests_each_workbook_exactly_once(spark, inbox, store):
    def expected_summary(*file_names):
        return [
            row
            for n in file_names
            for row in (
                (n, "2023", 3, 7, datetime(2023, 3, 16)),
                (n, "2024", 6, 0, None),
            )
        ]

    source = str(inbox.parent)
    assert_same_rows(
        stream_workbook_merge(spark, source, store.root, TriggerConfig(3)),
        expected_summary("first.xlsx", "again.xlsx"),
    )
    (inbox / "late.xlsx").write_bytes(build_workbook(FIRST_WORKBOOK_SHEETS))
    assert_same_rows(
        stream_workbook_merge(spark, source, store.root),
        expected_summary("first.xlsx", "again.xlsx", "late.xlsx"),
    )
    merged_df = spark.read.parquet(f"{store.root}/merged_lines")
    assert set(INVOICE_LINES.schema.names) <= set(merged_df.columns)
    assert merged_df.where("status = 'unreadable'").count() == 2


def test_country_tests_reuse_only_committed_merge_output(spark, medium, store):
    uncommitted_dir = Path(store.root, INVOICE_LINES.csv_name, "v00000001")
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part.csv").write_text("quantity,price,country\n1,1,Nowhere\n")
    result_df = jobs.workbooks_to_country_tests(spark, medium, store.root)
    merge_path = store.path(INVOICE_LINES.csv_name)
    expected_df = (
        country_anova(spark, store.root)
        .where("term = 'country'")
        .select("response", "f_value", "p_value")
    )
    assert_same_rows(result_df.select("response", "anova_f", "anova_p"), expected_df)
    assert result_df.first().n > 1_000

    assert_same_rows(
        jobs.workbooks_to_country_tests(spark, medium, store.root), result_df
    )
    assert store.path(INVOICE_LINES.csv_name) == merge_path != str(uncommitted_dir)


def test_decoder_bug_is_not_reported_as_corruption(monkeypatch):
    monkeypatch.setattr(xlsx, "_number_text", lambda raw_value: {}[raw_value])
    with pytest.raises(KeyError):
        [
            list(rows)
            for _, rows in xlsx.iter_sheets(build_workbook(FIRST_WORKBOOK_SHEETS))
        ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.retail_workbook_merge,
        jobs.workbooks_to_country_tests,
        stream_workbook_merge,
    ],
)
def test_reports_truncated_sheets(spark, inbox, store, caplog, job):
    job(spark, str(inbox.parent), store.root, max_rows_per_sheet=3)
    assert_same_rows(
        store.read("truncated_sheets"),
        [(name, 4, "2024", 3) for name in ("first.xlsx", "again.xlsx")],
    )
    assert "2 sheets were cut" in caplog.text


def test_row_limit_can_be_disabled(spark, tmp_path, store):
    rows_xml = "<row><c><v>1</v></c></row>" * (jobs.MAX_ROWS_PER_SHEET + 3)
    replacements = {
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="main"><sheetData>{rows_xml}</sheetData></worksheet>'
    }
    (tmp_path / "retail_workbooks").mkdir()
    (tmp_path / "retail_workbooks" / "long.xlsx").write_bytes(
        build_workbook({"s": []}, replace=replacements)
    )
    path_args = ["--source", str(tmp_path), "--output", store.root]
    assert (
        main(
            ["job", "retail_workbook_merge", *path_args, "--max-rows-per-sheet", "all"]
        )
        == 0
    )
    assert store.read("retail_workbook_merge").count() == jobs.MAX_ROWS_PER_SHEET + 2
    assert store.read("truncated_sheets").isEmpty()
