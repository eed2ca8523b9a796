"""Helpers for building variants of the sample tables. All injected values and file contents are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

ROW_TABLES = ("invoice_lines", "hotel_bookings", "house_sales", "campaign_customers")
OTHER_TABLES = (
    "complaint_trees",
    "house_files",
    "booking_files",
    "campaign_files",
    "retail_workbooks",
)

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NaN",
    "a.b`c",
    "A.B`C",
    "é",
    "é",
    "\U0001f600",
    "￿",
    "1e999",
    "0x10",
    "1d",
    "5\n",
]
_EDGE_CASE_DOUBLES = [np.nan, np.inf, -np.inf, 0.0, -3.5]


def copy_tables(
    source: str,
    target: Path,
    transform: Callable[[pa.Table], pa.Table],
    names=ROW_TABLES,
) -> str:
    """Copy all sample tables, applying ``transform`` to those in ``names``."""
    for name in (*ROW_TABLES, *OTHER_TABLES):
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            transform(table) if name in names else table, target / f"{name}.parquet"
        )
    return str(target)


def disturb(table: pa.Table) -> pa.Table:
    """Inject nulls and edge-case values, and add skew by duplicating the first row to fill a third of the table."""
    rng = np.random.default_rng(7)
    columns = table.to_pydict()
    for field in table.schema:
        edge_cases = [None]
        if pa.types.is_string(field.type):
            edge_cases += _EDGE_CASE_STRINGS
        elif pa.types.is_floating(field.type):
            edge_cases += _EDGE_CASE_DOUBLES
        elif pa.types.is_integer(field.type):
            edge_cases += [-2, 7]
        values = columns[field.name]
        if field.name != "id":
            for value in edge_cases * 2:
                values[rng.integers(1, table.num_rows)] = value
        values += values[:1] * (table.num_rows // 2)
    if "complain" in columns:
        columns["id"] = rng.permutation(len(columns["id"])) * 3 - 50
        columns["complain"][10:200:5] = [1] * 38
    return pa.table(columns, schema=table.schema)


_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML attributes and body of a cell, for cell types that plain Python values cannot express."""


def build_workbook(
    sheets: dict[str, list[list]],
    shared_strings: bool = True,
    replace: dict | None = None,
) -> bytes:
    """Build an XLSX file from the given rows per sheet. Worksheet parts are numbered in reverse tab order."""
    strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    def render_row(row_number: int, row: list) -> str:
        cells = "".join(
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip(ascii_uppercase, row)
        )
        return f'<row r="{row_number}">{cells}</row>'

    def render_relationships(*rels: tuple[str, str, str]) -> str:
        entries = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in rels
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    parts = {}
    tabs = []
    workbook_rels = [("text", "sharedStrings", "/xl/strings.xml")]
    for tab_index, (name, rows) in enumerate(sheets.items()):
        path = f"worksheets/sheet{len(sheets) - tab_index}.xml"
        body = "".join(
            render_row(row_number, row) for row_number, row in enumerate(rows, 1)
        )
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{body}</sheetData></worksheet>'
        )
        tabs.append(
            f'<sheet name={quoteattr(name)} sheetId="{tab_index + 1}" r:id="tab{tab_index}"/>'
        )
        workbook_rels.append((f"tab{tab_index}", "worksheet", path))
    sheets_xml = f"<sheets>{''.join(tabs)}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{sheets_xml}</workbook>'
    )
    parts["xl/strings.xml"] = f'<sst xmlns="{_MAIN_NAMESPACE}">{"".join(strings)}</sst>'
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(*workbook_rels)
    parts["_rels/.rels"] = render_relationships(
        ("book", "officeDocument", "xl/workbook.xml")
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in {**parts, **(replace or {})}.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def load_complaint_features(folder: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Load complaint model features (indexed by id) and labels for valid customer rows, without Spark."""
    table = (
        pq.read_table(f"{folder}/campaign_customers.parquet")
        .to_pandas()
        .set_index("id")
    )
    table = table.replace({"income": {np.inf: np.nan, -np.inf: np.nan}})
    numeric_df = table.select_dtypes("number").drop(
        columns=["year_birth", "complain", "z_cost_contact", "z_revenue"]
    )
    numeric_df = numeric_df.assign(
        income=table.income.fillna(table.income.median()),
        age=2025 - table.year_birth,
        total_children=table.kidhome + table.teenhome,
        total_spent=table.filter(like="mnt_").sum(axis=1),
    )
    features = numeric_df.join(
        pd.get_dummies(table[["education", "marital_status"]], drop_first=True)
    ).astype(float)
    is_valid = features.notna().all(axis=1) & table.complain.isin([0, 1])
    return features[is_valid], table.complain[is_valid].to_numpy(int)
