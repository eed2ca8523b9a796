"""Tests for delimited text I/O against Python's csv module. All file contents are synthetic, and most are malformed."""

from __future__ import annotations

import csv
import io
import re
from datetime import date, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.frames import create_local_df
from statloom.functions.labels import NULL_TOKENS
from statloom.plans.bookings.data import BOOKING_FILES, booking_csv_load
from statloom.plans.customers.data import CAMPAIGN_FILES, campaign_tsv_load
from statloom.plans.houses.data import (
    HOUSE_FILES,
    HOUSE_SALES,
    house_csv_load,
    house_sales_with_deliveries,
)
from statloom.session import session_settings
from statloom.sources.delimited import (
    load_files,
    parse_files,
    read_csv,
    read_tsv,
    write_csv,
)
from statloom.sources.schema import SchemaError
from tests.support import assert_same_rows, collect_rows

TEXT = st.text('ab ,\t"\\\r\né#\U0001f600', min_size=1, max_size=8)
TABLES = st.lists(st.tuples(TEXT, TEXT), min_size=20, max_size=60)


def parse(spark, content: str, schema_ddl: str, **options):
    files_df = create_local_df(
        spark, [("f.csv", content)], "file_name string, content string"
    )
    return parse_files(files_df, StructType.fromDDL(schema_ddl), **options).orderBy(
        "record_no"
    )


def test_each_file_is_parsed_using_its_own_header(spark):
    content = (
        '﻿\r\n\nnote,s,n\r\nx,"a,""b""\r\nc",+1\r\n\r\ny,"NA"\nz,5" nail,\n"",  \n,"",7'
    )
    expected = [
        (1, 'a,"b"\r\nc'),
        (None, None),
        (None, '5" nail'),
        (None, "  "),
        (7, None),
    ]
    parsed_df = parse(spark, content, "n int, s string, absent date")
    assert collect_rows(parsed_df.select("n", "s", "absent")) == [
        (*row, None) for row in expected
    ]


def test_rejected_records_include_raw_text_and_reason(spark):
    records = [
        "1,.5,7-3-2024",
        "1,2,7-3-2024,",
        "1.0,inf,",
        "2147483648,1e999,31-4-2024",
        " 1,2,2024-03-07",
    ]
    parsed_df = parse(
        spark,
        "\n".join(["i,d,day", *records]),
        "i int, d double, day date",
        day_first=True,
    )
    assert parsed_df.first()[2:] == (1, 0.5, date(2024, 3, 7), None, None)
    reasons = [
        "more fields than the header",
        "bad value in i, d",
        "bad value in i, d, day",
        "bad value in i, day",
    ]
    assert collect_rows(parsed_df.select("reject_reason", "record"))[1:] == list(
        zip(reasons, records[1:])
    )


@pytest.mark.parametrize("content", ["", "﻿", "s\r\n", "\n\n"])
def test_files_without_records(spark, content):
    assert parse(spark, content, "s string").isEmpty()


def test_long_field_is_not_truncated(spark):
    text = 'a "b",\n' * 100_000
    assert (
        parse(spark, 's\n"' + text.replace('"', '""') + '"', "s string").first().s
        == text
    )


def test_large_file_is_parsed_across_partitions(spark):
    contents = [
        ("large.csv", "n,note\n" + f"1,{'x' * 500}\n" * 10_000),
        ("small.csv", "n\n2"),
    ]
    parsed_df = parse_files(
        create_local_df(spark, contents, "file_name string, content string"),
        StructType.fromDDL("n int"),
    )
    partition_counts = collect_rows(
        parsed_df.groupBy("n", F.spark_partition_id()).count().select("n", "count")
    )
    assert sum(n * count for n, count in partition_counts) == 10_002
    assert len(partition_counts) == spark.sparkContext.defaultParallelism + 1


@given(rows=TABLES, sep=st.sampled_from(",\t|"))
def test_parses_csv_writer_output(spark, rows, sep):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=sep).writerows([("b", "a"), *rows])
    assert (
        collect_rows(
            parse(spark, buffer.getvalue(), "a string, b string", sep=sep).select(
                "b", "a"
            )
        )
        == rows
    )


@given(rows=TABLES)
@example(
    rows=[
        (None, None),
        ("\r\n", "\r"),
        ('\\"', "\\"),
        ("#", '""'),
        (" ", "\n"),
        ("﻿", "x" * 50_000),
    ]
)
def test_csv_round_trip_preserves_strings(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "data")
    df = create_local_df(spark, rows, "a string, b string")
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path, df.schema), rows)


@pytest.mark.parametrize(("field", "is_split"), [("a, b", True), ("a\nb", False)])
def test_large_file_is_split_unless_multiline(spark, tmp_path, field, is_split):
    path = tmp_path / "large.csv"
    path.write_text("\ufeffn,s\n" + f'1,"{field}"\n' * 500, "utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        df = read_csv(spark, str(path), StructType.fromDDL("n int, s string"))
        assert (df.rdd.getNumPartitions() > 1) == is_split
        assert collect_rows(df) == [(1, field)] * 500


def test_schema_inference(spark, tmp_path):
    path = tmp_path / "members.csv"
    path.write_text("n\tx\ts\tnothing\n1\t1\t1\tNA\nNULL\t2.5\ttwo\t\n")
    df = read_tsv(spark, str(path))
    assert df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("s", "string"),
        ("nothing", "double"),
    ]
    assert collect_rows(df) == [(1, 1.0, "1", None), (None, 2.5, "two", None)]
    with pytest.raises(SchemaError, match="income"):
        read_tsv(spark, str(path), StructType.fromDDL("n int, income double"))


@pytest.mark.parametrize("text", ["x", "x\ny"], ids=["one_line", "several_lines"])
def test_records_with_extra_fields_are_rejected(spark, tmp_path, store, caplog, text):
    (tmp_path / "t.csv").write_text(
        f'a,b,c\r\n1,"{text},,",5\r\n2,short\r\n3,"{text}",z,4\r\n4,y,6,\r\n'
    )
    df = read_csv(
        spark,
        str(tmp_path / "t.csv"),
        StructType.fromDDL("a int, b string, c int"),
        store=store,
    )
    assert_same_rows(df, [(1, f"{text},,", 5), (2, "short", None)])
    assert df.count() == 2 and collect_rows(df.where("a > 1").select("a")) == [(2,)]
    assert_same_rows(
        store.read("rejected_records").select("record"),
        [(f'3,"{text}",z,4',), ("4,y,6,",)],
    )
    assert "2 records have more fields" in caplog.text


def test_multiline_file_does_not_prevent_splitting_other_files(spark, tmp_path):
    (tmp_path / "plain one.csv").write_text("n,s\n" + "1,a\n" * 2_000)
    (tmp_path / "tangled.csv").write_text('n,s\n2,"a\nb"\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        df = read_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 4
        assert_same_rows(df, [(1, "a")] * 2_000 + [(2, "a\nb")])


def test_load_files_handles_large_and_small_files(spark, store):
    contents = [
        ("large.csv", "n,note\nbad\n" + f"1,{'x' * 500}\n" * 10_000),
        ("small.csv", "n\n2\nworse"),
    ]
    files_df = create_local_df(spark, contents, "file_name string, content string")
    load_files(files_df, StructType.fromDDL("n int"), store, "t")
    assert store.read("t").columns == ["file_name", "record_no", "n"]
    assert_same_rows(store.read("t").groupBy("n").count(), [(1, 10_000), (2, 1)])
    assert_same_rows(store.read("t_rejected").select("record"), [("bad",), ("worse",)])


def convert(text: str | None, dtype: str, date_format: str):
    patterns = {
        "int": r"[+-]?\d+",
        "bigint": r"[+-]?\d+",
        "double": r"[+-]?[\d.]+([eE][+-]?\d+)?",
    }
    if text is None or text in NULL_TOKENS:
        return None
    if dtype in patterns and not re.fullmatch(patterns[dtype], text):
        raise ValueError(text)
    if dtype == "date":
        return datetime.strptime(text, date_format).date()
    return {"string": str, "double": float}.get(dtype, int)(text)


@pytest.mark.parametrize(
    ("job", "deliveries", "sep", "date_format"),
    [
        (house_csv_load, HOUSE_FILES, ",", ""),
        (booking_csv_load, BOOKING_FILES, ",", "%Y-%m-%d"),
        (campaign_tsv_load, CAMPAIGN_FILES, "\t", "%d-%m-%Y"),
    ],
)
def test_load_jobs(spark, medium, store, job, deliveries, sep, date_format):
    loaded_df = job(spark, medium, store.root)
    accepted, rejected = [], []
    for file_name, content in collect_rows(deliveries.read(spark, medium)):
        header, *records = filter(
            None,
            csv.reader(io.StringIO(content.lstrip("﻿"), newline=""), delimiter=sep),
        )
        for record_no, record in enumerate(records, 1):
            fields = dict(zip(header, record), file_name=file_name)
            try:
                if len(record) > len(header):
                    raise ValueError(record)
                accepted.append(
                    tuple(
                        convert(fields.get(name), dtype, date_format)
                        for name, dtype in loaded_df.dtypes
                    )
                )
            except ValueError:
                rejected.append((file_name, record_no))
    assert_same_rows(loaded_df, set(accepted) if job is booking_csv_load else accepted)
    (rejected_table,) = (name for name in store.names() if name.endswith("_rejected"))
    assert_same_rows(
        store.read(rejected_table).select("file_name", "record_no"), rejected
    )


def test_raw_files_load_into_source_table_for_downstream_jobs(spark, tmp_path, store):
    (tmp_path / "house_files").mkdir()
    for run, price in enumerate([100.0, 200.0]):
        (tmp_path / "house_files" / "a.csv").write_text(f"price,id\n{price},{run}\n")
        house_csv_load(spark, str(tmp_path), store.root)
        assert collect_rows(
            HOUSE_SALES.read(spark, store.root).select("id", "price")
        ) == [(run, price)]


def test_unions_stored_and_delivered_sales(spark, small):
    combined_df = house_sales_with_deliveries(spark, small)
    assert (
        combined_df.where("file_name IS NULL").count()
        == HOUSE_SALES.read(spark, small).count()
    )
    assert (
        combined_df.where("file_name IS NOT NULL").count()
        == house_csv_load(spark, small).count()
    )
