"""Test byte-range file reads against Python's csv module. All test data is synthetic, and most is malformed."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.frames import create_local_df
from statloom.plans.customers.data import CAMPAIGN_FILES
from statloom.plans.retail.data import INVOICE_LINES, large_invoice_csv_load
from statloom.session import session_settings
from statloom.sources import compressed, ranges, single_file
from statloom.sources.delimited import load_files, parse_files, read_csv, split_files
from statloom.sources.files import list_files
from statloom.sources.fingerprint import compute_input_fingerprint
from statloom.sources.quoting import Dialect, DelimitedFileReader
from statloom.sources.tables import Table
from tests.support import assert_same_rows, collect_rows, write_table

STRING_SCHEMA = StructType().add("a", "string").add("b", "string").add("c", "string")
FIELDS = [
    "",
    "x",
    " é茶 ",
    '5" nail',
    '"',
    "a,b",
    "1\n2,3,4\n",
    "\r",
    "\r\n",
    "a,b,c",
    "\\",
    "﻿mark",
    '"\n"',
]
COMPRESSORS = {
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".zst": lambda data: pa.compress(data, "zstd", asbytes=True),
}


def override_range_bytes(spark, num_bytes: int):
    return session_settings(spark, {"spark.statloom.rangeBytes": num_bytes})


def parse_csv_records(text: str) -> list[list[str]]:
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def noise(rng: random.Random, length: int) -> str:
    return "".join(
        rng.choices(
            ['"', ",", "\n", "\r", "\r\n", "a", "é"], [3, 3, 2, 1, 1, 6, 1], k=length
        )
    )


def well_formed(rng: random.Random, num_records: int, sep: str = ",") -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=sep).writerows(
        rng.choices(FIELDS, k=3) for _ in range(num_records)
    )
    return buffer.getvalue()


def test_chunks_align_with_record_boundaries():
    rng = random.Random(0)
    for _ in range(400):
        text = noise(rng, rng.randrange(40))
        reader = DelimitedFileReader(
            pa.BufferReader(text.encode()), Dialect(), rng.randrange(1, 20)
        )
        chunks = [
            (parse_csv_records(content.decode()), count)
            for content, count in reader.pieces(0, len(text.encode()))
        ]
        assert [
            record for records, _ in chunks for record in records
        ] == parse_csv_records(text), text
        assert all(len(records) == count for records, count in chunks)


@pytest.mark.parametrize("kind", ["well_formed", "noise", "long_field"])
def test_single_file_is_read_in_parallel(spark, tmp_path, store, kind):
    rng = random.Random(1)
    body = {
        "well_formed": well_formed(rng, 300),
        "noise": noise(rng, 5_000) + '\n\x00,"never closed\n',
        "long_field": '1,"'
        + "2,3,4\n" * 500
        + '",5\n6,"'
        + "7" * 2_000
        + '",8,9\n10\n',
    }[kind]
    (tmp_path / "one file.csv").write_bytes(f"﻿a,b,c\r\n{body}".encode())
    with override_range_bytes(spark, 331):
        df = read_csv(spark, str(tmp_path / "one file.csv"), STRING_SCHEMA, store=store)
    expected = [
        [field or None for field in [*record, "", ""][:3]]
        for record in parse_csv_records(body)
        if len(record) <= 3
    ]
    actual = collect_rows(df.withColumn("task", F.spark_partition_id()))
    assert_same_rows([row[:3] for row in actual], expected)
    assert len({row[3] for row in actual}) > (1 if kind == "long_field" else 12)

    expected_rejected = [
        record for record in parse_csv_records(body) if len(record) > 3
    ]
    rejected = (
        collect_rows(store.read("rejected_records").select("record"))
        if store.names()
        else []
    )
    assert sorted(parse_csv_records(record)[0] for (record,) in rejected) == sorted(
        expected_rejected
    )
    assert bool(store.names()) == bool(expected_rejected)


def test_reads_large_small_and_compressed_files_together(spark, tmp_path, monkeypatch):
    content = b"n,s\n" + b"".join(b'%d,"a\nb\xff"\n' % number for number in range(400))
    for name, data in {
        "large.csv": content,
        "packed.csv.gz": gzip.compress(content),
        "[1].csv": b"n,s\n7,c",
    }.items():
        (tmp_path / name).write_bytes(data)
    expected = [(number, "a\nb�") for number in range(400)] * 2 + [(7, "c")]
    with override_range_bytes(spark, 600):
        assert_same_rows(read_csv(spark, str(tmp_path)), expected)
        monkeypatch.setattr(ranges, "opens_directly", lambda path: False)
        assert_same_rows(read_csv(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("suffix", compressed.CODECS)
def test_single_compressed_file_is_parsed_in_parallel(spark, tmp_path, store, suffix):
    body = well_formed(random.Random(3), 600)
    path = tmp_path / f"one file.csv{suffix}"
    # Concatenate two streams to mimic the output of a parallel compressor.
    streams = [f"a,b,c\n{body[:999]}", f"{body[999:]}1,2,3,4\n"]
    path.write_bytes(b"".join(COMPRESSORS[suffix](text.encode()) for text in streams))
    with override_range_bytes(spark, 700):
        df = read_csv(spark, str(path), STRING_SCHEMA, store=store)
    actual = collect_rows(df.withColumn("task", F.spark_partition_id()))
    assert_same_rows(
        [row[:3] for row in actual],
        [[field or None for field in record] for record in parse_csv_records(body)],
    )
    assert len({row[3] for row in actual}) > 10
    ((file_name, record),) = collect_rows(
        store.read("rejected_records").select("file_name", "record")
    )
    assert file_name.endswith(path.name) and record == "1,2,3,4"


def test_decompresses_only_disproportionately_large_files(spark, tmp_path, monkeypatch):
    def decompress_and_get_sizes() -> dict[str, int]:
        copies = compressed.decompress_large_files(
            spark, list_files(spark, str(tmp_path)), least_bytes=10
        )
        return {Path(original).name: copy.size for original, copy in copies.items()}

    monkeypatch.setattr(compressed, "task_count", lambda spark: 4)
    for number in range(5):
        (tmp_path / f"{number}.csv.gz").write_bytes(gzip.compress(b"a,b,c\n1,2,3\n"))
    assert decompress_and_get_sizes() == {}
    content = well_formed(random.Random(4), 300).encode()
    (tmp_path / "large.csv.gz").write_bytes(gzip.compress(content))
    assert decompress_and_get_sizes() == {"large.csv.gz": len(content)}

    (tmp_path / "large.csv.gz").write_bytes(gzip.compress(content)[:-50])
    with pytest.raises(PythonException, match="Truncated"):
        decompress_and_get_sizes()
    monkeypatch.setattr(compressed, "opens_directly", lambda path: path.endswith(".gz"))
    assert decompress_and_get_sizes() == {}


def test_table_round_trips_through_single_gzip_file(spark, tmp_path):
    rows = [(number, FIELDS[1 + number % 9]) for number in range(900)]
    path = tmp_path / "notes.csv.gz"
    table = Table("notes", "n int, note string")
    single_file.write_single_csv(create_local_df(spark, rows, table.schema), str(path))
    header, *records = parse_csv_records(gzip.decompress(path.read_bytes()).decode())
    assert (
        header == ["n", "note"]
        and sorted((int(number), note) for number, note in records) == rows
    )

    with override_range_bytes(spark, 1_500):
        first_df, second_df = (table.read(spark, str(tmp_path)) for _ in range(2))
    assert_same_rows(first_df, rows)
    assert (
        None
        is not compute_input_fingerprint(first_df)
        == compute_input_fingerprint(second_df)
    )
    assert_same_rows(table.read(spark, str(tmp_path)).select("n"), zip(range(900)))


def test_header_mismatch_raises_and_new_file_changes_fingerprint(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b,c\n" + "1,2,3\n" * 200)
    with override_range_bytes(spark, 500):
        fingerprints = [
            compute_input_fingerprint(read_csv(spark, str(tmp_path), STRING_SCHEMA))
            for _ in range(2)
        ]
        (tmp_path / "second.csv").write_text("c,b,a\n" + "1,2,3\n" * 100)
        df = read_csv(spark, str(tmp_path), STRING_SCHEMA)
    assert (
        None is not fingerprints[0] == fingerprints[1] != compute_input_fingerprint(df)
    )
    with pytest.raises(PythonException, match="header of .*csv is not"):
        df.collect()


def test_chunked_load_of_raw_files_preserves_record_numbers(spark, tmp_path, store):
    rng = random.Random(2)
    large_content = "﻿b\ta\tc\r\n" + '\n1\t2\t3\t4\n\r\nshort\r"\n'.join(
        well_formed(rng, 60, "\t") for _ in range(4)
    )
    contents = {"large.csv": large_content, "small.csv": "a\nx\n"}
    (tmp_path / CAMPAIGN_FILES.name).mkdir()
    for name, content in contents.items():
        (tmp_path / CAMPAIGN_FILES.name / name).write_bytes(content.encode())
    with override_range_bytes(spark, 500):
        chunks_df = CAMPAIGN_FILES.read(spark, str(tmp_path), dated=True)
    assert chunks_df.selectExpr(
        "max(octet_length(content)) < 600 AND every(delivered_at IS NOT NULL)"
    ).first()[0]

    whole_files_df = create_local_df(
        spark, contents.items(), "file_name string, content string"
    )
    expected_df = parse_files(whole_files_df, STRING_SCHEMA, "\t")
    loaded_df = load_files(chunks_df, STRING_SCHEMA, store, "t", "\t").drop(
        "delivered_at"
    )
    assert_same_rows(
        loaded_df, expected_df.where("reject_reason IS NULL").select(loaded_df.columns)
    )
    assert_same_rows(
        store.read("t_rejected").select("record_no"), [(61,), (123,), (185,)]
    )
    assert_same_rows(
        split_files(chunks_df.drop("delivered_at"), "\t"),
        split_files(whole_files_df, "\t"),
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_write_single_csv_produces_one_file(spark, tmp_path, monkeypatch, mounted):
    if not mounted:
        monkeypatch.setattr(single_file, "mounted_path", lambda location: None)
    df = create_local_df(spark, zip([None, *FIELDS]), "`a,b` string").repartition(3)
    path = tmp_path / "out" / "all.csv"
    single_file.write_single_csv(df, str(path))
    header, *records = parse_csv_records(path.read_bytes().decode())
    assert header == ["a,b"] and sorted(records) == sorted(
        [field] for field in ["", *FIELDS]
    )
    with pytest.raises(Exception, match="exists"):
        single_file.write_single_csv(df, str(path))


def test_invoice_lines_round_trip_through_csv(spark, tmp_path, store):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123_456)
    rows = [
        {
            "description": text,
            "price": " 1.2e1",
            "invoice_date": timestamp,
            "quantity": -(2**63),
        }
        for text in FIELDS
    ]
    write_table(
        tmp_path,
        INVOICE_LINES,
        [*rows, {}, {"invoice": "NA", "price": "3,75", "country": "a\x00b"}] * 9,
    )
    with override_range_bytes(spark, 1_000):
        actual = large_invoice_csv_load(spark, str(tmp_path), store.root)
    expected = [
        (None, None, text or None, -(2**63), timestamp, 12.0, None, None)
        for text in FIELDS
    ]
    assert_same_rows(actual, [*expected, (None,) * 8, (*[None] * 7, "a\x00b")] * 9)
    assert (
        len(list(Path(store.path(INVOICE_LINES.csv_name)).glob("*.csv")))
        == 1
        < len(actual.inputFiles())
    )
