"""Tests for WARC archives: round trips, deterministic output, file rolling and the commit protocol."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest

from statloom.frames import create_local_df
from statloom.llm.jobs import warc_round_trip
from statloom.llm.warc import Layout, read_warc, write_warc
from statloom.session import session_settings
from tests.llm.support import (
    collect_by_id,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)

rng = random.Random(8)
# Synthetic pages, some of which mimic WARC syntax or attempt header injection.
PAGES = [
    (
        page_id,
        f"https://site{page_id % 7}.example/{page_id % 40}",
        random_text(rng, 150),
    )
    for page_id in range(60)
]
PAGES += [
    (100, None, None),
    (101, "", ""),
    (102, "https://a.example/é x\r\nWARC-Type: x", "WARC/1.1\r\n\r\n\r\n"),
]
PAGES += [(-1, "https://long.example/", random_text(rng, 40_000))]
PAGES += [
    (page_id, f"https://mirror{page_id % 3}.example/", PAGES[5][2])
    for page_id in range(200, 230)
]
SMALL_FILES = Layout(shard_bytes=40_000, file_bytes=6_000)


def pages(spark, rows=PAGES):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string, html string")
    )


def expected_records(payloads: dict, min_revisit_bytes: int = 0) -> dict:
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(payloads.items())
    }
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= min_revisit_bytes
    }
    return {
        page_id: {
            "record_type": (
                "response"
                if canonical_ids.get(payload, page_id) == page_id
                else "revisit"
            ),
            "refers_to": (
                None
                if canonical_ids.get(payload, page_id) == page_id
                else canonical_ids[payload]
            ),
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        }
        for page_id, payload in payloads.items()
    }


def read_archives(folder: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(folder.iterdir())
        if path.is_file()
    }


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_round_trip(spark, tmp_path, min_revisit_bytes):
    folder = str(tmp_path / "with space")
    write_warc(
        pages(spark),
        folder,
        Layout(shard_bytes=40_000, min_revisit_bytes=min_revisit_bytes),
    )
    records = read_warc(spark, folder)
    html_by_id = {page_id: text for page_id, _, text in PAGES}
    assert collect_by_id(
        records.drop("url", "payload", "file_name"), "page_id"
    ) == expected_records(html_by_id, min_revisit_bytes)
    records_by_id = collect_by_id(records, "page_id")
    for page_id, row in records_by_id.items():
        assert records_by_id.get(row["refers_to"], row)["payload"].decode() == (
            html_by_id[page_id] or ""
        )
    assert records_by_id[100]["url"] == "urn:page:100"
    assert (
        records_by_id[102]["url"] == "https://a.example/%C3%A9%20x%0D%0AWARC-Type:%20x"
    )


def test_files_are_sorted_rolled_and_independent_of_partitioning(spark, tmp_path):
    manifest = write_warc(pages(spark), str(tmp_path / "one"), SMALL_FILES).collect()
    write_warc(
        pages(spark, PAGES[::-1]).repartition(3), str(tmp_path / "other"), SMALL_FILES
    )

    files = read_archives(tmp_path / "one")
    assert files == read_archives(tmp_path / "other")
    assert {row.file_name: (row.n_bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert len(manifest) > len({row.shard for row in manifest}) > 2
    assert all(
        row.n_bytes <= SMALL_FILES.file_bytes or row.n_records == 1 for row in manifest
    )

    text = gzip.decompress(b"".join(files.values())).decode()
    sorted_pages = sorted(PAGES, key=lambda page: (page[1] or "", page[0]))
    assert [int(match) for match in re.findall(r"\r\nPage-ID: (\S+)", text)] == [
        page[0] for page in sorted_pages
    ]
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert len(set(record_ids)) == len(PAGES) + len(files)
    assert set(re.findall(r"WARC-Refers-To: (\S+)", text)) < set(record_ids)


def test_sorts_by_full_url_and_rolls_files_by_default(spark, tmp_path):
    rows = [
        (page_id, f"https://a.example/{'x' * 1000}/{99 - page_id}", html)
        for page_id, _, html in PAGES[:60]
    ]
    with session_settings(spark, {"spark.statloom.broadcastBytes": 3_000}):
        manifest = write_warc(
            pages(spark, rows), str(tmp_path), Layout(shard_bytes=20_000)
        ).collect()
    text = gzip.decompress(b"".join(read_archives(tmp_path).values())).decode()
    assert [int(match) for match in re.findall(r"\r\nPage-ID: (\S+)", text)] == list(
        range(59, -1, -1)
    )
    assert 1 < len({row.shard for row in manifest}) <= 3 < len(manifest)
    assert max(row.n_bytes for row in manifest) <= 2_500


def test_reads_only_files_that_match_manifest(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    (entry,) = write_warc(pages(spark, PAGES[:3]), str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_warc(pages(spark), str(tmp_path))

    # Simulate a partial file left by a failed task, then modified and truncated archives.
    archive_path = tmp_path / entry.file_name
    original = archive_path.read_bytes()
    (tmp_path / f".{entry.file_name}.lost.open").write_bytes(original[:100])
    assert read_warc(spark, str(tmp_path)).count() == 3
    for corrupted in (
        gzip.compress(gzip.decompress(original).replace(b"ka", b"ak")),
        original[:-30],
        b"",
    ):
        archive_path.write_bytes(corrupted)
        with pytest.raises(Exception, match="DamagedArchiveError"):
            read_warc(spark, str(tmp_path)).count()


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, tmp_path):
    write_warc(
        pages(spark, [(None, "u", "c"), (1, "u", "a"), (1, "u", "b"), (1, "u", "b")]),
        str(tmp_path / "odd"),
    )
    assert read_warc(spark, str(tmp_path / "odd")).select(
        "page_id", "payload"
    ).collect() == [(1, b"b")]
    assert write_warc(pages(spark, []), str(tmp_path / "none")).isEmpty()
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()


def test_round_trip_job_on_sample_data(spark, small):
    actual = collect_by_id(warc_round_trip(spark, small).drop("file_name"), "page_id")
    assert actual == expected_records(read_sample_texts(small, "pages", "html"))
