"""Test suffix sorting and substring deduplication against brute-force implementations."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from statloom.llm.bwt import sort_suffixes
from statloom.llm.jobs import suffix_array_dedup
from statloom.llm.suffix_dedup import drop_repeated_substrings
from statloom.session import session_settings
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    random_text,
    positions_to_spans,
    read_sample_texts,
)


def reference_suffix_dedup(texts: dict, size: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[start : start + size] for start in range(len(data) - size + 1)]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(size)
        }
        seen.update(windows)
        kept_bytes = bytes(byte for i, byte in enumerate(data) if i not in removed)
        result[doc_id] = {
            "n_bytes": len(data),
            "n_removed": len(removed),
            "spans": positions_to_spans(removed),
            "kept": kept_bytes,
        }
    return result


@pytest.mark.parametrize(
    "symbols, width, shortest",
    [(1, 9, 0), (2, 12, 0), (4, 20, 7), (256, 6, 1), (1, 300, 280)],
)
@pytest.mark.parametrize("chunk_cells", [61, 1 << 17])
def test_returns_sorted_suffixes_with_lcp_lengths(
    tmp_path, symbols, width, shortest, chunk_cells
):
    rng = np.random.default_rng(symbols)
    strings = (rng.integers(0, symbols, (600 // width, width)) * 255 % 256).astype(
        np.uint8
    )
    lengths = np.append(rng.integers(0, width + 1, len(strings) - 2), [width, width])
    all_suffixes = sorted(
        bytes(row[start:size])
        for row, size in zip(strings, lengths)
        for start in range(size + 1)
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *all_suffixes], all_suffixes)
    ]

    actual = sort_suffixes(strings, lengths, shortest, str(tmp_path), chunk_cells)

    actual_suffixes = [
        bytes(strings[row, start : lengths[row]])
        for row, start in zip(actual.string, actual.offset)
    ]
    assert list(zip(actual_suffixes, actual.common)) == [
        pair for pair in zip(all_suffixes, lcp_lengths) if len(pair[0]) >= shortest
    ]
    assert len(set(zip(actual.string, actual.offset))) == len(actual_suffixes)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("size, crowd", [(50, 100_000), (50, 3), (7, 20), (1, 100_000)])
def test_removes_exactly_the_substrings_seen_in_earlier_documents(spark, size, crowd):
    rng = random.Random(1)
    banner = random_text(rng, 30)
    story = random_text(rng, 200)
    long_text = random_text(rng, 12_000)
    texts = [
        None,
        "",
        "short",
        "x" * 49,
        "x" * 50,
        "x" * 5000,
        "ab" * 40,
        "ba" * 40,
        "\0" * 70,
        "\0" * 51,
        long_text,
    ]
    texts += [
        story + story,
        long_text[40_000:70_000],
        "é" * 30,
        "©" + "é" * 30,
        banner[:30],
        banner[30:60],
        banner[:60],
    ]
    texts += [
        f"{random_text(rng, 9)} {banner} {random_text(rng, 9)}" for _ in range(150)
    ]
    texts += [apply_random_edits(rng, story, edits % 9) for edits in range(90)]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with session_settings(spark, {"spark.statloom.windowRows": crowd}):
        assert collect_by_id(
            drop_repeated_substrings(documents(spark, texts.items()), size)
        ) == reference_suffix_dedup(texts, size)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [
        (None, "a" * 60),
        (1, "a" * 60),
        (1, "b" * 60),
        (2, "b" * 60),
        (2, "b" * 60),
        (3, "a" * 60),
    ]
    expected = reference_suffix_dedup({1: "b" * 60, 2: "b" * 60, 3: "a" * 60}, 50)
    assert collect_by_id(drop_repeated_substrings(documents(spark, rows))) == expected
    assert drop_repeated_substrings(documents(spark, [])).isEmpty()


def test_job_reports_sha256_of_deduplicated_bytes(spark, small):
    expected = reference_suffix_dedup(read_sample_texts(small), 50)
    for row in expected.values():
        row.update(
            n_spans=len(row.pop("spans")),
            kept_sha256=hashlib.sha256(row.pop("kept")).hexdigest(),
        )
    assert collect_by_id(suffix_array_dedup(spark, small)) == expected
