"""Test benchmark overlap detection against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from statloom.frames import create_local_df
from statloom.llm.corpus import BENCHMARK, DOCUMENTS
from statloom.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlap,
    drop_contaminated,
)
from statloom.llm.jobs import benchmark_decontamination
from statloom.llm.sieve import BloomFilter
from statloom.plans.equivalent_sql import load_equivalent_sql
from statloom.session import session_settings
from tests.conftest import TINY_LIMITS
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    ngrams,
    random_text,
    positions_to_spans,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, run_sql, write_table

rng = random.Random(7)
QUESTIONS = [random_text(rng, n_words) for n_words in (9, 10, 11, 25, 40)]
ITEMS = [
    *enumerate(QUESTIONS),
    (10, QUESTIONS[3]),
    (10, QUESTIONS[3]),
    (11, "Solo"),
    (12, "two words"),
    (13, None),
]
ITEMS += [
    (14, "?"),
    (None, "an item without any id"),
    (15, "0 " * 30),
    (2, "the id two once more"),
]
TEXTS = [
    None,
    "",
    "solo",
    "two",
    "words and SOLO, two-words",
    "soloist",
    "0 " * 9,
    "0 " * 50,
    QUESTIONS[1][:-1],
]
TEXTS += [
    "An item without any ID; the id two once more",
    f"{random_text(rng, 3000)} {' '.join(QUESTIONS)}",
]
TEXTS += [
    " ".join(QUESTIONS[1].split()[word_slice])
    for word_slice in (slice(5), slice(5, None))
] * 8
TEXTS += [
    f"{random_text(rng, n_edits)} {apply_random_edits(rng, question, n_edits)}"
    for question in QUESTIONS
    for n_edits in range(4)
]


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def reference_contamination(text: str | None, config: OverlapConfig) -> dict:
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    shingles = {
        width: ngrams(words, width) for width in range(1, config.shingle_words + 1)
    }
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in ITEMS
        if tokenize(item_text)
    ):
        for window in set(
            ngrams(item_words, min(len(item_words), config.window_words))
        ):
            width = min(len(window), config.shingle_words)
            window_shingles = ngrams(list(window), width)
            for start in range(len(words) - len(window) + 1):
                n_matches = sum(
                    shingles[width][start + offset] == shingle
                    for offset, shingle in enumerate(window_shingles)
                )
                if n_matches >= math.ceil(config.containment * len(window_shingles)):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add("" if item_id is None else str(item_id))
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "spans": positions_to_spans(hit_positions),
        "item_ids": sorted(item_ids),
    }


@pytest.mark.parametrize(
    "overlap, limits",
    [
        (OverlapConfig(), {}),
        (OverlapConfig(), TINY_LIMITS),
        (OverlapConfig(13, 2, 0.5), {}),
    ],
    ids=["broadcast_index", "salted_shuffle", "partial_containment"],
)
def test_finds_every_occurrence(spark, overlap, limits):
    docs_df = documents(spark, enumerate(TEXTS))
    benchmark_df = benchmark(spark, ITEMS)
    expected = {
        doc_id: reference_contamination(text, overlap)
        for doc_id, text in enumerate(TEXTS)
    }
    clean_ids = [doc_id for doc_id, row in expected.items() if not row["n_hit"]]
    with session_settings(spark, limits):
        assert (
            collect_by_id(find_benchmark_overlap(docs_df, benchmark_df, overlap))
            == expected
        )
        assert_same_rows(
            drop_contaminated(docs_df, benchmark_df, overlap),
            docs_df.where(docs_df.doc_id.isin(clean_ids)),
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(3).integers(0, 1 << 64, 200_000, dtype=np.uint64)
    bloom_filter = BloomFilter(
        create_local_df(
            spark, zip(hashes[:40_000].view(np.int64).tolist()), "shingle bigint"
        )
    )
    matched_indices = bloom_filter.passing(hashes)
    assert (
        matched_indices[:40_000].tolist() == list(range(40_000))
        and len(matched_indices) < 40_100
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = documents(
        spark, [(None, "solo"), (1, "a solo"), (1, "a solo"), (1, "no")]
    )
    benchmark_df = benchmark(spark, ITEMS)
    result_df = find_benchmark_overlap(docs_df, benchmark_df)
    assert_same_rows(
        result_df.select("doc_id", "n_hit"), [(None, 1), (1, 1), (1, 1), (1, 0)]
    )
    assert (
        find_benchmark_overlap(docs_df, benchmark(spark, []))
        .where("n_hit = 0 AND n_words > 0")
        .count()
        == 4
    )
    assert find_benchmark_overlap(documents(spark, []), benchmark_df).isEmpty()


def test_job_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    write_table(
        tmp_path, DOCUMENTS, [{"doc_id": 1, "text": "Solo, two words"}, {"doc_id": 2}]
    )
    write_table(
        tmp_path,
        BENCHMARK,
        [{"item_id": 9, "text": "solo"}, {"item_id": 10, "text": "two words"}],
    )
    digests = [hashlib.sha256(joined_ids).hexdigest() for joined_ids in (b"10,9", b"")]
    expected = [(1, 3, 3, 2, digests[0], True), (2, 0, 0, 0, digests[1], False)]
    assert_same_rows(benchmark_decontamination(spark, str(tmp_path)), expected)


def test_job_matches_equivalent_sql(spark, medium):
    expected = run_sql(load_equivalent_sql(benchmark_decontamination), medium)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_decontamination(spark, medium), expected)
