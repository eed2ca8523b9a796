"""Test exact deduplication against a reference that groups by whitespace-normalised text."""

from __future__ import annotations

import random
import re

import pytest

from statloom.llm.corpus import get_texts_by_id
from statloom.llm.exact_dedup import PRIMES, find_exact_duplicates, compute_fingerprints
from statloom.llm.jobs import exact_dedup
from statloom.plans.equivalent_sql import load_equivalent_sql
from tests.llm.support import collect_by_id, documents, random_text
from tests.support import assert_same_rows, run_sql

LONG_TEXT = random_text(random.Random(6), 20_000)
TEXTS = dict(
    enumerate(
        [
            None,
            "",
            " ",
            "\t\r\n",
            "a b",
            "a \n\v\f b",
            "a b ",
            " a b",
            "a\u00a0b",
            "A b",
            "b a",
            "\0",
            "\0\0",
            "é  é",
        ]
        + [
            "é é",
            LONG_TEXT,
            LONG_TEXT.replace(" ", " \n "),
            LONG_TEXT[:-1] + "#",
            "#" + LONG_TEXT[1:],
            LONG_TEXT[:-1] + "#",
        ]
        + ["popular"] * 150,
        start=-3,
    )
)


def reference_exact_dedup(texts: dict) -> dict:
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    return {
        doc_id: {
            "keep_id": min(group),
            "group_size": len(group),
            "kept": doc_id == min(group),
        }
        for group in groups.values()
        for doc_id in group
    }


@pytest.mark.parametrize(
    "primes", [PRIMES, (3,)], ids=["real_fingerprints", "colliding_fingerprints"]
)
def test_duplicate_groups_match_reference(spark, primes):
    assert collect_by_id(
        find_exact_duplicates(documents(spark, TEXTS.items()), 5000, primes)
    ) == reference_exact_dedup(TEXTS)


def test_fingerprints_do_not_depend_on_chunk_size(spark):
    texts_df = get_texts_by_id(documents(spark, TEXTS.items()))
    unchunked = collect_by_id(compute_fingerprints(texts_df, 1 << 20))
    assert collect_by_id(compute_fingerprints(texts_df, 97)) == unchunked
    assert len({str(row) for row in unchunked.values()}) == sum(
        row["kept"] for row in reference_exact_dedup(TEXTS).values()
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, both_plans):
    rows = [
        (None, "b"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (2, "b"),
        (3, "a"),
        *((doc_id, "c") for doc_id in range(4, 30)),
    ]
    assert collect_by_id(
        find_exact_duplicates(documents(spark, rows))
    ) == reference_exact_dedup(dict(rows[1:]))
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_equivalent_sql(spark, medium):
    assert_same_rows(
        exact_dedup(spark, medium), run_sql(load_equivalent_sql(exact_dedup), medium)
    )
