"""Test the Jaccard self-join against a brute-force all-pairs reference."""

from __future__ import annotations

import logging
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from statloom.llm.jaccard import Forest, Similarity, near_duplicates, verification
from statloom.llm.jaccard.verification import verify
from statloom.llm.jobs import jaccard_join
from statloom.sources.scratch import TempFolder
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    ngrams,
    random_text,
    read_sample_texts,
    tokenize,
)


def reference_jaccard_dedup(
    texts: dict, width: int = 5, threshold: float = 0.8
) -> dict:
    words_by_id = {doc_id: tokenize(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(map(hash, ngrams(words, min(width, len(words)))))
        for doc_id, words in words_by_id.items()
        if words
    }
    link_counts = Counter()
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size / max_size >= threshold
            and len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
            >= threshold
        ):
            link_counts.update((a, b))
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return {
        doc_id: {
            "class_id": min(members),
            "class_size": len(members),
            "n_links": link_counts[doc_id],
            "kept": min(members) == doc_id,
        }
        for doc_id, members in components.items()
    }


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(5)
    base_text = random_text(rng, 160)
    shared_prefix = random_text(rng, 70)
    long_text = random_text(rng, 30_000)
    corpus = [
        None,
        None,
        "",
        "?!",
        "?!",
        "Two words",
        "two, WORDS",
        "two words more",
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    # Eight shingles that are a subset of ten: the Jaccard similarity is exactly at the threshold.
    corpus += [
        "a b c d e f g h i j k l",
        "a b c d e f g h i j k l m n",
        "a b c d e f g h i j k l x y z",
    ]
    corpus += [base_text] * 30 + [
        apply_random_edits(rng, base_text, 1 + i % 5) for i in range(120)
    ]
    prefixed_texts = [f"{shared_prefix} {random_text(rng, 14)}" for _ in range(100)]
    corpus += prefixed_texts + [
        apply_random_edits(rng, text, 1) for text in prefixed_texts[:30]
    ]
    for _ in range(25):
        corpus.append(apply_random_edits(rng, corpus[-1], 1))
    return dict(zip(rng.sample(range(-999, 999), len(corpus)), corpus))


@pytest.mark.parametrize(
    "tile_rows", [768, 6], ids=["whole_clusters", "split_and_tiled"]
)
def test_components_and_link_counts_match_reference(spark, texts, tile_rows):
    result_df = near_duplicates(
        documents(spark, texts.items()), Similarity(tile_rows=tile_rows)
    )
    assert collect_by_id(result_df) == reference_jaccard_dedup(texts)


def test_components_are_unchanged_without_link_counts(spark, texts):
    result_df = near_duplicates(
        documents(spark, texts.items()), Similarity(tile_rows=12), count_links=False
    )
    expected = reference_jaccard_dedup(texts)
    for row in expected.values():
        del row["n_links"]
    assert collect_by_id(result_df) == expected


def test_tile_input_rows_scale_linearly_with_loose_cluster_size(spark, monkeypatch):
    rng = random.Random(9)
    compare_tiles = verification._compare_tiles
    row_counts = Counter()
    base_text = random_text(rng, 150)

    def compare_tiles_spy(similarity, tiles_df):
        row_counts[size] += tiles_df.count()
        return compare_tiles(similarity, tiles_df)

    monkeypatch.setattr(verification, "_compare_tiles", compare_tiles_spy)
    for size in (3_000, 6_000):
        members_df = documents(
            spark,
            [(doc_id, apply_random_edits(rng, base_text, 2)) for doc_id in range(size)],
        )
        members_df = members_df.selectExpr(
            "7L AS cluster", "doc_id", "1L AS copies", "binary(text) AS text"
        )
        with TempFolder(spark) as temp_folder:
            assert (
                verify(Similarity(), members_df, temp_folder, count_links=False)
                .select("doc_id")
                .distinct()
                .count()
                == size
            )
    assert row_counts[6_000] <= 2.2 * row_counts[3_000] <= 2.2 * 3.1 * 3_000


def test_prefixes_shorten_until_target_recall_is_reached(spark, texts, caplog):
    caplog.set_level(logging.INFO, "statloom.llm.jaccard")
    result_df = near_duplicates(
        documents(spark, texts.items()), Similarity(2, 0.6), Forest(depth=24)
    )
    assert collect_by_id(result_df) == reference_jaccard_dedup(texts, 2, 0.6)
    (initial_length, initial_recall), *_, (final_length, final_recall) = (
        record.args for record in caplog.records if "recall" in record.msg
    )
    assert (
        initial_length == 24 > final_length
        and initial_recall < 0.9
        and final_recall >= Forest().recall
    )


@pytest.mark.parametrize("most_edits", [1, 9], ids=["only_a_core", "core_and_rim"])
def test_close_variants_are_linked_without_pairwise_comparison(spark, most_edits):
    rng = random.Random(8)
    base_text = random_text(rng, 300)
    variants = {
        doc_id: apply_random_edits(rng, base_text, 1 + doc_id % most_edits)
        for doc_id in range(180)
    }
    members_df = documents(spark, variants.items()).selectExpr(
        "7L AS cluster",
        "doc_id",
        "if(doc_id = 0, 3L, 1L) AS copies",
        "binary(text) AS text",
    )
    with TempFolder(spark) as temp_folder:
        rows = verify(Similarity(tile_rows=20), members_df, temp_folder).collect()

    link_counts = Counter({0: 2})
    for row in rows:
        link_counts[row.doc_id] += row.links
    expected = reference_jaccard_dedup(variants | dict.fromkeys((-1, -2), variants[0]))
    assert link_counts == Counter(
        {doc_id: expected[doc_id]["n_links"] for doc_id in variants}
    )
    core_ids = {row.doc_id for row in rows if row.histogram is None}
    assert core_ids >= set(range(0, 180, most_edits))
    assert (len(rows) == len(core_ids) == 180) == (most_edits == 1)


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(trees=2).prefix_for(np.array([0.5]), np.ones(1))


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [(None, "b"), (1, "a"), (1, "b"), (2, "b"), (2, "b"), (3, "a")]
    assert collect_by_id(
        near_duplicates(documents(spark, rows))
    ) == reference_jaccard_dedup({1: "b", 2: "b", 3: "a"})
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_on_sample_data(spark, medium):
    assert collect_by_id(jaccard_join(spark, medium)) == reference_jaccard_dedup(
        read_sample_texts(medium)
    )
