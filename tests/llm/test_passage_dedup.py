"""Test compact windows and near-duplicate passage removal against brute-force implementations."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from statloom.llm.compact_windows import (
    build_compact_windows,
    build_signature_windows,
    sliding_jaccard,
)
from statloom.llm.jobs import passage_dedup
from statloom.llm.passage_dedup import PassageConfig, drop_repeated_passages
from statloom.session import session_settings
from tests.llm.support import (
    collect_by_id,
    covered,
    documents,
    apply_random_edits,
    ngrams,
    random_text,
    read_sample_texts,
    tokenize,
)


def reference_passage_dedup(texts: dict, threshold: float = 0.8) -> dict:
    """Return, per document, the word positions covered by near-duplicates of passages in earlier documents."""
    passages_by_shingle, result = defaultdict(set), {}
    for doc_id in sorted(texts):
        passages = [
            frozenset(passage)
            for passage in ngrams([*map(hash, ngrams(tokenize(texts[doc_id]), 5))], 46)
        ]
        result[doc_id] = set()
        for start, passage in enumerate(passages):
            overlap_counts = Counter(
                other
                for shingle in passage
                for other in passages_by_shingle.get(shingle, ())
            )
            if any(
                count / (len(passage) + len(other) - count) >= threshold
                for other, count in overlap_counts.items()
            ):
                result[doc_id].update(range(start, start + 50))
        for passage in passages:
            for shingle in passage:
                passages_by_shingle[shingle].add(passage)
    return result


def assert_matches_reference(actual: dict, texts: dict) -> None:
    expected = reference_passage_dedup(texts)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        words, removed = tokenize(texts[doc_id]), covered(row["spans"])
        assert removed == expected[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert tokenize(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert bool(row["source_ids"]) == bool(removed) and all(
            source_id < doc_id for source_id in row["source_ids"]
        )
    assert (
        sum(row["n_removed"] for row in actual.values())
        == sum(map(len, expected.values()))
        > 0
    )


def test_signature_windows_peak_memory_is_under_twice_input_size():
    tokens = np.random.default_rng(0).integers(1, 2**64, 300_000, dtype=np.uint64)
    width = 200
    multiplier = np.array([0x9E3779B97F4A7C15], np.uint64)
    tracemalloc.start()
    _, windows = build_signature_windows(
        tokens, np.array([0]), np.array([len(tokens)]), width, multiplier
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2 * tokens.nbytes

    min_positions = np.repeat(windows.least, windows.stop - windows.start)
    hashes = tokens * multiplier
    assert min_positions.tolist() == [
        i + hashes[i : i + width].argmin() for i in range(len(tokens) - width + 1)
    ]


@pytest.mark.parametrize("distinct", [1, 4, 10**6])
def test_windows_cover_each_passage_once_with_correct_min_hashes(distinct):
    rng = np.random.default_rng(distinct)
    tokens = rng.integers(1, 2**64, distinct, dtype=np.uint64)[
        rng.integers(0, distinct, 120)
    ]
    bounds = (np.array([0, 50, 55, 64]), np.array([48, 54, 62, 120]))
    width = 7
    passage_starts = [
        start
        for first, stop in zip(*bounds)
        for start in range(first, stop - width + 1)
    ]

    windows = build_compact_windows(tokens, *bounds, width)
    actual = [
        (start, min_position)
        for first, stop, min_position in zip(*windows)
        for start in range(first, stop)
    ]
    assert actual == [
        (start, start + tokens[start : start + width].argmin())
        for start in passage_starts
    ]

    multipliers = np.array([3, 2**63 + 11, 0x9E3779B97F4A7C15], dtype=np.uint64)
    keys, windows = build_signature_windows(tokens, *bounds, width, multipliers)
    keys = np.repeat(keys, windows.stop - windows.start)
    min_hashes = [
        tuple((tokens[start : start + width, None] * multipliers).min(axis=0))
        for start in passage_starts
    ]
    assert (
        len(set(keys))
        == len(set(min_hashes))
        == len(set(zip(keys, min_hashes, strict=True)))
    )


def test_sliding_jaccard_counts_repeated_tokens_once():
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 2**64, 9, dtype=np.uint64)[rng.integers(0, 9, 100)]
    left_starts = np.array([0, 3, 50])
    right_starts = np.array([40, 4, 50])
    counts = np.array([30, 1, 9])
    starts = [
        (a + offset, b + offset)
        for a, b, count in zip(left_starts, right_starts, counts)
        for offset in range(count)
    ]
    sets = [(set(tokens[a : a + 6]), set(tokens[b : b + 6])) for a, b in starts]
    assert sliding_jaccard(tokens, left_starts, right_starts, counts, 6).tolist() == [
        len(a & b) / len(a | b) for a, b in sets
    ]


def test_finds_exact_and_near_duplicate_passages(spark):
    rng = random.Random(2)
    quote = random_text(rng, 51)
    story = random_text(rng, 300)
    long_text = random_text(rng, 6000)
    texts = [
        None,
        "",
        "a few words",
        "a few words",
        "la " * 700,
        "la " * 60,
        long_text,
        random_text(rng, 80) * 2,
    ]
    texts += [
        " ".join(long_text.split()[start : start + 55])
        for start in (0, 490, 1020, 5945)
    ]
    texts += [
        f"{random_text(rng, rng.randrange(40))}. {quote.replace('k', 'K')}, {random_text(rng, 20)}"
        for _ in range(40)
    ]
    texts += [
        apply_random_edits(rng, story, edits) for edits in (0, 1, 2, 3, 4, 5, 6, 30)
    ]
    texts = dict(enumerate(texts))

    actual = collect_by_id(drop_repeated_passages(documents(spark, texts.items())))

    assert_matches_reference(actual, texts)
    assert [actual[doc_id]["n_removed"] for doc_id in range(13)] == [
        0,
        0,
        0,
        0,
        0,
        60,
        0,
        0,
        55,
        55,
        55,
        55,
        0,
    ]
    assert all(
        actual[doc_id]["n_removed"] >= 51 and 12 in actual[doc_id]["source_ids"]
        for doc_id in range(13, 52)
    )
    assert actual[6]["text"] == long_text


def test_finds_duplicates_when_first_candidate_is_below_threshold(spark):
    rng = random.Random(3)
    quotes = [random_text(rng, 50) for _ in range(30)]
    partial_matches = [
        " ".join(quote.split()[:42]) + " " + random_text(rng, 8) for quote in quotes
    ]
    docs = documents(spark, enumerate(partial_matches + quotes + quotes))

    def get_emptied_doc_ids(config: PassageConfig) -> set[int]:
        return set(
            collect_by_id(drop_repeated_passages(docs, config).where("text = ''"))
        )

    assert get_emptied_doc_ids(PassageConfig(signatures=1, min_hashes=1)) == set(
        range(60, 90)
    )


def test_finds_chained_near_duplicates(spark):
    rng, texts = random.Random(5), []
    # Synthetic chains: each text differs from the previous one by a single interior word.
    for chain in range(60):
        words = random_text(rng, 50).split()
        texts.append(" ".join(words))
        for position in (10, 20, 30):
            words[position] = f"edit{chain}x{position}"
            texts.append(" ".join(words))
    texts = dict(enumerate(texts))

    actual = collect_by_id(drop_repeated_passages(documents(spark, texts.items())))

    assert_matches_reference(actual, texts)
    assert all(
        row["source_ids"] == ([doc_id - 1] if doc_id % 4 else [])
        for doc_id, row in actual.items()
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"spark.statloom.windowRows": 100}],
    ids=["plain_joins", "hot_shingles_split"],
)
def test_finds_near_duplicates_among_template_variants(spark, limits):
    rng = random.Random(7)
    words = random_text(rng, 50).split()
    words[15] = words[35] = "slot{}"
    # Synthetic variants are near-duplicates only if they have the same value in a slot. None matches the first.
    slots = [
        ("a", "b"),
        *((rng.randrange(100), rng.randrange(100)) for _ in range(300)),
    ]
    texts = {
        doc_id: " ".join(words).format(*values) for doc_id, values in enumerate(slots)
    }

    with session_settings(spark, limits):
        assert_matches_reference(
            collect_by_id(drop_repeated_passages(documents(spark, texts.items()))),
            texts,
        )


def test_removes_duplicate_suffix_missing_from_first_occurrence(spark):
    rng = random.Random(8)
    quotes = [random_text(rng, 60) for _ in range(80)]
    extended = [f"{quote} {random_text(rng, 6)}" for quote in quotes]

    actual = collect_by_id(
        drop_repeated_passages(
            documents(spark, enumerate(quotes + extended + extended))
        )
    )

    assert [actual[doc_id]["n_removed"] for doc_id in range(160, 240)] == [66] * 80


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_repetitive_texts_match_reference_with_small_chunks_and_tiles(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr("statloom.llm.passage_join._HOLDERS_PER_TILE", 16)
    rng = random.Random(6)
    # Synthetic texts whose passages have between 1 and 46 distinct shingles.
    originals = [
        " ".join((random_text(rng, period).split() * 130)[:130])
        for period in (1, 3, 20, 41, 130)
    ]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(8))
        for _ in range(50)
    ]
    texts += [" ".join(rng.choices(["ka", "lo"], k=52)) for _ in range(150)]
    texts = dict(enumerate(texts, -20))

    config = PassageConfig(threshold=threshold, piece_passages=24)
    actual = collect_by_id(
        drop_repeated_passages(documents(spark, texts.items()), config)
    )

    assert {
        doc_id: covered(row["spans"]) for doc_id, row in actual.items()
    } == reference_passage_dedup(texts, threshold)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = random_text(random.Random(4), 60)
    actual = collect_by_id(
        drop_repeated_passages(
            documents(spark, [(None, text), (5, text), (5, text), (6, text), (6, "")])
        )
    )
    assert {doc_id: row["n_removed"] for doc_id, row in actual.items()} == {5: 0, 6: 60}
    assert drop_repeated_passages(documents(spark, [])).isEmpty()


def test_job_matches_reference_on_sample_data(spark, small):
    assert_matches_reference(
        collect_by_id(passage_dedup(spark, small)), read_sample_texts(small)
    )
