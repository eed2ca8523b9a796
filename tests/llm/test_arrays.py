"""Test the array helpers and the tokenizer against pure-Python references."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import arrays
from statloom.llm.words import TokenisedTexts
from tests.llm.support import ngrams, positions_to_spans, tokenize

many = settings(max_examples=200)


@many
@given(st.lists(st.text(alphabet="aAbZ9 \n_é\x00-É中", max_size=60), max_size=6))
def test_words_and_shingles_map_one_to_one_to_hashes(texts):
    tokenised = TokenisedTexts(pa.array([text.encode() for text in texts], pa.binary()))
    expected = [tokenize(text) for text in texts]
    flat_words = [word.encode() for words in expected for word in words]
    assert tokenised.counts.tolist() == [len(words) for words in expected]
    assert tokenised.spelling(np.arange(len(flat_words))).to_pylist() == flat_words

    shingles = [
        shingle
        for words in expected
        if words
        for shingle in ngrams(words, min(3, len(words)))
    ]
    for values, hashes in (
        (flat_words, tokenised.hashes()),
        (shingles, tokenised.shingles(3)[0]),
    ):
        assert (
            len(set(values))
            == len(set(hashes))
            == len(set(zip(values, hashes, strict=True)))
        )


@many
@given(
    st.lists(st.sampled_from([0, 1, 2, 3, 2**63, 2**63 + 1, 2**64 - 1]), max_size=40)
)
def test_hash_sort_is_stable_when_only_low_bits_differ(values):
    hashes = np.array(values, dtype=np.uint64)
    assert arrays.argsort_hashes(hashes).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    groups = arrays.HashGroups(hashes)
    assert groups.spread(groups.sizes).tolist() == [
        values.count(value) for value in values
    ]


@many
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 9), st.integers(1, 3)), max_size=12
    )
)
def test_spans_merge_within_rows_but_not_across_them(spans):
    rows, starts, sizes = np.array(spans, dtype=np.int64).reshape(-1, 3).T
    positions_by_row = [
        {
            start + offset
            for span_row, start, size in spans
            if span_row == row
            for offset in range(size)
        }
        for row in range(3)
    ]
    assert arrays.build_span_lists(
        np.full(3, 12), rows, starts, starts + sizes
    ).to_pylist() == [positions_to_spans(row) for row in positions_by_row]
