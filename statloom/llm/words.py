"""Vectorised word tokenisation and shingling for batches of texts.

A word is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. This rule can be
applied directly to UTF-8 bytes, so texts are never decoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    to_binary_array,
    sliding_uint64_view,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    mix64,
)

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# Separate texts with two spaces so that a phrase cannot match across a text boundary.
_TEXT_SEPARATOR = b"  "
# Pad the buffer so that reading a few machine words from the start of any word stays in bounds.
_PADDING = b" " * 24
# Process batches in chunks of this size so that the working arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 19


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def iter_chunk_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Yield slices of a batch, each covering about 512 KiB of text or a single longer text."""
    return slice_by_size(np.asarray(pc.binary_length(texts)), _CHUNK_BYTES)


def map_texts(
    func: Callable[..., pa.Array],
    data_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func(binary_texts, *extra_cols)`` as an Arrow UDF, processing each batch in chunks."""

    def apply_in_chunks(*arrays):
        chunks = list(iter_chunk_slices(arrays[0])) or [slice(0)]
        return pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_chunks, data_type)(encode_utf8(text), *extra_cols)


def word_count(text: Column | str) -> Column:
    """Count the words in each text, returning 0 for null."""
    return map_texts(
        lambda texts: pa.array(TokenisedTexts(texts).counts), "bigint", text
    )


class TokenisedTexts:
    """A batch of binary texts split into words, which are indexed consecutively across the batch.

    ``data`` holds the lower-cased, space-separated texts, with every non-word byte replaced by a space. Word i is
    ``data[starts[i]:stops[i]]``. Text j begins at byte ``origins[j]`` and has ``counts[j]`` words, starting at word
    index ``offsets[j]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data = np.frombuffer(
            _TEXT_SEPARATOR.join([b"", *texts.to_pylist(), _PADDING]).translate(
                _NORMALISATION_TABLE
            ),
            np.uint8,
        )
        is_word_byte = self.data != _SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.stops = self._edges[0::2], self._edges[1::2]
        self.origins = lengths_to_offsets(
            np.asarray(pc.binary_length(texts)) + len(_TEXT_SEPARATOR)
        ) + len(_TEXT_SEPARATOR)
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.offsets)

    def spelling(self, indices: np.ndarray) -> pa.Array:
        """Return the normalised bytes of the words at the given indices."""
        return to_binary_array(np.append(self._edges, len(self.data)), self.data).take(
            2 * indices
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.stops - self.starts
        values = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, tail_counts)
        block_idx = concat_ranges(1, tail_counts)
        tails = (
            uint64_view[self.starts[word_idx] + 8 * block_idx]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
        )
        values[long_words] += np.add.reduceat(
            mix64(tails + block_idx.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return mix64(values)

    def shingle_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of every ``width``-word shingle that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and the shingle count per text.

        A text with fewer than ``width`` words produces one shingle, or none if it has no words.
        """
        word_hashes = self.hashes()
        shingle_hashes = rolling_hashes(word_hashes, width)
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < width))
        shingle_hashes[self.offsets[short_texts]] = span_hashes(
            word_hashes, self.offsets[short_texts], self.counts[short_texts]
        )
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return (
            shingle_hashes[concat_ranges(self.offsets[:-1], shingle_counts)],
            shingle_counts,
        )


def rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each word, ignoring text boundaries."""
    hashes = word_hashes.copy()
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes[:-offset] += word_hashes[offset:]
    return hashes


def span_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length word spans with the same scheme as ``rolling_hashes``. Lengths must be at least 1."""
    hashes = word_hashes[starts]
    for offset in range(1, lengths.max(initial=0)):
        active_spans = np.flatnonzero(lengths > offset)
        hashes[active_spans] = (
            hashes[active_spans] * GOLDEN_RATIO_64
            + word_hashes[starts[active_spans] + offset]
        )
    return hashes
