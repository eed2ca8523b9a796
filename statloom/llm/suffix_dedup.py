"""Deduplicate long byte substrings across documents using suffix sorting.

A single suffix array over the corpus would need one iteration per byte of the longest document, on one machine.
Instead, documents are split into short overlapping segments that can be indexed independently. A window's anchor
(minimizer) is the minimum hash of its substrings of about half its length, and a segment is a run of windows with
the same anchor. Identical windows have the same anchor, so their segments are shuffled to the same task, and
segments with a unique anchor can be skipped. Each task builds the Burrows-Wheeler transform and longest common
prefixes of its segments (see ``bwt``), where identical windows are adjacent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm import arrays
from statloom.llm.arrays import GOLDEN_RATIO_64, LOW_BYTE_MASKS, SPANS_TYPE, HashGroups
from statloom.llm.blocks import (
    COUNT_RESPONSES,
    TextBlocks,
    HashRangePartitioner,
    MessageSchema,
    unpack_corpus_counts,
)
from statloom.llm.bwt import sort_suffixes
from statloom.llm.corpus import get_texts_by_id, workspace
from statloom.runtime import limit
from statloom.sources.scratch import TempFolder

_REMOVED_SPAN_MESSAGES = MessageSchema(removed_start=np.uint32, removed_stop=np.uint32)
_SEGMENT_BATCH_SIZE = 200_000
_BATCH_BYTES = 1 << 15


def drop_repeated_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` window that also occurs in a document with a smaller id.

    Windows are matched against the original input and never span documents. Repetition within a single document
    does not cause removal. Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans``
    (maximal removed ranges, stop exclusive) and ``kept``, the remaining bytes. ``kept`` is binary because a span
    boundary may fall inside a multibyte character. The result reads a compressed copy of the texts from the shared
    folder, which is retained until the application ends.

    Nothing is removed from null or empty texts, or those shorter than ``min_bytes``. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Empty input returns no rows.

    A very long text is processed in full, using memory proportional to its length. Other columns are ignored
    regardless of name.
    """
    if min_bytes < 1:
        raise ValueError("A window needs at least one byte.")
    spark = docs.sparkSession
    windows = _WindowConfig(min_bytes, limit(spark, "windowRows"))
    output_folder = TempFolder(spark)
    with workspace(spark) as scratch:
        blocks = TextBlocks.of(get_texts_by_id(docs), output_folder)
        anchor_counts_df = scratch.stash(
            blocks.count_keys(
                lambda rows: windows.segments(rows).anchor, 2 / windows.reach
            )
        )
        estimated_segments = (
            anchor_counts_df.mapInArrow(windows.expected_segments, "n bigint")
            .agg(F.sum("n"))
            .first()[0]
        )
        partitioner = HashRangePartitioner.for_keys(
            docs, estimated_segments or 0, _SEGMENT_BATCH_SIZE
        )
        messages_df = blocks.meet(
            anchor_counts_df,
            partial(_route_segments, windows, partitioner),
            f"{windows.parcels.schema}, {_REMOVED_SPAN_MESSAGES.columns}",
        )
        removed_spans_df = output_folder.stash(
            partitioner.gather(
                messages_df,
                partial(_find_duplicate_spans, windows, scratch.folder),
                _REMOVED_SPAN_MESSAGES.schema,
            )
        )
    return blocks.meet(
        removed_spans_df,
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary",
    )


class _Segments(NamedTuple):
    """Runs of ``windows`` consecutive windows, each at byte offset ``start`` in a block's concatenated texts."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class _WindowConfig:
    """Segmentation settings for ``size``-byte windows. An anchor with more than ``crowd`` segments is a hot key."""

    size: int
    crowd: int

    @property
    def reach(self) -> int:
        """The number of possible anchor positions in a window, which is also the maximum windows per segment."""
        return min(self.size, self.size // 2 + 2, 32)

    @property
    def width(self) -> int:
        """The maximum segment length in bytes, rounded up to whole 64-bit words."""
        return (self.size + self.reach + 6) // 8 * 8

    @property
    def parcels(self) -> MessageSchema:
        """The message schema used to shuffle segments."""
        return MessageSchema(
            segment=(np.uint8, self.width),
            windows=np.uint8,
            doc_id=np.int64,
            start=np.uint32,
        )

    def segments(self, rows: pa.Table) -> _Segments:
        """Group all windows in a block into segments."""
        offsets, data = arrays.flatten_binary_array(rows["text"])
        window_counts = np.maximum(np.diff(offsets) - self.size + 1, 0)
        run_starts, anchors = self._anchor_changes(data)
        boundaries = np.sort(
            np.concatenate([run_starts, offsets, offsets[:-1] + window_counts]),
            kind="stable",
        )
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        starts = starts[sizes > 0]
        sizes = sizes[sizes > 0]
        in_document = (
            starts < (offsets[:-1] + window_counts)[arrays.locate(offsets, starts)]
        )
        runs = _Segments(
            arrays.mix64(anchors[arrays.locate(run_starts, starts[in_document])]),
            starts[in_document],
            sizes[in_document],
        )
        return _split(runs, np.full(len(runs.start), self.reach))

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and anchors of windows whose anchor differs from the previous window's."""
        word_view = arrays.sliding_uint64_view(np.pad(data, (0, 8)))
        anchor_bytes = self.size - self.reach + 1
        run_starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, len(data) - self.size + 1, _BATCH_BYTES):
            num_positions = (
                min(_BATCH_BYTES, len(data) - self.size + 1 - start) + self.reach - 1
            )
            words = word_view[start : start + num_positions + anchor_bytes].copy()
            hashes = np.zeros(num_positions, np.uint64)
            for offset in range(0, anchor_bytes, 8):
                hashes ^= hashes >> 32
                hashes += (
                    words[offset : offset + num_positions]
                    & LOW_BYTE_MASKS[min(anchor_bytes - offset, 8)]
                )
                hashes *= GOLDEN_RATIO_64
            covered = 1
            while shift := min(covered, self.reach - covered):
                hashes = np.minimum(hashes[:-shift], hashes[shift:])
                covered = covered + shift
            change_indices = np.flatnonzero(arrays.run_start_mask(hashes))
            run_starts.append(start + change_indices)
            anchors.append(hashes[change_indices])
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors)
        return (
            run_starts[arrays.run_start_mask(anchors)],
            anchors[arrays.run_start_mask(anchors)],
        )

    def expected_segments(
        self, count_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Estimate the number of segments to be shuffled from the anchor counts."""
        for batch in count_batches:
            counts = COUNT_RESPONSES.unpack(batch).count
            yield pa.record_batch(
                {
                    "n": [
                        int(
                            (counts > 1).sum()
                            + (counts > self.crowd).sum() * self.reach // 2
                        )
                    ]
                }
            )


def _split(segments: _Segments, most: np.ndarray) -> _Segments:
    """Split segment ``i`` into chunks of up to ``most[i]`` windows."""
    chunk_counts = -(-segments.windows // most)
    segment_ids = arrays.lengths_to_segment_ids(chunk_counts)
    chunk_offsets = arrays.concat_ranges(0, chunk_counts) * most[segment_ids]
    window_counts = np.minimum(
        segments.windows[segment_ids] - chunk_offsets, most[segment_ids]
    )
    return _Segments(
        segments.anchor[segment_ids],
        segments.start[segment_ids] + chunk_offsets,
        window_counts,
    )


def _hash_segments(segments: np.ndarray, windows: np.ndarray) -> np.ndarray:
    hashes = windows.astype(np.uint64)
    for column in segments.view(np.uint64).T:
        hashes = arrays.mix64(hashes + column)
    return hashes


def _find_first_occurrences(
    segments: np.ndarray, windows: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the index of each segment's first occurrence, or its own index on a hash collision."""
    groups = HashGroups(hashes)
    words = segments.view(np.uint64)
    first_indices = groups.spread(groups.firsts())
    return np.where(
        (words == words[first_indices]).all(axis=1)
        & (windows == windows[first_indices]),
        first_indices,
        np.arange(len(first_indices)),
    )


def _route_segments(
    windows: _WindowConfig,
    lanes: HashRangePartitioner,
    block: int,
    rows: pa.Table,
    mail: pa.Table,
) -> pa.Table:
    """Route a block's segments with non-unique anchors to the partitions that index them.

    Two measures limit partition skew. Identical segments are deduplicated within the block: only those from the
    earliest document are sent, and the rest are marked as removed. Windows with a hot anchor are sent
    individually, partitioned by their own hash.
    """
    offsets, data = arrays.flatten_binary_array(rows["text"])
    segment_view = sliding_window_view(np.pad(data, (0, windows.width)), windows.width)
    all_segments = windows.segments(rows)
    anchor_counts = unpack_corpus_counts(all_segments.anchor, mail)
    candidates = _Segments(*(column[anchor_counts > 1] for column in all_segments))
    max_windows = np.where(
        anchor_counts[anchor_counts > 1] > windows.crowd, 1, windows.reach
    )

    messages = []
    for batch in list(
        arrays.slice_by_size(-(-candidates.windows // max_windows), _SEGMENT_BATCH_SIZE)
    ) or [slice(0)]:
        anchor, start, window_counts = _split(
            _Segments(*(column[batch] for column in candidates)), max_windows[batch]
        )
        is_hot = np.repeat(
            max_windows[batch] == 1, -(-candidates.windows[batch] // max_windows[batch])
        )
        length = window_counts + windows.size - 1
        doc_id = np.asarray(rows["doc_id"])[arrays.locate(offsets, start)]
        segment = (
            segment_view[start] * np.tri(windows.width, dtype=np.uint8)[length - 1]
        )
        hashes = _hash_segments(segment, window_counts)
        in_first_doc = (
            doc_id == doc_id[_find_first_occurrences(segment, window_counts, hashes)]
        )
        fields = {
            "segment": segment[in_first_doc],
            "windows": window_counts[in_first_doc],
            "doc_id": doc_id[in_first_doc],
            "start": start[in_first_doc],
        }
        messages.append(
            windows.parcels.pack(
                block,
                lanes.of(np.where(is_hot, hashes, anchor)[in_first_doc]),
                **fields,
            )
        )
        removed_starts, removed_stops = arrays.merge_spans(
            start[~in_first_doc], (start + length)[~in_first_doc]
        )
        relay_partitions = np.full(len(removed_starts), block % lanes.count)
        messages.append(
            _REMOVED_SPAN_MESSAGES.pack(
                block,
                relay_partitions,
                removed_start=removed_starts,
                removed_stop=removed_stops,
            )
        )
    return pa.concat_tables(messages, promote_options="default")


def _trim_unique_windows(
    windows: _WindowConfig, segments: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Trim leading and trailing windows that cannot have a match from each distinct segment.

    Many segments share only their anchor, a common phrase. Two windows can match only if their first, middle and
    last eight bytes are equal. Returns the indices of the segments left non-empty, the offset of each one's first
    remaining window, and the remaining bytes and their lengths.
    """
    data = np.pad(segments.ravel(), (0, windows.width))
    segment_ids = arrays.lengths_to_segment_ids(window_counts)
    window_indices = arrays.concat_ranges(0, window_counts)
    word_view = arrays.sliding_uint64_view(data)
    positions = segment_ids * windows.width + window_indices
    mask = LOW_BYTE_MASKS[min(windows.size, 8)]
    fingerprints = np.zeros(len(positions), np.uint64)
    tail_offset = max(windows.size - 8, 0)
    for offset in (0, tail_offset // 2, tail_offset):
        fingerprints = arrays.mix64(
            fingerprints + (word_view[positions + offset] & mask)
        )
    groups = HashGroups(fingerprints)
    is_candidate = groups.spread(groups.sizes > 1)
    segment_ids = segment_ids[is_candidate]
    window_indices = window_indices[is_candidate]
    is_run_start = arrays.run_start_mask(segment_ids)
    remaining_ids = segment_ids[is_run_start]
    first_window = window_indices[is_run_start]
    last_window = window_indices[np.roll(is_run_start, -1)]
    trimmed = sliding_window_view(data, windows.width)[
        remaining_ids * windows.width + first_window
    ]
    return (
        remaining_ids,
        first_window,
        trimmed,
        last_window - first_window + windows.size,
    )


def _find_duplicate_spans(
    windows: _WindowConfig, folder: str, lane: int, parcels: pa.Table
) -> pa.Table:
    """Index a partition's distinct segments and emit, per block, the byte spans that occur in an earlier document."""
    received = windows.parcels.unpack(parcels)
    known_spans = _REMOVED_SPAN_MESSAGES.unpack(parcels)
    window_counts = received.windows.astype(np.int64)
    first_indices = _find_first_occurrences(
        received.segment, window_counts, _hash_segments(received.segment, window_counts)
    )
    distinct, inverse = np.unique(first_indices, return_inverse=True)
    segment_min_doc_id = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(segment_min_doc_id, inverse, received.doc_id)

    indexed_ids, trim_offsets, *trimmed = _trim_unique_windows(
        windows, received.segment[distinct], window_counts[distinct]
    )
    suffixes = sort_suffixes(*trimmed, windows.size, folder)
    segment_ids = indexed_ids[suffixes.string]
    window_indices = trim_offsets[suffixes.string] + suffixes.offset
    is_group_start = suffixes.common < windows.size
    group_min_doc_id = np.minimum.reduceat(
        segment_min_doc_id[segment_ids], np.flatnonzero(is_group_start)
    )
    window_offsets = arrays.lengths_to_offsets(window_counts[distinct])
    window_min_doc_id = np.repeat(segment_min_doc_id, window_counts[distinct])
    window_min_doc_id[window_offsets[segment_ids] + window_indices] = group_min_doc_id[
        np.cumsum(is_group_start) - 1
    ]

    # Each position packs the block id (high 32 bits) and byte offset (low 32 bits) into one integer.
    is_duplicate = window_min_doc_id[
        arrays.concat_ranges(window_offsets[inverse], window_counts)
    ] < np.repeat(received.doc_id, window_counts)
    positions = arrays.concat_ranges(
        received.sender.astype(np.int64) << 32 | received.start, window_counts
    )[is_duplicate]
    block_prefixes = known_spans.sender.astype(np.int64) << 32
    starts, stops = arrays.merge_spans(
        np.concatenate([positions, block_prefixes | known_spans.removed_start]),
        np.concatenate(
            [positions + windows.size, block_prefixes | known_spans.removed_stop]
        ),
    )
    return _REMOVED_SPAN_MESSAGES.pack(
        lane,
        starts >> 32,
        removed_start=starts & 0xFFFFFFFF,
        removed_stop=stops & 0xFFFFFFFF,
    )


def _remove_spans(_: int, rows: pa.Table, mail: pa.Table) -> pa.Table:
    offsets, data = arrays.flatten_binary_array(rows["text"])
    removed_spans = _REMOVED_SPAN_MESSAGES.unpack(mail)
    starts, stops = (
        endpoints.astype(np.int64)
        for endpoints in arrays.merge_spans(
            removed_spans.removed_start, removed_spans.removed_stop
        )
    )
    # A merged span may cross into the next document, so split at both span and document boundaries.
    boundaries = np.unique(np.concatenate([offsets, starts, stops]))
    range_starts = boundaries[:-1]
    range_sizes = np.diff(boundaries)
    is_removed = arrays.locate(starts, range_starts) > arrays.locate(
        stops, range_starts
    )
    row_indices = arrays.locate(offsets, range_starts)
    relative_starts = (range_starts - offsets[row_indices])[is_removed]
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(
        row_indices[is_removed], range_sizes[is_removed], len(rows)
    ).astype(np.int64)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": arrays.build_span_lists(
                n_bytes,
                row_indices[is_removed],
                relative_starts,
                relative_starts + range_sizes[is_removed],
            ),
            "kept": arrays.to_binary_array(
                arrays.lengths_to_offsets(n_bytes - n_removed),
                data[np.repeat(~is_removed, range_sizes)],
            ),
        }
    )
