"""Exact, prefix-filtered similarity join of open (not fully removed) passages with all passages of earlier documents.

With shingles sorted by ascending frequency, two similar passages must share a shingle in their prefixes, the first few
shingles of each. A shingle that is unique to one document cannot match, which prunes most of the corpus. In the
remaining segments, each open passage probes the distinct earlier postings of its prefix shingles, tier by tier, until
it finds a match or runs out of candidates. When a passage has many variants, nearly all match in the first tiers.
Posting lists that are too large for one task are ranked by range and joined on salted keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm import arrays
from statloom.llm.arrays import GOLDEN_RATIO_64, SPANS_TYPE, HashGroups, HashSet
from statloom.llm.blocks import TextBlocks, HashRangePartitioner, MessageSchema
from statloom.llm.salting import SkewedKeySalts
from statloom.llm.words import TokenisedTexts, rolling_hashes, iter_chunk_slices
from statloom.operators.groups import PRECEDING_COUNT_COL, GroupedTable
from statloom.sources.scratch import TempFolder

if TYPE_CHECKING:
    from statloom.llm.passage_dedup import PassageConfig

BYTES_PER_WORD = 6
_SEGMENT_KEY = ["doc_id", "word"]
_SEGMENT_SCHEMA = (
    "block int, doc_id bigint, piece int, word bigint, text binary, level binary"
)
_INDEX_SCHEMA = "key bigint, block int, doc_id bigint, word bigint, content bigint, size int, reach int, open_reach int"
_SHINGLE_COUNT_MESSAGES = MessageSchema(key=np.uint32, count=np.uint16)
_FREQUENCY_LEVEL_MESSAGES = MessageSchema(level=np.uint8)
# A shingle's frequency level (the log of its chunk count) is packed above this many bits of its hash.
_HASH_BITS = 58
_PADDING_TOKEN = np.uint64(2**64 - 1)
# Rank boundaries of the tiers in which a shingle's postings are probed. The last tier takes all remaining postings.
_TIER_BOUNDS = 0, 2, 32, float("inf")
_HOLDERS_PER_TILE = 2048
_PAIR_BATCH_SIZE = 1 << 16
# Each word starts a passage whose shingle set takes hundreds of bytes. A batch of this size fits in the CPU cache.
_WORD_BATCH_SIZE = 1 << 13
_ROUNDING_TOLERANCE = 1e-9


def find_remaining_duplicates(
    pieces: TextBlocks, removed: DataFrame, passages: PassageConfig, scratch: TempFolder
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``doc_id``, ``spans`` and ``source_ids`` covering all duplicate words not in ``removed``.

    ``removed`` holds word ``spans`` keyed by ``doc_id`` and ``piece``. A passage is open unless they fully cover it.
    """
    removed_spans = removed.groupBy("doc_id", "piece").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )
    segments = _find_candidate_segments(pieces, passages, scratch).join(
        removed_spans, ["doc_id", "piece"], "left"
    )
    probes = segments = scratch.stash(
        segments.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS_TYPE)))
    )
    index = scratch.stash(segments.mapInArrow(partial(_index, passages), _INDEX_SCHEMA))
    salts = SkewedKeySalts(index.groupBy("key").count(), scratch)
    postings = scratch.stash(_rank_postings(index, salts))
    for lower_rank, upper_rank in pairwise(_TIER_BOUNDS):
        remaining_postings = postings.where(F.col("rank") > lower_rank)
        bounds = remaining_postings.groupBy("key").agg(
            F.min("doc_id").alias("first"), F.min("size").alias("least")
        )
        probe_keys = salts.join(index.where("open_reach > 0"), bounds).where(
            "first < doc_id AND least <= open_reach"
        )
        probe_keys = scratch.stash(
            probe_keys.select("key", "block", *_SEGMENT_KEY, "size", "open_reach")
        )
        if probe_keys.isEmpty():
            return
        probes = scratch.stash(probes.join(probe_keys, _SEGMENT_KEY, "semi"))
        required_segments = scratch.stash(
            _find_required_segments(
                probe_keys, remaining_postings.where(F.col("rank") <= upper_rank), salts
            )
        )
        matches = scratch.stash(
            _compare_segments(probes, required_segments, segments, passages)
        )
        yield matches.select("doc_id", F.col("new").alias("spans"), "source_ids")
        spans = F.expr("concat(spans, coalesce(new, array()))")
        probes = (
            probes.join(matches, _SEGMENT_KEY, "left")
            .withColumn("spans", spans)
            .select(*segments.columns)
        )
        index = probes.mapInArrow(partial(_index, passages), _INDEX_SCHEMA)


def _find_candidate_segments(
    pieces: TextBlocks, passages: PassageConfig, scratch: TempFolder
) -> DataFrame:
    """Return the chunk segments that may match another document. ``word`` is a segment's offset in its document."""
    partitioner = HashRangePartitioner.for_keys(
        pieces.table, pieces.n_bytes / BYTES_PER_WORD
    )
    counts = pieces.map(
        partial(_count_shingles, passages, partitioner), _SHINGLE_COUNT_MESSAGES.schema
    )
    levels = scratch.stash(
        partitioner.gather(
            counts, _aggregate_shingle_counts, _FREQUENCY_LEVEL_MESSAGES.schema
        )
    )
    return pieces.meet(levels, partial(_extract_segments, passages), _SEGMENT_SCHEMA)


def _tokens(words: TokenisedTexts, passages: PassageConfig) -> np.ndarray:
    return arrays.mix64(rolling_hashes(words.hashes(), passages.shingle_words))


def _count_shingles(
    passages: PassageConfig, lanes: HashRangePartitioner, block: int, pieces: pa.Table
) -> pa.Table:
    """Count the chunks in a block that contain each shingle. Shingles in an overlap count toward the earlier chunk."""
    words = TokenisedTexts(pieces["text"])
    positions = words.shingle_starts(passages.shingle_words)
    groups = HashGroups(_tokens(words, passages)[positions])
    overlap_ends = words.offsets[:-1] + (np.asarray(pieces["piece"]) > 0) * (
        2 * passages.width - 2
    )
    positions = positions[groups.order]
    row = arrays.lengths_to_segment_ids(words.counts)[positions]
    is_past_overlap = positions >= overlap_ends[row]
    shingle_ids = arrays.lengths_to_segment_ids(groups.sizes)[is_past_overlap]
    count = np.bincount(
        shingle_ids[arrays.run_start_mask(shingle_ids, row[is_past_overlap])],
        minlength=len(groups.keys),
    )
    # Shuffle only 32 bits of each hash. Collisions within a partition only inflate counts, so no match is pruned.
    return _SHINGLE_COUNT_MESSAGES.pack(
        block, lanes.of(groups.keys), key=groups.keys, count=count.clip(max=0xFFFF)
    )


def _aggregate_shingle_counts(lane: int, parcels: pa.Table) -> pa.Table:
    partial_counts = _SHINGLE_COUNT_MESSAGES.unpack(parcels)
    groups = HashGroups(partial_counts.key.astype(np.uint64) << 32)
    level = np.ceil(
        np.log2(groups.reduce(np.add, partial_counts.count.astype(np.int64)))
    ).astype(np.uint8)
    return _FREQUENCY_LEVEL_MESSAGES.pack(
        lane, partial_counts.sender, level=groups.spread(level)
    )


def _extract_segments(
    passages: PassageConfig, _: int, pieces: pa.Table, mail: pa.Table
) -> pa.Table:
    words = TokenisedTexts(pieces["text"])
    width = passages.width
    positions = words.shingle_starts(passages.shingle_words)
    groups = HashGroups(_tokens(words, passages)[positions])
    group_levels = _FREQUENCY_LEVEL_MESSAGES.unpack(mail).level
    level, is_unshared = np.zeros((2, len(words.starts)), np.uint8)
    level[positions], is_unshared[positions[groups.firsts()]] = (
        groups.spread(group_levels),
        group_levels == 0,
    )

    starts = arrays.concat_ranges(
        words.offsets[:-1],
        np.minimum(words.counts - passages.words + 1, passages.piece_passages),
    )
    unshared_cumsum = arrays.lengths_to_offsets(is_unshared)
    starts = starts[
        unshared_cumsum[starts + width] - unshared_cumsum[starts]
        < _prefix_length(passages)
    ]
    first_word, last_word = arrays.merge_spans(starts, starts + passages.words - 1)
    row = arrays.locate(words.offsets, first_word)
    counts = last_word - first_word + 1
    text = [
        words.data[start:stop].tobytes()
        for start, stop in zip(words.starts[first_word], words.stops[last_word])
    ]
    chunk_starts = (
        np.asarray(pieces["piece"]).astype(np.int64) * passages.piece_passages
    )
    return pa.table(
        {
            **{name: pieces[name].take(row) for name in ("block", "doc_id", "piece")},
            "word": first_word + (chunk_starts - words.offsets[:-1])[row],
            "text": pa.array(text, pa.binary()),
            "level": arrays.to_binary_array(
                arrays.lengths_to_offsets(counts),
                level[arrays.concat_ranges(first_word, counts)],
            ),
        }
    )


def _prefix_length(passages: PassageConfig) -> int:
    return min(
        int((1 - passages.threshold) * passages.width + _ROUNDING_TOLERANCE) + 1,
        passages.width,
    )


class _PrefixIndex:
    """Sorted shingle ``sets`` for the passages in a batch of segments, with one index entry per prefix shingle.

    Entry i is shingle ``key[i]`` of ``passage[i]``. If it is the first shingle two passages share, they can only meet
    the threshold when the other passage has at most ``reach[i]`` distinct shingles.
    """

    def __init__(
        self, segments: pa.Table, passages: PassageConfig, only_open: bool = False
    ) -> None:
        words = TokenisedTexts(segments["text"])
        width = passages.width
        threshold = passages.threshold
        level = arrays.flatten_binary_array(segments["level"])[1].astype(np.uint64)
        tokens = level << _HASH_BITS | _tokens(words, passages) >> 64 - _HASH_BITS
        starts = words.shingle_starts(passages.words)
        doc_offsets = words.offsets[:-1] - np.asarray(segments["word"])
        is_open = (
            _find_last_removed_end(
                segments["spans"].combine_chunks(), words, doc_offsets, starts
            )
            < starts + passages.words
        )
        starts, self.is_open = (
            (starts[is_open], is_open[is_open]) if only_open else (starts, is_open)
        )
        self.row = arrays.lengths_to_segment_ids(words.counts)[starts]
        self.start, self.doc_id = (
            starts - doc_offsets[self.row],
            np.asarray(segments["doc_id"])[self.row],
        )

        self._tokens, self._starts = tokens, starts
        self.sets, self.size = _build_sorted_token_sets(tokens, starts, width)

        prefixes = self.sets[:, : _prefix_length(passages)].copy()
        sizes = np.arange(width + 1)[:, None]
        max_overlap = sizes - np.arange(prefixes.shape[1])
        max_match_sizes = np.minimum(
            max_overlap / threshold + max_overlap - sizes + _ROUNDING_TOLERANCE, width
        ).astype(np.int32)
        max_match_sizes = np.where(
            max_overlap + _ROUNDING_TOLERANCE >= threshold * sizes, max_match_sizes, 0
        ).take(self.size, axis=0)
        matchable_idx = np.flatnonzero(
            (max_match_sizes > 0) & (prefixes >= 1 << _HASH_BITS)
        )
        self.passage = matchable_idx // prefixes.shape[1]
        self.reach = max_match_sizes.take(matchable_idx)
        self.key = prefixes.take(matchable_idx) * GOLDEN_RATIO_64

    def contents(self) -> np.ndarray:
        """Return a content hash for each passage, treating all shingles unique to one document as equal."""
        width = self.sets.shape[1]
        prefix_sums = np.append(
            np.uint64(0), _mask_unshared_tokens(self._tokens).cumsum()
        )
        sums = prefix_sums[self._starts + width] - prefix_sums[self._starts]
        rows_with_duplicates = np.flatnonzero(self.size < width)
        sums[rows_with_duplicates] = _mask_unshared_tokens(
            self.sets[rows_with_duplicates]
        ).sum(axis=1)
        return arrays.mix64(sums)

    def parities(self) -> np.ndarray:
        """Return a 64-bit parity bitmap for each passage, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the number of shingles that differ.
        """
        return np.bitwise_xor.reduce(
            (self.sets != _PADDING_TOKEN).astype(np.uint64) << (self.sets & 63), axis=1
        )


def _build_sorted_token_sets(
    tokens: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct tokens in ascending order, padded with ``_PADDING_TOKEN``, and their count."""
    sets = sliding_window_view(tokens, width)[starts]
    sets.sort()
    flat = sets.ravel()
    row, col = np.divmod(np.flatnonzero(flat[1:] == flat[:-1]) + 1, width)
    row, col = row[col > 0], col[col > 0]
    sets[row, col] = _PADDING_TOKEN
    rows_with_duplicates = row[arrays.run_start_mask(row)]
    sets[rows_with_duplicates] = np.sort(sets[rows_with_duplicates])
    return sets, width - np.bincount(row, minlength=len(sets)).astype(np.int32)


def _mask_unshared_tokens(tokens: np.ndarray) -> np.ndarray:
    return np.where(tokens >= 1 << _HASH_BITS, tokens, 0)


def _find_last_removed_end(
    spans: pa.ListArray,
    words: TokenisedTexts,
    doc_offsets: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the end of the last removed span that starts at or before each word offset in ``positions``."""
    row = arrays.lengths_to_segment_ids(np.asarray(spans.value_lengths().fill_null(0)))
    bounds = (
        np.asarray(column) + doc_offsets[row] for column in spans.flatten().flatten()
    )
    starts, stops = arrays.merge_spans(
        *(bound.clip(words.offsets[row], words.offsets[row + 1]) for bound in bounds)
    )
    return np.append(stops, 0)[arrays.locate(starts, positions)]


def _combine_keys_with_rows(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return keys + rows.view(np.uint64) * GOLDEN_RATIO_64


def _index(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment and prefix shingle, with size bounds over the passages whose prefix contains it.

    ``content`` is a hash of those passages that treats all shingles unique to one document as equal.
    """
    for batch in batches:
        for row_slice in arrays.slice_by_size(
            np.asarray(pc.binary_length(batch["level"])), _WORD_BATCH_SIZE
        ):
            segments = pa.table(batch[row_slice])
            index = _PrefixIndex(segments, passages)
            groups = HashGroups(
                _combine_keys_with_rows(index.key, index.row[index.passage])
            )
            row = index.row[index.passage[groups.firsts()]]
            yield pa.record_batch(
                {
                    "key": index.key[groups.firsts()].view(np.int64),
                    **{
                        name: np.asarray(segments[name])[row]
                        for name in ("block", *_SEGMENT_KEY)
                    },
                    "content": groups.reduce(
                        np.add, index.contents()[index.passage]
                    ).view(np.int64),
                    "size": groups.reduce(np.minimum, index.size[index.passage]),
                    "reach": groups.reduce(np.maximum, index.reach),
                    "open_reach": groups.reduce(
                        np.maximum, index.reach * index.is_open[index.passage]
                    ),
                }
            )


def _rank_postings(index: DataFrame, salts: SkewedKeySalts) -> DataFrame:
    """Deduplicate each shingle's postings, keeping the earliest, and rank those that an open passage could match."""
    distinct_postings = index.groupBy("key", "content", "size", "reach").agg(
        F.min(F.struct(*_SEGMENT_KEY)).alias("first"),
        F.max(F.when(F.col("open_reach") > 0, F.col("doc_id"))).alias("last"),
        F.max("open_reach").alias("most"),
    )
    distinct_postings = distinct_postings.select(
        "key", "first.*", "size", "reach", "last", "most"
    )
    groups = (GroupedTable.of if salts.needed else GroupedTable.small)(
        distinct_postings, ["key"]
    )
    matchable = groups.annotate(latest=F.max("last"), widest=F.max("most")).where(
        "doc_id < latest AND size <= widest"
    )
    ranked = matchable.rank(*_SEGMENT_KEY, weight=F.lit(1)).rows()
    return ranked.select(
        "key",
        *_SEGMENT_KEY,
        "size",
        "reach",
        (F.col(PRECEDING_COUNT_COL) + 1).alias("rank"),
    )


def _find_required_segments(
    probe_keys: DataFrame, postings: DataFrame, salts: SkewedKeySalts
) -> DataFrame:
    """Return the candidate segments that each ``block`` must compare against, with the matching shingle ``keys``."""
    bounds = (
        F.max("doc_id").alias("last"),
        F.min("size").alias("least"),
        F.max("open_reach").alias("most"),
    )
    pairs = salts.join(postings, probe_keys.groupBy("key", "block").agg(*bounds))
    pairs = pairs.where("doc_id < last AND size <= most AND least <= reach")
    return pairs.groupBy("block", *_SEGMENT_KEY).agg(
        F.collect_list("key").alias("keys")
    )


def _compare_segments(
    probes: DataFrame,
    required_segments: DataFrame,
    segments: DataFrame,
    passages: PassageConfig,
) -> DataFrame:
    """Return the probe segments' ``new`` duplicate spans and ``source_ids``. Blocks with many candidates are tiled."""
    tile_counts = required_segments.groupBy("block").agg(
        F.ceil(F.count("*") / _HOLDERS_PER_TILE).alias("tiles")
    )
    replicated_probes = probes.join(tile_counts, "block").withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    candidates = required_segments.join(tile_counts, "block").withColumn(
        "tile", F.pmod(F.xxhash64(*_SEGMENT_KEY), "tiles")
    )
    candidates = candidates.join(
        segments.select(*_SEGMENT_KEY, "text", "level"), _SEGMENT_KEY
    )
    tiled = replicated_probes.unionByName(candidates, allowMissingColumns=True).groupBy(
        "block", "tile"
    )
    schema = "doc_id bigint, word bigint, start bigint, source bigint"
    duplicates = tiled.applyInArrow(lambda rows: _join_tile(passages, rows), schema)
    duplicates = (
        duplicates.repartition(*_SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY, "start")
        .agg(F.min("source").alias("source"))
    )
    starts = F.array_sort(F.collect_list("start"))
    source_ids = F.collect_set("source")
    merged_spans_sql = f"""zip_with(
        filter(starts, (at, i) -> coalesce(at - get(starts, i - 1) > {passages.words}, true)),
        filter(starts, (at, i) -> coalesce(get(starts, i + 1) - at > {passages.words}, true)),
        (head, tail) -> named_struct('start', head, 'stop', tail + {passages.words})) AS new"""
    matches = duplicates.groupBy(*_SEGMENT_KEY).agg(
        starts.alias("starts"), source_ids.alias("source_ids")
    )
    return matches.selectExpr(*_SEGMENT_KEY, merged_spans_sql, "source_ids")


def _join_tile(passages: PassageConfig, rows: pa.Table) -> pa.Table:
    """Return a tile's open passages that match a candidate, with the smallest matching document id as ``source``."""
    rows = rows.sort_by([(key, "ascending") for key in _SEGMENT_KEY])
    probes = rows.filter(rows["keys"].is_null())
    candidates = rows.filter(rows["keys"].is_valid())
    matches = [np.zeros((4, 0), np.int64)]
    for probe_slice in iter_chunk_slices(probes["text"]):
        probe_index = _PrefixIndex(probes[probe_slice], passages, only_open=True)
        source_ids = probe_index.doc_id.copy()
        for candidate_slice in iter_chunk_slices(candidates["text"]):
            _update_min_source_ids(
                source_ids, probe_index, candidates[candidate_slice], passages
            )
        word_offset = np.asarray(probes["word"][probe_slice])[probe_index.row]
        matches.append(
            np.stack([probe_index.doc_id, word_offset, probe_index.start, source_ids])[
                :, source_ids < probe_index.doc_id
            ]
        )
    return pa.table(list(np.hstack(matches)), [*_SEGMENT_KEY, "start", "source"])


def _update_min_source_ids(
    source_ids: np.ndarray,
    probe_index: _PrefixIndex,
    candidates: pa.Table,
    passages: PassageConfig,
) -> None:
    """Lower ``source_ids`` in place to the smallest candidate document id that matches each probe passage."""
    candidate_index = _PrefixIndex(candidates, passages)
    keys = candidates["keys"].combine_chunks()
    threshold = passages.threshold
    requested_keys = _combine_keys_with_rows(
        np.asarray(keys.flatten()).view(np.uint64),
        arrays.lengths_to_segment_ids(np.asarray(keys.value_lengths())),
    )
    candidate_entries, _ = HashSet(np.unique(requested_keys)).find(
        _combine_keys_with_rows(
            candidate_index.key, candidate_index.row[candidate_index.passage]
        )
    )
    posting_lists = HashGroups(candidate_index.key[candidate_entries])
    posting_passages = candidate_index.passage[candidate_entries[posting_lists.order]]
    max_match_sizes = candidate_index.reach[candidate_entries[posting_lists.order]]
    probe_bits = probe_index.parities()
    candidate_bits = candidate_index.parities()
    max_diff_ratio = (1 - threshold) / (1 + threshold) + _ROUNDING_TOLERANCE

    probe_entries, list_idx = HashSet(posting_lists.keys).find(probe_index.key)
    passes_size_filter = (
        np.minimum.reduceat(
            candidate_index.size[posting_passages], posting_lists.starts
        )[list_idx]
        <= probe_index.reach[probe_entries]
    )
    probe_entries = probe_entries[passes_size_filter]
    cursor = posting_lists.starts[list_idx[passes_size_filter]]
    end = (posting_lists.starts + posting_lists.sizes)[list_idx[passes_size_filter]]
    step = 4
    while len(probe_entries):
        counts = np.minimum(end - cursor, step)
        for batch_slice in arrays.slice_by_size(counts, _PAIR_BATCH_SIZE):
            entry_idx = np.repeat(probe_entries[batch_slice], counts[batch_slice])
            posting_idx = arrays.concat_ranges(cursor[batch_slice], counts[batch_slice])
            left = probe_index.passage[entry_idx]
            right = posting_passages[posting_idx]
            size_sums = probe_index.size[left] + candidate_index.size[right]
            is_candidate = (candidate_index.doc_id[right] < source_ids[left]) & (
                np.bitwise_count(probe_bits[left] ^ candidate_bits[right])
                <= max_diff_ratio * size_sums
            )
            is_candidate &= (
                candidate_index.size[right] <= probe_index.reach[entry_idx]
            ) & (probe_index.size[left] <= max_match_sizes[posting_idx])
            left = left[is_candidate]
            right = right[is_candidate]
            size_sums = size_sums[is_candidate]
            merged_tokens = np.sort(
                np.hstack([probe_index.sets[left], candidate_index.sets[right]])
            )
            overlap = (
                (merged_tokens[:, 1:] == merged_tokens[:, :-1])
                & (merged_tokens[:, 1:] != _PADDING_TOKEN)
            ).sum(axis=1)
            is_similar = overlap / (size_sums - overlap) >= threshold
            np.minimum.at(
                source_ids, left[is_similar], candidate_index.doc_id[right[is_similar]]
            )
        # Posting lists are sorted by document id, so no posting after a match can be an earlier source.
        cursor, step = cursor + counts, 2 * step
        is_active = cursor < end
        is_active[is_active] = (
            candidate_index.doc_id[posting_passages[cursor[is_active]]]
            < source_ids[probe_index.passage[probe_entries[is_active]]]
        )
        probe_entries = probe_entries[is_active]
        cursor = cursor[is_active]
        end = end[is_active]
