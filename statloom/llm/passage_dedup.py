"""Passage-level near-deduplication: remove passages that nearly duplicate one in an earlier document.

Every passage in the corpus gets several MinHash signatures, computed using compact windows. Passages are grouped by
signature, and each is verified exactly against the group's first (canonical) passage. This takes one comparison per
member, however frequent the passage is.

This pass finds most duplicates cheaply, but similar passages may share no signature, and a member that does not match
the canonical passage may still match another member. Every passage that is not yet fully removed therefore goes
through an exact similarity join with the passages of all earlier documents (see ``passage_join``), so the removed
words do not depend on MinHash recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm import arrays
from statloom.llm.arrays import SPANS_TYPE, HashGroups
from statloom.llm.blocks import (
    TextBlocks,
    HashRangePartitioner,
    MessageSchema,
    total_text_bytes,
)
from statloom.llm.compact_windows import (
    CompactWindows,
    build_signature_windows,
    sliding_jaccard,
    downsample_window_runs,
)
from statloom.llm.corpus import get_texts_by_id, workspace
from statloom.llm.passage_join import BYTES_PER_WORD, find_remaining_duplicates
from statloom.llm.words import (
    TokenisedTexts,
    map_texts,
    rolling_hashes,
    iter_chunk_slices,
)
from statloom.operators.joins import broadcast_if_small
from statloom.runtime import spread
from statloom.sources.scratch import TempFolder, stash

_CHUNK_KEY = ["doc_id", "piece"]
_CHUNK_SCHEMA = "doc_id bigint, piece int, text binary"
_SIGNATURE_MESSAGES = MessageSchema(key=np.uint64, doc_id=np.int64, piece=np.int32)
_CANONICAL_CHUNK_MESSAGES = MessageSchema(
    home=np.int32, doc_id=np.int64, piece=np.int32
)
_BLOCKS_PER_SALT = 1024
_TOKEN_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class PassageConfig:
    """Similarity criteria and search settings for passage deduplication.

    A passage is ``words`` consecutive words. Two passages are near-duplicates if their sets of ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``threshold``. The first pass computes ``signatures`` signatures per
    passage, each of ``min_hashes`` MinHash values. These two settings affect how much work is left for the exact join,
    not what is removed. Texts are processed in overlapping chunks of ``piece_passages`` passages.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    signatures: int = 4
    min_hashes: int = 2
    piece_passages: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.words or not 0 < self.threshold <= 1:
            raise ValueError(
                "A passage must hold a shingle, and the threshold be above 0 and at most 1."
            )
        if min(self.signatures, self.min_hashes) < 1:
            raise ValueError("A passage needs a signature of at least one min-hash.")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1


def drop_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove every word in a passage that nearly duplicates a passage from a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed ranges, as
    zero-based, half-open word offsets), ``source_ids`` (the earlier documents they matched) and the remaining ``text``.
    Every removal is verified, and passages are always compared against the original input.

    Null and empty texts and texts shorter than a passage have nothing removed. Duplicates within a single document
    are ignored. Rows with a null id are dropped, rows that share an id are deduplicated to the maximum text, and an
    empty input returns no rows.

    Very long texts are loaded in full, using memory proportional to their length. Other columns are ignored,
    regardless of their names.
    """
    texts = spread(get_texts_by_id(docs))
    with workspace(docs.sparkSession) as scratch:
        chunks = texts.mapInArrow(partial(_split_into_chunks, passages), _CHUNK_SCHEMA)
        blocks = TextBlocks.of(chunks, scratch, _CHUNK_KEY, total_text_bytes(texts))
        multipliers = arrays.random_odd_multipliers(
            passages.signatures * passages.min_hashes, passages.seed
        )
        search = _SignatureSearch(
            passages, multipliers.reshape(passages.signatures, -1)
        )
        signature_matches = scratch.stash(
            _run_signature_search(search, blocks, scratch)
        )
        join_matches = find_remaining_duplicates(
            blocks, signature_matches, passages, scratch
        )
        matches = reduce(
            DataFrame.unionByName,
            join_matches,
            signature_matches.select("doc_id", "spans", "source_ids"),
        ).groupBy("doc_id")
        source_ids = F.array_sort(
            F.array_distinct(F.flatten(F.collect_list("source_ids")))
        )
        matches = stash(
            matches.agg(
                F.flatten(F.collect_list("spans")).alias("spans"),
                source_ids.alias("source_ids"),
            )
        )

    data_type = (
        f"struct<n_words: bigint, n_removed: bigint, spans: {SPANS_TYPE}, text: binary>"
    )
    cleaned_col = map_texts(
        _remove_word_spans,
        data_type,
        "text",
        F.coalesce("spans", F.array().cast(SPANS_TYPE)),
    )
    cleaned_df = texts.join(broadcast_if_small(matches), "doc_id", "left").withColumn(
        "cut", cleaned_col
    )
    return cleaned_df.selectExpr(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        "cut.spans",
        "coalesce(source_ids, array()) AS source_ids",
        "string(cut.text) AS text",
    )


def _run_signature_search(
    search: _SignatureSearch, blocks: TextBlocks, scratch: TempFolder
) -> DataFrame:
    """Return the chunks with ``spans`` that match the canonical passage for one of their signatures."""
    keys_per_word = min(
        2 * search.multipliers.size / search.passages.width, len(search.multipliers)
    )
    partitioner = HashRangePartitioner.for_keys(
        blocks.table, blocks.n_bytes / BYTES_PER_WORD * keys_per_word
    )
    canonical_chunks = partitioner.gather(
        blocks.map(partial(search.announce, partitioner), _SIGNATURE_MESSAGES.schema),
        _select_canonical_chunks,
        _CANONICAL_CHUNK_MESSAGES.schema,
    )
    schema = "address int, home int, doc_id bigint, piece int"
    required_chunks = scratch.stash(
        canonical_chunks.groupBy("address").applyInArrow(
            _deduplicate_canonical_chunks, schema
        )
    )
    # Fetch each chunk once per range of requesting blocks, so that replicating a hot chunk is spread across tasks.
    required_chunks = required_chunks.withColumn(
        "salt", F.expr(f"address div {_BLOCKS_PER_SALT}")
    )
    requests = required_chunks.select(
        F.col("home").alias("address"), *_CHUNK_KEY, "salt"
    ).distinct()
    fetched_chunks = blocks.meet(
        requests, _fetch_requested_chunks, f"{_CHUNK_SCHEMA}, salt bigint"
    )
    remote_chunks = required_chunks.join(fetched_chunks, [*_CHUNK_KEY, "salt"]).select(
        "address", *_CHUNK_KEY, "text"
    )
    return blocks.meet(
        remote_chunks,
        search.verify,
        f"doc_id bigint, piece int, spans {SPANS_TYPE}, source_ids array<bigint>",
    )


def _split_into_chunks(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks that overlap enough for each compact window to fit in the chunk where it starts."""
    chunk_words = passages.piece_passages + passages.width + passages.words - 2
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            words = TokenisedTexts(batch["text"][row_slice])
            chunk_counts = -(
                -np.maximum(words.counts - passages.words + 1, 0)
                // passages.piece_passages
            )
            row = arrays.lengths_to_segment_ids(chunk_counts)
            chunk_idx = arrays.concat_ranges(0, chunk_counts)
            first_word = words.offsets[row] + chunk_idx * passages.piece_passages
            last_word = np.minimum(first_word + chunk_words, words.offsets[row + 1]) - 1
            text = [
                words.data[start:stop].tobytes()
                for start, stop in zip(words.starts[first_word], words.stops[last_word])
            ]
            doc_id = batch["doc_id"][row_slice].take(row)
            chunk_idx = chunk_idx.astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    "piece": chunk_idx,
                    "text": pa.array(text, pa.binary()),
                }
            )


class _ChunkSignatures:
    """The concatenated shingles of a batch of chunks, indexed by word position, and the signatures of all passages."""

    def __init__(
        self, pieces: pa.Table, passages: PassageConfig, multipliers: np.ndarray
    ) -> None:
        words = TokenisedTexts(pieces["text"])
        self.doc_ids = np.asarray(pieces["doc_id"])
        self.offsets = words.offsets
        self.tokens = arrays.mix64(
            rolling_hashes(words.hashes(), passages.shingle_words)
        )
        bounds = words.offsets[:-1], words.offsets[1:] - passages.shingle_words + 1
        signatures = (
            build_signature_windows(self.tokens, *bounds, passages.width, row)
            for row in multipliers
        )
        keys, windows = zip(
            *(
                downsample_window_runs(*signature, passages.width)
                for signature in signatures
            )
        )
        self.groups = HashGroups(np.concatenate(keys))
        self.windows = CompactWindows(*np.hstack(windows))
        self.row_at = arrays.lengths_to_segment_ids(words.counts)


@dataclass(frozen=True)
class _SignatureSearch:
    """Per-block steps of the MinHash signature search. ``multipliers`` has one row per signature."""

    passages: PassageConfig
    multipliers: np.ndarray

    def announce(
        self, partitioner: HashRangePartitioner, block: int, pieces: pa.Table
    ) -> pa.Table:
        """Emit each distinct signature in a block, along with the first chunk that contains it."""
        signatures = _ChunkSignatures(pieces, self.passages, self.multipliers)
        key = signatures.groups.keys
        row = signatures.row_at[signatures.windows.start[signatures.groups.firsts()]]
        # Within a partition, sorting by chunk compresses far better than sorting by key.
        order = arrays.argsort_hashes(
            partitioner.of(key) << 42 | row.astype(np.uint64) << 22
        )
        key, row = key[order], row[order]
        doc_id = signatures.doc_ids[row]
        chunk_idx = np.asarray(pieces["piece"])[row]
        return _SIGNATURE_MESSAGES.pack(
            block, partitioner.of(key), key=key, doc_id=doc_id, piece=chunk_idx
        )

    def verify(
        self, _: int, local_chunks: pa.Table, remote_chunks: pa.Table
    ) -> pa.Table:
        """Compare a block's passages with each group's canonical passage, which is always in one of the two inputs."""
        chunks = pa.concat_tables(
            [local_chunks, remote_chunks], promote_options="default"
        )
        chunks = chunks.sort_by([(key, "ascending") for key in _CHUNK_KEY])
        signatures = _ChunkSignatures(chunks, self.passages, self.multipliers)
        passage_words = self.passages.words
        windows = signatures.windows
        canonical_idx = signatures.groups.spread(signatures.groups.firsts())
        row = signatures.row_at[windows.start]
        is_candidate = np.asarray(chunks["block"].is_valid())[row] & (
            signatures.doc_ids[row[canonical_idx]] < signatures.doc_ids[row]
        )
        candidates = CompactWindows(*(column[is_candidate] for column in windows))
        canonical_anchors = windows.least[canonical_idx[is_candidate]]
        duplicate_starts, source_starts = self._similar_passages(
            signatures, candidates, canonical_anchors
        )

        row = signatures.row_at[duplicate_starts]
        chunk_starts = (
            np.asarray(chunks["piece"]).astype(np.int64) * self.passages.piece_passages
        )
        word_offset = duplicate_starts + (chunk_starts - signatures.offsets[:-1])[row]
        duplicate_rows, source_rows = np.divmod(
            np.unique(row * len(chunks) + signatures.row_at[source_starts]), len(chunks)
        )
        source_offsets = np.searchsorted(duplicate_rows, np.arange(len(chunks) + 1))
        result = {
            "doc_id": chunks["doc_id"],
            "piece": chunks["piece"],
            "spans": arrays.build_span_lists(
                chunk_starts + np.diff(signatures.offsets),
                row,
                word_offset,
                word_offset + passage_words,
            ),
            "source_ids": arrays.to_list_array(
                source_offsets, signatures.doc_ids[source_rows]
            ),
        }
        return pa.table(result).filter(np.diff(source_offsets) > 0)

    def _similar_passages(
        self,
        signatures: _ChunkSignatures,
        candidates: CompactWindows,
        canonical_anchors: np.ndarray,
    ) -> np.ndarray:
        """Return the start offsets of passages that meet the threshold (row 0) and of their matches (row 1).

        Each candidate window is aligned with its canonical window on their minimum-hash tokens. Passages up to one
        width before and after it are also checked, since a duplicate rarely ends where a signature does.
        """
        width = self.passages.width
        shift = canonical_anchors - candidates.least
        candidate_rows = signatures.row_at[candidates.start]
        canonical_rows = signatures.row_at[canonical_anchors]
        min_starts = signatures.offsets[:-1]
        max_stops = signatures.offsets[1:] - self.passages.words + 1
        start = np.maximum.reduce(
            [
                candidates.start - width,
                min_starts[candidate_rows],
                min_starts[canonical_rows] - shift,
            ]
        )
        stop = np.minimum.reduce(
            [
                candidates.stop + width,
                max_stops[candidate_rows],
                max_stops[canonical_rows] - shift,
            ]
        )
        diagonal = shift * len(signatures.tokens)
        start, stop = arrays.merge_spans(
            (diagonal + start)[start < stop], (diagonal + stop)[start < stop]
        )
        counts, (shift, start) = stop - start, np.divmod(start, len(signatures.tokens))

        matches = [np.zeros((2, 0), np.int64)]
        for batch_slice in arrays.slice_by_size(counts + width, _TOKEN_BATCH_SIZE):
            pair_starts = start[batch_slice], start[batch_slice] + shift[batch_slice]
            is_similar = (
                sliding_jaccard(
                    signatures.tokens, *pair_starts, counts[batch_slice], width
                )
                >= self.passages.threshold
            )
            matches.append(
                [
                    arrays.concat_ranges(starts, counts[batch_slice])[is_similar]
                    for starts in pair_starts
                ]
            )
        return np.hstack(matches)


def _select_canonical_chunks(lane: int, parcels: pa.Table) -> pa.Table:
    """Select the earliest chunk for each signature and send its location to the other blocks with that signature."""
    postings = _SIGNATURE_MESSAGES.unpack(parcels)
    groups = HashGroups(postings.key)
    doc_id = groups.spread(groups.reduce(np.minimum, postings.doc_id))
    packed_location = np.where(
        doc_id == postings.doc_id,
        postings.piece.astype(np.int64) << 32 | postings.sender,
        1 << 62,
    )
    chunk_idx, source_block = np.divmod(
        groups.spread(groups.reduce(np.minimum, packed_location)), 1 << 32
    )
    is_remote = source_block != postings.sender
    canonical_chunks = {"home": source_block, "doc_id": doc_id, "piece": chunk_idx}
    return _CANONICAL_CHUNK_MESSAGES.pack(
        lane,
        postings.sender[is_remote],
        **{name: values[is_remote] for name, values in canonical_chunks.items()},
    )


def _deduplicate_canonical_chunks(key, parcels):
    canonical_chunks = _CANONICAL_CHUNK_MESSAGES.unpack(parcels)
    target_block = np.full(len(canonical_chunks.home), key[0].as_py(), np.int32)
    grouped = pa.table({"address": target_block, **vars(canonical_chunks)}).group_by(
        ["address", "home", *_CHUNK_KEY], use_threads=False
    )
    return grouped.aggregate([])


def _fetch_requested_chunks(_: int, pieces: pa.Table, orders: pa.Table) -> pa.Table:
    return pieces.select([*_CHUNK_KEY, "text"]).join(
        orders.drop("address"), _CHUNK_KEY, join_type="inner", use_threads=False
    )


def _remove_word_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove word spans from texts, from the first byte of each span's first word to the last byte of its last."""
    words = TokenisedTexts(texts)
    input_spans = spans.flatten()
    rows = arrays.lengths_to_segment_ids(np.asarray(spans.value_lengths()))
    spans = arrays.build_span_lists(
        words.counts,
        rows,
        np.asarray(input_spans.field("start")),
        np.asarray(input_spans.field("stop")),
    )
    rows = arrays.lengths_to_segment_ids(np.asarray(spans.value_lengths()))
    start, stop = (
        words.offsets[rows] + np.asarray(column) for column in spans.flatten().flatten()
    )

    offsets, data = arrays.flatten_binary_array(texts)
    span_bytes = words.stops[stop - 1] - words.starts[start]
    keep_mask = np.ones(len(data), bool)
    keep_mask[
        arrays.concat_ranges(
            words.starts[start] - words.origins[rows] + offsets[rows], span_bytes
        )
    ] = False
    lengths = np.diff(offsets) - np.bincount(rows, span_bytes, len(texts)).astype(
        np.int64
    )
    n_removed = np.bincount(rows, stop - start, len(texts)).astype(np.int64)
    columns = [
        words.counts,
        n_removed,
        spans,
        arrays.to_binary_array(arrays.lengths_to_offsets(lengths), data[keep_mask]),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "spans", "text"]
    )
