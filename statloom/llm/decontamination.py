"""Detect benchmark passages in documents with a prefix-filtered set join.

Each window of a benchmark item is represented as a set of (word shingle, offset) pairs. A document span that
contains k of a window's n shingles must contain at least one of any n - k + 1 of them. The n - k + 1 rarest in
the corpus form the window's prefix, and only these are joined with the documents. Each match determines a candidate
position for the window, which is verified by comparing words if the window lies within the document's bounds.

Windows, frequencies and prefixes are DataFrames, so the benchmark can be any size. The corpus is scanned once to
count shingles and once to generate probes. In both scans, a Bloom filter drops nearly all shingles that cannot match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import make_names_unique
from statloom.llm import arrays
from statloom.llm.arrays import HashGroups
from statloom.llm.corpus import share, workspace
from statloom.llm.salting import SkewedKeySalts
from statloom.llm.sieve import BloomFilter
from statloom.llm.words import (
    TokenisedTexts,
    rolling_hashes,
    span_hashes,
    iter_chunk_slices,
    encode_utf8,
)
from statloom.operators.joins import join_lookup, is_broadcastable
from statloom.runtime import spread
from statloom.sources.scratch import TempFolder, stash

_WINDOW_SCHEMA = (
    "words array<binary>, width bigint, shingles array<bigint>, item_ids array<string>"
)
_PROBE_SCHEMA = "digest binary, n_words bigint, shingle bigint, position bigint, before bigint, context array<binary>"
_ROW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark passage.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches where a
    document contains at least the fraction ``containment`` of its shingles (``shingle_words`` words each) at the
    same relative offsets. The default of 1 requires a word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and containment above 0 and at most 1."
            )


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find the spans of each document that match windows of ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row, even for null or duplicate ids: ``doc_id``, ``n_words``, ``n_hit`` (the number of
    words covered by a match), ``spans`` (maximal runs of those words, as zero-based, half-open ranges) and
    ``item_ids`` (sorted distinct strings; a null id becomes the empty string). Null and empty texts have no words
    and never match, on either side. An empty benchmark produces no matches, and an empty corpus produces no rows.

    Long texts are not chunked, so memory use is proportional to text length. Other columns are ignored, regardless
    of their names.
    """
    with workspace(docs.sparkSession) as scratch:
        scanned, hits = _find_occurrences(
            docs.select("doc_id", "text"), benchmark, overlap, scratch
        )
        doc_rows = scanned.where("shingle IS NULL").select(
            "doc_id", "digest", "n_words"
        )
        result = join_lookup(
            doc_rows, _summarize_hits(scratch.stash(hits)), ["digest"], "left"
        ).selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0L) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
        return stash(result)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark window, unchanged. Matching uses only the text."""
    digest_col, hit_col = make_names_unique([*docs.columns, "digest", "hit"])[-2:]
    with workspace(docs.sparkSession) as scratch:
        _, hits = _find_occurrences(docs.select("text"), benchmark, overlap, scratch)
        contaminated = stash(
            hits.select(
                F.col("digest").alias(digest_col), F.lit(True).alias(hit_col)
            ).distinct()
        )
    flagged = join_lookup(
        docs.withColumn(digest_col, _text_digest()), contaminated, [digest_col], "left"
    )
    return flagged.where(F.isnull(hit_col)).drop(digest_col, hit_col)


def _text_digest() -> Column:
    """Return the SHA-256 digest of the text, used as the join key because ids may be null or duplicated."""
    return F.unhex(F.sha2(encode_utf8("text"), 256))


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig, scratch: TempFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the ``_generate_probes`` output and the verified matches (``digest``, ``start``, ``length``, ``item_ids``)."""
    items = benchmark.select(
        F.expr("coalesce(string(item_id), '') AS item_id"),
        encode_utf8("text").alias("text"),
    )
    windows = items.mapInArrow(partial(_extract_windows, overlap), _WINDOW_SCHEMA)
    windows = scratch.stash(
        windows.withColumn("window", F.monotonically_increasing_id())
    )
    # Items with fewer than shingle_words words produce shorter shingles, so there may be several widths.
    widths = [row.width for row in windows.select("width").distinct().collect()]
    texts = spread(docs).withColumn("text", encode_utf8("text"))

    shingles = windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = share(docs.sparkSession, BloomFilter(shingles.select("shingle")))
    counts = texts.select("text").mapInArrow(
        partial(_count_shingles, bloom_filter, widths), "shingle bigint, count bigint"
    )
    frequencies = scratch.stash(
        counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    )
    prefixes = _build_prefix_index(
        join_lookup(shingles, frequencies, ["shingle"], "left"), overlap
    )
    index = scratch.stash(
        prefixes.join(windows.drop("shingles"), "window").drop("window")
    )

    bloom_filter = share(docs.sparkSession, BloomFilter(index.select("shingle")))
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in docs.drop("text").dtypes),
            _PROBE_SCHEMA,
        ]
    )
    texts = texts.withColumn("digest", _text_digest())
    scanned = scratch.stash(
        texts.mapInArrow(
            partial(_generate_probes, bloom_filter, widths, overlap), schema
        )
    )
    return scanned, _verify_matches(
        _matches(scanned.where("shingle IS NOT NULL"), index, scratch)
    )


def _extract_windows(
    overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield windows deduplicated per chunk of items, so a window shared by many items gets many rows of bounded size."""
    for items in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        words = TokenisedTexts(items["text"])
        hashes = words.hashes()
        item_window_sizes = np.minimum(words.counts, overlap.window_words)
        windows_per_item = np.where(
            words.counts > 0, words.counts - item_window_sizes + 1, 0
        )
        item_idx = arrays.lengths_to_segment_ids(windows_per_item)
        starts = arrays.concat_ranges(words.offsets[:-1], windows_per_item)
        groups = HashGroups(span_hashes(hashes, starts, item_window_sizes[item_idx]))
        starts = starts[groups.firsts()]
        sizes = item_window_sizes[item_idx[groups.firsts()]]
        widths = np.minimum(sizes, overlap.shingle_words)
        counts = sizes - widths + 1
        shingles = span_hashes(
            hashes, arrays.concat_ranges(starts, counts), np.repeat(widths, counts)
        )
        yield pa.record_batch(
            {
                "words": _to_word_lists(words, starts, sizes),
                "width": widths,
                "shingles": arrays.to_list_array(
                    arrays.lengths_to_offsets(counts), shingles.view(np.int64)
                ),
                "item_ids": arrays.to_list_array(
                    arrays.lengths_to_offsets(groups.sizes),
                    items["item_id"].take(item_idx[groups.order]),
                ),
            }
        )


def _to_word_lists(
    words: TokenisedTexts, starts: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    return arrays.to_list_array(
        arrays.lengths_to_offsets(sizes),
        words.spelling(arrays.concat_ranges(starts, sizes)),
    )


def _filter_shingles(
    words: TokenisedTexts, sieve: BloomFilter, widths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start word indices and hashes of the shingles that pass the Bloom filter."""
    hashes = words.hashes()
    for width in widths:
        shingles = rolling_hashes(hashes, width)
        starts = sieve.passing(shingles)
        starts = starts[
            starts + width <= words.offsets[arrays.locate(words.offsets, starts) + 1]
        ]
        yield width, starts, shingles[starts].view(np.int64)


def _count_shingles(
    sieve: Broadcast, widths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        for _, _, shingles in _filter_shingles(
            TokenisedTexts(texts), sieve.value, widths
        ):
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "count"]
            )


def _build_prefix_index(shingles: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return a row per window and prefix shingle present in the corpus. A match requires ``needed`` shingles."""
    rarest_first = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "offset"))
    )
    min_matches = F.greatest(
        F.ceil(overlap.containment * F.count("shingle") - 1e-9), F.lit(1)
    ).cast("int")
    sorted_shingles = shingles.groupBy("window").agg(
        rarest_first.alias("ordered"), min_matches.alias("needed")
    )
    prefixes = sorted_shingles.selectExpr(
        "window", "needed", "inline(slice(ordered, 1, size(ordered) - needed + 1))"
    )
    return prefixes.where("frequency IS NOT NULL")


def _generate_probes(
    sieve: Broadcast,
    widths: list[int],
    overlap: OverlapConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text with a null ``shingle``, plus one per ``position`` where a prefix may match.

    ``context`` holds the words a window could cover at that position, of which ``before`` precede the shingle.
    """
    for docs in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        words = TokenisedTexts(docs["text"])
        docs = docs.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        names = [*docs.schema.names, "shingle", "position", "before", "context"]
        null_columns = [
            pa.nulls(len(docs), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
        ]
        yield pa.record_batch([*docs.columns, *null_columns], names)
        for width, starts, shingles in _filter_shingles(words, sieve.value, widths):
            context_radius = (
                overlap.window_words - width if width == overlap.shingle_words else 0
            )
            for batch_slice in (
                slice(offset, offset + _ROW_BATCH_SIZE)
                for offset in range(0, len(starts), _ROW_BATCH_SIZE)
            ):
                row_idx = arrays.locate(words.offsets, starts[batch_slice])
                position = starts[batch_slice] - words.offsets[row_idx]
                lookbehind = np.minimum(position, context_radius)
                lookahead = np.minimum(
                    words.counts[row_idx] - position, width + context_radius
                )
                context = _to_word_lists(
                    words, starts[batch_slice] - lookbehind, lookbehind + lookahead
                )
                yield pa.record_batch(
                    [
                        *docs.take(row_idx).columns,
                        shingles[batch_slice],
                        position,
                        lookbehind,
                        context,
                    ],
                    names,
                )


def _matches(probes: DataFrame, index: DataFrame, scratch: TempFolder) -> DataFrame:
    """Join probes to the index: broadcast it if it is small, otherwise salt frequent shingles to limit shuffle skew."""
    if is_broadcastable(index):
        return probes.join(F.broadcast(index), "shingle")
    return SkewedKeySalts(
        index.groupBy("shingle").agg(F.sum("frequency").alias("pairs")), scratch
    ).join(probes, index)


def _verify_matches(matches: DataFrame) -> DataFrame:
    """Keep the matches where the window lies within the text and enough shingles match at their expected offsets."""
    aligned = matches.withColumns(
        {"start": F.expr("position - offset"), "length": F.size("words")}
    )
    in_bounds = aligned.where("start >= 0 AND start + length <= n_words")
    candidates = in_bounds.withColumn(
        "found", F.expr("slice(context, int(greatest(before - offset, 0)) + 1, length)")
    )
    matching_shingles_sql = "filter(sequence(1, int(length - width) + 1), at -> slice(words, at, width) = slice(found, at, width))"
    return candidates.where(
        f"found = words OR size({matching_shingles_sql}) >= needed"
    ).select("digest", "start", "length", "item_ids")


def _summarize_hits(hits: DataFrame) -> DataFrame:
    """Aggregate ``n_hit``, ``spans`` and ``item_ids`` by ``digest``. Duplicate texts are combined before the shuffle."""

    def collect_distinct(array_sql: str, output_col: str) -> DataFrame:
        exploded = hits.selectExpr("digest", f"explode({array_sql}) AS value")
        return exploded.groupBy("digest").agg(
            F.sort_array(F.collect_set("value")).alias(output_col)
        )

    spans_sql = """zip_with(
        filter(covered, (word, at) -> NOT get(covered, at - 1) <=> word - 1),
        filter(covered, (word, at) -> NOT get(covered, at + 1) <=> word + 1),
        (head, tail) -> named_struct('start', head, 'stop', tail + 1)) AS spans"""
    aggregated = collect_distinct(
        "sequence(start, start + length - 1)", "covered"
    ).join(collect_distinct("item_ids", "item_ids"), "digest")
    return aggregated.selectExpr(
        "digest", "bigint(size(covered)) AS n_hit", spans_sql, "item_ids"
    )
