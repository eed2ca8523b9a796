"""Exact deduplication using composable polynomial fingerprints.

The fingerprint of bytes b is the sum of b[i] * base**i modulo a prime. Shifting a chunk by n bytes multiplies its
fingerprint by base**n, so the chunks of a large document can be hashed in separate tasks and the results summed.
Documents with equal fingerprints are only candidate duplicates, and are then verified chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_segment_ids,
    concat_ranges,
)
from statloom.llm.corpus import get_texts_by_id, workspace
from statloom.llm.words import map_texts, iter_chunk_slices
from statloom.operators.joins import join_lookup, broadcast_if_small
from statloom.runtime import spread
from statloom.sources.scratch import TempFolder, stash

# The two largest primes below 2**31, and a base with high multiplicative order modulo both.
PRIMES = (2_147_483_647, 2_147_483_629)
_HASH_BASE = 950_706_376
_WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Salt each group so that about this many candidates join to each replica of a canonical document's chunk.
_CANDIDATES_PER_SALT = 64
_CHUNK_SCHEMA = "doc_id bigint, offset bigint, chunk binary"


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1 << 16, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size`` and ``kept``.
    The result is exact for any ``primes``; small ones only cause more comparisons. Null and empty texts
    form one group. Rows with a null id are dropped, rows sharing an id are deduplicated by keeping the maximum
    text, and empty input produces no rows.

    Long texts are hashed and compared in chunks. Other columns are ignored, regardless of their names.
    """
    if (
        not 0 < chunk_bytes <= 1 << 23
        or not primes
        or not all(1 < prime < 1 << 31 for prime in primes)
    ):
        raise ValueError(
            "Chunks must have 1 byte to 8 MiB, and the primes must be below 2**31."
        )
    texts = spread(get_texts_by_id(docs))
    with workspace(docs.sparkSession) as scratch:
        fingerprints = pending = scratch.stash(
            compute_fingerprints(texts, chunk_bytes, primes)
        )
        confirmed = []
        # After a hash collision, documents that differ from the canonical one may still be duplicates of each other.
        while not confirmed or not pending.isEmpty():
            candidates = scratch.stash(_with_canonical_ids(pending))
            collisions = scratch.stash(
                _find_hash_collisions(texts, candidates, chunk_bytes, scratch)
            )
            confirmed.append(
                candidates.join(collisions, "doc_id", "anti").select(
                    "doc_id", "keep_id"
                )
            )
            pending = candidates.join(collisions, "doc_id", "semi").select(
                fingerprints.columns
            )

        members = reduce(DataFrame.unionByName, confirmed)
        members = join_lookup(members, members.groupBy("keep_id").count(), ["keep_id"])
        return stash(
            fingerprints.join(members, "doc_id", "left").selectExpr(
                "doc_id",
                "coalesce(keep_id, doc_id) AS keep_id",
                "coalesce(count, 1) AS group_size",
                "coalesce(keep_id = doc_id, true) AS kept",
            )
        )


def normalize_whitespace(text: Column | str) -> Column:
    """Return the bytes used for comparison: UTF-8 text with each run of ASCII whitespace collapsed to one space."""
    return map_texts(_normalize_whitespace_arrow, "binary", text)


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and a ``fingerprint`` (one residue per prime) independent of ``chunk_bytes``.

    The task that reads a text hashes its first chunk. The remaining chunks are repartitioned across the cluster.
    """
    hasher = _PolynomialHasher(tuple(primes), chunk_bytes)
    schema = f"{_CHUNK_SCHEMA}, n_bytes bigint, residues array<bigint>"
    chunks = texts.mapInArrow(
        lambda batches: hasher.hash_first_chunks(
            _split_into_chunks(batches, chunk_bytes)
        ),
        schema,
    )
    chunks = chunks.repartition("doc_id", "offset").mapInArrow(
        hasher.hash_further_chunks, schema
    )
    residues = [
        F.sum(F.col("residues")[index]) % prime for index, prime in enumerate(primes)
    ]
    return chunks.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.array(residues).alias("fingerprint")
    )


@dataclass(frozen=True)
class _PolynomialHasher:
    """Replaces each chunk's bytes with its contribution to the document fingerprint."""

    primes: tuple[int, ...]
    chunk_bytes: int

    def hash_first_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return self._hash(batches, first=True)

    def hash_further_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return self._hash(batches, first=False)

    def _hash(
        self, batches: Iterator[pa.RecordBatch], first: bool
    ) -> Iterator[pa.RecordBatch]:
        powers = self._powers()
        hash_fields = [
            pa.field("n_bytes", pa.int64()),
            pa.field("residues", pa.list_(pa.int64())),
        ]
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if (row["offset"] == 0) == first:
                    chunk = np.frombuffer(row.pop("chunk"), np.uint8)
                    sums = zip((powers[:, : len(chunk)] @ chunk).tolist(), self.primes)
                    row["residues"] = [
                        total * pow(_HASH_BASE, row["offset"], prime) % prime
                        for total, prime in sums
                    ]
                    row["n_bytes"] = len(chunk)
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([*list(batch.schema)[:3], *hash_fields])
            )

    def _powers(self) -> np.ndarray:
        primes = np.array(self.primes)[:, None]
        powers = np.ones_like(primes)
        while powers.shape[1] < self.chunk_bytes:
            powers = np.hstack(
                [powers, powers * (powers[:, -1:] * _HASH_BASE % primes) % primes]
            )
        return powers


def _normalize_whitespace_arrow(texts: pa.Array) -> pa.Array:
    def collapse_whitespace(text: bytes) -> bytes:
        text = text.translate(_WHITESPACE_TRANSLATION)
        while b"  " in text:
            text = text.replace(b"  ", b" ")
        return text

    return pa.array(
        [collapse_whitespace(text) for text in texts.to_pylist()], pa.binary()
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Normalize whitespace and split texts into chunks, keeping other columns. An empty text yields one empty chunk."""
    for batch in batches:
        for batch_slice in iter_chunk_slices(batch["text"]):
            offsets, data = flatten_binary_array(
                _normalize_whitespace_arrow(batch["text"][batch_slice])
            )
            counts = np.maximum(-(-np.diff(offsets) // chunk_bytes), 1)
            row_idx = lengths_to_segment_ids(counts)
            chunk_offsets = concat_ranges(0, counts) * chunk_bytes
            chunks = to_binary_array(
                np.append(offsets[row_idx] + chunk_offsets, len(data)), data
            )
            passthrough = batch[batch_slice].drop_columns("text").take(row_idx)
            yield passthrough.append_column(
                "offset", pa.array(chunk_offsets)
            ).append_column("chunk", chunks)


def _with_canonical_ids(fingerprints: DataFrame) -> DataFrame:
    """Return the documents that share a length and fingerprint, with their group's smallest id as ``keep_id``."""
    keys = ["n_bytes", "fingerprint"]
    groups = fingerprints.groupBy(keys).agg(
        F.min("doc_id").alias("keep_id"), F.count("doc_id").alias("suspects")
    )
    return join_lookup(fingerprints, groups.where("suspects > 1"), keys)


def _find_hash_collisions(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int, scratch: TempFolder
) -> DataFrame:
    """Return the ids of candidates that differ from the canonical document in any chunk. No task holds two full texts."""
    n_salts = F.ceil(F.col("suspects") / _CANDIDATES_PER_SALT).alias("salts")
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id", "keep_id", n_salts)), "doc_id"
    )
    chunks = scratch.stash(
        candidate_texts.select("keep_id", "salts", "doc_id", "text").mapInArrow(
            partial(_split_into_chunks, chunk_bytes=chunk_bytes),
            f"keep_id bigint, salts bigint, {_CHUNK_SCHEMA}",
        )
    )
    canonical_chunks = chunks.where("doc_id = keep_id").selectExpr(
        "keep_id",
        "offset",
        "chunk AS expected",
        "explode(sequence(0L, salts - 1)) AS salt",
    )
    candidate_chunks = chunks.where("doc_id != keep_id").withColumn(
        "salt", F.expr("pmod(xxhash64(doc_id), salts)")
    )
    return (
        candidate_chunks.join(canonical_chunks, ["keep_id", "offset", "salt"])
        .where("chunk != expected")
        .select("doc_id")
        .distinct()
    )
