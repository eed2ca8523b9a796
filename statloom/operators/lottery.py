"""Exact-size random sampling without a global sort.

Each row is assigned a hash of the seed and the row's key, and a sample of size ``m`` is the ``m`` rows with the
smallest hashes. Hashes are uniformly distributed, so a histogram of their leading bits locates the narrow bucket
containing the ``m``-th. That bucket is subdivided until it is small enough to collect. Once the cutoff hash is
known, sampling is just a filter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import any_of, col, collect_at_most
from statloom.functions.hashing import row_hash
from statloom.operators.groups import tally, explode_counts
from statloom.runtime import limit
from statloom.sources.scratch import stash

MAX_CLASSES = 1_000

_TICKET = "_ticket"
_TIE_BREAK = "_tie_break"
_COPY = "_copy"
_BITS_PER_PASS = 10
_NARROW_KEY_THRESHOLD = 4

# Pairs of hash bucket and row count.
_Histogram = list[tuple[object, int]]


class _CutoffSearch(NamedTuple):
    """Search state for one cutoff hash, which is at position ``rank`` among the stratum's ``rows`` rows in ``bucket``."""

    stratum: Hashable
    bucket: object
    rank: int
    rows: int

    @classmethod
    def locate(
        cls, stratum: Hashable, rank: int, histogram: _Histogram
    ) -> _CutoffSearch:
        """Find the bucket containing the hash with the given rank."""
        for bucket, row_count in sorted(histogram):
            if rank <= row_count:
                return cls(stratum, bucket, rank, row_count)
            rank -= row_count
        raise RuntimeError("The table changed while it was being sampled.")


class RandomSampler:
    """A hash-based row sampler. Hashes are salted with ``purpose``, so samples for different purposes are independent.

    ``sizes`` holds the row count per class of ``label``. Without a label, all rows are in the class None.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str] | None,
        seed: int,
        purpose: str,
        label: str | None = None,
    ) -> None:
        hash_cols = {
            name: row_hash(key or df.columns, seed, purpose, name)
            for name in (_TICKET, _TIE_BREAK)
        }
        # Hashes of a narrow key are cheaper to recompute than to store. Stored hashes can be read without the other columns.
        if not key:
            exploded_df = explode_counts(stash(tally(df).withColumns(hash_cols)), _COPY)
            self._rows = exploded_df.withColumns(
                {name: F.xxhash64(name, _COPY) for name in hash_cols}
            ).drop(_COPY)
        elif len(key) > _NARROW_KEY_THRESHOLD:
            self._rows = stash(df.withColumns(hash_cols))
        else:
            self._rows = df.withColumns(hash_cols)
        self._stratum = col(label) if label else F.lit(None).cast("int")
        self._coarse = self._histograms(
            self._rows, F.shiftright(_TICKET, 64 - _BITS_PER_PASS)
        )
        self.sizes = {
            stratum: sum(row_count for _, row_count in buckets)
            for stratum, buckets in self._coarse.items()
        }

    def table(self, **columns: Column) -> DataFrame:
        """Return the original DataFrame with additional columns, which may use the predicates from ``draw``."""
        return self._rows.withColumns(columns).drop(_TICKET, _TIE_BREAK)

    def draw(self, sample_sizes: Iterable[tuple[Hashable, int]]) -> list[Column]:
        """For each class and positive count, return a predicate that selects exactly that many rows of the class."""
        cutoffs = [
            _CutoffSearch.locate(stratum, count, self._coarse[stratum])
            for stratum, count in sample_sizes
            if count > 0
        ]
        if not cutoffs:
            return []
        shift, max_collect_rows = 64 - _BITS_PER_PASS, limit(
            self._rows.sparkSession, "collectRows"
        )
        while (
            sum(cutoff.rows for cutoff in cutoffs) > max(max_collect_rows, len(cutoffs))
            and shift >= _BITS_PER_PASS
        ):
            cutoffs = self._refine(
                cutoffs, shift, F.shiftright(_TICKET, shift - _BITS_PER_PASS)
            )
            shift -= _BITS_PER_PASS
        return [
            self._up_to(cutoff)
            for cutoff in self._refine(cutoffs, shift, F.struct(_TICKET, _TIE_BREAK))
        ]

    def _up_to(self, cutoff: _CutoffSearch) -> Column:
        if cutoff.rank < cutoff.rows:
            raise ValueError(
                "The key does not identify the rows. Leave it out for a table with repeats."
            )
        sample_hash, (cutoff_hash, cutoff_tie_break) = F.col(_TICKET), cutoff.bucket
        is_sampled = (sample_hash < cutoff_hash) | (
            (sample_hash == cutoff_hash) & (F.col(_TIE_BREAK) <= cutoff_tie_break)
        )
        return self._stratum.eqNullSafe(cutoff.stratum) & is_sampled

    def _refine(
        self, cutoffs: list[_CutoffSearch], shift: int, sub_bucket: Column
    ) -> list[_CutoffSearch]:
        """Narrow each cutoff from its current bucket (the hash shifted right by ``shift``) to a ``sub_bucket`` value."""
        bucket = F.shiftright(_TICKET, shift)
        in_cutoff_bucket = any_of(
            self._stratum.eqNullSafe(cutoff.stratum) & (bucket == cutoff.bucket)
            for cutoff in cutoffs
        )
        histograms = self._histograms(
            self._rows.where(in_cutoff_bucket), F.struct(bucket, sub_bucket)
        )
        refined = []
        for cutoff in cutoffs:
            sub_histogram = [
                (child, row_count)
                for (parent, child), row_count in histograms[cutoff.stratum]
                if parent == cutoff.bucket
            ]
            refined.append(
                _CutoffSearch.locate(cutoff.stratum, cutoff.rank, sub_histogram)
            )
        return refined

    def _histograms(self, df: DataFrame, bucket: Column) -> dict[Hashable, _Histogram]:
        counts_df = tally(
            df.select(self._stratum.alias("stratum"), bucket.alias("bucket"))
        )
        max_buckets = max(
            MAX_CLASSES << _BITS_PER_PASS, limit(df.sparkSession, "collectRows")
        )
        histograms = defaultdict(list)
        for stratum, value, count in collect_at_most(
            counts_df, max_buckets, "ticket buckets; the label has too many classes"
        ):
            histograms[stratum].append((value, count))
        return histograms
