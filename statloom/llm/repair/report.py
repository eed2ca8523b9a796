"""Summarize each repaired conversation in one row, to audit a run without retaining its text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(parts: DataFrame) -> DataFrame:
    """Return the ``COUNT_COLUMNS``, ``audit`` and a digest for each conversation from ``repair_conversations``.

    ``repaired_sha256`` is the hash of the ``role:text`` lines joined by newlines. Partial SHA-256 digests cannot be
    merged, so the parts of a long conversation are streamed through a single task in order, one batch at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
    )
    transcripts_df = parts.withColumn(
        "transcript", F.array_join(lines, "\n").cast("binary")
    ).drop("turns")
    single_part_df = transcripts_df.where("whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("transcript", 256).alias("repaired_sha256"),
    )
    schema = to_arrow_schema(single_part_df.schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merged(conv_parts)}], schema
            )

    sorted_parts_df = (
        transcripts_df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.union(
        sorted_parts_df.mapInArrow(summarize_partition, single_part_df.schema)
    )


def _merged(parts: Iterator[dict]) -> dict:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {
            name: _add_or_none(total, part[name]) for name, total in totals.items()
        }
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"])
            separator = b"\n"
    return {**totals, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _add_or_none(total: int | None, value: int | None) -> int | None:
    """Return the sum, or None on null input or long overflow, which gaps between extreme turn numbers can cause."""
    return None if None in (total, value) or total + value >= 1 << 63 else total + value
