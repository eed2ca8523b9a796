"""Streaming deduplication with no limit on the time between duplicates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.frames import quote_columns, alias_columns
from statloom.functions.hashing import row_hash
from statloom.operators.shaping import nullify_non_finite


def deduplicate_stream(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on all columns and return only the columns in ``keep``.

    The state store holds a 128-bit hash per distinct row instead of the full row. The collision probability is
    negligible even with a trillion rows.
    """
    hash_columns = {f"_digest_{i}": row_hash(df.columns, i) for i in range(2)}
    hashed_df = nullify_non_finite(df).select(
        *alias_columns(hash_columns), *quote_columns(keep)
    )
    return (
        hashed_df.mapInArrow(_deduplicate_before_shuffle, hashed_df.schema)
        .dropDuplicates(list(hash_columns))
        .drop(*hash_columns)
    )


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each Arrow batch to reduce skew, since Spark shuffles all copies of a row to one task."""
    for batch in batches:
        distinct = (
            pa.Table.from_batches([batch])
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()
