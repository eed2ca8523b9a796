"""A many-to-one join that handles lookup tables of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from statloom.frames import col, quote_column
from statloom.functions.hashing import row_hash
from statloom.runtime import limit, materialize

# With this many hot keys handled separately, no remaining key accounts for more than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_BYTES_PER_FIELD = 16


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per join key, using null-safe equality.

    The lookup table is broadcast only if its estimated size is small enough. Otherwise the most frequent keys in
    ``df`` use a broadcast join and only the remaining rows are shuffled, so no skewed key can overload a task.
    ``how`` is ``inner`` or ``left``.
    """
    lookup_df = lookup_df if lookup_df.isLocal() else materialize(lookup_df)
    max_broadcast_bytes = limit(df.sparkSession, "broadcastBytes")
    total_bytes, max_row_bytes = _estimate_size_bytes(lookup_df)
    if total_bytes <= max_broadcast_bytes:
        return _null_safe_join(df, F.broadcast(lookup_df), on, how)

    # Count keys by hash to bound their size. Keys missing from the lookup table are counted too.
    key_hash = row_hash(on)
    key_counts_df = (
        df.groupBy(key_hash.alias("_hot")).count().orderBy(F.desc("count"), "_hot")
    )
    hot_keys_df = F.broadcast(
        materialize(
            key_counts_df.limit(
                max(1, min(_MAX_HOT_KEYS, max_broadcast_bytes // max_row_bytes))
            ).select("_hot")
        )
    )
    is_hot = key_hash == F.col("_hot")
    lookup_df = lookup_df.withColumns(
        {name: col(name).cast(df.schema[name].dataType) for name in on}
    )
    hot_joined_df = _null_safe_join(
        df.join(hot_keys_df, is_hot, "semi"),
        F.broadcast(lookup_df.join(hot_keys_df, is_hot, "semi")),
        on,
        how,
    )
    return hot_joined_df.unionByName(
        _null_safe_join(df.join(hot_keys_df, is_hot, "anti"), lookup_df, on, how)
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough. Intended for joins without key skew."""
    return F.broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


def is_broadcastable(df: DataFrame) -> bool:
    """Whether a stored table measures at most ``spark.statloom.broadcastBytes``."""
    return _estimate_size_bytes(df)[0] <= limit(df.sparkSession, "broadcastBytes")


def _estimate_size_bytes(df: DataFrame) -> tuple[int, int]:
    """Estimate the size of a DataFrame and of its largest row, in bytes."""
    variable_size_exprs = [
        f"coalesce(octet_length(CAST({quote_column(field.name)} AS string)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, BooleanType, DateType))
    ]
    row_size_expr = " + ".join(
        [f"{_BYTES_PER_FIELD * len(df.schema)}L", *variable_size_exprs]
    )
    total_bytes, max_row_bytes = df.selectExpr(
        f"sum({row_size_expr})", f"max({row_size_expr})"
    ).collect()[0]
    return total_bytes or 0, max_row_bytes or 0


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_partner_{index}" for index, name in enumerate(on)}
    condition = [col(name).eqNullSafe(col(key_aliases[name])) for name in on]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
