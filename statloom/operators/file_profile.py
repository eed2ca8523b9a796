"""Data profiling for delimited files with no declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns, literal_array
from statloom.functions.labels import null_if_token
from statloom.operators.cleaning import all_not_null
from statloom.operators.groups import ROW_COUNT_COL, tally
from statloom.operators.quantiles import describe_counts
from statloom.operators.shaping import VALUE_COL
from statloom.sources.delimited import (
    INFERRED_TYPES,
    BATCH_PARSED,
    TOO_MANY_FIELDS,
    infer_type_rank,
)
from statloom.sources.scratch import stash

_HAS_EXTRA_FIELDS = "size(_fields) > _width"
_STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")


def overlong_records(records_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return ``split_files`` records with extra fields, which ``profile_columns`` skips. ``file_keys`` identify the file."""
    reason = F.lit(TOO_MANY_FIELDS).alias("reject_reason")
    return records_df.where(_HAS_EXTRA_FIELDS).select(
        *quote_columns(file_keys), "record_no", reason, "record"
    )


def profile_columns(records_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Compute the type, missing count and numeric summary statistics per file and column of ``split_files`` output.

    The inferred type is the narrowest that fits all of the column's values in that file, or null if it has none.
    Fields absent from short records count as ``missing``. Files flagged ``BATCH_PARSED`` are profiled within their
    partition. Values from other files are counted and ranked across the cluster.
    """
    is_batch_parsed = (
        F.col(BATCH_PARSED) if BATCH_PARSED in records_df.columns else F.lit(False)
    )
    small_file_profiles_df = _profile_from_counts(
        _cells(records_df.where(is_batch_parsed), file_keys).withColumn(
            ROW_COUNT_COL, F.lit(1)
        ),
        file_keys,
        small=True,
    )
    return small_file_profiles_df.union(
        _profile_from_counts(
            stash(tally(_cells(records_df.where(~is_batch_parsed), file_keys))),
            file_keys,
            small=False,
        )
    )


def _cells(records_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Explode to one row per field. Headers set ``heading``; data sets the type ``rank`` and, if numeric, ``VALUE_COL``."""
    is_data = F.col("record_no") > 0
    null_padding = F.array_repeat(
        F.lit(None).cast("string"), F.col("_width") - F.size("_fields")
    )
    fields_df = records_df.where(f"NOT ({_HAS_EXTRA_FIELDS})").select(
        *quote_columns(file_keys),
        "record_no",
        F.posexplode(F.concat("_fields", null_padding)).alias("index", "text"),
    )
    return fields_df.withColumn(
        "rank", F.when(is_data, infer_type_rank(null_if_token("text")))
    ).select(
        *quote_columns(file_keys),
        (F.col("index") + 1).alias("column_no"),
        F.when(~is_data, F.col("text")).alias("heading"),
        "rank",
        F.when(
            F.col("rank") < INFERRED_TYPES.index("string"),
            F.col("text").try_cast("double"),
        ).alias(VALUE_COL),
    )


def _profile_from_counts(
    counts_df: DataFrame, file_keys: Sequence[str], small: bool
) -> DataFrame:
    column_keys = [*file_keys, "column_no"]

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(ROW_COUNT_COL)).otherwise(0))

    # Each column gets one row per distinct numeric value, plus one covering its header, strings and missing values.
    value_counts_df = counts_df.groupBy(*quote_columns(column_keys), VALUE_COL).agg(
        F.max("heading").alias("heading"),
        F.max("rank").alias("rank"),
        count_where(F.isnotnull(VALUE_COL)).alias(ROW_COUNT_COL),
        count_where(F.isnotnull("rank")).alias("present"),
        count_where(F.isnull("rank") & F.isnull("heading")).alias("missing"),
    )
    profiles_df = describe_counts(
        value_counts_df,
        column_keys,
        small,
        column_name=F.max("heading"),
        inferred_type=F.get(literal_array(INFERRED_TYPES), F.max("rank")),
        present=F.sum("present"),
        missing=F.sum("missing"),
    )
    has_statistics = (F.col("inferred_type") != "string") & all_not_null(file_keys)
    statistics = [
        F.when(has_statistics, F.col(name)).alias(name) for name in _STATISTICS
    ]
    n = F.col("present").alias("n")
    return profiles_df.select(
        *quote_columns(column_keys),
        "column_name",
        "inferred_type",
        n,
        "missing",
        *statistics,
    )
