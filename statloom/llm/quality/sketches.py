"""Mergeable quantile sketches stored as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts positive values in buckets whose bounds grow by ``BUCKET_GROWTH_FACTOR``, so every quantile is accurate
to within that factor. Values between 1e-10 and 1e10 need fewer than 4,700 buckets, regardless of row count. Merging
sums the counts and is lossless. Unlike with sampling-based sketches, the result does not depend on partitioning, merge
order or task retries, so a document's quality result is deterministic across runs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_GROWTH_FACTOR = 1.01


def build_quantile_sketch(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` of positive values per group and ``bucket``."""
    bucket = F.ceil(F.ln(value_col) / math.log(BUCKET_GROWTH_FACTOR)).alias("bucket")
    return (
        df.where(F.col(value_col) > 0)
        .groupBy(*group_cols, bucket)
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups, or from a union of several runs, into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def find_quantile_buckets(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and, for each named probability, the bucket at rank ``floor(p * (n - 1))``."""
    window = Window.partitionBy(*group_cols).orderBy("bucket")
    cumulative_counts = merge_sketches(sketches, group_cols).withColumns(
        {
            "through": F.sum("n").over(window),
            "total": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    buckets = [
        F.min(
            F.when(
                F.col("through") > probability * (F.col("total") - 1), F.col("bucket")
            )
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy(*group_cols).agg(F.sum("n").alias("n"), *buckets)


def bucket_upper_bound(bucket: Column) -> Column:
    """Return the inclusive upper bound of a bucket."""
    return F.pow(BUCKET_GROWTH_FACTOR, bucket)
