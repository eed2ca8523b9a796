"""Random splits and resampling with exact sizes.

Results depend only on the rows and the seed, never on row order or partitioning, so task retries are
deterministic. A table with a key is split without a sort or shuffle.

``key`` lists the columns that uniquely identify a row. Omit it if the table has no key; duplicate rows are then
distinguished by a copy index, which costs one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import (
    quote_columns,
    any_of,
    col,
    collect_at_most,
    quote_column,
    create_local_df,
)
from statloom.functions.hashing import row_hash
from statloom.functions.labels import recode
from statloom.operators.cleaning import drop_missing, filter_binary_labels
from statloom.operators.groups import (
    PRECEDING_COUNT_COL,
    ROW_COUNT_COL,
    GROUP_TOTAL_COL,
    GroupedTable,
    number_rows,
    tally,
    explode_counts,
)
from statloom.operators.lottery import MAX_CLASSES, RandomSampler

_COPY_INDEX_COL = "_copy"


def _allocate_class_quotas(
    sizes: Mapping[Hashable, int], fraction: float
) -> dict[Hashable, int]:
    """Allocate ``ceil(fraction * n)`` rows across classes using the largest remainder method."""
    total = sum(sizes.values())
    sample_size = math.ceil(Fraction(str(fraction)) * total)
    quotas = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (-(sample_size * sizes[stratum] % total), repr(stratum)),
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def train_test_split(
    df: DataFrame,
    test_share: float = 0.2,
    key: Sequence[str] | None = None,
    stratify: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Add an ``is_test`` column that is true for exactly ``ceil(test_share * n)`` random rows.

    With ``stratify``, each class of that column is within one row of its proportional size in both splits.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}.")
    sampler = RandomSampler(df, key, seed, "split", stratify)
    return sampler.table(
        is_test=any_of(
            sampler.draw(_allocate_class_quotas(sampler.sizes, test_share).items())
        )
    )


def assign_random_folds(
    df: DataFrame, num_folds: int = 5, key: Sequence[str] | None = None, seed: int = 42
) -> DataFrame:
    """Assign each row a random zero-based ``fold``. Fold sizes differ by at most one."""
    sampler = RandomSampler(df, key, seed, "folds")
    n = sampler.sizes.get(None, 0)
    boundaries = accumulate(
        n // num_folds + (fold < n % num_folds) for fold in range(num_folds - 1)
    )
    boundary_masks = sampler.draw((None, boundary) for boundary in boundaries)
    return sampler.table(
        fold=reduce(add, [(~mask).cast("int") for mask in boundary_masks], F.lit(0))
    )


def assign_consecutive_folds(df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Assign a zero-based ``fold`` by splitting the rows, ordered by all columns, into contiguous ranges.

    The first ``n mod num_folds`` folds get one extra row. Duplicate rows may span two folds. Only the first
    column is ranked globally; full rows are sorted only for the few of its values that contain a fold boundary.
    """

    def get_fold_index(position: str, n: str) -> Column:
        base_size = f"({n} DIV {num_folds})"
        remainder = f"({n} % {num_folds})"
        return F.expr(
            f"CASE WHEN {position} < {remainder} * ({base_size} + 1) THEN ({position}) DIV ({base_size} + 1) "
            f"ELSE ({position} - {remainder}) DIV {base_size} END"
        ).cast("int")

    first_col_name = df.columns[0]
    first_col = col(df.columns[0])
    last_fold = get_fold_index(
        f"{PRECEDING_COUNT_COL} + {ROW_COUNT_COL} - 1", GROUP_TOTAL_COL
    )
    ranked_values = (
        GroupedTable.of(tally(df, [first_col_name])).rank(first_col_name).rows()
    )
    boundaries = ranked_values.where(
        last_fold
        > get_fold_index(f"greatest({PRECEDING_COUNT_COL} - 1, 0)", GROUP_TOTAL_COL)
    )
    fold, offset, total = F.lit(0), F.lit(None), 0
    for preceding_count, total, value, fold_index in sorted(
        boundaries.select(
            PRECEDING_COUNT_COL, GROUP_TOTAL_COL, first_col, last_fold
        ).head(num_folds)
    ):
        fold = F.when(
            first_col.isNotNull() if value is None else first_col > value, fold_index
        ).otherwise(fold)
        offset = F.when(first_col.eqNullSafe(value), preceding_count).otherwise(offset)

    boundary_df = (
        GroupedTable.of(tally(df.where(offset.isNotNull())), [first_col_name])
        .rank(*df.columns)
        .rows()
    )
    assigned_df = explode_counts(
        boundary_df.withColumn("_first", offset), _COPY_INDEX_COL
    ).select(
        *quote_columns(df.columns),
        get_fold_index(
            f"_first + {PRECEDING_COUNT_COL} + {_COPY_INDEX_COL}", f"{total}L"
        ),
    )
    return df.where(offset.isNull()).withColumn("fold", fold).union(assigned_df)


def class_sizes(df: DataFrame, label: str) -> dict[Hashable, int]:
    """Count the rows in each class, ignoring rows with a missing label."""
    return dict(
        collect_at_most(
            tally(drop_missing(df, [label]), [label]),
            MAX_CLASSES,
            f"classes in {label}",
        )
    )


def undersample(
    df: DataFrame, label: str, key: Sequence[str] | None = None, seed: int = 42
) -> DataFrame:
    """Undersample every class to the size of the smallest, without replacement."""
    return _undersample(
        RandomSampler(drop_missing(df, [label]), key, seed, "undersample", label)
    )


def _undersample(sampler: RandomSampler) -> DataFrame:
    return _sample_by_quota(
        sampler, dict.fromkeys(sampler.sizes, min(sampler.sizes.values(), default=0))
    )


def _sample_by_quota(
    sampler: RandomSampler, quotas: Mapping[Hashable, int]
) -> DataFrame:
    return (
        sampler.table(_kept=any_of(sampler.draw(quotas.items())))
        .where("_kept")
        .drop("_kept")
    )


def sample_balanced(
    df: DataFrame,
    label: str,
    sample_size: int,
    key: Sequence[str] | None = None,
    seed: int = 42,
) -> DataFrame:
    """Sample ``sample_size`` rows, or all if there are fewer, as evenly across classes as their sizes allow."""
    sampler = RandomSampler(drop_missing(df, [label]), key, seed, "even sample", label)
    quotas = {}
    for stratum, size in sorted(
        sampler.sizes.items(), key=lambda item: (item[1], repr(item[0]))
    ):
        quotas[stratum] = min(
            size,
            (sample_size - sum(quotas.values())) // (len(sampler.sizes) - len(quotas)),
        )
    return _sample_by_quota(sampler, quotas)


def oversample(
    df: DataFrame, label: str, key: Sequence[str] | None = None, seed: int = 42
) -> DataFrame:
    """Oversample every class to the size of the largest, with replacement. ``is_copy`` flags the added rows."""
    return _oversample_classes(
        drop_missing(df, [label]), label, class_sizes(df, label), key, seed
    )


def _oversample_classes(
    df: DataFrame,
    label: str,
    sizes: Mapping[Hashable, int],
    key: Sequence[str] | None,
    seed: int,
) -> DataFrame:
    result = df.withColumn("is_copy", F.lit(False))
    for stratum, size in sorted(sizes.items()):
        if deficit := max(sizes.values()) - size:
            sampled_df = _sample_with_replacement(
                df.where(col(label) == stratum), size, deficit, key, (seed, stratum)
            )
            result = result.unionByName(sampled_df.withColumn("is_copy", F.lit(True)))
    return result


def _sample_with_replacement(
    df: DataFrame, size: int, draws: int, key: Sequence[str] | None, salt: tuple
) -> DataFrame:
    unique_df = df if key else explode_counts(tally(df), _COPY_INDEX_COL, size)
    numbered_df = number_rows(
        unique_df, key or unique_df.columns, "_number", data_type="bigint"
    ).drop(_COPY_INDEX_COL)
    sampled_indices = df.sparkSession.range(draws).select(
        (F.pmod(row_hash(["id"], *salt), size) + 1).alias("_number")
    )
    # Aggregating the draws first keeps the join one-to-one, even if a row of a tiny class is sampled many times.
    return explode_counts(
        numbered_df.join(tally(sampled_indices), "_number"), _COPY_INDEX_COL, draws
    ).select(quote_columns(df.columns))


class RebalanceResult(NamedTuple):
    """The balanced ``rows`` and a ``report`` of each class's count and share before and after rebalancing."""

    rows: DataFrame
    report: DataFrame


def rebalance(
    df: DataFrame, label: str, key: Sequence[str] | None = None, seed: int = 42
) -> RebalanceResult:
    """Resample class 0 to the exact size of class 1, leaving class 1 unchanged. Other labels are dropped."""
    sampler = RandomSampler(
        filter_binary_labels(df, label), key, seed, "undersample", label
    )
    sizes_before = sampler.sizes
    sizes_after = (
        dict.fromkeys(sizes_before, sizes_before[1])
        if len(sizes_before) == 2
        else sizes_before
    )
    if sizes_before.get(0, 0) > sizes_after.get(0, 0):
        balanced_df = _undersample(sampler)
    else:
        balanced_df = _oversample_classes(
            sampler.table(), label, sizes_before, key, seed
        ).drop("is_copy")
    counts = [
        (stage, int(stratum), size, size / sum(sizes.values()))
        for stage, sizes in (("before", sizes_before), ("after", sizes_after))
        for stratum, size in sorted(sizes.items())
    ]
    schema = f"stage string, {quote_column(label)} int, n bigint, share double"
    return RebalanceResult(
        balanced_df, create_local_df(df.sparkSession, counts, schema)
    )


def balanced_weight(label: str, sizes: Mapping[Hashable, int]) -> Column:
    """Return sample weights that give every class the same total weight and sum to the row count."""
    total = sum(sizes.values())
    return recode(
        label, {stratum: total / (len(sizes) * size) for stratum, size in sizes.items()}
    ).cast("double")


def positive_weight(label: str, sizes: Mapping[Hashable, int]) -> Column:
    """Return sample weights of 1 for class 0 and the negative-to-positive ratio for class 1."""
    return recode(label, {0: 1.0, 1: sizes.get(0, 0) / sizes.get(1, 1)})
