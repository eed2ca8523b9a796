"""Feature binning: candidate split thresholds for histogram-based learners."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.groups import (
    PRECEDING_COUNT_COL,
    ROW_COUNT_COL,
    GROUP_TOTAL_COL,
    GroupedTable,
    tally,
)
from statloom.operators.shaping import VALUE_COL, stack_numbers

MAX_BINS = 256


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], bins: int = MAX_BINS
) -> list[np.ndarray]:
    """Return ascending edges for at most ``bins`` bins per column. A value equal to an edge falls in the upper bin.

    Columns with at most ``bins`` distinct values get an edge between each pair of adjacent values. Other columns are
    split at exact, interpolated quantiles over all rows. About two values per bin are collected to the driver.
    """
    if not 2 <= bins <= MAX_BINS:
        raise ValueError(f"The number of bins must lie between 2 and {MAX_BINS}.")
    counts_df = tally(stack_numbers(df, columns, "column"))
    ranked_df = (
        GroupedTable.of(counts_df, ["column"]).rank(VALUE_COL, levels=F.lit(1)).rows()
    )
    rows_per_bin = F.greatest(F.col(GROUP_TOTAL_COL) - 1, F.lit(1)) / bins
    is_quantile_boundary = F.floor(
        (F.col(PRECEDING_COUNT_COL) + F.col(ROW_COUNT_COL)) / rows_per_bin
    ) > F.floor((F.col(PRECEDING_COUNT_COL) - 1) / rows_per_bin)
    candidates_pdf = (
        ranked_df.where((F.col("levels") <= bins) | is_quantile_boundary)
        .toArrow()
        .sort_by(VALUE_COL)
        .to_pandas()
    )

    edges = {}
    for column, group in candidates_pdf.groupby("column"):
        values = group[VALUE_COL].to_numpy()
        preceding_counts = group[PRECEDING_COUNT_COL].to_numpy()
        if group["levels"].iloc[0] <= bins:
            lower = values[:-1]
            upper = values[1:]
            fraction = 0.5
        else:
            positions = (group[GROUP_TOTAL_COL].iloc[0] - 1) * np.arange(1, bins) / bins
            ranks = np.array([np.floor(positions), np.ceil(positions)])
            (lower, upper), fraction = (
                values[preceding_counts.searchsorted(ranks, side="right") - 1],
                positions % 1,
            )
        edges[column] = np.unique(
            np.clip(
                lower * (1 - fraction) + upper * fraction,
                np.nextafter(lower, upper),
                upper,
            )
        )
    return [edges.get(column, np.zeros(0)) for column in columns]
