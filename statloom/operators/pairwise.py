"""Post-hoc pairwise comparisons of groups after a significant rank test (Dunn, 1964)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns, col, alias_columns
from statloom.functions.distributions import normal_two_sided_p_value
from statloom.functions.labels import SIGNIFICANT_ALPHA
from statloom.functions.numbers import snap_to_zero
from statloom.operators.comparison import GroupComparison
from statloom.runtime import materialize

_LEVELS_PER_TILE = 256


def dunn_test(
    df: DataFrame, responses: Sequence[str], factor: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Dunn's test for each response and pair of levels ``<factor>_a`` < ``<factor>_b``.

    The result has one row per comparison, including both sample sizes and medians. ``z`` is corrected for ties and is
    positive when level a has the higher mean pooled rank. ``adjusted_p`` is the two-sided ``p_value`` times the
    response's number of pairs (Bonferroni correction), and determines whether a pair is ``significant``. These four
    columns are null if all values are equal. The input is scanned once; pairs come from a tiled self-join of one row
    per level, so no single task generates all pairs for a high-cardinality factor.
    """
    comparison = GroupComparison(df, responses, factor, by)
    levels_df = materialize(comparison.level_ranks())
    keys = quote_columns(comparison.keys)
    num_tiles = F.ceil(F.col("levels") / _LEVELS_PER_TILE)

    def build_join_side(suffix: str, other_suffix: str, *shared_cols: str) -> DataFrame:
        level_cols = alias_columns(
            {
                f"{name}_{suffix}": col(name)
                for name in (factor, "n", "median", "mean_rank")
            }
        )
        tile = F.pmod(F.xxhash64(col(factor)), num_tiles)
        other_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
        return levels_df.select(
            *keys,
            *level_cols,
            *shared_cols,
            tile.alias(f"tile_{suffix}"),
            other_tiles.alias(f"tile_{other_suffix}"),
        )

    pairs_df = build_join_side("a", "b", "levels", "rank_variance").join(
        build_join_side("b", "a"), [*comparison.keys, "tile_a", "tile_b"]
    )
    standard_error = F.sqrt(
        F.col("rank_variance") * (1 / F.col("n_a") + 1 / F.col("n_b"))
    )
    num_pairs = F.col("levels") * (F.col("levels") - 1) / 2
    summary_cols = [
        f"{name}_{suffix}" for name in (factor, "n", "median") for suffix in "ab"
    ]
    return (
        pairs_df.where(col(f"{factor}_a") < col(f"{factor}_b"))
        .withColumn(
            "z",
            snap_to_zero(
                F.try_divide(
                    F.col("mean_rank_a") - F.col("mean_rank_b"), standard_error
                )
            ),
        )
        .withColumns(
            {
                "p_value": normal_two_sided_p_value("z"),
                "adjusted_p": normal_two_sided_p_value("z", num_pairs),
            }
        )
        .select(*keys, *quote_columns(summary_cols), "z", "p_value", "adjusted_p")
        .withColumn("significant", F.col("adjusted_p") < SIGNIFICANT_ALPHA)
    )
