"""One-way analysis of variance (ANOVA) from per-level moments, without building a design matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns, col, quote_column
from statloom.functions.distributions import f_p_value
from statloom.functions.labels import significance_label
from statloom.functions.numbers import exact_mean_if_constant, snap_to_zero
from statloom.operators.cleaning import drop_missing
from statloom.operators.groups import GroupedTable
from statloom.operators.joins import join_lookup
from statloom.operators.shaping import VALUE_COL, stack_numbers

# A centred sum of squares below this fraction of the uncentred one is treated as rounding error.
_NOISE_TOLERANCE = 1e-26
_NUM_SALT_BUCKETS = 50_000


def stack_responses(
    df: DataFrame, responses: Sequence[str], factor: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``response``, dropping rows where the value or ``factor`` is missing."""
    return stack_numbers(
        drop_missing(df, [factor]), responses, "response", keep=[*keep, factor]
    )


def level_moments(df: DataFrame, responses: Sequence[str], factor: str) -> DataFrame:
    """Compute the count, mean and centred sum of squares per response and level, for batch or streaming input."""
    n = F.count(VALUE_COL)
    return (
        stack_responses(df, responses, factor)
        .groupBy("response", quote_column(factor))
        .agg(
            n.alias("level_n"),
            exact_mean_if_constant(
                F.avg(VALUE_COL), F.min(VALUE_COL), F.max(VALUE_COL)
            ).alias("level_mean"),
            (F.var_pop(VALUE_COL) * n).alias("level_squares"),
        )
    )


def anova_from_moments(moments: GroupedTable, **extra_aggs: Column) -> DataFrame:
    """Compute the F test and any ``extra_aggs`` for each group of ``level_moments``.

    The test result is null if the within-level variance is zero.
    """
    return _with_f_test(_sums_of_squares(moments, **extra_aggs))


def anova_by_response(moments: DataFrame) -> DataFrame:
    """Compute the equivalent of ``anova_from_moments`` per response, in one query plan without a checkpoint.

    Sums of squares decompose hierarchically, so levels are pre-aggregated in salted buckets and no single task
    processes all of them.
    """
    salted_df = moments.withColumn(
        "_batch",
        F.pmod(F.xxhash64(*quote_columns(moments.columns)), F.lit(_NUM_SALT_BUCKETS)),
    )
    bucket_sums_df = _sums_of_squares(
        GroupedTable.small(salted_df, ["response", "_batch"]),
        level_mean=F.sum(F.col("level_n") * F.col("level_mean")) / F.sum("level_n"),
    ).withColumnsRenamed({"n": "level_n", "ss_within": "level_squares"})
    pooled_df = _sums_of_squares(
        GroupedTable.small(bucket_sums_df, ["response"]),
        levels=F.sum("levels"),
        _plain=F.sum("_plain"),
        _inner=F.sum("ss_between"),
    )
    return _with_f_test(
        pooled_df.withColumn("ss_between", F.col("ss_between") + F.col("_inner")).drop(
            "_inner"
        )
    )


def _sums_of_squares(moments: GroupedTable, **extra_aggs: Column) -> DataFrame:
    n, mean = F.col("level_n"), F.col("level_mean")
    effect = mean - F.col("_grand_sum") / F.col("_grand_n")
    aggs = {
        "n": F.sum(n),
        "levels": F.count(n),
        "ss_between": F.sum(n * effect * effect),
        "ss_within": F.sum("level_squares"),
        "_plain": F.sum(n * mean * mean),
    }
    return moments.annotate(_grand_n=F.sum(n), _grand_sum=F.sum(n * mean)).summarise(
        **(aggs | extra_aggs)
    )


def _with_f_test(sums_df: DataFrame) -> DataFrame:
    tolerance = _NOISE_TOLERANCE * F.col("_plain")
    df_between = F.col("levels") - 1
    df_within = F.col("n") - F.col("levels")
    return (
        sums_df.withColumns(
            {
                ss: F.when(col(ss) > tolerance, col(ss)).otherwise(0.0)
                for ss in ("ss_between", "ss_within")
            }
        )
        .withColumn(
            "f_value",
            F.try_divide(
                F.try_divide("ss_between", df_between),
                F.try_divide("ss_within", df_within),
            ),
        )
        .withColumn("p_value", f_p_value("f_value", df_between, df_within))
        .drop("_plain")
    )


def anova_oneway(df: DataFrame, responses: Sequence[str], factor: str) -> DataFrame:
    """Test whether the mean of each response differs between the levels of ``factor``, in a single scan."""
    return anova_by_response(level_moments(df, responses, factor))


def anova_table(f_tests: DataFrame, factor: str) -> DataFrame:
    """Format F tests as a standard ANOVA table, with one row for the factor and one for the residual."""
    null = F.lit(None)

    def build_term(
        name: str, sum_sq: str, dof: Column, f_value: Column, p_value: Column
    ) -> Column:
        fields = {
            "term": F.lit(name),
            "sum_sq": col(sum_sq),
            "df": dof,
            "f_value": f_value,
            "p_value": p_value,
        }
        return F.struct(*[value.alias(field) for field, value in fields.items()])

    terms = F.array(
        build_term(
            factor,
            "ss_between",
            F.col("levels") - 1,
            F.col("f_value"),
            F.col("p_value"),
        ),
        build_term("residual", "ss_within", F.col("n") - F.col("levels"), null, null),
    )
    return f_tests.select("response", F.inline(terms)).withColumn(
        "significance", significance_label("p_value")
    )


def group_residuals(
    df: DataFrame, responses: Sequence[str], factor: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``observed`` value, ``fitted`` level mean and ``residual`` for each response and row."""
    means_df = level_moments(df, responses, factor).select(
        "response", quote_column(factor), "level_mean"
    )
    return join_lookup(
        stack_responses(df, responses, factor, keep), means_df, ["response", factor]
    ).select(
        "response",
        *quote_columns([*keep, factor]),
        F.col(VALUE_COL).alias("observed"),
        snap_to_zero("level_mean").alias("fitted"),
        snap_to_zero(F.col(VALUE_COL) - F.col("level_mean")).alias("residual"),
    )
