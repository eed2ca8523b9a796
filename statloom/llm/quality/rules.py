"""Filter out documents that are outliers for their language and source.

A cutoff tuned for English news would drop valid German for its long words and valid code for its symbols. Each signal
is therefore sketched per language and source, thresholds are derived from the sketch's quantiles, and documents are
joined with their group's thresholds. Only bucket counts are shuffled, so large sources do not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import make_names_unique, alias_columns
from statloom.llm.quality.signals import COUNT_COLUMNS, with_text_counts
from statloom.llm.quality.sketches import (
    find_quantile_buckets,
    build_quantile_sketch,
    bucket_upper_bound,
)
from statloom.operators.joins import join_lookup
from statloom.sources.scratch import stash

GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class Rule:
    """A quality rule whose ``signal`` is a positive SQL expression over the ``with_text_counts`` columns.

    ``low`` and ``high`` enable the lower and upper thresholds.
    """

    name: str
    signal: str
    low: bool = False
    high: bool = False


# Rates use add-one smoothing, so a single occurrence is not an outlier in a group where most texts have none.
RULES = (
    Rule("length", "n_words", low=True),
    Rule("word_length", "word_chars / n_words", low=True, high=True),
    Rule("symbols", "(n_symbols + 1) / n_words", high=True),
    Rule("duplicate_lines", "(n_dup_lines + 1) / n_words", high=True),
    Rule("repetition", "(n_repeat_words + 1) / n_words", high=True),
)


@dataclass(frozen=True)
class Policy:
    """The quality rules to apply and the settings used to learn their thresholds.

    A document fails the base check if it has fewer than ``min_words`` words or more than ``max_repeat_percent``
    percent repeated words. All other documents are sketched. On a log scale, each threshold lies beyond the ``tail``
    (or ``1 - tail``) quantile by ``reach`` times that quantile's distance from the median. A group without outliers
    therefore keeps all its rows, while ``reach=0`` drops the tails themselves. A group with fewer than ``min_docs``
    documents falls back to its language's thresholds, and has none if the language is also too small.
    """

    rules: tuple[Rule, ...] = RULES
    tail: float = 0.05
    reach: float = 1.0
    min_docs: int = 100
    min_words: int = 20
    max_repeat_percent: int = 30

    def __post_init__(self) -> None:
        if not (
            self.rules
            and 0 <= self.tail <= 0.5
            and self.reach >= 0
            and self.min_words > 0
        ):
            raise ValueError(
                "A policy needs a rule, a tail from 0 to 0.5, no negative reach and at least one word."
            )

    def base_failed(self) -> Column:
        """Return whether a document's counts mark it as too short or too repetitive, regardless of its group."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def signal_sketches(counts_df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule``. Union the results to combine several batches."""
    signals = [
        column
        for rule in policy.rules
        for column in (F.lit(rule.name), F.expr(rule.signal).cast("double"))
    ]
    values = counts_df.where(~policy.base_failed()).select(
        *GROUP_COLUMNS, F.explode(F.create_map(signals)).alias("rule", "value")
    )
    return build_quantile_sketch(values, "value", [*GROUP_COLUMNS, "rule"])


def learn_thresholds(sketches: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return ``low`` and ``high`` thresholds and their sample size ``n_docs`` per group and rule with enough data."""

    def compute_bounds(*group_cols: str) -> DataFrame:
        probabilities = {"lower": policy.tail, "median": 0.5, "upper": 1 - policy.tail}
        lower = F.col("lower") - 1
        median = F.col("median") - 0.5
        upper = F.col("upper")
        low, high = (
            bucket_upper_bound(edge + policy.reach * (edge - median))
            for edge in (lower, upper)
        )
        bounds = F.struct(
            *alias_columns({"low": low, "high": high, "n_docs": F.col("n")})
        )
        buckets = find_quantile_buckets(sketches, group_cols, probabilities)
        return buckets.select(
            *group_cols, F.when(F.col("n") >= policy.min_docs, bounds).alias("fences")
        )

    language_bounds = compute_bounds("lang", "rule").withColumnRenamed(
        "fences", "fallback"
    )
    joined = join_lookup(
        compute_bounds(*GROUP_COLUMNS, "rule"), language_bounds, ["lang", "rule"]
    )
    resolved_bounds = joined.withColumn("fences", F.coalesce("fences", "fallback"))
    return resolved_bounds.where("fences IS NOT NULL").select(
        *GROUP_COLUMNS, "rule", "fences.*"
    )


def apply_thresholds(
    counts_df: DataFrame, thresholds: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Add or replace the ``base_failed``, ``kept`` and ``failed_rules`` (empty if the base check fails) columns."""
    bounds_col = make_names_unique([*counts_df.columns, "fences"])[-1]
    entries = F.collect_list(F.struct("rule", F.struct("low", "high")))
    joined = join_lookup(
        counts_df,
        thresholds.groupBy(*GROUP_COLUMNS).agg(
            F.map_from_entries(entries).alias(bounds_col)
        ),
        GROUP_COLUMNS,
        "left",
    )

    def flag_violation(rule: Rule) -> Column:
        signal = F.expr(rule.signal)
        bounds = F.col(bounds_col)[rule.name]
        return F.when(
            (F.lit(rule.low) & (signal < bounds.low))
            | (F.lit(rule.high) & (signal > bounds.high)),
            rule.name,
        )

    base_failed = policy.base_failed()
    failed_rules = F.when(base_failed, F.array()).otherwise(
        F.array_compact(F.array(*map(flag_violation, policy.rules)))
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.size(failed_rules) == 0),
        "failed_rules": failed_rules,
    }
    return joined.withColumns(result_columns).drop(bounds_col)


def quality_verdicts(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and ``failed_rules``, scanning the texts once.

    ``docs`` must have ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored, regardless of their
    names. Every row is counted and evaluated individually, so null ids and duplicate rows are allowed. A null language
    or source forms its own group. Null or empty texts fail the base check. Very long texts are processed in full,
    using memory proportional to their word count. Thresholds are inclusive, and a group of identical rows always falls
    within them. An empty input returns no rows.
    """
    counts_df = stash(
        with_text_counts(docs.select("doc_id", "text", *GROUP_COLUMNS)).drop("text")
    )
    thresholds = learn_thresholds(stash(signal_sketches(counts_df, policy)), policy)
    return apply_thresholds(counts_df, thresholds, policy).drop(*GROUP_COLUMNS)


def drop_low_quality(
    docs: DataFrame, policy: Policy = Policy(), thresholds: DataFrame | None = None
) -> DataFrame:
    """Return the rows that ``quality_verdicts`` marks as ``kept``, with all columns unchanged.

    To avoid shuffling the texts, counts are computed twice, or once if ``thresholds`` from an earlier run are given.
    """
    counts_df = with_text_counts(
        docs.select("text", *GROUP_COLUMNS, F.struct("*").alias("row"))
    ).select(*GROUP_COLUMNS, *COUNT_COLUMNS, "row")
    if thresholds is None:
        thresholds = learn_thresholds(stash(signal_sketches(counts_df, policy)), policy)
    return apply_thresholds(counts_df, thresholds, policy).where("kept").select("row.*")
