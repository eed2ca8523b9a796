"""Mix corpus sources using temperature sampling.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent. An exponent of 1 keeps the
natural distribution, and 0 weights all sources equally. Documents are then sampled into a read order by weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.corpus import deduplicate_by_id
from statloom.llm.words import word_count
from statloom.operators.groups import PRECEDING_COUNT_COL, GroupedTable, number_rows
from statloom.operators.joins import join_lookup
from statloom.runtime import materialize, spread
from statloom.sources.scratch import stash

_BISECTION_STEPS = 50
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for temperature-based source mixing.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights. ``max_epochs``
    caps the passes over any source and takes precedence if the two conflict. ``budget`` is the number of tokens to
    sample and defaults to the corpus size. Documents are shuffled in blocks of about ``block_tokens`` tokens.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 15
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or self.block_tokens < 1
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "The entropy must be from 0 to 1, and the epochs and token counts positive."
            )

    def exponent(self, sizes: np.ndarray, counts: np.ndarray) -> float:
        """Compute the sampling exponent, given ``counts[i]`` sources with ``sizes[i]`` tokens each.

        Returns the largest exponent that meets the entropy target, raised if needed to satisfy ``max_epochs``. Lowering
        it increases both the entropy and the smallest source's epochs, so each bound can be found by bisection.
        """
        if not len(sizes):
            return 1.0
        sizes = sizes.astype(float)
        budget = sizes @ counts if self.budget is None else self.budget

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sizes**exponent @ counts)

        def meets_min_entropy(exponent: float) -> bool:
            weights = compute_weights(exponent)
            return (
                -(weights * np.log(weights)) @ counts
                >= self.entropy * math.log(counts.sum()) - _TOLERANCE
            )

        def within_max_epochs(exponent: float) -> bool:
            return (
                compute_weights(exponent) * budget / sizes
            ).max() <= self.max_epochs * (1 + _TOLERANCE)

        if not within_max_epochs(1.0):
            raise ValueError(
                f"A budget of {budget:.0f} tokens takes more than {self.max_epochs} epochs."
            )
        return max(
            _bisect_feasible_value(meets_min_entropy, 0.0, 1.0),
            _bisect_feasible_value(within_max_epochs, 1.0, 0.0),
        )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample ``docs`` (``doc_id``, ``source``, ``text``) into a read order that matches the source weights.

    Returns one row per sample: ``position`` (1-based), ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (0-based), the
    source's ``weight`` and the ``exponent``. A source's blocks are reshuffled for each epoch, and the last epoch
    stops within half a document of the source's token quota. Sources are interleaved evenly, so every prefix of
    the output has the same weights. Ties are broken by source and id.

    ``tokens`` is the per-row token count and defaults to the word count. Documents without tokens are never sampled.
    Null is treated as its own source. Rows with a null id are dropped, and duplicate ids keep the longest row.
    Empty input returns no rows.

    Long texts are not truncated, so memory use is proportional to text length. Other columns are ignored, regardless
    of their names.
    """
    n_tokens = (
        (word_count("text") if tokens is None else tokens)
        .cast("bigint")
        .alias("n_tokens")
    )
    doc_sizes = stash(spread(docs).select("doc_id", "source", n_tokens)).where(
        "n_tokens > 0"
    )
    doc_sizes = deduplicate_by_id(doc_sizes, "doc_id", "n_tokens", "source")
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("available"))
    )
    n_blocks = F.ceil(F.col("available") / config.block_tokens)
    doc_sizes = join_lookup(
        doc_sizes, _with_quotas(source_sizes, config), ["source"]
    ).withColumn(
        "block",
        F.struct(
            "source",
            F.pmod(F.xxhash64(F.lit(config.seed), "doc_id"), n_blocks).alias("number"),
        ),
    )

    random_key = F.xxhash64(F.lit(config.seed), "epoch", "doc_id")
    block_window = Window.partitionBy("block", "epoch").orderBy(random_key, "doc_id")
    token_midpoint = (
        F.col(PRECEDING_COUNT_COL)
        + F.sum("n_tokens").over(block_window)
        - F.col("n_tokens") / 2
    )
    sampled_docs = (
        doc_sizes.join(_sample_blocks(doc_sizes, config.seed), "block")
        .withColumn("progress", token_midpoint / F.col("quota"))
        .where("progress <= 1")
    )
    output_cols = ["doc_id", "source", "n_tokens", "epoch", "weight", "exponent"]
    sort_keys = ["progress", "source", "epoch", "doc_id"]
    return number_rows(
        sampled_docs.select("progress", *output_cols),
        sort_keys,
        "position",
        data_type="bigint",
    ).select("position", *output_cols)


def _bisect_feasible_value(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value closest to ``target`` that satisfies a monotonic predicate known to be true at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _with_quotas(source_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    # Safe to collect for any number of sources: T tokens allow fewer than sqrt(2 T) distinct source sizes.
    histogram = source_sizes.groupBy("available").count().toArrow().sort_by("available")
    sizes, counts = (column.to_numpy() for column in histogram.columns)
    exponent = config.exponent(sizes, counts)
    weight = F.pow("available", F.lit(exponent)) / float(sizes**exponent @ counts or 1)
    budget = int(sizes @ counts) if config.budget is None else config.budget
    quota = F.round(weight * budget).cast("bigint")
    return source_sizes.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    ).where("quota > 0")


def _sample_blocks(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Shuffle blocks per epoch and return those that start within their source's quota, with their token offsets."""
    blocks = doc_sizes.groupBy("block", "source", "quota", "available").agg(
        F.sum("n_tokens").alias("tokens")
    )
    blocks = blocks.withColumn(
        "epoch", F.expr("explode(sequence(0, int((quota - 1) div available)))")
    )
    sort_keys = [
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "block"),
        F.col("block.number"),
    ]
    ranked = (
        GroupedTable.of(blocks, ["source"]).rank(*sort_keys, weight="tokens").rows()
    )
    return ranked.where(F.col(PRECEDING_COUNT_COL) < F.col("quota")).select(
        "block", "epoch", PRECEDING_COUNT_COL
    )
