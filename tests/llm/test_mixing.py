"""Test temperature mixing: exponent selection, token budgets and sampling order."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.llm.jobs import temperature_mixing
from statloom.llm.mixing import MixtureConfig, mix_sources
from statloom.session import session_settings
from tests.llm.support import read_sample_texts, with_conflicting_columns, tokenize
from tests.support import assert_same_rows

SIZES = np.array([100, 900, 9000])
ONCE = np.ones(3)
rng = random.Random(9)
SOURCES = ["web"] * 1500 + ["books"] * 200 + [None] * 60
ROWS = [
    (doc_id, source, "word " * rng.randint(1, 20))
    for doc_id, source in enumerate(SOURCES)
]


def documents(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, source string, text string")
    )


def weights(exponent: float) -> np.ndarray:
    return SIZES**exponent / (SIZES**exponent).sum()


def test_exponent_meets_target_entropy():
    source_weights = weights(
        MixtureConfig(entropy=0.8, max_epochs=100).exponent(SIZES, ONCE)
    )
    assert -source_weights @ np.log(source_weights) == pytest.approx(0.8 * math.log(3))
    assert MixtureConfig(entropy=0.1).exponent(SIZES, ONCE) == 1
    assert MixtureConfig(entropy=1, max_epochs=100).exponent(
        SIZES, ONCE
    ) == pytest.approx(0, abs=1e-5)
    ungrouped_exponent = MixtureConfig().exponent(np.array([100, 100, 900]), ONCE)
    assert MixtureConfig().exponent(
        np.array([100, 900]), np.array([2, 1])
    ) == pytest.approx(ungrouped_exponent)


def test_sampling_order_matches_block_shuffle_reference(spark):
    config = MixtureConfig(block_tokens=300)
    doc_tokens = {}
    source_tokens = Counter()
    for doc_id, source, text in ROWS:
        doc_tokens[doc_id] = len(tokenize(text))
        source_tokens[source] += doc_tokens[doc_id]
    exponent = config.exponent(np.array([*source_tokens.values()]), ONCE)
    scale = source_tokens.total() / sum(
        size**exponent for size in source_tokens.values()
    )

    # The reference uses Spark only to generate the random numbers.
    block_count_rows = [
        (doc_id, source, math.ceil(source_tokens[source] / 300))
        for doc_id, source, _ in ROWS
    ]
    block_expr = f"pmod(xxhash64({config.seed}, doc_id), blocks) AS block"
    sort_keys_df = create_local_df(
        spark, block_count_rows, "doc_id bigint, source string, blocks bigint"
    )
    sort_keys_df = sort_keys_df.selectExpr(
        "*", block_expr, "explode(sequence(0, 4)) AS epoch"
    ).selectExpr(
        "epoch",
        f"xxhash64({config.seed}, epoch, struct(source, block))",
        f"xxhash64({config.seed}, epoch, doc_id)",
        "doc_id",
        "source",
    )
    samples, cumulative_tokens = [], Counter()
    for epoch, _, _, doc_id, source in sorted(sort_keys_df.collect()):
        progress = (cumulative_tokens[source] + doc_tokens[doc_id] / 2) / round(
            scale * source_tokens[source] ** exponent
        )
        cumulative_tokens[source] += doc_tokens[doc_id]
        samples += [(progress, source or "", epoch, doc_id)] * (progress <= 1)

    actual = (
        mix_sources(documents(spark, ROWS), config)
        .orderBy("position")
        .select("epoch", "doc_id")
        .collect()
    )
    assert exponent < 1 and actual == [sample[2:] for sample in sorted(samples)]


def test_max_epochs_takes_precedence_over_target_entropy():
    source_weights = weights(
        MixtureConfig(entropy=1, max_epochs=4).exponent(SIZES, ONCE)
    )
    assert source_weights[0] * SIZES.sum() / SIZES[0] == pytest.approx(4)
    with pytest.raises(ValueError, match="epochs"):
        MixtureConfig(budget=50_000).exponent(SIZES, ONCE)


def test_samples_match_source_weights(spark):
    config = MixtureConfig(entropy=0.9, max_epochs=6, budget=20_000, block_tokens=100)
    mixed_df = mix_sources(documents(spark, ROWS), config)
    samples = mixed_df.toPandas().fillna("none").sort_values("position")
    assert samples.position.tolist() == list(range(1, len(samples) + 1))

    exponent = samples.exponent.iloc[0]
    raw_weights = {
        source: sum(len(row[2].split()) for row in ROWS if row[1] == source) ** exponent
        for source in set(SOURCES)
    }
    for source, group in (
        (source, samples[samples.source == (source or "none")])
        for source in raw_weights
    ):
        weight = raw_weights[source] / sum(raw_weights.values())
        assert group.weight.to_numpy() == pytest.approx(weight)
        assert abs(group.n_tokens.sum() - weight * config.budget) <= 10.5
        assert (
            group.epoch.is_monotonic_increasing
            and not group.duplicated(["doc_id", "epoch"]).any()
        )
        assert (
            group.epoch.value_counts().sort_index().iloc[:-1] == SOURCES.count(source)
        ).all()
        early_token_share = (
            group[group.position <= 400].n_tokens.sum()
            / samples.n_tokens.iloc[:400].sum()
        )
        assert early_token_share == pytest.approx(weight, abs=0.01)
    epoch_orders = [
        tuple(epoch_samples.doc_id)
        for _, epoch_samples in samples[samples.source == "none"].groupby("epoch")
    ]
    assert 2 < len(set(epoch_orders)) == len(epoch_orders) <= config.max_epochs

    with session_settings(
        spark, {"spark.statloom.windowRows": 100, "spark.statloom.broadcastBytes": 200}
    ):
        assert_same_rows(
            mix_sources(documents(spark, ROWS[::-1]).repartition(3), config), mixed_df
        )


def test_handles_edge_case_rows_custom_token_counts_and_empty_input(spark):
    rows = [
        (None, "a", "x"),
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "x"),
        (3, "a", "x y"),
        (4, "a", "x " * 200_000),
    ]
    docs_df = documents(spark, rows + rows)
    assert_same_rows(
        mix_sources(docs_df).select("doc_id", "n_tokens", "weight"),
        [(3, 2, 1.0), (4, 200_000, 1.0)],
    )
    assert_same_rows(
        mix_sources(docs_df, tokens=F.length("text")).select("n_tokens"),
        [(3,), (400_000,)],
    )
    assert mix_sources(documents(spark, [])).isEmpty()


def test_job_samples_balanced_corpus_for_exactly_one_epoch(spark, medium):
    expected = [
        (doc_id, len(tokenize(text)), 0)
        for doc_id, text in read_sample_texts(medium).items()
        if tokenize(text)
    ]
    assert_same_rows(
        temperature_mixing(spark, medium).select("doc_id", "n_tokens", "epoch"),
        expected,
    )
