"""Test quality rules against a pure-Python reference implementation, using synthetic texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from statloom.frames import create_local_df
from statloom.llm.jobs import quality_rules
from statloom.llm.quality import (
    Policy,
    drop_low_quality,
    learn_thresholds,
    quality_verdicts,
    signal_sketches,
    with_text_counts,
)
from statloom.llm.quality.signals import COUNT_COLUMNS
from statloom.llm.quality.sketches import (
    BUCKET_GROWTH_FACTOR,
    find_quantile_buckets,
    build_quantile_sketch,
)
from statloom.plans.equivalent_sql import load_equivalent_sql
from tests.llm.support import (
    collect_by_id,
    documents,
    ngrams,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, run_sql


def table(spark, rows):
    schema = "doc_id bigint, text string, lang string, source string, n_words string, fences int, row int"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def counts(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngram_counts = Counter(ngrams(words, 8))
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return dict(
        zip(
            COUNT_COLUMNS,
            (
                len(words),
                len("".join(words)),
                n_symbols,
                len(lines) - len(set(lines)),
                len(repeated),
            ),
        )
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return symbol-free news, symbol-heavy code, and three code-like outliers in the news and blog sources."""
    rng = random.Random(3)

    def generate_text(symbol: str = "") -> str:
        return " ".join(
            symbol + random_text(rng, 1) for _ in range(rng.randrange(200, 400))
        )

    rows = [(doc_id, generate_text(), "en", "news") for doc_id in range(2_400)]
    rows += [(doc_id, generate_text("#"), "en", None) for doc_id in range(3_000, 3_100)]
    outlier_groups = [("en", "news"), ("en", "blog"), (None, "blog")]
    return rows + [
        (doc_id, generate_text("#"), *group)
        for doc_id, group in enumerate(outlier_groups, 5_000)
    ]


def test_text_counts_match_reference(spark):
    rng, ngram = random.Random(0), "a b c d e f g h"
    texts = [
        None,
        "",
        " \n\n ",
        "x " * 8,
        "x " * 9,
        f"{ngram}\n{ngram}",
        f"{ngram} i {ngram[:-1]}",
        "𝒳 é b\x0b<#>",
    ]
    texts += [
        "a\r\na\n\n \n \na\n",
        "ab c d e f g h i - a bc d e f g h i",
        random_text(rng, 150_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b\t", "$\n"], [9, 3, 1], k=rng.randrange(120)))
        for _ in range(200)
    ]
    actual = collect_by_id(
        with_text_counts(documents(spark, enumerate(texts))).select(
            "doc_id", *COUNT_COLUMNS
        )
    )
    assert actual == dict(enumerate(map(counts, texts)))


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 5_001)
    df = create_local_df(
        spark,
        [("all", i % 7, value) for i, value in enumerate(values)],
        "g string, batch int, x double",
    )
    quantiles = {"least": 0, "low": 0.01, "median": 0.5, "most": 1}
    (actual,) = find_quantile_buckets(
        build_quantile_sketch(df, "x", ["g", "batch"]), ["g"], quantiles
    ).collect()
    assert actual[1:] == (
        5_001,
        *(
            math.ceil(math.log(q, BUCKET_GROWTH_FACTOR))
            for q in np.quantile(values, list(quantiles.values()))
        ),
    )


def test_uses_source_thresholds_with_language_fallback(spark, corpus, both_plans):
    actual = collect_by_id(quality_verdicts(table(spark, corpus)))
    assert sum(not actual[doc_id]["kept"] for doc_id in range(2_400)) < 24
    assert all(actual[doc_id]["kept"] for doc_id in range(3_000, 3_100))
    assert [
        "symbols" in actual[doc_id]["failed_rules"] for doc_id in (5_000, 5_001, 5_002)
    ] == [True, True, False]


def test_filtering_with_merged_sketches_matches_single_batch_and_preserves_columns(
    spark, corpus
):
    docs = table(spark, corpus)
    sketches = [
        signal_sketches(with_text_counts(docs.where(f"doc_id % 2 = {batch}")))
        for batch in (0, 1)
    ]
    thresholds = learn_thresholds(sketches[0].union(sketches[1]).cache())
    expected = docs.join(quality_verdicts(docs).where("kept"), "doc_id", "semi")
    assert_same_rows(drop_low_quality(docs, thresholds=thresholds), expected)


def test_base_check_boundaries_duplicate_rows_and_empty_input(spark):
    def generate_words(count: int, start: int = 0) -> str:
        return "".join(f"w{i} " for i in range(start, start + count))

    texts = [
        None,
        generate_words(19),
        generate_words(20),
        generate_words(9) * 2 + generate_words(42, 9),
        generate_words(9) * 2 + generate_words(41, 9),
    ]
    rows = [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)] + [
        (None, generate_words(30), None, None)
    ] * 150
    actual = quality_verdicts(table(spark, rows)).select(
        "doc_id", "base_failed", "kept"
    )
    expected = [*enumerate([True, True, False, False, True]), *[(None, False)] * 150]
    assert_same_rows(
        actual,
        [(doc_id, base_failed, not base_failed) for doc_id, base_failed in expected],
    )
    assert (
        quality_verdicts(table(spark, [])).isEmpty()
        and drop_low_quality(table(spark, [])).isEmpty()
    )
    with pytest.raises(ValueError, match="tail"):
        Policy(tail=0.9)


def test_job_matches_equivalent_sql_without_python_udfs(spark, medium, capsys):
    verdicts = quality_rules(spark, medium)
    assert_same_rows(verdicts, run_sql(load_equivalent_sql(quality_rules), medium))
    for df in (
        verdicts,
        signal_sketches(
            with_text_counts(spark.read.parquet(f"{medium}/documents.parquet"))
        ),
    ):
        assert not re.search(r"Python|Arrow|Pandas", physical_plan(df, capsys))
