"""Test the corpus pipeline on a synthetic corpus with a test case for every stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from statloom.frames import create_local_df
from statloom.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from statloom.sources.store import ResultStore
from tests.llm.support import apply_random_edits, random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, write_table

rng = random.Random(14)
QUESTION = random_text(rng, 20)
CLEAN_TEXTS = {doc_id: random_text(rng, 150) for doc_id in range(200)}
BAD_TEXTS_BY_STAGE = {
    "toxicity": {
        doc_id: f"{random_text(rng, 80)} idiot {random_text(rng, 9)} scum"
        for doc_id in range(200, 230)
    },
    "exact_dedup": {
        300: CLEAN_TEXTS[1],
        301: CLEAN_TEXTS[1].replace(" ", "\n"),
        302: CLEAN_TEXTS[2],
    },
    "jaccard_join": {
        400: apply_random_edits(rng, CLEAN_TEXTS[3], 1),
        401: apply_random_edits(rng, CLEAN_TEXTS[3], 2),
        402: CLEAN_TEXTS[4] + "!",
    },
    "benchmark_decontamination": {500: f"{random_text(rng, 60)} {QUESTION}"},
}
TEXTS = CLEAN_TEXTS | {
    doc_id: text
    for bad_texts in BAD_TEXTS_BY_STAGE.values()
    for doc_id, text in bad_texts.items()
}
ROWS = [
    (doc_id, text, "xx", "web" if doc_id % 10 else "books", len(text))
    for doc_id, text in TEXTS.items()
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("corpus")
    write_table(
        source_dir, DOCUMENTS, [dict(zip(DOCUMENTS.schema.names, row)) for row in ROWS]
    )
    write_table(source_dir, BENCHMARK, [{"item_id": 0, "text": QUESTION}])
    write_table(
        source_dir,
        LABELS,
        [
            {"doc_id": doc_id, "toxic": int(doc_id >= 200)}
            for doc_id in range(0, 230, 2)
        ],
    )
    return str(source_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, source, tmp_path):
    mixed = corpus_pipeline.run(spark, source, str(tmp_path)).toPandas()
    store, remaining = ResultStore(spark, str(tmp_path)), ROWS
    for stage, bad_texts in BAD_TEXTS_BY_STAGE.items():
        remaining = [row for row in remaining if row[0] not in bad_texts]
        assert store.read(stage).dtypes == DOCUMENTS.read(spark, source).dtypes
        assert_same_rows(store.read(stage), remaining)
    assert all(
        CLEAN_TEXTS[doc_id] == text for doc_id, text in zip(mixed.doc_id, mixed.text)
    )
    assert sorted(mixed.position) == list(range(1, 201))
    assert 0.3 < (mixed.source == "books").mean() < 0.4


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("toxicity", [None, 1, 2, 3, 3, 4, 5]),
        ("exact_dedup", [1, 3, 4]),
        ("jaccard_join", [1, 2, 3, 4]),
        ("benchmark_decontamination", [None, 1, 2, 3, 3, 4, 5]),
        ("source_mixing", [3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, source, stage, kept):
    long_text = random_text(rng, 30_000)
    texts = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (5, long_text),
    ]
    docs = with_conflicting_columns(
        create_local_df(
            spark, [(*row, None, None, None) for row in texts], DOCUMENTS.columns
        )
    )
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result = run_stage(spark, docs, source)
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in kept])
    assert stage == "source_mixing" or set(collect_rows(result)) <= set(
        collect_rows(docs)
    )
    assert run_stage(spark, docs.limit(0), source).isEmpty()
