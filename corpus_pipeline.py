"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes a Spark session, the previous stage's output, and the directory containing the other tables. The
first four stages only filter rows: they preserve any extra columns and return empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from statloom.llm.corpus import BENCHMARK, DOCUMENTS, deduplicate_by_id
from statloom.llm.decontamination import drop_contaminated
from statloom.llm.exact_dedup import find_exact_duplicates
from statloom.llm.jaccard import near_duplicates
from statloom.llm.jobs import load_training_labels
from statloom.llm.mixing import mix_sources
from statloom.llm.toxicity import THRESHOLD, fit_toxicity
from statloom.operators.joins import broadcast_if_small
from statloom.runtime import spread
from statloom.session import get_session
from statloom.sources.store import ResultStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Each row is scored on its text; null text is treated as empty."""
    classifier = fit_toxicity(docs, load_training_labels(spark, sf_dir))
    return spread(docs).where(classifier.score("text") < THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the first document. Null and empty texts are equal.

    Rows with a null ID are dropped. For duplicate IDs, the row with the greatest text value is used.
    """
    return _kept(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, plus all documents with no words.

    Null and duplicate IDs are handled as in ``drop_exact_copies``.
    """
    return _kept(docs, near_duplicates(docs, count_links=False))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Each row is checked on its own text."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample, adding ``position`` and ``epoch`` or overwriting them if they exist.

    Rows with a null ID or no words are never sampled. A null source is treated as a separate source.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text", "source").drop("position", "epoch")
    return docs.join(mix_sources(docs).select("doc_id", "position", "epoch"), "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is saved by stage name in ``output`` and read back."""
    docs = DOCUMENTS.read(spark, sf_dir)
    store = ResultStore(spark, output)
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def _kept(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    docs = deduplicate_by_id(docs, "doc_id", "text")
    dropped_ids = broadcast_if_small(dedup_results.where("NOT kept").select("doc_id"))
    return docs.join(dropped_ids, docs["doc_id"] == dropped_ids["doc_id"], "anti")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mixture."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.source, arguments.output).show()
