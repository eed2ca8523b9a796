"""Jobs that run the corpus operators with default settings on the tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.centroids import cluster_vectors
from statloom.llm.corpus import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    get_texts_by_id,
)
from statloom.llm.decontamination import find_benchmark_overlap
from statloom.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from statloom.llm.jaccard import near_duplicates
from statloom.llm.line_dedup import drop_boilerplate_lines, extract_visible_text
from statloom.llm.mixing import mix_sources
from statloom.llm.passage_dedup import drop_repeated_passages
from statloom.llm.quality import quality_verdicts
from statloom.llm.repair import repair_conversations
from statloom.llm.suffix_dedup import drop_repeated_substrings
from statloom.llm.toxicity import THRESHOLD, fit_toxicity
from statloom.llm.warc import read_warc, write_warc
from statloom.runtime import spread
from statloom.sources.store import ResultStore

# Hold out a third of the documents from training as the test set for the toxicity classifier.
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"


def warc_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the ``archive`` result, read them back, and return each page's record metadata."""
    with ResultStore(spark, output).publishing("archive") as archive_dir:
        write_warc(PAGES.read(spark, source), archive_dir)
    records = read_warc(spark, archive_dir, payloads=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file_name",
    )


def benchmark_decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    return find_benchmark_overlap(
        DOCUMENTS.read(spark, source), BENCHMARK.read(spark, source)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a Jaccard similarity threshold of 0.8."""
    return near_duplicates(DOCUMENTS.read(spark, source))


def passage_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word passages that are near duplicates of a passage in an earlier document."""
    return drop_repeated_passages(DOCUMENTS.read(spark, source))


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's canonical copy, number of copies and text digest."""
    docs = DOCUMENTS.read(spark, source)
    digests = get_texts_by_id(docs).select(
        "doc_id", F.sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of each remaining text."""
    return drop_repeated_substrings(DOCUMENTS.read(spark, source)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def temperature_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Return a document read order that downsamples large sources and upsamples small ones."""
    return mix_sources(DOCUMENTS.read(spark, source))


def load_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Load the toxicity labels, excluding the holdout set."""
    return LABELS.read(spark, source).where(f"NOT ({_HOLDOUT_CONDITION})")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = DOCUMENTS.read(spark, source)
    classifier = fit_toxicity(docs, load_training_labels(spark, source))
    scored = spread(docs).select(
        "doc_id",
        F.expr(_HOLDOUT_CONDITION).alias("held_out"),
        classifier.score("text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def site_line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's visible text and remove its host's boilerplate lines."""
    pages = spread(PAGES.read(spark, source))
    return drop_boilerplate_lines(
        pages.select("page_id", "url", extract_visible_text("html").alias("text"))
    )


def conversation_repair(spark: SparkSession, source: str) -> DataFrame:
    """Return each conversation's violations, minimum-cost edits to make roles alternate, and repaired turns."""
    return repair_conversations(CONVERSATIONS.read(spark, source))


def centroid_clustering(spark: SparkSession, source: str) -> DataFrame:
    """Assign each embedding to the nearest of 40 centroids, with the exact distance, inertia and centroid digest."""
    clustered = cluster_vectors(EMBEDDINGS.read(spark, source))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.withColumn("centroid_sha256", digest).drop("centroid")


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filter."""
    return quality_verdicts(spread(DOCUMENTS.read(spark, source)))


JOBS = (
    warc_round_trip,
    site_line_dedup,
    toxicity_scores,
    exact_dedup,
    jaccard_join,
    passage_dedup,
    suffix_array_dedup,
    benchmark_decontamination,
    temperature_mixing,
    quality_rules,
    centroid_clustering,
    conversation_repair,
)
