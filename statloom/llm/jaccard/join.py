"""Near-duplicate detection: candidate generation with an LSH forest, followed by exact verification."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.corpus import get_texts_by_id, workspace
from statloom.llm.jaccard.forest import Forest
from statloom.llm.jaccard.verification import Similarity, verify
from statloom.llm.words import TokenisedTexts, iter_chunk_slices
from statloom.operators.components import connected_components
from statloom.operators.joins import join_lookup, broadcast_if_small
from statloom.runtime import spread
from statloom.sources.scratch import TempFolder, stash

_log = logging.getLogger(__name__)


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: Forest = Forest(),
    count_links: bool = True,
) -> DataFrame:
    """Link documents that meet the similarity threshold and group each connected component into a duplicate class.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest id in its class), ``class_size``, ``n_links``
    (the number of other documents linked to it, including exact duplicates) and ``kept`` (``doc_id == class_id``).
    Every link is verified, and the expected recall is at least ``forest.recall``. Group sizes are not capped. Exact
    duplicates need no comparisons, and close variants of one text cost O(1) each. Each less similar member of a group
    of n costs O(n), distributed across tasks. If ``count_links`` is false, ``n_links`` is omitted, the classes are
    the same, and only members that remain disconnected from the bulk of their group cost O(n).

    A text shorter than a shingle is treated as one shingle. Texts that are null, empty or contain no words have no
    links. Rows with a null id are dropped, rows sharing an id are deduplicated by keeping the maximum text, and
    empty input produces no rows.

    Long texts are not chunked, so memory use is proportional to text length. Other columns are ignored, regardless
    of their names.
    """
    texts = spread(get_texts_by_id(docs))
    min_prefix_len = forest.prefix_for(similarity.levels[:1], np.ones(1))
    with workspace(docs.sparkSession) as scratch:
        schema = "doc_id bigint, wording binary, paths binary"
        signatures = scratch.stash(
            texts.mapInArrow(partial(_compute_signatures, similarity, forest), schema)
        )
        exact_groups = scratch.stash(
            _group_exact_duplicates(signatures.select("doc_id", "wording"))
        )
        duplicate_ids = broadcast_if_small(
            exact_groups.where("doc_id != original").select("doc_id")
        )
        canonical_signatures = signatures.where("paths IS NOT NULL").join(
            duplicate_ids, "doc_id", "anti"
        )
        edges = scratch.stash(
            forest.neighbours(
                canonical_signatures, signatures.count(), min_prefix_len, scratch
            )
        )

        candidate_ids = edges.selectExpr("explode(array(a, b)) AS doc_id").distinct()
        copy_counts = scratch.stash(
            exact_groups.join(candidate_ids, "doc_id").select("doc_id", "copies")
        )
        candidates = scratch.stash(
            texts.join(broadcast_if_small(copy_counts), "doc_id")
        )
        verify_clusters = partial(
            verify, similarity, scratch=scratch, count_links=count_links
        )
        classes = _assign_duplicate_classes(
            exact_groups,
            _find_similar_documents(
                candidates, edges, verify_clusters, similarity, forest, scratch
            ),
            scratch,
        )
        return stash(classes if count_links else classes.drop("n_links"))


def _compute_signatures(
    similarity: Similarity, forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's forest paths and a digest of its word sequence. Both are null if it has no words."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            shingles, counts = TokenisedTexts(batch["text"][chunk_slice]).shingles(
                similarity.shingle_words
            )
            signature_idx, counts = (
                pa.array(np.cumsum(counts > 0) - 1, mask=counts == 0),
                counts[counts > 0],
            )
            digests = [
                hashlib.blake2b(doc_shingles, digest_size=16).digest()
                for doc_shingles in np.split(shingles, np.cumsum(counts))
            ]
            doc_digests = pa.array(digests, pa.binary()).take(signature_idx)
            paths = forest.paths(shingles, counts).take(signature_idx)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk_slice],
                    "wording": doc_digests,
                    "paths": paths,
                }
            )


def _group_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Map each document to the smallest id (``original``) and count (``copies``) of documents with its word sequence."""
    groups = digests.groupBy("wording").agg(
        F.min("doc_id").alias("original"), F.count("wording").alias("copies")
    )
    return join_lookup(
        digests, groups.where("copies > 1"), ["wording"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(original, doc_id) AS original",
        "coalesce(copies, 1) AS copies",
    )


def _find_similar_documents(
    candidates: DataFrame,
    edges: DataFrame,
    verify_clusters: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    forest: Forest,
    scratch: TempFolder,
) -> DataFrame:
    """Verify candidate clusters at decreasing prefix lengths until the estimated recall meets the target.

    A link found with probability p is weighted by 1 / p. This estimates the number of links at each similarity,
    and hence the prefix length needed for the target recall. Clusters that did not grow are not verified again.
    """
    prefix_len, round_results = forest.depth, []
    # Assume one link at the threshold, so that a corpus with few links gets the most conservative search.
    estimated_links = np.eye(len(similarity.levels))[0]
    clusters = candidates.selectExpr("doc_id", "doc_id AS cluster").limit(0)
    while True:
        prev_clusters = clusters.withColumnRenamed("cluster", "earlier")
        components = connected_components(edges.where(F.col("prefix") >= prefix_len))
        clusters = scratch.stash(components.toDF("doc_id", "cluster"))
        prev_cluster_id = F.coalesce("earlier", "doc_id")
        growth_flags = (
            clusters.join(prev_clusters, "doc_id", "left")
            .groupBy("cluster")
            .agg(F.min(prev_cluster_id) != F.max(prev_cluster_id))
        )
        changed = join_lookup(
            clusters,
            growth_flags.toDF("cluster", "grown").where("grown").drop("grown"),
            ["cluster"],
        )
        verified = scratch.stash(verify_clusters(candidates.join(changed, "doc_id")))
        round_results.append(verified.withColumn("prefix", F.lit(prefix_len)))

        for level, count in (
            verified.select(F.posexplode("histogram"))
            .groupBy("pos")
            .sum("col")
            .collect()
        ):
            estimated_links[level] = max(
                estimated_links[level],
                count / forest.hit_rate(similarity.levels[level], prefix_len),
            )
        recall = (
            forest.hit_rate(similarity.levels, prefix_len)
            @ estimated_links
            / estimated_links.sum()
        )
        _log.info(
            "With prefixes of %d min-hashes, the estimated recall is %.6f",
            prefix_len,
            recall,
        )
        if recall >= forest.recall:
            return reduce(DataFrame.unionByName, round_results)
        prefix_len = min(
            forest.prefix_for(similarity.levels, estimated_links), prefix_len - 1
        )


def _assign_duplicate_classes(
    exact_groups: DataFrame, verified: DataFrame, scratch: TempFolder
) -> DataFrame:
    # Later rounds recount all of a document's links and never find fewer, so take the maximum across rounds.
    links_per_round = verified.groupBy("doc_id", "prefix").agg(
        F.sum("links").alias("links")
    )
    link_counts = (
        links_per_round.groupBy("doc_id").max("links").toDF("original", "links")
    )
    components = connected_components(
        verified.selectExpr("doc_id AS a", "root AS b")
    ).toDF("original", "component")
    members = scratch.stash(
        join_lookup(
            exact_groups, link_counts.join(components, "original"), ["original"], "left"
        ).selectExpr(
            "doc_id",
            "coalesce(component, original) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    classes = members.where("n_links > 0").groupBy("component")
    classes = classes.agg(
        F.min("doc_id").alias("class_id"), F.count("doc_id").alias("class_size")
    )
    return join_lookup(members, classes, ["component"], "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "n_links",
        "coalesce(class_id = doc_id, true) AS kept",
    )
