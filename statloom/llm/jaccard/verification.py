"""Compute exact Jaccard similarities within candidate clusters without materializing a table of pairs.

Intersection sizes are a product of sparse document-by-shingle matrices. Each task reduces its product to a link count
per document and a spanning tree per connected component. Large clusters are partitioned into tiles of bounded size.
Shingles are identified by 64-bit hashes.

Most of a large cluster needs no matrix products. Take any shingle set C as its centre, and suppose a document lacks m
of them and has e others. Two documents then have a similarity of at least (|C| - m - m') / (|C| + e + e'), so all
documents with m + t * e <= (1 - t) * |C| / 2 meet the threshold t pairwise. These form the cluster's core, whose
links are counted directly. Only the non-core documents (the rim) are compared with each other and with the core.

When only the duplicate classes are needed, already connected documents need no comparison either. The cluster is then
hash-partitioned into tiles twice, each tile is compared with itself, and the largest resulting component is the core.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm import arrays
from statloom.llm.arrays import HashGroups
from statloom.llm.blocks import TextBlocks, unpack_corpus_counts
from statloom.llm.words import TokenisedTexts
from statloom.operators.components import connected_components, lowest_connected
from statloom.operators.joins import join_lookup, broadcast_if_small
from statloom.sources.scratch import TempFolder

_HISTOGRAM_BINS = 20
_TILE_BYTES = 4 << 20
_CELL_BATCH_SIZE = 1 << 22
# Above this many tiles, splitting a cluster is cheaper than comparing all pairs of its tiles.
_LARGE_CLUSTER_TILES = 16
_BYTES_PER_WORD = 6
_MEMBER_COLUMNS = ["cluster", "doc_id", "copies", "text"]


@dataclass(frozen=True)
class Similarity:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles have ``shingle_words`` words. Each task compares at most two tiles of about ``tile_rows`` documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_rows: int = 768

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.tile_rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1."
            )

    @property
    def levels(self) -> np.ndarray:
        """The lower edges of the equal-width bins in the link similarity histogram."""
        return np.linspace(self.threshold, 1, _HISTOGRAM_BINS, endpoint=False)


def verify(
    rule: Similarity, members: DataFrame, scratch: TempFolder, count_links: bool = True
) -> DataFrame:
    """Find all links within each ``cluster`` of ``members`` (``doc_id``, ``copies``, binary ``text``).

    For every ``doc_id`` it links, a task emits ``links`` (the number of linked documents, weighted by ``copies``)
    and the ``root`` of its local component. The task's first row also holds the ``histogram`` over ``levels``.
    Links within a core are emitted as separate rows and excluded from histograms. If ``count_links`` is false,
    the roots define the same components, but ``links`` only indicates that a document has at least one link.
    """
    members = _with_tile_counts(rule, members, scratch)
    oversized = members.where(F.col("tiles") > _LARGE_CLUSTER_TILES).drop("tiles")
    if not oversized.isEmpty():
        subclusters = _with_tile_counts(rule, _split(rule, oversized, scratch), scratch)
        members = members.where(F.col("tiles") <= _LARGE_CLUSTER_TILES).unionByName(
            subclusters
        )
    small_clusters = members.where("tiles = 1").selectExpr(
        *_MEMBER_COLUMNS, "0L AS tile", "1L AS partners"
    )
    if (large_clusters := members.where("tiles > 1")).isEmpty():
        return _compare_tile_pairs(rule, small_clusters)
    flagged = (
        _with_cores(rule, large_clusters)
        if count_links
        else _with_connected_cores(rule, large_clusters, scratch)
    )
    tiled, core_links = _split_by_core(rule, scratch.stash(flagged))
    return _compare_tile_pairs(rule, small_clusters.unionByName(tiled)).unionByName(
        core_links, allowMissingColumns=True
    )


def _compare_tile_pairs(rule: Similarity, tiled: DataFrame) -> DataFrame:
    """Compare each ``tile`` with the first ``partners`` tiles of its cluster."""
    tile_pairs = tiled.selectExpr("*", "explode(sequence(0L, partners - 1)) AS other")
    return _compare_tiles(
        rule,
        tile_pairs.selectExpr(
            "*", "least(tile, other) AS low", "greatest(tile, other) AS high"
        ),
    )


def _compare_tiles(rule: Similarity, meetings: DataFrame) -> DataFrame:
    schema = "doc_id bigint, links bigint, root bigint, histogram array<bigint>"
    return meetings.groupBy("cluster", "low", "high").applyInArrow(
        lambda rows: _compare_members(rule, rows), schema
    )


def _tile_count(rule: Similarity, condition: Column) -> Column:
    n_rows = F.count_if(condition)
    n_bytes = F.sum(F.when(condition, F.col("n_bytes")))
    return F.least(
        F.ceil(F.greatest(n_rows / rule.tile_rows, n_bytes / _TILE_BYTES)), n_rows
    )


def _with_tile_counts(
    rule: Similarity, members: DataFrame, scratch: TempFolder
) -> DataFrame:
    members = scratch.stash(members.withColumn("n_bytes", F.length("text")))
    tile_counts = (
        members.groupBy("cluster")
        .agg(_tile_count(rule, F.lit(True)).alias("tiles"))
        .where("tiles > 1")
    )
    return join_lookup(members, tile_counts, ["cluster"], "left").fillna({"tiles": 1})


def _with_cores(rule: Similarity, members: DataFrame) -> DataFrame:
    """Flag each cluster's ``core`` members. Any centre gives correct results, so it is computed from the first tile."""
    members = members.selectExpr(
        *_MEMBER_COLUMNS, "n_bytes", "pmod(xxhash64(doc_id), tiles) AS tile"
    )
    first_tiles = members.where("tile = 0").groupBy("cluster")
    centres = first_tiles.applyInArrow(
        lambda rows: _centre(rule, rows), "cluster bigint, centre binary"
    )
    centres = join_lookup(
        members.select("cluster", "tile").distinct(), centres, ["cluster"]
    )
    tiles = members.unionByName(centres, allowMissingColumns=True).groupBy(
        "cluster", "tile"
    )
    schema = "cluster bigint, doc_id bigint, copies bigint, text binary, n_bytes int, core boolean"
    return tiles.applyInArrow(lambda rows: _mark_core(rule, rows), schema)


def _with_connected_cores(
    rule: Similarity, members: DataFrame, scratch: TempFolder
) -> DataFrame:
    """Flag each cluster's largest component as ``core``, using within-tile links from two hash partitionings."""
    tile_ids_sql = ", ".join(
        f"{seed} * tiles + pmod(xxhash64({seed}, doc_id), tiles)" for seed in range(2)
    )
    tiled = members.selectExpr(
        *_MEMBER_COLUMNS, f"explode(array({tile_ids_sql})) AS tile"
    ).selectExpr("*", "tile AS low", "tile AS high")
    spanning_edges = scratch.stash(
        _compare_tiles(rule, tiled).selectExpr("doc_id AS a", "root AS b")
    )
    components = scratch.stash(
        connected_components(spanning_edges).toDF("doc_id", "group")
    )
    sizes = members.join(components, "doc_id").groupBy("cluster", "group").count()
    largest = sizes.groupBy("cluster").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest")
    )
    joined = join_lookup(
        members.join(broadcast_if_small(components), "doc_id", "left"),
        largest,
        ["cluster"],
        "left",
    )
    return joined.selectExpr(
        *_MEMBER_COLUMNS, "n_bytes", "coalesce(group = largest, false) AS core"
    )


def _centre(rule: Similarity, rows: pa.Table) -> pa.Table:
    """Return the cluster centre: the shingles present in more than half of the rows."""
    shingle_groups = HashGroups(_build_shingle_sets(rule, rows)[0])
    return pa.table(
        {
            "cluster": rows["cluster"][:1],
            "centre": [
                shingle_groups.keys[2 * shingle_groups.sizes > len(rows)].tobytes()
            ],
        }
    )


def _mark_core(rule: Similarity, rows: pa.Table) -> pa.Table:
    centre = np.frombuffer(b"".join(rows["centre"].drop_null().to_pylist()), np.uint64)
    members = rows.select([*_MEMBER_COLUMNS, "n_bytes"]).drop_null()
    shingles, row_idx = _build_shingle_sets(rule, members)
    in_centre = np.isin(shingles, centre)
    n_shared, n_extra = (
        np.bincount(row_idx[mask], minlength=len(members))
        for mask in (in_centre, ~in_centre)
    )
    distance = len(centre) - n_shared + rule.threshold * n_extra
    return members.append_column(
        "core", pa.array(2 * distance + 1e-6 < (1 - rule.threshold) * len(centre))
    )


def _split_by_core(rule: Similarity, flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the tiled members that still need comparison (non-core tiles first) and the links within each core."""
    cluster_stats = flagged.groupBy("cluster").agg(
        _tile_count(rule, ~F.col("core")).alias("rim_tiles"),
        _tile_count(rule, F.col("core")).alias("core_tiles"),
        F.expr("sum(copies) FILTER (WHERE core) AS core_copies"),
        F.expr("min(doc_id) FILTER (WHERE core) AS root"),
    )
    flagged = join_lookup(flagged, cluster_stats, ["cluster"])
    tiled = flagged.where("rim_tiles > 0").selectExpr(
        *_MEMBER_COLUMNS,
        "if(core, rim_tiles, 0) + pmod(xxhash64(doc_id), if(core, core_tiles, rim_tiles)) AS tile",
        "rim_tiles + if(core, 0, core_tiles) AS partners",
    )
    linked = flagged.where("core AND core_copies > copies")
    return tiled, linked.selectExpr("doc_id", "core_copies - copies AS links", "root")


def _build_shingle_sets(
    rule: Similarity, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle, row index) pairs sorted by shingle. Hashes are salted so that clusters share none."""
    shingles, counts = TokenisedTexts(rows["text"]).shingles(rule.shingle_words)
    shingles += np.repeat(
        arrays.mix64(np.asarray(rows["cluster"]).view(np.uint64)), counts
    )
    order = arrays.argsort_hashes(shingles)
    shingles = shingles[order]
    row_idx = arrays.lengths_to_segment_ids(counts)[order]
    distinct_mask = arrays.run_start_mask(shingles, row_idx)
    return shingles[distinct_mask], row_idx[distinct_mask]


def _compare_members(rule: Similarity, rows: pa.Table) -> pa.Table:
    ids, copies, tile = (
        np.asarray(rows[name]) for name in ("doc_id", "copies", "tile")
    )
    in_low = tile == rows["low"][0].as_py()
    in_high = tile == rows["high"][0].as_py()
    shingles, row_idx = _build_shingle_sets(rule, rows)
    sizes = np.bincount(row_idx, minlength=len(ids))
    intersections = _count_intersections(shingles, row_idx, in_low, in_high)
    similarity = intersections / (sizes[in_low, None] + sizes[in_high] - intersections)
    is_linked = similarity >= rule.threshold
    if (in_low == in_high).all():
        is_linked = np.triu(is_linked, 1)

    a, b = (
        np.flatnonzero(tile_mask)[endpoints]
        for tile_mask, endpoints in zip((in_low, in_high), np.nonzero(is_linked))
    )
    link_counts = (
        np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    ).astype(np.int64)
    histogram = np.bincount(
        arrays.locate(rule.levels, similarity[is_linked]), minlength=_HISTOGRAM_BINS
    )
    linked_idx = np.flatnonzero(link_counts)
    return pa.table(
        {
            "doc_id": ids[linked_idx],
            "links": link_counts[linked_idx],
            "root": ids[lowest_connected(len(ids), a, b)[linked_idx]],
            "histogram": arrays.to_list_array(
                np.minimum(np.arange(len(linked_idx) + 1), 1) * _HISTOGRAM_BINS,
                histogram,
            ),
        }
    )


def _split(rule: Similarity, oversized: DataFrame, scratch: TempFolder) -> DataFrame:
    """Split clusters chained together by shared boilerplate, without separating any linked pair.

    Uses prefix filtering: linked documents must share a shingle from the rarest (1 - threshold) fraction of each
    one's shingles. Boilerplate is frequent, so joining on those shingles leaves the true duplicate groups.
    """
    blocks = TextBlocks.of(oversized, scratch)
    counts = blocks.count_keys(
        lambda rows: _build_shingle_sets(rule, rows)[0], 1 / _BYTES_PER_WORD
    )
    block_edges = scratch.stash(
        blocks.meet(
            counts,
            partial(_link_by_rare_shingles, rule),
            "a bigint, b bigint, shingle bigint",
        )
    )
    representatives = block_edges.where("shingle IS NOT NULL").drop("b")
    cross_block_edges = join_lookup(
        representatives,
        representatives.groupBy("shingle").agg(F.min("a").alias("b")),
        ["shingle"],
    )
    subclusters = connected_components(
        block_edges.unionByName(cross_block_edges).select("a", "b")
    )
    return oversized.drop("cluster").join(
        subclusters.toDF("doc_id", "cluster"), "doc_id"
    )


def _link_by_rare_shingles(
    rule: Similarity, _: int, rows: pa.Table, mail: pa.Table
) -> pa.Table:
    """Return edges connecting a block's documents by their rarest shingles, plus a representative ``a`` per shingle."""
    ids, (shingles, row_idx) = np.asarray(rows["doc_id"]), _build_shingle_sets(
        rule, rows
    )
    counts = unpack_corpus_counts(shingles, mail)
    sizes = np.bincount(row_idx, minlength=len(ids))
    max_unmatched = sizes - np.ceil(rule.threshold * sizes - 1e-9)
    prefix_idx = np.lexsort((counts, row_idx))[
        arrays.concat_ranges(0, sizes) <= np.repeat(max_unmatched, sizes)
    ]
    prefix_idx = prefix_idx[counts[prefix_idx] > 1]
    groups = HashGroups(shingles[prefix_idx])
    row_idx = row_idx[prefix_idx]
    representative_idx = row_idx[groups.firsts()]
    edges = pa.table(
        {
            "a": ids,
            "b": ids[
                lowest_connected(len(ids), row_idx, groups.spread(representative_idx))
            ],
        }
    )
    representatives = pa.table(
        {
            "a": ids[representative_idx],
            "b": ids[representative_idx],
            "shingle": groups.keys.view(np.int64),
        }
    )
    return pa.concat_tables([edges, representatives], promote_options="default")


def _count_intersections(
    shingles: np.ndarray, row: np.ndarray, in_low: np.ndarray, in_high: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of rows from the low and high tiles. ``shingles`` must be sorted."""
    column = np.cumsum(arrays.run_start_mask(shingles)) - 1
    is_shared = (np.bincount(column) > 1) & (
        np.bincount(column, in_low[row]) * np.bincount(column, in_high[row]) > 0
    )
    row = row[is_shared[column]]
    column = (np.cumsum(is_shared) - 1)[column[is_shared[column]]]
    intersections = np.zeros((in_low.sum(), in_high.sum()))
    n_columns = is_shared.sum()
    step = max(_CELL_BATCH_SIZE // len(in_low), 1)
    for start in range(0, n_columns, step):
        batch_slice = slice(*np.searchsorted(column, [start, start + step]))
        matrix = np.zeros((len(in_low), min(step, n_columns - start)), np.float32)
        matrix[row[batch_slice], column[batch_slice] - start] = 1
        intersections += matrix[in_low] @ matrix[in_high].T
    return intersections
