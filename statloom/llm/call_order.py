"""Topological sorting of tool calls using only built-in Spark functions.

A call's ``anchor`` is the latest log position among the call and its transitive dependencies. Calls with the same
anchor are ordered by ``level``, the length of their longest dependency chain within that group. A call that is part
of a cycle, or depends on one, is ``cyclic`` and sorts last. A call that depends on an unknown ID is ``dangling``.

Both ordering functions take calls (``conv_id``, ``id``, ``after``, ``place``) and keep the first call per ID. They
return ``anchor``, ``level``, ``dangling`` and ``cyclic`` per ``key``, a struct of ``conv_id`` and ``id``, and omit
calls that are already in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import join_lookup
from statloom.sources.scratch import TempFolder

# Sentinel level for cyclic calls. No real dependency chain is this long.
_MAX_PATH_LENGTH = 2**31 - 1


def call_key() -> Column:
    """Return the join key for a call. It is a struct, so joins also match when ``conv_id`` is null."""
    return F.struct("conv_id", "id").alias("key")


def order_short_conversations(calls: DataFrame) -> DataFrame:
    """Order bounded-length conversations, one row each, in a single shuffle regardless of dependency depth."""
    logs = calls.where("id IS NOT NULL").groupBy("conv_id")
    logs = logs.agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "after"))).alias("log")
    )
    # Index calls in log order. Unknown IDs map to -1, for which `get` returns null.
    id_to_index = "id -> int(coalesce(array_position(ids, id), 0)) - 1"
    graphs = (
        logs.withColumn("ids", F.col("log.id"))
        .withColumn(
            "log",
            F.expr("filter(log, (call, at) -> array_position(ids, ids[at]) = at + 1)"),
        )
        .withColumn("ids", F.col("log.id"))
        .withColumn(
            "needs",
            F.expr(
                f"transform(log, call -> transform(coalesce(call.after, array()), {id_to_index}))"
            ),
        )
    )
    anchor_sql = (
        "array_max(array_append(transform(own, need -> get(known.now, need)), at))"
    )
    candidate_levels_sql = "transform(own, need -> if(get(anchors, need) = anchors[at], get(known.now, need) + 1, 0))"
    graphs = graphs.withColumn(
        "anchors", _iterate_to_fixed_point("sequence(0, size(ids) - 1)", anchor_sql)
    )
    # Initialise levels above any possible chain length. Only calls that depend on a cycle keep that value.
    level_sql = f"least(array_max(array_append({candidate_levels_sql}, 0)), size(ids))"
    graphs = graphs.withColumn(
        "levels",
        _iterate_to_fixed_point("array_repeat(size(ids), size(ids))", level_sql),
    )
    ordering_sql = """transform(log, (call, at) -> named_struct(
        'id', call.id, 'anchor', log[anchors[at]].place, 'level', levels[at],
        'dangling', array_contains(needs[at], -1), 'cyclic', levels[at] = size(ids)))"""
    ordering = graphs.selectExpr(
        "conv_id",
        f"inline(filter({ordering_sql}, call -> call.level > 0 OR call.dangling))",
    )
    return ordering.select(call_key(), "anchor", "level", "dangling", "cyclic")


def _iterate_to_fixed_point(start: str, update: str) -> Column:
    """Apply the SQL expression ``update`` to every call until the values converge.

    It can reference the call's index (``at``), its dependencies (``own``) and the current values (``known.now``).
    """
    step = f"named_struct('now', transform(needs, (own, at) -> {update}), 'before', known.now)"
    start = (
        f"CAST(struct({start}, array()) AS struct<now: array<int>, before: array<int>>)"
    )
    return F.expr(
        f"aggregate(needs, {start}, (known, unused) -> if(known.now = known.before, known, {step})).now"
    )


def order_long_conversations(calls: DataFrame, scratch: TempFolder) -> DataFrame:
    """Order conversations of any length using iterative distributed joins on their dependency edges.

    Each iteration halves linear chains. Only calls with several unresolved dependencies need one iteration per edge.
    """
    unique_calls = (
        calls.where("id IS NOT NULL")
        .groupBy(call_key())
        .agg(F.min(F.struct("place", "after")).alias("call"))
    )
    unique_calls = scratch.stash(unique_calls.select("key", "call.*"))
    dependencies = unique_calls.select(
        "key",
        F.col("place").alias("anchor"),
        F.explode(F.array_distinct("after")).alias("id"),
    )
    dependencies = dependencies.select(
        "key", "anchor", F.col("key").withField("id", F.col("id")).alias("needed")
    )
    positions = unique_calls.selectExpr("key AS needed", "place AS needed_anchor")
    edges = scratch.stash(join_lookup(dependencies, positions, ["needed"], "left"))

    anchors = _find_latest_dependency_positions(edges, scratch)
    anchored_edges = join_lookup(
        join_lookup(edges.drop("anchor"), anchors, ["key"]),
        anchors.toDF("needed", "moved"),
        ["needed"],
        "left",
    )
    levels = _levels(
        anchored_edges.where("anchor = coalesce(moved, needed_anchor)"), scratch
    )
    ordering = (
        edges.groupBy("key")
        .agg(F.bool_or(F.isnull("needed_anchor")).alias("dangling"))
        .join(anchors, "key")
    )
    return (
        ordering.join(levels, "key", "left")
        .fillna({"level": 0})
        .where("level > 0 OR dangling")
    )


def _find_latest_dependency_positions(
    edges: DataFrame, scratch: TempFolder
) -> DataFrame:
    """For each call with dependencies, return the latest log position among it and its transitive dependencies."""
    latest_position_sql = "greatest(anchor, needed_anchor) AS value"
    paths = edges.selectExpr(
        "key", "needed", "1L AS length", latest_position_sql, "anchor AS old"
    )
    while True:
        anchors = paths.groupBy("key").agg(
            F.max("value").alias("anchor"), F.max("old").alias("old")
        )
        if anchors.where("anchor > old").isEmpty():
            return anchors.drop("old")
        paths = scratch.stash(_contracted(paths, F.col("reached")))


def _levels(edges: DataFrame, scratch: TempFolder) -> DataFrame:
    """Compute each call's dependency depth. If an iteration resolves no path, the remaining calls are ``cyclic``."""
    paths = scratch.stash(
        edges.selectExpr("key", "needed", "1L AS length", "1L AS value")
    )
    previous_count = None
    while (unresolved_count := paths.where("needed IS NOT NULL").count()) not in (
        0,
        previous_count,
    ):
        paths = scratch.stash(_contracted(paths, _add_capped_path_length("reached")))
        previous_count = unresolved_count
    is_cyclic = F.count("needed") > 0
    level = F.when(is_cyclic, _MAX_PATH_LENGTH).otherwise(F.max("value")).cast("int")
    return paths.groupBy("key").agg(level.alias("level"), is_cyclic.alias("cyclic"))


def _contracted(paths: DataFrame, offer: Column) -> DataFrame:
    """Run one pointer-doubling iteration on paths of a given ``length`` from call ``key`` to call ``needed``.

    ``offer`` is a candidate computed from the target's value (``reached``) and replaces the path's ``value`` if larger.
    If the target has no unresolved dependencies, the path is resolved and ``needed`` becomes null. If it has exactly
    one, the path extends to that call. Paths with the same endpoints are merged, so the row count never grows.
    """
    targets = paths.groupBy("key").agg(
        F.max("value").alias("reached"),
        F.count("needed").alias("open"),
        F.max("needed").alias("onward"),
        F.max_by("length", "needed").alias("further"),
    )
    extended_paths = join_lookup(
        paths, targets.withColumnRenamed("key", "needed"), ["needed"], "left"
    ).select(
        "key",
        F.expr("if(open > 1, needed, onward) AS needed"),
        F.when(F.col("open") == 1, _add_capped_path_length("further"))
        .otherwise(F.col("length"))
        .alias("length"),
        F.greatest("value", F.when(F.isnotnull("reached"), offer)).alias("value"),
        F.col("value").alias("old"),
    )
    return extended_paths.groupBy("key", "needed").agg(
        *(F.max(name).alias(name) for name in ("length", "value", "old"))
    )


def _add_capped_path_length(increment_col: str) -> Column:
    """Add ``increment_col`` to the path length, capped because lengths on a cycle would double indefinitely."""
    return F.least(F.col("length") + F.col(increment_col), F.lit(_MAX_PATH_LENGTH))
