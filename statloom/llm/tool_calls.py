"""Convert chat logs with tool calls to canonical JSON transcripts using only built-in Spark functions.

Calls and results may be logged in any order. In a transcript, each call comes after its dependencies, is
immediately followed by its result, and has been validated against its tool's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import alias_columns
from statloom.llm.call_order import (
    call_key,
    order_long_conversations,
    order_short_conversations,
)
from statloom.llm.corpus import workspace
from statloom.llm.json_values import (
    has_oversized_number,
    parse_schema,
    parse_json_strict,
    find_schema_violations,
)
from statloom.operators.groups import PRECEDING_COUNT_COL, GroupedTable
from statloom.operators.joins import join_lookup, broadcast_if_small
from statloom.sources.scratch import TempFolder, stash

MESSAGE_COLUMNS = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string, after: array<string>>>, tool_call_id string"
)
_IS_RESULT = "tool_call_id IS NOT NULL OR role <=> 'tool'"
_MAX_TURN = 2**63 - 1


def format_chats(
    messages: DataFrame, tools: DataFrame, part_entries: int = 1000
) -> DataFrame:
    """Build transcripts from ``messages`` (``MESSAGE_COLUMNS``) and ``tools`` (``name``, JSON Schema ``parameters``).

    A call lists the ids of its dependencies in ``after``, and a result references its call by ``tool_call_id``.
    Ids are scoped to a conversation. Returns ``conv_id``, ``part``, ``n_entries``, ``n_calls``, ``problems``,
    ``valid`` and ``json``. A conversation with more than ``part_entries`` entries is split into multiple rows,
    numbered by ``part`` from 0, each with its own problems. A call and its result are always in the same part, and
    ``valid`` applies to the whole conversation. Calls are reordered only as far as their dependencies require.

    Invalid records are retained and reported in ``problems``: a missing or duplicate id, an unknown tool or
    dependency, a cycle, arguments that are invalid JSON or violate the schema, a call without a result, and an
    orphaned or duplicate result. Identical rows are deduplicated. Null turns sort last, and ties are broken
    deterministically by content. Null fields are omitted from the JSON, and a null ``conv_id`` is treated as a
    regular conversation. For duplicate tool names the maximum schema is used, and schema rules that cannot be
    checked are also reported; see ``find_schema_violations``. Empty input returns no rows.

    A very long text is processed in full, using memory proportional to its length. Other columns are ignored
    regardless of name.
    """
    if part_entries < 2:
        raise ValueError("A part needs room for a call and its result.")
    content_cols = ["role", "text", "tool_calls", "tool_call_id"]
    tiebreaker = F.xxhash64(
        F.to_json(
            F.struct("role", F.md5("text").alias("text"), "tool_calls", "tool_call_id")
        )
    )
    position = _named_struct(
        turn=F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN)),
        tie=tiebreaker,
        index=F.lit(-1),
    )
    log_df = messages.select("conv_id", *content_cols, position.alias("place"))
    schemas_df = (
        tools.where("name IS NOT NULL")
        .groupBy("name")
        .agg(F.max("parameters").alias("parameters"))
    )
    schemas_df = schemas_df.select(
        "name", parse_schema(F.coalesce("parameters", F.lit("{}"))).alias("schema")
    )
    parts_df = _split_into_parts(
        log_df, schemas_df.withColumn("declared", F.lit(True)), part_entries
    )
    transcripts_df = parts_df.groupBy("conv_id", "part", "flawed").agg(
        F.sort_array(F.collect_set("entry")).alias("entries")
    )
    return transcripts_df.selectExpr(
        "conv_id",
        "part",
        "size(entries) AS n_entries",
        "size(filter(entries, entry -> entry.is_call)) AS n_calls",
        "flatten(entries.problems) AS problems",
        "size(flatten(entries.problems)) = 0 AND NOT flawed AS valid",
        """'{"messages":[' || array_join(entries.json, ',') || ']}' AS json""",
    )


def _split_into_parts(
    log_df: DataFrame, schemas_df: DataFrame, part_entries: int
) -> DataFrame:
    """Assign each entry a ``part``. Distributed ranking is used only for conversations that may need several parts.

    If any part of such a conversation has a problem, all of its parts are marked ``flawed``.
    """
    with workspace(log_df.sparkSession) as scratch:
        sizes_df = log_df.groupBy("conv_id").agg(
            F.expr("sum(1 + coalesce(array_size(tool_calls), 0)) AS entries")
        )
        long_ids_df = stash(
            sizes_df.where(F.col("entries") > part_entries).selectExpr(
                "conv_id AS long_id"
            )
        )
        long_ids_df, join_condition = broadcast_if_small(long_ids_df), F.col(
            "conv_id"
        ).eqNullSafe(F.col("long_id"))
        short_log_df = log_df.join(long_ids_df, join_condition, "anti")
        single_part_df = _entries(
            short_log_df,
            order_short_conversations(_extract_calls(short_log_df)),
            schemas_df,
        ).selectExpr("*", "0L AS part", "false AS flawed")
        if long_ids_df.isEmpty():
            return single_part_df
        long_log_df = stash(log_df.join(long_ids_df, join_condition, "semi"))
        entries_df = _entries(
            long_log_df,
            _compute_call_order(_extract_calls(long_log_df), part_entries, scratch),
            schemas_df,
        ).distinct()
    ranked = GroupedTable.of(entries_df, ["conv_id"]).rank(
        F.col("entry.order"), weight=F.lit(1), faults=F.size("entry.problems")
    )
    # A result must be in the same part as its call, so each part reserves one slot for it.
    part_expr = (
        f"({PRECEDING_COUNT_COL} - entry.order.step) div {part_entries - 1} AS part"
    )
    return single_part_df.unionByName(
        ranked.rows().selectExpr("conv_id", "entry", part_expr, "faults > 0 AS flawed")
    )


def _compute_call_order(
    calls_df: DataFrame, max_calls: int, scratch: TempFolder
) -> DataFrame:
    """Order calls, iterating only for conversations with more than ``max_calls`` calls, regardless of message count."""
    oversized_df = scratch.stash(
        calls_df.groupBy("conv_id").count().where(F.col("count") > max_calls)
    )
    if oversized_df.isEmpty():
        return order_short_conversations(calls_df)
    calls_df = join_lookup(calls_df, oversized_df, ["conv_id"], "left")
    return order_short_conversations(calls_df.where("count IS NULL")).unionByName(
        order_long_conversations(calls_df.where("count > 0"), scratch)
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(fields))


def _extract_calls(log_df: DataFrame) -> DataFrame:
    calls_df = log_df.select("conv_id", "place", F.posexplode("tool_calls"))
    return calls_df.select(
        "conv_id",
        "col.*",
        F.col("place").withField("index", F.col("pos")).alias("place"),
    )


def _extract_results(log_df: DataFrame) -> DataFrame:
    return log_df.where(_IS_RESULT).selectExpr(
        "conv_id", "tool_call_id AS id", "text", "place"
    )


def _entries(
    log_df: DataFrame, call_order_df: DataFrame, schemas_df: DataFrame
) -> DataFrame:
    calls_df = _extract_calls(log_df).drop("after")
    results_df = _extract_results(log_df)
    links_df = stash(_join_calls_to_results(calls_df, results_df, call_order_df))
    calls_df = join_lookup(
        _attach_links(calls_df, links_df, "call"), schemas_df, ["name"], "left"
    )
    results_df = _attach_links(results_df, links_df, "result")
    return (
        _build_message_entries(log_df)
        .unionByName(_build_call_entries(calls_df))
        .unionByName(_build_result_entries(results_df))
    )


def _join_calls_to_results(
    calls_df: DataFrame, results_df: DataFrame, call_order_df: DataFrame
) -> DataFrame:
    """Join each id's first call, first result and ordering, using a hash join with one shuffle per side.

    Each side is reduced to its first row per id before the shuffle, so a reused id cannot cause skew.
    """

    def get_first_per_id(df: DataFrame, kind: str, *content_cols: str) -> DataFrame:
        first = F.min(F.struct("place", *content_cols)).alias("first")
        last = F.max("place").alias("last")
        first_df = (
            df.where("id IS NOT NULL")
            .select(call_key(), "place", *content_cols)
            .groupBy("key")
            .agg(first, last)
        )
        first_df = first_df.selectExpr(
            "key", "first.*", f"first.place != last AS more_{kind}s"
        )
        return first_df.withColumnRenamed("place", f"{kind}_place")

    calls_df = get_first_per_id(calls_df, "call", "name", "arguments").join(
        call_order_df.hint("shuffle_hash"), "key", "left"
    )
    return get_first_per_id(results_df, "result", "text").join(
        calls_df.hint("shuffle_hash"), "key", "full"
    )


def _attach_links(df: DataFrame, links_df: DataFrame, kind: str) -> DataFrame:
    """Add link columns to the first call or result per id. Rows with a null or reused id are kept without a link."""
    first_df = links_df.selectExpr("*", "key.*", f"{kind}_place AS place").where(
        "place IS NOT NULL"
    )
    duplicate_keys_df = links_df.where(f"more_{kind}s").selectExpr(
        "key", f"{kind}_place AS first_place"
    )
    unlinked_df = join_lookup(
        df.select("*", call_key()), duplicate_keys_df, ["key"], "left"
    ).where("id IS NULL OR place != first_place")
    return first_df.unionByName(unlinked_df, allowMissingColumns=True)


def _build_entry(
    sort_key: Column, fields: dict[str, Column], problems: Column, is_call: bool = False
) -> list[Column]:
    """Build the columns for a transcript entry. Entries sort by their first field."""
    entry_json = F.to_json(
        _named_struct(**dict(sorted(fields.items()))), {"ignoreNullFields": "true"}
    )
    return [
        F.col("conv_id"),
        _named_struct(
            order=sort_key, json=entry_json, problems=problems, is_call=F.lit(is_call)
        ).alias("entry"),
    ]


def _order(position_col: str = "place", step: int = 0, linked: bool = False) -> Column:
    """Build a transcript sort key that follows log order unless the row is ``linked`` to a reordered call."""
    anchor, level = (
        (F.coalesce("anchor", position_col), F.zeroifnull("level"))
        if linked
        else (F.col(position_col), F.lit(0))
    )
    return _named_struct(
        anchor=anchor, level=level, place=F.col(position_col), step=F.lit(step)
    )


def _format_problems(conditions: dict[str, Column], *extra_problems: Column) -> Column:
    problems = F.concat(
        F.array_compact(
            F.array([F.when(condition, name) for name, condition in conditions.items()])
        ),
        *extra_problems,
    )
    return F.transform(problems, lambda problem: F.concat_ws(": ", "id", problem))


def _build_message_entries(log_df: DataFrame) -> DataFrame:
    messages_df = log_df.where(
        f"NOT ({_IS_RESULT}) AND (text != '' OR coalesce(array_size(tool_calls), 0) = 0)"
    )
    fields = {"role": F.col("role"), "content": F.col("text")}
    return messages_df.select(
        _build_entry(_order(), fields, F.array().cast("array<string>"))
    )


def _build_call_entries(calls_df: DataFrame) -> DataFrame:
    calls_df = calls_df.withColumn("value", parse_json_strict(F.col("arguments")))
    is_first = F.isnotnull("call_place")
    parsed_args = F.col("value")
    is_oversized = has_oversized_number(F.col("arguments"))
    conditions = {
        "call without id": F.isnull("id"),
        "repeated id": F.isnotnull("id") & ~is_first,
        "unknown dependency": F.col("dangling"),
        "dependency cycle": F.col("cyclic"),
        "no result": is_first & F.isnull("result_place"),
        "unknown tool": F.isnull("declared"),
        "unreadable schema": F.col("declared") & F.isnull("schema"),
        "arguments are not JSON": parsed_args.isNull() & ~is_oversized,
        "number with over 38 digits": parsed_args.isNull() & is_oversized,
    }
    violations = F.coalesce(
        F.when(
            parsed_args.isNotNull(),
            find_schema_violations(parsed_args, F.col("schema")),
        ),
        F.array(),
    )
    arguments = F.coalesce(parsed_args, F.col("arguments").cast("variant"))
    fields = {
        "role": F.lit("tool_call"),
        "id": F.col("id"),
        "name": F.col("name"),
        "arguments": arguments,
    }
    return calls_df.select(
        _build_entry(
            _order(linked=True),
            fields,
            _format_problems(conditions, violations),
            is_call=True,
        )
    )


def _build_result_entries(results_df: DataFrame) -> DataFrame:
    has_call = F.isnotnull("call_place")
    is_duplicate = F.isnotnull("id") & F.isnull("result_place")
    problems = _format_problems(
        {
            "result without call": ~has_call & ~is_duplicate,
            "repeated result": is_duplicate,
        }
    )
    sort_key = F.when(has_call, _order("call_place", step=1, linked=True)).otherwise(
        _order()
    )
    fields = {"role": F.lit("tool_result"), "id": F.col("id"), "content": F.col("text")}
    return results_df.select(_build_entry(sort_key, fields, problems))
