"""Test tool call linking, ordering, validation and serialization, using synthetic chat turns."""

from __future__ import annotations

import json
import random
from decimal import Context, Decimal

from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.llm import call_order
from statloom.llm.call_order import order_long_conversations, order_short_conversations
from statloom.llm.json_values import (
    has_oversized_number,
    parse_schema,
    parse_json_strict,
    find_schema_violations,
)
from statloom.llm.tool_calls import MESSAGE_COLUMNS, format_chats
from statloom.sources.scratch import TempFolder
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import physical_plan

TOOLS = [
    (
        "add",
        '{"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}',
    )
] * 2
TOOLS += [("free", None), (None, "{}"), ("odd", "{")]


def call(call_id, after=None, name="add", arguments='{"x": 1}') -> dict:
    return {"id": call_id, "name": name, "arguments": arguments, "after": after}


def make_tool_call_message(conv_id, turn, *calls: dict) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def format_rows(spark, rows, **options):
    tools = with_conflicting_columns(
        create_local_df(spark, TOOLS, "name string, parameters string")
    )
    return format_chats(
        with_conflicting_columns(create_local_df(spark, rows, MESSAGE_COLUMNS)),
        tools,
        **options,
    )


def summarise_messages(row: dict) -> list[str]:
    return [
        f"{entry.get('role')} {entry.get('id', '')}".strip()
        for entry in json.loads(row["json"])["messages"]
    ]


def reference_call_order(logged_calls: list[dict]) -> list[str]:
    """Return call IDs in topological order, assuming no dependency cycles.

    Blocked calls are emitted level by level once their last dependency has been emitted.
    """
    ordered_ids, pending = [], []
    for logged_call in logged_calls:
        pending.append(logged_call)
        while ready := [
            tool_call
            for tool_call in pending
            if set(tool_call["after"]) <= set(ordered_ids)
        ]:
            ordered_ids += [tool_call["id"] for tool_call in ready]
            pending = [tool_call for tool_call in pending if tool_call not in ready]
    return ordered_ids


def assert_violations(spark, cases: list[tuple]) -> None:
    rows = [
        (i, json.dumps(schema), json.dumps(value))
        for i, (schema, value, _) in enumerate(cases)
    ]
    violations = find_schema_violations(
        parse_json_strict(F.col("value")), parse_schema(F.col("schema"))
    )
    actual = create_local_df(
        spark, rows, "number int, schema string, value string"
    ).select("number", violations)
    assert [errors for _, errors in sorted(actual.collect())] == [
        expected for *_, expected in cases
    ]


def test_serializes_transcript_to_canonical_json_without_python_udfs(spark, capsys):
    rows = [
        (1, 3, "assistant", "It is 3.", [], None),
        result(1, 2, "c", "3"),
        (
            1,
            1,
            "assistant",
            "One moment.",
            [call("c", arguments='{ "y": [1.50, null, "\\u00e9"],\n"x": 2 }')],
            None,
        ),
        (1, 0, "user", 'Add "é"\n', None, None),
    ]
    expected = [
        {"role": "user", "content": 'Add "é"\n'},
        {"role": "assistant", "content": "One moment."},
        {
            "role": "tool_call",
            "id": "c",
            "name": "add",
            "arguments": {"x": 2, "y": [1.5, None, "é"]},
        },
        {"role": "tool_result", "id": "c", "content": "3"},
        {"role": "assistant", "content": "It is 3."},
    ]
    canonical = json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    transcripts = format_rows(spark, rows + rows)
    assert transcripts.collect() == [(1, 0, 5, 1, [], True, canonical)]
    assert not any(
        keyword in physical_plan(transcripts, capsys)
        for keyword in ("Python", "InArrow", "InPandas")
    )


def test_reports_all_validation_errors_without_dropping_entries(spark, both_plans):
    rows = [
        make_tool_call_message(
            1,
            0,
            call("a", arguments='{"x": "1"}'),
            call("b", arguments='{"x": 1} more'),
            call("c", name="cut"),
        ),
        *(result(1, 1, call_id) for call_id in "abc"),
        make_tool_call_message(
            2,
            0,
            call("a"),
            call("a"),
            call(None),
            call("b", ["nowhere"], "free", "[]"),
            call("c", name="odd"),
        ),
        *(
            result(2, turn, call_id)
            for turn, call_id in enumerate(["a", "a", "z", None, "c"], 1)
        ),
        make_tool_call_message(
            3, 0, call("a", ["b"]), call("b", ["a"]), call("c", ["c"]), call("d")
        ),
        *(result(3, 1, call_id) for call_id in "abcd"),
        (None, None, None, None, None, None),
        (None, 0, "user", "x" * 500_000, None, None),
        make_tool_call_message(None, 1, call("a")),
        result(None, None, "a", None),
    ]
    actual = collect_by_id(format_rows(spark, rows), "conv_id")
    assert actual[1]["problems"] == [
        "a: $.x: type",
        "b: arguments are not JSON",
        "c: unknown tool",
    ]
    assert '"arguments":"{\\"x\\": 1} more"' in actual[1]["json"]
    assert actual[2]["problems"] == [
        *(
            "a: repeated id",
            "call without id",
            "b: unknown dependency",
            "b: no result",
            "c: unreadable schema",
        ),
        *("a: repeated result", "z: result without call", "result without call"),
    ]
    assert actual[3]["problems"] == [
        f"{call_id}: dependency cycle" for call_id in "abc"
    ]
    assert [actual[conv_id]["n_entries"] for conv_id in (1, 2, 3)] == [6, 10, 8]
    assert actual[None]["valid"] and summarise_messages(actual[None]) == [
        "user",
        "tool_call a",
        "tool_result a",
        "None",
    ]
    assert format_rows(spark, []).isEmpty()


def test_preserves_dependency_order_within_and_across_parts(spark):
    rng = random.Random(13)
    rows = []
    dependencies = {}
    for conv_id in range(25):
        call_ids = [f"c{i}" for i in range(rng.randint(1, 7))]
        dependencies[conv_id] = {
            call_id: rng.sample(call_ids[:i], min(i, rng.randint(0, 2)))
            for i, call_id in enumerate(call_ids)
        }
        rows += [
            make_tool_call_message(conv_id, rng.randrange(4), call(call_id, after))
            for call_id, after in dependencies[conv_id].items()
        ]
        rows += [result(conv_id, rng.randrange(6), call_id) for call_id in call_ids]

    unsplit = collect_by_id(format_rows(spark, rows), "conv_id")
    for conv_id, row in unsplit.items():
        positions = {
            entry: position for position, entry in enumerate(summarise_messages(row))
        }
        assert row["valid"] and len(positions) == 2 * len(dependencies[conv_id])
        for call_id, after in dependencies[conv_id].items():
            assert (
                positions[f"tool_result {call_id}"]
                == positions[f"tool_call {call_id}"] + 1
            )
            assert all(
                positions[f"tool_result {dependency}"]
                < positions[f"tool_call {call_id}"]
                for dependency in after
            )

    parts = (
        format_rows(spark, rows[::-1], part_entries=5)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert max(part.n_entries for part in parts) == 4
    assert all(
        summarise_messages(part)[0].startswith("tool_call")
        and part.n_entries == 2 * part.n_calls
        for part in parts
    )
    assert [entry for part in parts for entry in summarise_messages(part)] == [
        entry
        for conv_id in sorted(unsplit)
        for entry in summarise_messages(unsplit[conv_id])
    ]


def test_random_logs_match_reference_and_any_error_invalidates_all_parts(spark):
    rng, rows, expected = random.Random(14), [], {}
    for conv_id in range(30):
        call_ids = [f"c{i}" for i in range(rng.randint(1, 10))]
        logged_calls = [
            call(call_id, rng.sample(call_ids[:i], min(i, rng.randint(0, 2))))
            for i, call_id in enumerate(call_ids)
        ]
        rng.shuffle(logged_calls)
        completed_ids = [call_id for call_id in call_ids if rng.random() < 0.9]
        rows += [
            make_tool_call_message(conv_id, turn, tool_call)
            for turn, tool_call in enumerate(logged_calls)
        ]
        rows += [
            result(conv_id, rng.randrange(12), call_id, f"for {call_id}")
            for call_id in completed_ids
        ]
        entries = []
        for call_id in reference_call_order(logged_calls):
            entries.append(
                {
                    "role": "tool_call",
                    "id": call_id,
                    "name": "add",
                    "arguments": {"x": 1},
                }
            )
            entries += [
                {"role": "tool_result", "id": call_id, "content": f"for {call_id}"}
            ] * (call_id in completed_ids)
        expected[conv_id] = entries, {completed_ids == call_ids}

    actual = {conv_id: ([], set()) for conv_id in expected}
    for part in (
        format_rows(spark, rows, part_entries=8).orderBy("conv_id", "part").collect()
    ):
        actual[part.conv_id][0].extend(json.loads(part.json)["messages"])
        actual[part.conv_id][1].add(part.valid)
    assert actual == expected


def test_distributed_ordering_of_reversed_chain_takes_logarithmic_iterations(
    spark, monkeypatch
):
    iterations = []
    original_contracted = call_order._contracted
    monkeypatch.setattr(
        call_order,
        "_contracted",
        lambda *arguments: iterations.append(1) or original_contracted(*arguments),
    )
    rows = [(1, str(i), [str(i - 1)] if i else None, -i) for i in range(2_000)]
    calls = create_local_df(
        spark, rows, "conv_id bigint, id string, after array<string>, place int"
    )
    with TempFolder(spark) as scratch:
        moves = (
            order_long_conversations(calls, scratch)
            .selectExpr("int(key.id)", "level", "anchor", "cyclic")
            .collect()
        )
    assert sorted(moves) == [(i, i, 0, False) for i in range(1, 2_000)]
    assert len(iterations) <= 2 * 12


def test_orders_long_dependency_chains_in_single_part_conversations(spark):
    chain = [call(f"c{i}", [f"c{i - 1}"] if i else None) for i in range(300)]
    reversed_rows = [
        make_tool_call_message(1, -turn, tool_call)
        for turn, tool_call in enumerate(chain)
    ]
    root_last_rows = [
        make_tool_call_message(2, turn or 300, tool_call)
        for turn, tool_call in enumerate(chain)
    ]
    actual = collect_by_id(
        format_rows(spark, reversed_rows + root_last_rows), "conv_id"
    )
    assert (
        summarise_messages(actual[1])
        == summarise_messages(actual[2])
        == [f"tool_call c{i}" for i in range(300)]
    )


def test_short_and_long_conversation_orderings_match(spark):
    rng, ids = random.Random(5), [*"abcde", None]
    rows = [
        (
            conv_id,
            rng.choice(ids),
            rng.choice([None, *(rng.sample(ids, count) for count in range(3))]),
            position,
        )
        for conv_id in [None, *range(200)]
        for position in range(6)
    ]
    calls = create_local_df(
        spark, rows, "conv_id bigint, id string, after array<string>, place int"
    )

    def collect_ordering(df) -> dict:
        return {
            row.key: (row.anchor, row.dangling, "cyclic" if row.cyclic else row.level)
            for row in df.collect()
        }

    with TempFolder(spark) as scratch:
        expected = collect_ordering(order_long_conversations(calls, scratch))
    assert collect_ordering(order_short_conversations(calls)) == expected
    assert {level for *_, level in expected.values()} >= {0, 1, 2, "cyclic"}


def test_validates_schema_keywords_at_any_depth(spark):
    point_schema = {
        "type": "object",
        "required": ["x"],
        "additionalProperties": False,
        "properties": {"x": {"minimum": 0}},
    }
    cases = [
        ({"type": "integer"}, 2.0, []),
        ({"type": "integer"}, 2.5, ["$: type"]),
        ({"type": "number"}, "1", ["$: type"]),
        ({"type": "number"}, True, ["$: type"]),
        ({"type": ["string", "null"]}, None, []),
        ({"type": "boolean"}, None, ["$: type"]),
        ({"enum": ["1", None, {"b": 1, "a": 2}]}, {"a": 2, "b": 1}, []),
        ({"enum": ["1", None]}, 1, ["$: enum"]),
        ({"maximum": 3, "maxLength": 1}, 30, ["$: maximum"]),
        ({"maximum": 3, "maxLength": 1}, "30", ["$: maxLength"]),
        ({"minLength": 2, "required": ["x"], "items": False}, "é", ["$: minLength"]),
        ({"properties": {"a": {"type": "string"}}}, {"a": None}, ["$.a: type"]),
        (
            {"properties": {"a.b": {"type": "array", "items": point_schema}}},
            {"a.b": [{"x": 1}, {"x": -1}, {"y": 0}], "free": 1},
            ["$.a.b[1].x: minimum", "$.a.b[2].x: required", "$.a.b[2].y: not allowed"],
        ),
    ]
    assert_violations(spark, cases)


def test_validates_bounds_patterns_and_tuples(spark):
    tuple_schema = {
        "prefixItems": [{"type": "string"}, {"const": {"a": 1}}],
        "items": False,
    }
    cases = [
        ({"exclusiveMinimum": 1, "exclusiveMaximum": 2}, 1, ["$: exclusiveMinimum"]),
        ({"exclusiveMinimum": 1, "exclusiveMaximum": 2}, 2, ["$: exclusiveMaximum"]),
        (
            {"items": {"multipleOf": 0.01}},
            [0.07, 19.99, 0, 0.075, "x"],
            ["$[3]: multipleOf"],
        ),
        (
            {"items": {"pattern": "^[a-z]+-\\d"}},
            ["ab-1x", "Ab-1", 5],
            ["$[1]: pattern"],
        ),
        (
            {"minItems": 3, "uniqueItems": True},
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            ["$: minItems", "$: uniqueItems"],
        ),
        ({"maxItems": 2, "uniqueItems": True}, [1, "1", True], ["$: maxItems"]),
        ({"minProperties": 1, "minItems": 1}, {}, ["$: minProperties"]),
        ({"maxProperties": 0}, {"a": None}, ["$: maxProperties"]),
        ({"const": None}, 0, ["$: const"]),
        (tuple_schema, ["x", {"a": 1.0}], []),
        (
            tuple_schema,
            [1, {}, None],
            ["$[0]: type", "$[1]: const", "$[2]: not allowed"],
        ),
        (True, 1, []),
        (False, 1, ["$: not allowed"]),
    ]
    assert_violations(spark, cases)


def test_numbers_are_canonicalized_and_compared_by_value(spark):
    numbers = [
        "1e2",
        "100.0",
        "1E-7",
        "-12.50e+1",
        "-0.0e999999",
        "0.00123e2",
        "1e37",
        "9" * 38,
        "0.1" + "0" * 50,
    ]
    canonical = {
        number: f"{Decimal(number).normalize(Context(38)) or Decimal(0):f}"
        for number in numbers
    }
    canonical |= {'["1e2\\"1e2",1e2]': '["1e2\\"1e2",100]', "01e2": None, "1e2e2": None}
    oversized = ["1e400", "1e-39", "1" * 42, "[1e99999999999]"]
    df = create_local_df(spark, zip([*canonical, *oversized]), "text string")
    actual = df.select(
        "text", F.to_json(parse_json_strict(df.text)), has_oversized_number(df.text)
    ).collect()
    assert actual == [
        *((*pair, False) for pair in canonical.items()),
        *((text, None, True) for text in oversized),
    ]

    cases = [
        ({"enum": [10**22]}, 1e22, []),
        ({"uniqueItems": True}, [10**22, 1e22], ["$: uniqueItems"]),
        ({"items": {"maximum": 2**53}}, [2**53, 2**53 + 1], ["$[1]: maximum"]),
        (
            {"items": {"exclusiveMinimum": -(10**30)}},
            [-(10**30), 1 - 10**30],
            ["$[0]: exclusiveMinimum"],
        ),
    ]
    assert_violations(spark, cases)


def test_validates_schema_composition_and_references(spark):
    nullable_ref = {"anyOf": [{"$ref": "#/$defs/a~1b"}, {"type": "null"}]}
    node_schema = {
        "type": "object",
        "required": ["n"],
        "properties": {"n": {"type": "integer"}, "next": nullable_ref},
    }
    linked_list_schema = {"$defs": {"a/b": node_schema}, "$ref": "#/$defs/a~1b"}
    one_of_schema = {"items": {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}}
    cases = [
        (
            linked_list_schema,
            {"n": 1, "next": {"n": 2, "next": {"n": 3, "next": None}}},
            [],
        ),
        (
            linked_list_schema,
            {"n": 1, "next": {"n": 2, "next": {"n": 3, "next": {"n": "4"}}}},
            ["$.next: anyOf"],
        ),
        (one_of_schema, [2, 3, 5, 6], ["$[2]: oneOf", "$[3]: oneOf"]),
        (
            {"items": {"not": {"anyOf": [False, {"not": {"type": "string"}}]}}},
            ["a", 1],
            ["$[1]: not"],
        ),
        (
            {"allOf": [{"minimum": 5}, {"$ref": "#/allOf/0"}, {"type": "string"}]},
            1,
            ["$: minimum", "$: type"],
        ),
        (
            {"type": "array", "items": {"$ref": "#"}},
            [[[[[[[1]]]]]]],
            ["$[0][0][0][0][0][0][0]: type"],
        ),
    ]
    assert_violations(spark, cases)


def test_reports_unsupported_or_invalid_constraints_as_unchecked(spark):
    cases = [
        ({"pattern": "("}, "a", ["$: unchecked pattern"]),
        ({"$ref": "other.json#/a"}, 1, ["$: unchecked $ref"]),
        ({"allOf": [{"$ref": "#"}, {"$ref": "#"}]}, [[1]], ["$: unchecked $ref"]),
        ({"anyOf": [{"contains": {"const": 1}}]}, [2], ["$: unchecked contains"]),
        (
            {"patternProperties": {"a": {}}, "additionalProperties": False},
            {"a": 1},
            ["$: unchecked patternProperties"],
        ),
        (
            {"format": "date", "description": "a day", "properties": {"if": {}}},
            "soon",
            [],
        ),
    ]
    assert_violations(spark, cases)
