"""Test conversation repair against an exhaustive search over edits, using synthetic conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from statloom.frames import create_local_df
from statloom.llm.jobs import conversation_repair
from statloom.llm.repair import repair_conversations, repair_report
from statloom.llm.repair.conversations import TURN_OVERHEAD_BYTES
from statloom.llm.repair.derivation import find_best_repair
from tests.llm.support import collect_by_id, with_conflicting_columns

WHITESPACE = " \t\n\x0b\x0c\r"
ROLES = ["user", "assistant"] * 4 + ["system", "admin", "User", "tool", "", None]
TEXTS = ["Yes.", "Why? \n", "No!", "and then", "a. b", "é. ", " \t\x0b", "", None]
VALID_ROLE_PATTERN = re.compile(r"(s?(ua)+)?")


def table(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def generate_conversations(seed: int, lengths: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * length)]),
            rng.choice(ROLES),
            rng.choice([*TEXTS, *turn_texts]),
        )
        for conv_id, length in enumerate(lengths)
        for turn_texts in ([f"Turn {turn}."] * 9 for turn in range(length))
    ]


def find_min_cost_repair(
    rows: list[tuple[str, str]], errors: list[str | None]
) -> tuple[int, str, tuple]:
    """Return the minimum-cost repair as (cost, audit, turns) by trying every edit at every row.

    Repeated user/assistant pairs do not affect validity, so they are collapsed in the memoized role prefix.
    """

    @cache
    def search(index: int, role_prefix: str, n_inserted: int) -> tuple:
        if not any(
            VALID_ROLE_PATTERN.fullmatch(role_prefix + suffix)
            for suffix in ("", "a", "ua")
        ):
            return (float("inf"), "", ())
        candidates = [
            (
                (
                    0
                    if index == len(rows) and VALID_ROLE_PATTERN.fullmatch(role_prefix)
                    else float("inf")
                ),
                "",
                (),
            )
        ]
        edits = [
            ("I", 2, (role, "")) for role in ("user", "assistant") if n_inserted < 3
        ]
        if index < len(rows):
            edits.append(("D", 3, None))
        if index < len(rows) and errors[index] in (None, "truncated"):
            edits.append(("K", bool(errors[index]), rows[index]))
            edits += [
                ("R", 2 + bool(errors[index]), (role, rows[index][1]))
                for role in ("user", "assistant")
            ]
        for op, edit_cost, turn in edits:
            next_prefix = (
                role_prefix + (turn[0][:1] or "?") if turn else role_prefix
            ).replace("uaua", "ua")
            cost, audit, turns = (
                search(index, next_prefix, n_inserted + 1)
                if op == "I"
                else search(index + 1, next_prefix, 0)
            )
            candidates.append(
                (edit_cost + cost, op + audit, (turn, *turns) if turn else turns)
            )
        return min(candidates)

    return search(0, "", 0)


def reference_repair(turns: list[tuple]) -> dict:
    conversations, expected = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_turns in conversations.items():
        rows, turn_numbers = [row[2:] for row in sorted(conv_turns)], {
            turn for has_number, turn, *_ in conv_turns if has_number
        }
        errors = []
        for i, (role, text) in enumerate(rows):
            last_char = text.strip(WHITESPACE)[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": (role, text) in rows[:i],
                "truncated": last_char not in ".!?",
            }
            errors.append(
                next((name for name, failed in checks.items() if failed), None)
            )
        cost, audit, repaired = find_min_cost_repair(rows, errors)
        expected[conv_id] = {
            "gaps": (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            **{
                name: errors.count(name) for name in ("blank", "duplicate", "truncated")
            },
            "illegal": sum(
                a[:1] + b[:1] not in ("su", "ua", "au")
                for (a, _), (b, _) in itertools.pairwise(rows)
            ),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256(
                "\n".join(map(":".join, repaired)).encode()
            ).hexdigest(),
        }
    return expected


def test_best_repair_matches_exhaustive_search_for_all_short_patterns():
    for pattern in (
        "".join(symbols)
        for size in range(5)
        for symbols in itertools.product("suaoUAx", repeat=size)
    ):
        errors = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in pattern
        ]
        repair = find_best_repair(pattern + "$")
        assert (repair.cost, repair.audit) == find_min_cost_repair(
            [(symbol.lower(), "") for symbol in pattern], errors
        )[:2], pattern


def test_repair_matches_hand_computed_example(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hello"),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Well?"),
    ]
    (actual,) = repair_conversations(
        table(spark, [(7, 2 * i, *turn) for i, turn in enumerate(turns)])
    ).collect()
    assert (actual.gaps, actual.duplicate, actual.truncated, actual.illegal) == (
        4,
        1,
        1,
        3,
    )
    # KIKKDR, which inserts a turn before the truncated greeting to keep it, also costs 8.
    assert (actual.audit, actual.cost, actual.whole) == ("KDKDR", 8, True)
    assert actual.turns == [turns[0], turns[2], ("assistant", "Well?")]


def test_nulls_ties_and_duplicates_match_reference(spark):
    rows = generate_conversations(1, [*range(1, 13)] * 25)
    rows += rows[:40]
    assert collect_by_id(
        repair_report(repair_conversations(table(spark, rows))), "conv_id"
    ) == reference_repair(rows)


def test_long_conversations_are_repaired_in_bounded_parts(spark, both_plans):
    rows = generate_conversations(2, [1, 2, 3, 5, 9, 14, 20, 33, 150])
    rows += [(20, 1, "user", "Again.")] * 30 + [
        (4, 3, "assistant", "A long answer. " * 3_000)
    ]
    parts = repair_conversations(
        table(spark, rows), part_bytes=3 * TURN_OVERHEAD_BYTES, fan_in=8
    ).cache()
    assert collect_by_id(repair_report(parts), "conv_id") == reference_repair(rows)
    assert max(len(part.audit.replace("I", "")) for part in parts.collect()) <= 3
    parts.unpersist()


def test_handles_null_ids_extreme_turn_numbers_long_text_and_empty_input(spark):
    rows = [(1, 0, "user", "word " * 2_000_000), (1, 1, "assistant", "Fine.")]
    edge_cases = [
        (2, -(2**63), "user", "A."),
        (2, 2**63 - 1, "assistant", "B."),
        (None, 0, "user", "Lost."),
    ]
    actual = collect_by_id(
        repair_report(repair_conversations(table(spark, rows + edge_cases))), "conv_id"
    )
    assert actual.keys() == {1, 2} and actual[1] == reference_repair(rows)[1]
    assert (actual[2]["gaps"], actual[2]["audit"]) == (None, "KK")
    assert repair_report(repair_conversations(table(spark, []))).isEmpty()


def test_job_outputs_only_valid_role_sequences(spark, medium):
    repaired = conversation_repair(spark, medium).collect()
    assert repaired and all(
        VALID_ROLE_PATTERN.fullmatch("".join(turn.role[0] for turn in row.turns))
        for row in repaired
    )
    with pytest.raises(ValueError, match="two parts"):
        repair_conversations(table(spark, []), fan_in=1)
