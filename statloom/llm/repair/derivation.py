"""Find the minimum-cost repair of a conversation using lightest-derivation search (Knuth, 1977).

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. A search *item*
is a (position, state) pair: the rows before that position can be edited to reach that state of the grammar. Applying
an edit from the item's state derives a new item, adding the edit's cost and appending its code to the audit string.

This weight function is superior in Knuth's sense: a derived item never sorts before its parent by (cost, audit). It
is also monotone: of two equal-cost audits for the same item, neither is a prefix of the other, because the extra
edits could only be insertions, which have a positive cost. An item is therefore final when it is first popped from
the priority queue.

The *shape* of a conversation encodes each row as one symbol: ``s``, ``u``, ``a`` or ``o`` (other) for the role,
uppercased if the row is truncated, or ``UNUSABLE``. It is terminated by ``END``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

START, INSTRUCTED, ASKED, ANSWERED, DONE = range(5)
OPEN_STATES = (START, INSTRUCTED, ASKED, ANSWERED)
UNUSABLE, END = "x", "$"

# Edit codes: keep, relabel, insert and delete. Retaining a truncated row adds a penalty.
EDIT_COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}
TRUNCATION_COST = 1

_TRANSITIONS = {
    (START, "s"): INSTRUCTED,
    (START, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}


class Repair(NamedTuple):
    """An edit sequence from state ``entry`` to state ``exit`` that consumes ``width`` steps."""

    entry: int
    exit: int
    cost: int
    audit: str
    width: int = 1


def _get_expected_role(state: int) -> str:
    """Return the only role allowed for an inserted or relabelled row in the given state."""
    return "assistant" if state == ASKED else "user"


def _generate_edits(symbol: str) -> Iterator[Repair]:
    """Yield the edits allowed for a symbol in each state, including insertions before its row."""
    truncation_penalty = TRUNCATION_COST * symbol.isupper()
    for state in OPEN_STATES:
        next_state = _TRANSITIONS[state, _get_expected_role(state)[0]]
        yield Repair(state, next_state, EDIT_COSTS["I"], "I", width=0)
        if symbol == END:
            if state in (START, ANSWERED):
                yield Repair(state, DONE, 0, "")
            continue
        yield Repair(state, state, EDIT_COSTS["D"], "D")
        if symbol != UNUSABLE:
            yield Repair(state, next_state, EDIT_COSTS["R"] + truncation_penalty, "R")
        if (state, symbol.lower()) in _TRANSITIONS:
            yield Repair(
                state,
                _TRANSITIONS[state, symbol.lower()],
                EDIT_COSTS["K"] + truncation_penalty,
                "K",
            )


def _find_min_cost_repairs(
    steps: Sequence[Sequence[Repair]], entry: int
) -> Iterator[Repair]:
    """Yield the minimum-cost repair over all steps for each reachable exit state, in the order they are finalized."""
    heap, visited = [(0, "", 0, entry)], set()
    while heap:
        cost, audit, position, state = heapq.heappop(heap)
        if (position, state) in visited:
            continue
        visited.add((position, state))
        if position == len(steps):
            yield Repair(entry, state, cost, audit)
            continue
        for edit in steps[position]:
            if (
                edit.entry == state
                and (position + edit.width, edit.exit) not in visited
            ):
                heapq.heappush(
                    heap,
                    (
                        cost + edit.cost,
                        audit + edit.audit,
                        position + edit.width,
                        edit.exit,
                    ),
                )


def _steps(shape: str) -> list[list[Repair]]:
    edits_by_symbol = {symbol: list(_generate_edits(symbol)) for symbol in set(shape)}
    return [edits_by_symbol[symbol] for symbol in shape]


def _options(
    steps: Sequence[Sequence[Repair]], entry_states: Iterable[int]
) -> list[Repair]:
    repairs = (
        repair
        for entry in entry_states
        for repair in _find_min_cost_repairs(steps, entry)
    )
    return sorted(repairs, key=lambda repair: repair.audit)


def find_best_repair(shape: str, entry: int = START, goal: int = DONE) -> Repair:
    """Return the minimum-cost repair between two states, breaking ties by the audit string's ASCII order."""
    return next(
        repair
        for repair in _find_min_cost_repairs(_steps(shape), entry)
        if repair.exit == goal
    )


def part_options(shape: str, is_first: bool) -> list[Repair]:
    """Return a conversation part's best repair for each entry/exit state pair, sorted by audit string."""
    return _options(_steps(shape), [START] if is_first else OPEN_STATES)


def merge_part_options(parts: Sequence[Sequence[Repair]]) -> list[Repair]:
    """Merge the options of consecutive parts. Each audit letter identifies a part's option, starting from ``A``.

    A part's audits all end with the edit of its last row, so none is a prefix of another and the letters preserve
    their sort order.
    """
    steps = [
        [
            option._replace(audit=chr(ord("A") + rank))
            for rank, option in enumerate(part)
        ]
        for part in parts
    ]
    return _options(steps, OPEN_STATES)


def iter_repaired_turns(
    shape: str, repair: Repair
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's source row index (None if inserted) and new role (None if unchanged)."""
    row_index, state = 0, repair.entry
    for edit_code in repair.audit:
        if edit_code != "D":
            role = None if edit_code == "K" else _get_expected_role(state)
            yield None if edit_code == "I" else row_index, role
            state = _TRANSITIONS[state, (role or shape[row_index].lower())[0]]
        row_index += edit_code != "I"
