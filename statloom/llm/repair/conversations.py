"""Repair a table of conversation turns, with no limit on conversation length.

Turns are grouped into parts of bounded size, and quality issues are detected in SQL. Only a part's shape, one symbol
per turn, is sent to the Python solver. Most conversations fit in one part. The parts of a longer one are solved for
every pair of boundary states, and a tree reduction selects the globally optimal states.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from statloom.frames import alias_columns
from statloom.llm.repair.derivation import (
    DONE,
    END,
    START,
    UNUSABLE,
    Repair,
    find_best_repair,
    merge_part_options,
    part_options,
    iter_repaired_turns,
)
from statloom.operators.groups import (
    PRECEDING_COUNT_COL,
    ROW_COUNT_COL,
    GROUP_TOTAL_COL,
    GroupedTable,
    tally,
    explode_counts,
)
from statloom.operators.joins import join_lookup
from statloom.sources.scratch import stash

# Fixed overhead added to each turn's size, so the byte limit also caps the number of turns per part.
TURN_OVERHEAD_BYTES = 4096

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_OPTIONS_TYPE = (
    "array<struct<entry: int, exit: int, cost: bigint, audit: string, width: int>>"
)
_SOLUTION_TYPE = "struct<cost: bigint, audit: string, origins: array<struct<row: int, role: string>>>"
_PART_KEY = ["conv_id", "part"]


def repair_conversations(
    turns: DataFrame, part_bytes: int = 1024 * TURN_OVERHEAD_BYTES, fan_in: int = 256
) -> DataFrame:
    """Apply minimum-cost edits so each conversation is empty or its roles match ``system? (user assistant)+``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored regardless of name. Rows
    are ordered by turn (nulls first), role and text, and roles are identified by their first letter. Each row is
    flagged with the first issue that applies: ``blank``, ``duplicate`` (same role and text as an earlier row), or
    ``truncated`` (no sentence-ending punctuation). Blank and duplicate rows are always deleted. See
    ``derivation.EDIT_COSTS`` for the available edits.

    Returns one row per ``conv_id`` and ``part`` with the repaired ``turns``, the ``audit`` string of edit codes
    (cost ties are broken by ASCII order), the edit ``cost``, a count per issue, the ``gaps`` in the turn numbers
    and the number of ``illegal`` adjacent role pairs. A conversation larger than ``part_bytes`` has ``whole`` set
    to false: concatenating its parts in ascending order and summing their counts gives the same result as an
    unsplit repair. ``fan_in`` parts are merged at a time.

    Rows with a null ``conv_id`` are dropped, and a null role or text is treated as empty. Identical rows are all
    counted. A very long text is never split and ends its part. Empty input returns no rows.
    """
    if part_bytes < 1 or fan_in < 2:
        raise ValueError(
            "A part needs at least one byte, and at least two parts must be combined at a time."
        )
    normalized_df = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    sizes_df = normalized_df.groupBy("conv_id").agg(
        F.sum(_estimate_turn_bytes()).alias("size")
    )
    oversized_df = stash(sizes_df.where(F.col("size") > part_bytes))
    if oversized_df.isEmpty():
        return _repair_parts(_to_single_part_conversations(normalized_df))
    with_size_df = join_lookup(normalized_df, oversized_df, ["conv_id"], "left")
    parts_df = _parts(with_size_df.where("size IS NOT NULL").drop("size"), part_bytes)
    return _repair_parts(
        _to_single_part_conversations(with_size_df.where("size IS NULL"))
    ).union(_repair_parts(_with_boundary_states(parts_df, fan_in)))


def _estimate_turn_bytes() -> Column:
    return (
        F.octet_length("text").cast("bigint")
        + F.octet_length("role")
        + TURN_OVERHEAD_BYTES
    )


def _to_single_part_conversations(turns_df: DataFrame) -> DataFrame:
    """Collect each conversation into a single part with entry state ``START`` and exit state ``DONE``."""
    grouped_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows")
    )

    def flag_duplicate(row: Column, index: Column) -> Column:
        preceding_rows = F.slice("rows", 1, index)
        return row.withField(
            "seen",
            F.exists(
                preceding_rows,
                lambda other: (other.role == row.role) & (other.text == row.text),
            ),
        )

    part_columns = {
        "rows": F.transform("rows", flag_duplicate),
        "part": F.lit(0).cast("bigint"),
        "previous": F.lit(None).cast("struct<turn: bigint, role: string>"),
        "is_last": F.lit(True),
        "whole": F.lit(True),
        "entry": F.lit(START),
        "exit": F.lit(DONE),
    }
    return _with_shape(grouped_df.withColumns(part_columns))


def _parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split long conversations into parts by byte offset, storing the row before each part in ``previous``."""
    ranked = GroupedTable.of(tally(turns_df), ["conv_id"]).rank(
        "turn", "role", "text", weight=F.col(ROW_COUNT_COL) * _estimate_turn_bytes()
    )
    offsets_df = explode_counts(
        ranked.annotate(["role", "text"], first=F.min(PRECEDING_COUNT_COL)).rows(),
        "copy",
    )
    offsets_df = offsets_df.withColumn(
        "start", F.col(PRECEDING_COUNT_COL) + F.col("copy") * _estimate_turn_bytes()
    )
    offsets_df = offsets_df.withColumn("stop", F.col("start") + _estimate_turn_bytes())

    part = F.expr(f"start DIV {part_bytes}")
    next_part = F.expr(f"stop DIV {part_bytes}")
    row = F.struct(
        "turn", "role", "text", (F.col("start") > F.col("first")).alias("seen")
    )
    is_last = F.col("stop") == F.col(GROUP_TOTAL_COL)
    null = F.lit(None)
    turn_record = F.struct(
        *alias_columns({"part": part, "row": row, "previous": null, "is_last": is_last})
    )
    boundary_fields = {
        "part": next_part,
        "row": null,
        "previous": F.struct("turn", "role"),
        "is_last": is_last,
    }
    records = F.array_compact(
        F.array(
            turn_record,
            F.when(
                (next_part > part) & ~is_last, F.struct(*alias_columns(boundary_fields))
            ),
        )
    )
    grouped_df = (
        offsets_df.select("conv_id", F.inline(records))
        .groupBy(_PART_KEY)
        .agg(
            F.sort_array(F.collect_list("row")).alias("rows"),
            F.max("previous").alias("previous"),
            F.bool_or("is_last").alias("is_last"),
        )
    )
    return stash(_with_shape(grouped_df)).withColumn("whole", F.lit(False))


def _with_shape(parts_df: DataFrame) -> DataFrame:
    def detect_fault(row: Column) -> Column:
        is_blank = ~row.text.rlike(_NON_WHITESPACE_PATTERN)
        is_truncated = ~row.text.rlike(_SENTENCE_END_PATTERN)
        return (
            F.when(is_blank, "blank")
            .when(row.seen, "duplicate")
            .when(is_truncated, "truncated")
        )

    def encode_symbol(row: Column, fault: Column) -> Column:
        role_code = F.when(
            row.role.substr(1, 1).isin("s", "u", "a"), row.role.substr(1, 1)
        ).otherwise("o")
        return (
            F.when(fault.isNull(), role_code)
            .when(fault == "truncated", F.upper(role_code))
            .otherwise(UNUSABLE)
        )

    shape = F.concat_ws(
        "", F.zip_with("rows", "faults", encode_symbol), F.when(F.col("is_last"), END)
    )
    return parts_df.withColumn("faults", F.transform("rows", detect_fault)).withColumn(
        "shape", shape
    )


def _with_boundary_states(parts_df: DataFrame, fan_in: int) -> DataFrame:
    """Add each part's ``entry`` and ``exit`` states from the optimal repair of its conversation."""
    options = _make_arrow_udf(part_options, _OPTIONS_TYPE)("shape", F.col("part") == 0)
    selected_df = _select_best_options(
        stash(parts_df.select(*_PART_KEY, options.alias("options"))), fan_in
    )
    return parts_df.join(
        selected_df.select(*_PART_KEY, "chosen.entry", "chosen.exit"), _PART_KEY
    )


def _select_best_options(spans_df: DataFrame, fan_in: int) -> DataFrame:
    """Add each span's globally optimal option as ``chosen``. A span covering a whole conversation has only one."""
    if spans_df.where("part > 0").isEmpty():
        return spans_df.withColumn("chosen", F.col("options")[0])
    members = F.sort_array(F.collect_list(F.struct("part", "options"))).alias("members")
    grouped_df = spans_df.groupBy(
        "conv_id", F.expr(f"part DIV {fan_in}").alias("part")
    ).agg(members)
    merge_udf = _make_arrow_udf(
        lambda parts: merge_part_options(
            [[Repair(**option) for option in part] for part in parts]
        ),
        _OPTIONS_TYPE,
    )
    merged_df = grouped_df.select(
        *_PART_KEY,
        F.col("members.part").alias("members"),
        merge_udf("members.options").alias("options"),
    )
    ranks_df = (
        _select_best_options(stash(merged_df), fan_in)
        .select("conv_id", "chosen.audit", F.posexplode("members").alias("at", "part"))
        .selectExpr(*_PART_KEY, "ascii(substr(audit, at + 1, 1)) - ascii('A') AS rank")
    )
    return spans_df.join(ranks_df, _PART_KEY).withColumn(
        "chosen", F.get("options", "rank")
    )


def _repair_parts(parts_df: DataFrame) -> DataFrame:
    def solve(shape: str, entry: int, goal: int) -> tuple:
        repair = find_best_repair(shape, entry, goal)
        return repair.cost, repair.audit, list(iter_repaired_turns(shape, repair))

    def build_turn(origin: Column) -> Column:
        row = F.get("rows", origin.row)
        return F.struct(
            *alias_columns(
                {
                    "role": F.coalesce(origin.role, row.role),
                    "text": F.coalesce(row.text, F.lit("")),
                }
            )
        )

    def sum_over_adjacent_pairs(
        field: str, term: Callable[[Column, Column], Column]
    ) -> Column:
        values = F.col("rows")[field]
        terms = F.zip_with(
            F.array_prepend(values, F.col("previous")[field]), values, term
        )
        return F.aggregate(
            F.array_compact(terms), F.lit(0).cast("bigint"), _add_as_long
        )

    def count_missing_turns(previous: Column, current: Column) -> Column:
        return F.when(current > previous, current.cast("decimal(20, 0)") - previous - 1)

    def is_illegal_transition(previous: Column, current: Column) -> Column:
        return ~F.concat(previous.substr(1, 1), current.substr(1, 1)).isin(
            "su", "ua", "au"
        )

    solved_df = parts_df.withColumn(
        "solution",
        _make_arrow_udf(solve, _SOLUTION_TYPE, repetitive=True)(
            "shape", "entry", "exit"
        ),
    )
    fault_types = ("blank", "duplicate", "truncated")
    output_columns = {
        "gaps": sum_over_adjacent_pairs("turn", count_missing_turns),
        **{
            name: F.expr(f"bigint(size(filter(faults, fault -> fault = '{name}')))")
            for name in fault_types
        },
        "illegal": sum_over_adjacent_pairs("role", is_illegal_transition),
        "cost": F.col("solution.cost"),
        "audit": F.col("solution.audit"),
        "turns": F.transform("solution.origins", build_turn),
    }
    return solved_df.select(*_PART_KEY, "whole", *alias_columns(output_columns))


def _add_as_long(total: Column, term: Column) -> Column:
    return F.try_add(total, term.try_cast("bigint"))


def _make_arrow_udf(
    func: Callable, return_type: str, repetitive: bool = False
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. Set ``repetitive`` to memoize results within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns):
        compute = cache(func) if repetitive else func
        return pa.array(
            list(map(compute, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply, return_type)
