"""Exact ranks and group totals without shuffling a large group to a single task.

Quantiles, rank tests, quantile plots and ROC AUC all start by counting distinct values with ``tally``. That
aggregates on the map side, so ties add no cost, and often leaves few enough rows for ordinary window functions.
``GroupedTable`` checks whether that is the case, and otherwise range-partitions the groups across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.frames import quote_columns, col, alias_columns
from statloom.operators.joins import join_lookup
from statloom.runtime import limit, materialize, task_count

# Added by ``tally``: the number of input rows that each output row represents.
ROW_COUNT_COL = "_rows"
# Added by ``GroupedTable.rank``: the cumulative weight of the preceding rows in the group, and the group's total weight.
PRECEDING_COUNT_COL = "_before"
GROUP_TOTAL_COL = "_total"

_GLOBAL_GROUP_COL = "_whole_table"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
_MIN_ROWS_PER_TASK = 10_000
# More tasks than this would overload the scheduler. Above the cap, each task gets more rows and its sort spills to disk.
_MAX_TASKS = 100_000
_COPIES_PER_CHUNK = 10_000


def tally(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct combinations of ``columns`` (all by default), with their counts in ``ROW_COUNT_COL``."""
    keys = df.columns if columns is None else columns
    return df.groupBy(quote_columns(keys)).agg(F.count(F.lit(1)).alias(ROW_COUNT_COL))


def explode_counts(
    counts_df: DataFrame, copy_index_col: str, total_copies: int | None = None
) -> DataFrame:
    """Repeat each row ``ROW_COUNT_COL`` times, numbering its copies from 0 in ``copy_index_col``.

    Repeated rows are first split into chunks and repartitioned, so a heavily skewed value is exploded across the
    whole cluster. Rows that occur once are not shuffled. The task count is derived from ``total_copies``, an upper
    bound on the number of copies; if it is omitted, the copies are counted first.
    """
    row_count = F.col(ROW_COUNT_COL)
    chunk_start = F.col("_start")
    spark = counts_df.sparkSession
    if total_copies is None:
        total_copies = (
            counts_df.where(row_count > 1)
            .agg(F.zeroifnull(F.sum(row_count)))
            .first()[0]
        )
    zero = F.lit(0).cast("bigint")
    singletons_df = counts_df.where(row_count == 1).withColumn(copy_index_col, zero)
    repeated_df = (
        counts_df.where(row_count > 1)
        .withColumn(
            "_start",
            F.explode(F.sequence(zero, row_count - 1, zero + _COPIES_PER_CHUNK)),
        )
        .repartition(
            _task_count_for_rows(
                spark, total_copies, max(limit(spark, "windowRows"), _COPIES_PER_CHUNK)
            )
        )
        .withColumn(
            copy_index_col,
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + _COPIES_PER_CHUNK, row_count) - 1
                )
            ),
        )
        .drop("_start")
    )
    return (
        singletons_df.unionByName(repeated_df) if total_copies else singletons_df
    ).drop(ROW_COUNT_COL)


def _task_count_for_rows(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    return min(max(math.ceil(row_count / rows_per_task), task_count(spark)), _MAX_TASKS)


@dataclass(frozen=True)
class GroupedTable:
    """A checkpointed DataFrame with grouping keys and per-group operations.

    ``compact`` is true if no group exceeds ``spark.statloom.windowRows``, in which case all operations share one
    shuffle. Otherwise they use a distributed implementation that gives the same results.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    row_count: int
    compact: bool

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str] = ()) -> GroupedTable:
        """Checkpoint ``df`` and check its group sizes. Without ``by`` the whole table is one group."""
        keys = tuple(by) or (_GLOBAL_GROUP_COL,)
        materialized_df = materialize(
            df if by else df.withColumn(_GLOBAL_GROUP_COL, F.lit(0))
        )
        max_window_rows = limit(df.sparkSession, "windowRows")
        row_count = materialized_df.count()
        if row_count <= max_window_rows:
            # By default Spark would coalesce this little data into one partition, although windows are expensive per row.
            num_partitions = min(
                task_count(df.sparkSession), row_count // _MIN_ROWS_PER_TASK + 2
            )
            return cls(
                materialized_df.repartition(num_partitions, *quote_columns(keys)),
                keys,
                row_count,
                compact=True,
            )
        if (
            tally(materialized_df, keys)
            .where(F.col(ROW_COUNT_COL) > max_window_rows)
            .isEmpty()
        ):
            return cls(
                materialized_df.repartition(*quote_columns(keys)),
                keys,
                row_count,
                compact=True,
            )
        return cls(materialized_df, keys, row_count, compact=False)

    @classmethod
    def small(cls, df: DataFrame, by: Sequence[str]) -> GroupedTable:
        """Wrap a DataFrame whose groups are known to be small, skipping the checkpoint and size check."""
        return cls(df, tuple(by), 0, compact=True)

    @property
    def by(self) -> list[str]:
        """The columns that the caller grouped by."""
        return [key for key in self.keys if key != _GLOBAL_GROUP_COL]

    def rows(self) -> DataFrame:
        """Return the underlying DataFrame, including any derived columns."""
        return self.frame.drop(_GLOBAL_GROUP_COL)

    def where(self, condition: str | Column) -> GroupedTable:
        """Filter rows by ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def derive(self, **columns: Column) -> GroupedTable:
        """Add columns computed from row-level expressions."""
        return replace(self, frame=self.frame.withColumns(columns))

    def annotate(
        self, subgroup_cols: Sequence[str] = (), **aggregates: Column
    ) -> GroupedTable:
        """Add aggregates over each row's group, optionally subdivided by ``subgroup_cols``.

        Each must be a bare aggregate function, such as ``F.sum("x")``.
        """
        keys = [*self.keys, *subgroup_cols]
        if self.compact:
            window = Window.partitionBy(quote_columns(keys))
            return self.derive(
                **{
                    name: aggregate.over(window)
                    for name, aggregate in aggregates.items()
                }
            )
        aggregated_df = self.frame.groupBy(quote_columns(keys)).agg(
            *alias_columns(aggregates)
        )
        return replace(self, frame=join_lookup(self.frame, aggregated_df, keys))

    def collapse(
        self, subgroup_cols: Sequence[str], **aggregates: Column
    ) -> GroupedTable:
        """Aggregate each group to one row per distinct combination of ``subgroup_cols``."""
        keys = quote_columns([*self.keys, *subgroup_cols])
        aggregated_df = self.frame.groupBy(keys).agg(*alias_columns(aggregates))
        return (
            replace(self, frame=aggregated_df)
            if self.compact
            else GroupedTable.of(aggregated_df, self.keys)
        )

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. A table without grouping columns returns one row even if it is empty."""
        return self.frame.groupBy(quote_columns(self.by)).agg(
            *alias_columns(aggregates)
        )

    def rank(
        self,
        *sort_cols: str | Column,
        weight: str | Column = ROW_COUNT_COL,
        **sum_cols: Column,
    ) -> GroupedTable:
        """Add ``PRECEDING_COUNT_COL``, ``GROUP_TOTAL_COL`` and the group sum of each of ``sum_cols``.

        ``sort_cols`` must uniquely identify the rows within a group.
        """
        order_by = [col(column) for column in sort_cols]
        weight = col(weight)
        keys = quote_columns(self.keys)
        sum_cols = {GROUP_TOTAL_COL: weight, **sum_cols}
        if self.compact:
            return self.derive(
                **_running_sums(keys, order_by, PRECEDING_COUNT_COL, weight, sum_cols)
            )

        spark = self.frame.sparkSession
        num_partitions = _task_count_for_rows(
            spark, self.row_count, limit(spark, "windowRows")
        )
        # Checkpoint to pin the range boundaries, which Spark would otherwise resample each time the plan is used.
        partition_ranks_df = materialize(
            self.frame.repartitionByRange(num_partitions, *keys, *order_by)
            .withColumn("_range", F.spark_partition_id())
            .repartitionById(num_partitions, F.col("_range"))
            .withColumns(
                _running_sums(
                    [*keys, "_range"], order_by, PRECEDING_COUNT_COL, weight, {}
                )
            )
        )
        subtotals_df = partition_ranks_df.groupBy(*keys, "_range").agg(
            *alias_columns({name: F.sum(expr) for name, expr in sum_cols.items()})
        )
        offsets_df = subtotals_df.withColumns(
            _running_sums(
                keys,
                [F.col("_range")],
                "_offset",
                F.col(GROUP_TOTAL_COL),
                {name: F.col(name) for name in sum_cols},
            )
        )
        ranked_df = join_lookup(
            partition_ranks_df.drop(*sum_cols), offsets_df, [*self.keys, "_range"]
        )
        ranked_df = ranked_df.withColumn(
            PRECEDING_COUNT_COL, F.col(PRECEDING_COUNT_COL) + F.col("_offset")
        ).drop("_range", "_offset")
        return replace(self, frame=ranked_df)

    def mid_rank(self, column: str, output_col: str) -> GroupedTable:
        """Add the average rank of each value in a frequency table, centred on the middle rank of its group."""
        if self.compact:
            window = Window.partitionBy(quote_columns(self.keys)).orderBy(col(column))
            cumulative_count, tie_count, total_count = (
                F.sum(ROW_COUNT_COL).over(window.rangeBetween(*bounds))
                for bounds in ((_START, 0), (0, 0), (_START, _END))
            )
            return self.derive(
                **{output_col: cumulative_count - (tie_count + total_count) / 2}
            )
        ranked_df = (
            self.collapse([column], **{ROW_COUNT_COL: F.sum(ROW_COUNT_COL)})
            .rank(column)
            .frame
        )
        join_keys = [*self.keys, column]
        centred_rank = (
            F.col(PRECEDING_COUNT_COL)
            + (F.col(ROW_COUNT_COL) - F.col(GROUP_TOTAL_COL)) / 2
        )
        return replace(
            self,
            frame=join_lookup(
                self.frame,
                ranked_df.select(
                    *quote_columns(join_keys), centred_rank.alias(output_col)
                ),
                join_keys,
            ),
        )


def _running_sums(
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    weight: Column,
    sum_cols: Mapping[str, Column],
) -> dict[str, Column]:
    """Build the exclusive running sum of ``weight`` and the group totals, sharing one ordering for a single window pass."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    totals = {
        name: F.sum(expr).over(window.rowsBetween(_START, _END))
        for name, expr in sum_cols.items()
    }
    return {
        output_col: F.sum(weight).over(window.rowsBetween(_START, 0)) - weight,
        **totals,
    }


def number_rows(
    df: DataFrame,
    sort_cols: Sequence[str | Column],
    output_col: str = "sort_order",
    by: Sequence[str] = (),
    data_type: str = "int",
) -> DataFrame:
    """Number the rows of each group from 1, ordered by ``sort_cols``, which must be unique within a group."""
    ranked_df = GroupedTable.of(df, by).rank(*sort_cols, weight=F.lit(1)).rows()
    return ranked_df.withColumn(
        output_col, (F.col(PRECEDING_COUNT_COL) + 1).cast(data_type)
    ).drop(PRECEDING_COUNT_COL, GROUP_TOTAL_COL)
