"""Test that ranks, group totals and joins return the same results under the small-table and large-table plans."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.operators.batches import reduce_batches
from statloom.operators.components import connected_components
from statloom.operators.groups import (
    PRECEDING_COUNT_COL,
    ROW_COUNT_COL,
    GROUP_TOTAL_COL,
    GroupedTable,
    number_rows,
    tally,
    explode_counts,
)
from statloom.operators.joins import join_lookup
from statloom.session import session_settings
from tests.support import assert_same_rows, physical_plan, collect_rows


def test_rank_and_annotate(spark, both_plans):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"g": rng.choice(["hot", "hot", "a", "b"], 600), "v": rng.integers(0, 90, 600)}
    )
    groups = (
        GroupedTable.of(tally(spark.createDataFrame(pdf)), ["g"])
        .rank("v")
        .annotate(top=F.max("v"))
    )

    expected = pdf.groupby(["g", "v"]).size().rename("rows").reset_index()
    by_group = expected.groupby("g")
    expected = expected.assign(
        before=by_group.rows.cumsum() - expected.rows,
        total=by_group.rows.transform("sum"),
        top=by_group.v.transform("max"),
    )
    assert_same_rows(
        groups.rows().select(
            "g", "v", ROW_COUNT_COL, PRECEDING_COUNT_COL, GROUP_TOTAL_COL, "top"
        ),
        expected.itertuples(index=False),
    )


def test_uses_window_plan_unless_group_exceeds_row_limit(spark):
    small_groups_df = spark.range(60).withColumn("g", F.col("id") % 30)
    with session_settings(spark, {"spark.statloom.windowRows": 10}):
        assert GroupedTable.of(small_groups_df, ["g"]).compact
        assert not GroupedTable.of(small_groups_df).compact


def test_number_rows_with_null_group_and_descending_order(spark, both_plans):
    df = create_local_df(
        spark, [(None, 1), (None, 5), (None, 3), ("a", 2)], "g string, v int"
    )
    expected = [(None, 5, 1), (None, 3, 2), (None, 1, 3), ("a", 2, 1)]
    assert_same_rows(number_rows(df, [F.desc("v")], by=["g"]), expected)


def test_explode_counts_distributes_hot_key_across_partitions(spark):
    counts_df = create_local_df(
        spark,
        [("hot", 250_001), ("twice", 2), ("once", 1)],
        f"v string, {ROW_COUNT_COL} bigint",
    )
    exploded_df = explode_counts(counts_df, "copy").withColumn(
        "task", F.spark_partition_id()
    )
    summary_df = exploded_df.groupBy("v").agg(
        F.count("copy"), F.count_distinct("copy"), F.max("copy")
    )
    assert_same_rows(
        summary_df,
        [("hot", 250_001, 250_001, 250_000), ("twice", 2, 2, 1), ("once", 1, 1, 0)],
    )
    expected_partitions = min(spark.sparkContext.defaultParallelism, 26)
    assert (
        exploded_df.where("v = 'hot'").select("task").distinct().count()
        == expected_partitions
    )


def test_join_lookup(spark, both_plans):
    keys = [0] * 50 + list(range(40)) + [None]
    df = create_local_df(spark, zip(keys), "k int")
    lookup_df = create_local_df(
        spark,
        [(key, f"name {key}") for key in [*range(30), None]],
        "k int, name string",
    )
    expected = [
        (key, f"name {key}" if key is None or key < 30 else None) for key in keys
    ]
    assert_same_rows(join_lookup(df, lookup_df, ["k"], "left"), expected)
    assert_same_rows(
        join_lookup(df, lookup_df, ["k"]), [row for row in expected if row[1]]
    )


def test_join_lookup_broadcasts_based_on_measured_size(spark, capsys):
    df = spark.range(100)
    wide_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 5000))
    with session_settings(
        spark,
        {
            "spark.statloom.broadcastBytes": 50_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert "SortMergeJoin" not in physical_plan(
            join_lookup(df, wide_df.drop("text"), ["id"]), capsys
        )
        assert "SortMergeJoin" in physical_plan(
            join_lookup(df, wide_df, ["id"]), capsys
        )


def test_connected_components(spark, both_plans):
    chain = [(node, node + 1) for node in range(25)]
    star = [(100, leaf) for leaf in range(101, 130)]
    edges_df = create_local_df(
        spark, [*chain, *star, (-5, -6), (-6, -5), (3, 3)], "a bigint, b bigint"
    )
    members = (
        pd.DataFrame(collect_rows(connected_components(edges_df)))
        .groupby(1)[0]
        .apply(sorted)
    )
    assert sorted(members) == [[-6, -5], list(range(26)), list(range(100, 130))]
    assert all(component in nodes for component, nodes in members.items())


def max_partition_rows(df) -> int:
    return max(
        count for _, count in collect_rows(df.groupBy(F.spark_partition_id()).count())
    )


def test_unmatched_hot_key_is_not_shuffled(spark):
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr("if(id % 10 = 0, id, -1) AS k")
    lookup_df = spark.range(40_000).selectExpr("int(id) AS k", "id AS found")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(
        spark, {"spark.statloom.broadcastBytes": 1_000, **shuffle_join_conf}
    ):
        joined_df = join_lookup(skewed_df, lookup_df, ["k"], "left")
        assert max_partition_rows(joined_df) <= 5_000
        assert joined_df.selectExpr("count(*)", "count_if(found = k)").first() == (
            40_000,
            4_000,
        )


def test_partition_size_is_bounded_for_large_inputs(spark):
    num_rows = 20 * spark.sparkContext.defaultParallelism * 200
    with session_settings(spark, {"spark.statloom.windowRows": 200}):
        assert (
            max_partition_rows(
                GroupedTable.of(tally(spark.range(num_rows))).rank("id").rows()
            )
            <= 400
        )
        exploded_df = explode_counts(
            create_local_df(
                spark, [("hot", 2_000_000)], f"v string, {ROW_COUNT_COL} bigint"
            ),
            "copy",
        )
        assert max_partition_rows(exploded_df) <= 10_000


def test_large_partial_aggregates_are_merged_on_executors(spark):
    def get_merge_pids(df) -> set[int]:
        return reduce_batches(
            df, lambda batch: set(), lambda left, right: left | right | {os.getpid()}
        )

    assert os.getpid() in get_merge_pids(spark.range(0, 60, 1, 6))
    with session_settings(spark, {"spark.statloom.collectBytes": 10}):
        assert os.getpid() not in get_merge_pids(spark.range(0, 60, 1, 6))
        assert reduce_batches(spark.range(0, 60, 1, 6), np.sum) == 1_770
