"""Test that physical plans scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.operators.anova import level_moments
from statloom.operators.batches import CachedMatrix
from statloom.operators.groups import GroupedTable, tally
from statloom.plans.catalog import discover_jobs
from statloom.plans.retail.data import RESPONSES, typed_lines
from statloom.session import session_settings
from tests.support import physical_plan, collect_rows


def test_group_moments_use_column_pruning_and_partial_aggregation(spark, small, capsys):
    plan = physical_plan(
        level_moments(typed_lines(spark, small), RESPONSES, "country"), capsys
    )
    assert "ReadSchema: struct<quantity:bigint,price:string,country:string>" in plan
    assert "PushedFilters: [IsNotNull(country)]" in plan
    assert plan.count("Exchange") == 1 and "partial_var_pop" in plan


@pytest.mark.parametrize(
    "name",
    ["invoice_line_typing", "country_residuals", "house_outlier_removal"],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small, capsys, name):
    plan = physical_plan(discover_jobs()[name](spark, small), capsys)
    assert not re.search(r"\bExchange|Python|Arrow|NestedLoop|Cartesian", plan)


def test_skewed_group_is_ranked_across_partitions(spark):
    counts = tally(
        spark.range(60_000).selectExpr("if(id < 40000, 0, id % 50) AS g", "id AS v")
    )
    with session_settings(spark, {"spark.statloom.windowRows": 7_500}):
        ranked_df = GroupedTable.of(counts, ["g"]).rank("v").rows()
        partition_sizes = [
            count
            for _, count in collect_rows(
                ranked_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_iterative_fit_recovers_from_cache_eviction(spark):
    with CachedMatrix(spark.range(0, 1_000, 1, 3)) as matrix:
        initial_sum = matrix.sum(lambda block: block.sum())
        for _ in range(27):
            matrix.update(lambda block: block + 1)
            matrix.sum(len)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        assert matrix.sum(lambda block: block.sum()) - 27_000 == initial_sum == 499_500


def test_small_dataframes_are_local(spark):
    assert create_local_df(spark, [(1,)], "x int").isLocal()
