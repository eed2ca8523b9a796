"""Test selection-based quantiles against NumPy on tables large enough to trigger value binning."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from statloom.operators import selection
from statloom.operators.quantiles import (
    box_minmax,
    box_tukey,
    column_quantiles,
    describe,
    quantile_table,
)
from statloom.operators.selection import QuantileSelection
from statloom.operators.shaping import stack_numbers
from statloom.session import session_settings
from tests.support import assert_same_rows, physical_plan

NUM_ROWS = 90_002
COLUMNS = ["distinct", "ascending", "hot", "two_values", "constant", "sparse"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    row_idx = np.arange(NUM_ROWS)
    return pd.DataFrame(
        {
            "group": np.where(row_idx % 3, None, row_idx % 50).astype(str),
            "distinct": rng.standard_cauchy(NUM_ROWS),
            "ascending": row_idx**2.0,
            "hot": np.where(row_idx % 3 == 1, 0.25, rng.random(NUM_ROWS)),
            "two_values": row_idx % 2 * 1.0,
            "constant": 0.1,
            "sparse": np.where(row_idx < 2, row_idx, np.nan),
        }
    ).replace({"group": {"None": None}})


@pytest.fixture(scope="module")
def df(spark, table, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("numbers")
    for start in range(0, NUM_ROWS, 13_000):
        table[start : start + 13_000].to_parquet(
            data_dir / f"{start}.parquet", index=False
        )
    return spark.read.parquet(str(data_dir))


def test_arbitrary_quantiles_are_exact(df, table, both_plans):
    probabilities = [0, 1e-5, 0.25, 1 / 3, 0.5, 0.5001, 0.999, 1]
    actual = column_quantiles(df, COLUMNS, probabilities)
    for name in COLUMNS:
        np.testing.assert_allclose(
            actual[name], np.nanquantile(table[name], probabilities), rtol=1e-12
        )


def test_only_values_within_quantile_brackets_are_ranked(df, table, capsys):
    summary_df = describe(df, COLUMNS)
    expected = [
        (name, int(stats["count"]), *stats[1:].tolist())
        for name, stats in table.describe().items()
    ]
    assert_same_rows(summary_df, expected)
    assert not {"rangepartitioning", "ExistingRDD"} & set(
        physical_plan(summary_df, capsys).replace("(", " ").split()
    )
    ranked = QuantileSelection.of_columns(
        stack_numbers(df, ["distinct"], "name"), "name", [0.25, 0.5, 0.75]
    ).ranked
    assert ranked.rows().count() < NUM_ROWS / 400


def test_box_stats_with_skewed_groups(spark, df, table):
    expected_minmax, expected_tukey = [], []
    for group, values in table.groupby("group", dropna=False).distinct:
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75]).tolist()
        inliers = values[
            values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        ].tolist()
        row_prefix = "distinct", None if pd.isna(group) else group, len(values)
        expected_minmax.append(
            (*row_prefix, float(values.min()), q1, median, q3, float(values.max()))
        )
        expected_tukey.append(
            (
                *row_prefix,
                q1,
                median,
                q3,
                min(inliers),
                max(inliers),
                len(values) - len(inliers),
            )
        )
    with session_settings(spark, {"spark.statloom.windowRows": 5_000}):
        assert_same_rows(box_minmax(df, ["distinct"], ["group"]), expected_minmax)
        assert_same_rows(box_tukey(df, ["distinct"], ["group"]), expected_tukey)


def test_raises_when_target_rank_is_outside_bracket(df, monkeypatch):
    monkeypatch.setattr(selection, "_MARGIN", -0.1)
    with pytest.raises(Exception, match="missed its rank"):
        column_quantiles(df, ["distinct"], [0.5])


def test_tail_quantile_table_with_skewed_groups(spark):
    skewed_df = spark.range(0, 45_000, 1, 4).selectExpr(
        "if(id % 3 > 0, NULL, id % 4) AS g", "tan(id) AS x"
    )
    probabilities = [0, 0.001, 0.3, 0.999, 1]
    expected = []
    for group, values in skewed_df.toPandas().groupby("g", dropna=False).x:
        key = None if np.isnan(group) else int(group)
        expected += [
            ("x", key, len(values), float(p), float(np.quantile(values, p)))
            for p in probabilities
        ]
    with session_settings(spark, {"spark.statloom.windowRows": 10_000}):
        assert_same_rows(
            quantile_table(skewed_df, ["x"], probabilities, by=["g"]), expected
        )
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantile_table(skewed_df, ["x"], [95])
