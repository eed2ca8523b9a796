"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from statloom.sources.tables import Table

NAN, INF = math.nan, math.inf


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect a result as a list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    # Scale by an irrational factor so that short decimals do not land on rounding boundaries.
    scaled = [value * math.e for value in row if isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") if abs(value) > 1e-9 else 0 for value in scaled
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-10) or (
            left != left and right != right
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that both results contain the same rows in any order, comparing floats with a relative tolerance."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        ), (left, right)


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
            )
        return conn.sql(query).to_arrow_table()


def read_pandas(folder: str, table: Table) -> pd.DataFrame:
    """Read a sample table into pandas without using Spark."""
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pandas()


def write_table(
    folder: Path, table: Table, rows: list[dict], part: str | None = None
) -> None:
    """Write rows as a Parquet table, or as a part file if ``part`` is given. Missing columns are set to null."""
    path = folder / f"{table.name}.parquet" / (f"{part}.parquet" if part else "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def track_collected_sizes(monkeypatch) -> list[int]:
    """Patch ``RDD.collect`` and ``toArrow`` to append each result's pickled size in bytes to the returned list."""
    sizes = []

    def track_size(action):
        def wrapper(*args):
            result = action(*args)
            sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    monkeypatch.setattr(RDD, "collect", track_size(RDD.collect))
    monkeypatch.setattr(
        ClassicDataFrame, "toArrow", track_size(ClassicDataFrame.toArrow)
    )
    return sizes
