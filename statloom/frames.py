"""Helpers for column naming and for creating and collecting small DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quote_column(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(names: Iterable[str]) -> list[str]:
    """Apply ``quote_column`` to each name."""
    return [quote_column(name) for name in names]


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Append underscores to duplicate names until they are unique, ignoring case as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def col(column: str | Column) -> Column:
    """Return the column with this literal name. Column expressions are returned unchanged."""
    return F.col(quote_column(column)) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once no matter how often it is referenced."""
    return F.transform(F.array(value), body)[0]


def literal_array(values: Iterable) -> Column:
    """Build an array literal. Strings are passed as one JSON literal, which is much faster than one literal each."""
    values = list(values)
    if all(isinstance(value, str) for value in values):
        return F.from_json(F.lit(json.dumps(values)), "array<string>")
    return F.lit(values)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows of ``df``. Raise ``ValueError`` instead of truncating if there are more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"There are more than {max_rows} {description}.")
    return rows
