"""Validate a DataFrame against the schema that a job declares."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from statloom.frames import quote_columns, col

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_columns(df: DataFrame, names: Iterable[str], required_by: str) -> None:
    """Raise a single ``SchemaError`` listing all missing columns, if there are any."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(
            f"The table lacks columns needed by {required_by}: {', '.join(missing)}."
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str, date_format: str = "yyyy-MM-dd"
) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Dates cast to strings use ``date_format``."""

    def cast_column(field: StructField) -> Column:
        is_date_to_str = (actual_types[field.name], field.dataType) == (
            DateType(),
            StringType(),
        )
        return (
            F.date_format(col(field.name), date_format)
            if is_date_to_str
            else col(field.name).cast(field.dataType)
        )

    require_columns(df, schema.names, f"the schema of {table_name}")
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched = [
        field
        for field in schema
        if actual_types[field.name].simpleString() != field.dataType.simpleString()
    ]
    for field in mismatched:
        if not _is_convertible(actual_types[field.name], field.dataType):
            raise SchemaError(
                f"Column {field.name} of {table_name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}."
            )
    if mismatched:
        df = df.withColumns({field.name: cast_column(field) for field in mismatched})
    return (
        df
        if df.columns == schema.names
        else df.selectExpr(*quote_columns(schema.names))
    )


def _is_convertible(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, NullType) or isinstance(expected, StringType):
        return True
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_convertible(
            actual.elementType, expected.elementType
        )
    for type_family in (IntegralType, NumericType, _TEMPORAL_TYPES):
        if isinstance(expected, type_family):
            return isinstance(actual, type_family)
    return False
