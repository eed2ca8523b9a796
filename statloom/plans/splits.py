"""Saving a train/test split as separate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.shaping import union_all
from statloom.sources.store import ResultStore


def save_split(df: DataFrame, store: ResultStore) -> DataFrame:
    """Save the ``training`` and ``test`` tables, and return their union with an ``is_test`` flag."""
    tables = store.write_all(
        {
            "training": lambda: df.where("NOT is_test").drop("is_test"),
            "test": lambda: df.where("is_test").drop("is_test"),
        }
    )
    return union_all(
        [
            table.withColumn("is_test", F.lit(name == "test"))
            for name, table in tables.items()
        ]
    )
