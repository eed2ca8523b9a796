"""Salted joins for skewed keys that would overload a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns
from statloom.operators.joins import join_lookup
from statloom.runtime import limit
from statloom.sources.scratch import TempFolder


class SkewedKeySalts:
    """The keys whose load exceeds ``spark.statloom.windowRows``, each with the number of tasks that share it.

    ``loads`` has two columns: a key under the name that joins will use, and its number of rows.
    """

    def __init__(self, key_counts_df: DataFrame, scratch: TempFolder) -> None:
        self.key, count_col = key_counts_df.columns
        num_salts = F.ceil(
            F.col(count_col) / limit(key_counts_df.sparkSession, "windowRows")
        )
        self._hot = scratch.stash(
            key_counts_df.select(self.key, num_salts.alias("_salts")).where(
                "_salts > 1"
            )
        )
        self.needed = not self._hot.isEmpty()

    def join(self, skewed_df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Inner join on the key. For hot keys, salt ``skewed_df`` and replicate ``other_df`` across all salts."""
        if not self.needed:
            return skewed_df.join(other_df, self.key)
        all_salts = F.expr("explode(sequence(0L, _salts - 1))")
        replicated_df = (
            self._with_salts(other_df).withColumn("_salt", all_salts).drop("_salts")
        )
        return (
            self.deal(skewed_df).join(replicated_df, [self.key, "_salt"]).drop("_salt")
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add a ``_salt`` column by hashing each row, so the assignment is deterministic across task retries."""
        salt = F.pmod(F.xxhash64(*quote_columns(df.columns)), "_salts")
        return self._with_salts(df).withColumn("_salt", salt).drop("_salts")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self._hot, [self.key], "left").fillna({"_salts": 1})
