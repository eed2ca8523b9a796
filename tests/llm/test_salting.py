"""Test salted joins against equivalent unsalted joins."""

from __future__ import annotations

from statloom.llm.salting import SkewedKeySalts
from statloom.session import session_settings
from statloom.sources.scratch import TempFolder
from tests.support import assert_same_rows


def test_salted_join_splits_skewed_key_and_matches_unsalted_join(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS holder"
    )
    small_df = spark.range(20).selectExpr("id % 5 AS key", "id AS asker")
    with session_settings(spark, {"spark.statloom.windowRows": 100}), TempFolder(
        spark
    ) as scratch:
        salts = SkewedKeySalts(skewed_df.groupBy("key").count(), scratch)
        assert (
            salts.deal(skewed_df)
            .groupBy("key", "_salt")
            .count()
            .where("count > 150")
            .isEmpty()
        )
        assert_same_rows(
            salts.join(skewed_df, small_df), skewed_df.join(small_df, "key")
        )
