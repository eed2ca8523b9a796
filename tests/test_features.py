"""Tests for fitting and applying imputers, scalers and encoders."""

from __future__ import annotations

import json
import math
from dataclasses import asdict

import pytest

from statloom.frames import create_local_df
from statloom.operators.features import (
    FeatureEncoder,
    GapFiller,
    IndicatorEncoder,
    Scaler,
)
from statloom.session import session_settings
from tests.support import NAN, assert_same_rows, collect_rows


def test_imputes_mean_median_and_mode(spark):
    rows = [
        (1, 1.0, "b", 10),
        (2, 2.0, "a", 10),
        (3, 3.0, "b", 9),
        (10, 10.0, "a", 9),
        (None, NAN, None, None),
    ]
    df = create_local_df(
        spark,
        [(*row, None) for row in rows],
        "i int, d double, s string, code int, empty int",
    )
    imputer = GapFiller.fit(df, mean=["i", "empty"], median=["d"], mode=["s", "code"])
    assert imputer.values == {"i": 4.0, "empty": None, "d": 2.5, "s": "a", "code": 9}
    assert collect_rows(imputer.transform(df))[-1] == (4.0, 2.5, "a", 9, None)


def test_scaler_uses_population_stddev(spark):
    df = create_local_df(
        spark, [(1, 0.1), (3, 0.1), (None, 0.1)], "x int, constant double"
    )
    assert collect_rows(Scaler.fit(df, df.columns).transform(df)) == [
        (-1.0, 0.0),
        (1.0, 0.0),
        (None, 0.0),
    ]


def test_indicator_encoder_avoids_case_insensitive_name_collisions(spark):
    df = create_local_df(
        spark,
        [("", 9), ("Wed.", 10), ("wed.", 10), (None, 11)],
        "status string, grade int",
    )
    encoded_df = IndicatorEncoder.fit(df, df.columns, drop_first=True).transform(df)
    assert encoded_df.columns == ["status_Wed.", "status_wed._", "grade_10", "grade_11"]
    assert collect_rows(encoded_df) == [
        (0, 0, 0, 0),
        (1, 0, 1, 0),
        (0, 1, 1, 0),
        (0, 0, 0, 1),
    ]


def test_indicator_encoder_raises_on_too_many_levels(spark):
    with session_settings(spark, {"spark.statloom.levels": 10}), pytest.raises(
        ValueError, match="more than 10"
    ):
        IndicatorEncoder.fit(spark.range(11), ["id"])


def test_encoder_applies_training_statistics_to_unseen_rows(spark):
    schema = "x double, colour string"
    train_df = create_local_df(
        spark, [(0.0, "red"), (6.0, "red"), (None, "blue")], schema
    )
    encoder_json = json.dumps(asdict(FeatureEncoder.fit(train_df, ["x"], ["colour"])))
    encoder = FeatureEncoder.from_dict(json.loads(encoder_json))
    assert encoder.names() == ["num__x", "cat__colour_blue", "cat__colour_red"]
    unseen_df = create_local_df(spark, [(9.0, "green"), (NAN, None)], schema)
    assert_same_rows(
        encoder.transform(unseen_df), [(math.sqrt(6), [0, 0]), (0.0, [0, 1])]
    )
