"""Test follow-up analyses for the price and country studies."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from statloom.frames import create_local_df
from statloom.operators import pairwise
from tests.support import assert_same_rows


def predict_with_reference_tree(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a reference regression tree on ``x`` and ``y`` and return its predictions for ``x_test``."""
    best_split = (0, None, None)
    predictions = np.full(len(x_test), y.mean())
    for feature in range(x.shape[1]) if depth and len(y) > 1 else ():
        order = x[:, feature].argsort()
        n_left = np.arange(1, len(y))
        values = x[order, feature]
        gains = (
            np.cumsum(y[order] - y.mean())[:-1] ** 2
            / (n_left * (len(y) - n_left))
            * (np.diff(values) > 0)
        )
        if gains.max() > best_split[0]:
            best_split = (
                gains.max(),
                feature,
                values[gains.argmax() : gains.argmax() + 2].mean(),
            )
    _, feature, threshold = best_split
    for is_left in (True, False) if feature is not None else ():
        train_mask, test_mask = (
            (rows[:, feature] <= threshold) == is_left for rows in (x, x_test)
        )
        predictions[test_mask] = predict_with_reference_tree(
            x[train_mask], y[train_mask], x_test[test_mask], depth - 1
        )
    return predictions


def test_dunn_test_matches_reference_formula(spark, monkeypatch, both_plans):
    monkeypatch.setattr(pairwise, "_LEVELS_PER_TILE", 2)
    samples = {
        "a": [1, 2, 2, 3] * 20,
        "B": [5, 6, 6, 9] * 20,
        "a ": [2, 3],
        "c": [3, 2],
        "é": [7],
    }
    pdf = pd.DataFrame(
        [(name, float(y)) for name, values in samples.items() for y in values],
        columns=["g", "y"],
    )
    ranks, expected = pdf.y.rank(), []
    for a, b in itertools.combinations(sorted(samples), 2):
        sizes, medians = zip(
            *((len(samples[name]), float(np.median(samples[name]))) for name in (a, b))
        )
        mean_rank_diff = ranks[pdf.g == a].mean() - ranks[pdf.g == b].mean()
        z = float(
            mean_rank_diff / math.sqrt(ranks.var() * (1 / sizes[0] + 1 / sizes[1]))
        )
        p, p_adj = (
            min(math.erfc(abs(z) / 2**0.5) * num_comparisons, 1.0)
            for num_comparisons in (1, 10)
        )
        expected.append(
            (
                "y",
                a,
                b,
                *sizes,
                *medians,
                z,
                p * (p >= 1e-12),
                p_adj * (p_adj >= 1e-12),
                p_adj < 0.05,
            )
        )
        expected.append(("constant", a, b, *sizes, 1.0, 1.0, None, None, None, None))

    rows = [
        (g, y, 1.0, y if g == "a" else None) for g, y in pdf.itertuples(index=False)
    ]
    df = create_local_df(
        spark,
        [*rows, (None, 4.0, 4.0, 4.0)],
        "g string, y double, constant double, lonely double",
    )
    result_df = pairwise.dunn_test(df, ["y", "constant", "lonely"], "g")
    assert_same_rows(result_df, expected)
    assert result_df.where(
        "response = 'y' AND g_a = 'B' AND g_b = 'a'"
    ).first().p_value == pytest.approx(0, abs=0)
