"""Compare approximate jobs with exact values, and full-size ensembles with single-feature baselines."""

from __future__ import annotations

import numpy as np
import pytest

from statloom.operators.evaluation import feature_auc, roc_auc
from statloom.plans.customers import scoring
from statloom.plans.customers.data import LABEL, NUMERIC_COLUMNS
from statloom.plans.customers.study import customer_complaint_study
from statloom.plans.houses.data import HOUSE_SALES
from statloom.plans.houses.profile import approx_house_quartiles
from statloom.plans.retail.data import INVOICE_LINES, typed_lines
from statloom.plans.retail.profile import (
    approx_price_probability_plot,
    approx_products_per_country,
)
from tests.support import read_pandas


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


def rank_errors(values, estimates, probabilities) -> np.ndarray:
    sorted_values = np.sort(values[np.isfinite(values)])
    lower_ranks, upper_ranks = (
        np.searchsorted(sorted_values, estimates, side) / len(sorted_values)
        for side in ("left", "right")
    )
    return np.maximum(lower_ranks - probabilities, probabilities - upper_ranks)


def test_approx_quartiles(spark, large):
    sales_pdf = read_pandas(large, HOUSE_SALES)
    for row in approx_house_quartiles(spark, large).collect():
        values = sales_pdf[row.column_name].astype(float)
        assert row.n == np.isfinite(values).sum()
        assert (
            rank_errors(
                values, [row.q1, row.median, row.q3], np.array([0.25, 0.5, 0.75])
            ).max()
            <= 1e-3
        )


def test_approx_probability_plot(spark, large):
    plot = approx_price_probability_plot(spark, large).toPandas()
    prices_df = typed_lines(spark, large).select("price")
    assert len(plot) == 999
    assert (
        rank_errors(prices_df.toPandas().price, plot.price, plot.point_no / 1000).max()
        <= 2e-4
    )


def test_approx_distinct_products(spark, large):
    exact = read_pandas(large, INVOICE_LINES).groupby("country").stock_code.nunique()
    estimated = {
        country: count
        for country, _, count in approx_products_per_country(spark, large).collect()
    }
    assert estimated == pytest.approx(exact.to_dict(), rel=0.03)


def test_approx_roc_auc(spark, large):
    exact = scoring.complaint_model_metrics(spark, large).first()
    estimate = scoring.approx_complaint_auc(spark, large).first()
    assert estimate == (
        exact.tp + exact.fn,
        exact.fp + exact.tn,
        pytest.approx(exact.auc, abs=0.005),
    )


def test_full_ensembles_exceed_best_single_feature_auc_on_held_out_set(
    spark, large, store
):
    auc_by_model = {
        row.model: row.auc
        for row in customer_complaint_study(spark, large, store.root).collect()
    }
    held_out_df = store.read("held_out_rows")
    assert held_out_df.where(f"{LABEL} = 1").count() >= 100
    best_feature_auc = max(
        max(row.auc, 1 - row.auc)
        for row in feature_auc(held_out_df, LABEL, NUMERIC_COLUMNS).collect()
    )
    assert (
        min(auc_by_model["random_forest"], auc_by_model["boosted_trees"])
        > best_feature_auc
    )
