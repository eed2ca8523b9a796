"""Exact SHAP values for a tree model's margin (path-dependent TreeSHAP; Lundberg et al., 2020).

The value of a feature subset is the expected margin when splits on those features follow the row and all other
splits take the cover-weighted average of their children. Each leaf contributes its value times a product with one
factor per feature on its path, so its attributions depend only on which path conditions the row satisfies. They are
precomputed once per task, summed over the leaves of each small subtree, and then looked up for whole batches of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns, literal_array
from statloom.functions.numbers import snap_to_zero
from statloom.models.ensemble import Tree, TreeEnsemble
from statloom.operators.batches import map_matrix
from statloom.operators.groups import number_rows

# A leaf's lookup table has 2 ** (feature count) entries. Paths with more features than this are computed per row.
_TABULATED_FEATURES = 8
# A subtree's leaves share one lookup table if its split count plus the features on its path is within this limit.
_TABULATED_TESTS = 10


class _PathCondition(NamedTuple):
    """The bounds that a decision path places on one feature, and the fraction of cover that satisfies them."""

    at_least: float | None = None
    below: float | None = None
    share: float = 1.0

    def met_by(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values within the bounds. Missing values are treated as below every threshold."""
        if self.at_least is None:
            return ~(values >= self.below)
        return (
            values >= self.at_least
            if self.below is None
            else (values >= self.at_least) & (values < self.below)
        )


def _splits(tree: Tree, position: int) -> Iterator[int]:
    """Yield the indices of the internal nodes in the subtree rooted at ``position``."""
    if (node := tree[position])["feature"] is not None:
        yield position
        yield from _splits(tree, node["left_child"])
        yield from _splits(tree, node["right_child"])


def _iter_subtrees(
    tree: Tree, position: int, conditions: dict[str, _PathCondition]
) -> Iterator[_Subtree]:
    """Partition the leaves under a node into the largest subtrees that fit in a lookup table."""
    node = tree[position]
    splits = list(islice(_splits(tree, position), _TABULATED_TESTS + 1))
    if not splits or len(conditions) + len(splits) <= _TABULATED_TESTS:
        yield _Subtree(tree, position, conditions, splits)
        return
    lower, upper, cover_fraction = conditions.get(node["feature"], _PathCondition())
    threshold = node["threshold"]
    for child, bounds in (
        (
            node["left_child"],
            (lower, threshold if upper is None else min(upper, threshold)),
        ),
        (
            node["right_child"],
            (threshold if lower is None else max(lower, threshold), upper),
        ),
    ):
        condition = _PathCondition(
            *bounds, cover_fraction * tree[child]["cover"] / node["cover"]
        )
        yield from _iter_subtrees(
            tree, child, {**conditions, node["feature"]: condition}
        )


def _product_shapley(satisfied: np.ndarray, cover_fractions: np.ndarray) -> np.ndarray:
    """Compute the Shapley values of a product, with shape (features, cases).

    A feature's factor is ``satisfied`` if the feature is known, and its entry in ``cover_fractions`` otherwise.
    A Shapley value is the expected marginal contribution when each other feature is known with probability t,
    averaged over t (Owen, 1972). The integrand is a polynomial in t, so Gauss-Legendre quadrature is exact.
    """
    points, weights = np.polynomial.legendre.leggauss((len(cover_fractions) + 1) // 2)
    deltas = satisfied - cover_fractions[:, None]
    factors = cover_fractions[:, None] + deltas * ((points + 1) / 2)[:, None, None]
    return deltas * np.tensordot(
        weights / 2, factors.prod(axis=1, keepdims=True) / factors, axes=1
    )


class _Subtree:
    """A subtree whose leaf attributions depend on a few boolean tests: its path conditions and its own splits."""

    def __init__(
        self,
        tree: Tree,
        root: int,
        conditions: dict[str, _PathCondition],
        splits: list[int],
    ) -> None:
        self._tree = tree
        self._root = root
        self._demands = conditions
        self._splits = splits
        self._table = None
        self._tests = [
            *conditions.items(),
            *(
                (tree[i]["feature"], _PathCondition(tree[i]["threshold"]))
                for i in splits
            ),
        ]
        if splits or len(conditions) <= _TABULATED_FEATURES:
            num_tests = len(self._tests)
            self._table = self._attributions(
                np.arange(1 << num_tests) >> np.arange(num_tests)[:, None] & 1 == 1
            )

    def explain(
        self, values: Mapping[str, np.ndarray]
    ) -> Iterable[tuple[str, np.ndarray]]:
        """Return (feature, per-row attributions) pairs for this subtree's leaves."""
        outcomes = [
            condition.met_by(values[feature]) for feature, condition in self._tests
        ]
        if self._table is None:
            return self._attributions(np.array(outcomes)).items()
        bitmask = sum(
            bits * np.uint16(1 << shift) for shift, bits in enumerate(outcomes)
        ).astype(np.intp)
        return (
            (feature, lookup.take(bitmask, mode="clip"))
            for feature, lookup in self._table.items()
        )

    def _attributions(self, outcomes: np.ndarray) -> dict[str, np.ndarray]:
        """Sum the leaf attributions per feature, given boolean ``outcomes`` with shape (tests, cases)."""
        goes_right = dict(zip(self._splits, outcomes[len(self._demands) :]))
        totals = {}
        root_path = {
            feature: (satisfied, condition.share)
            for (feature, condition), satisfied in zip(self._demands.items(), outcomes)
        }
        queue = [(self._root, root_path)]
        for position, path in queue:
            node = self._tree[position]
            if node["feature"] is None:
                for feature, attribution in zip(
                    path, _product_shapley(*map(np.array, zip(*path.values())))
                ):
                    totals[feature] = (
                        totals.get(feature, 0.0) + node["leaf_value"] * attribution
                    )
                continue
            (satisfied, cover_fraction), right_mask = (
                path.get(node["feature"], (True, 1.0)),
                goes_right[position],
            )
            for child, branch_mask in (
                (node["left_child"], ~right_mask),
                (node["right_child"], right_mask),
            ):
                child_state = (
                    satisfied & branch_mask,
                    cover_fraction * self._tree[child]["cover"] / node["cover"],
                )
                queue.append((child, {**path, node["feature"]: child_state}))
        return totals


class _TreeExplainer:
    def __init__(self, ensemble: TreeEnsemble) -> None:
        self.trees = ensemble.trees
        self.features = ensemble.features

    @cached_property
    def _parts(self) -> list[_Subtree]:
        return [
            subtree
            for tree in self.trees
            if tree[0]["feature"] is not None
            for subtree in _iter_subtrees(tree, 0, {})
        ]

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        result = np.zeros(batch.shape, order="F")
        values = dict(zip(self.features, batch.T))
        totals = dict(zip(self.features, result.T))
        for subtree in self._parts:
            for feature, attribution in subtree.explain(values):
                totals[feature] += attribution
        return result


def base_value(ensemble: TreeEnsemble) -> float:
    """Return the expected margin when no feature values are known."""
    leaves = (
        (node, tree[0])
        for tree in ensemble.trees
        for node in tree
        if node["feature"] is None
    )
    return float(
        sum(leaf["leaf_value"] * leaf["cover"] / root["cover"] for leaf, root in leaves)
    )


def shap_values(
    ensemble: TreeEnsemble,
    df: DataFrame,
    keep: Sequence[str] = (),
    inputs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per input row and model feature, with ``feature_value``, ``shap_value`` and ``base_value``.

    The base value and a row's attributions sum to its margin. Pass ``inputs`` to supply the features as
    expressions when they are not columns of the same name. No shuffle is required.
    """
    columns = (
        [inputs[name] for name in ensemble.features] if inputs else ensemble.inputs(df)
    )
    shap_df = df.select(
        *quote_columns(keep),
        literal_array(ensemble.features).alias("feature"),
        F.array(*columns).cast("array<double>").alias("feature_value"),
        map_matrix(columns or [F.lit(0)], _TreeExplainer(ensemble)).alias("shap_value"),
    )
    return (
        shap_df.select(
            *quote_columns(keep),
            F.inline(F.arrays_zip("feature", "feature_value", "shap_value")),
        )
        .where("feature IS NOT NULL")
        .withColumns(
            {
                "feature_value": F.nanvl("feature_value", F.lit(None)),
                "shap_value": snap_to_zero("shap_value"),
                "base_value": snap_to_zero(F.lit(base_value(ensemble))),
            }
        )
    )


def shap_importance(
    attributions: DataFrame, top: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top`` features by mean absolute SHAP value, overall or per group, along with the signed mean."""
    importance_df = attributions.groupBy(*quote_columns(by), "feature").agg(
        F.avg(F.abs("shap_value")).alias("importance"),
        F.avg("shap_value").alias("mean_shap"),
    )
    return number_rows(importance_df, [F.desc("importance"), "feature"], by=by).where(
        F.col("sort_order") <= top
    )
