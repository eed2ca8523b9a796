"""A generative model of voter outputs on clean and toxic texts, fitted by expectation maximisation.

Voters are not assumed to be independent. Given the class, each may depend on one parent in the tree that maximises
mutual information (Chow and Liu, 1968), so two redundant voters count roughly as one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np

logger = logging.getLogger(__name__)

UNLABELLED = -1
# Priors, weighted as one text per class: the proportions of clean and toxic texts, and a voter's vote rate on each.
# They break the symmetry between the classes, so that class 1 is the toxic class even when there are no labels.
_CLASS_PRIORS = np.array([0.9, 0.1])
_PRIOR_VOTE_RATES = np.array([0.001, 0.1])
# Contribution of one vote to the log-odds of toxicity under these priors.
PRIOR_VOTE_WEIGHT = float(np.log(_PRIOR_VOTE_RATES[1] / _PRIOR_VOTE_RATES[0]))
# The total weight of unlabelled texts is capped at the labelled count or this value, whichever is larger. Without a
# cap, a very large corpus would bias the classes towards other factors that explain the votes, such as language.
_MIN_UNLABELLED_WEIGHT = 1000
_TOLERANCE = 1e-7
_MOST_ROUNDS = 500


@dataclass(frozen=True)
class LabelModel:
    """Class proportions ``shares`` and pairwise probabilities ``joint[c, i, j, a, b]``: P(vote i = a, vote j = b | c)."""

    shares: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit the model to vote patterns, each observed ``counts`` times with a label of 0, 1 or ``UNLABELLED``."""
        is_labelled = labels != UNLABELLED
        unlabelled_scale = max(counts[is_labelled].sum(), _MIN_UNLABELLED_WEIGHT) / max(
            counts[~is_labelled].sum(), 1
        )
        weights = counts * np.where(is_labelled, 1, min(unlabelled_scale, 1))
        model = cls._estimate(votes, np.zeros((2, len(votes))))
        toxic_probs = np.full(len(votes), np.inf)
        for _ in range(_MOST_ROUNDS):
            previous_probs = toxic_probs
            toxic_probs = np.where(is_labelled, labels, model.posterior(votes))
            model = cls._estimate(
                votes, weights * np.stack([1 - toxic_probs, toxic_probs])
            )
            if np.abs(toxic_probs - previous_probs).max(initial=0) < _TOLERANCE:
                return model
        logger.warning("The label model did not converge in %d rounds", _MOST_ROUNDS)
        return model

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        one_hot_votes = np.stack([~votes, votes], axis=2).astype(float)
        prior_rates = np.stack([1 - _PRIOR_VOTE_RATES, _PRIOR_VOTE_RATES], axis=1)
        is_diagonal = np.eye(votes.shape[1], dtype=bool)[:, :, None, None]
        prior = np.stack(
            [
                np.where(is_diagonal, np.diag(rates), np.outer(rates, rates))
                for rates in prior_rates
            ]
        )
        joint = prior + np.einsum(
            "cn,nia,njb->cijab", weights, one_hot_votes, one_hot_votes, optimize=True
        )
        totals = weights.sum(axis=1)
        return cls(
            (totals + _CLASS_PRIORS) / (totals.sum() + 1),
            joint / (totals + 1).reshape(2, 1, 1, 1, 1),
        )

    @property
    def rates(self) -> np.ndarray:
        """Each voter's vote rate on clean texts (first row) and toxic texts (second row)."""
        return np.einsum("cii->ci", self.joint[..., 1, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability that a text it flags is toxic."""
        return self.shares[1] * self.rates[1] / (self.shares @ self.rates)

    @property
    def correlations(self) -> np.ndarray:
        """The pooled within-class correlation of each pair of voters."""
        class_covariances = (
            self.joint[..., 1, 1] - self.rates[:, :, None] * self.rates[:, None, :]
        )
        covariance = np.tensordot(self.shares, class_covariances, 1)
        return covariance / np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        vote_values = votes.astype(int)
        log_joint = np.log(
            self.shares[:, None]
            * self.joint[:, 0, 0, vote_values[:, 0], vote_values[:, 0]]
        )
        for voter, parent in self._dependencies():
            pair = self.joint[:, voter, parent]
            log_joint += np.log(pair / pair.sum(axis=1, keepdims=True))[
                :, vote_values[:, voter], vote_values[:, parent]
            ]
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def _dependencies(self) -> list[tuple[int, int]]:
        """Return the (voter, parent) edges of a maximum spanning tree rooted at voter 0, using Prim's algorithm."""
        marginal_product = self.joint.sum(axis=4, keepdims=True) * self.joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.einsum(
            "c,cijab->ij",
            self.shares,
            self.joint * np.log(self.joint.clip(1e-300) / marginal_product),
        )
        in_tree = np.arange(len(mutual_info)) == 0
        edges = []
        while not in_tree.all():
            voter, parent = divmod(
                np.where(np.outer(~in_tree, in_tree), mutual_info, -np.inf).argmax(),
                len(in_tree),
            )
            in_tree[voter] = True
            edges.append((voter, parent))
        return edges
