"""Early stopping and learning curves for choosing the number of boosted trees.

Each tree costs one pass over the training data per level, even if it only overfits. Validating it costs a single pass
over a held-out fraction of the rows, whose margins are cached on the executors and updated incrementally per tree.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import col, create_local_df
from statloom.models.boosting import LOG_LOSS, BoostedTrees, Boosting
from statloom.models.ensemble import Tree, TreeEnsemble, predict_tree
from statloom.models.training import TrainingBlock, TrainingSet, to_feature_expressions
from statloom.operators.batches import (
    CachedBlocks,
    select_matrix_columns,
    reduce_batches,
    to_matrix,
)

logger = logging.getLogger(__name__)

_MIN_ROWS_PER_TASK = 100_000

# A block of rows as (values by feature name, targets, weights, current margins).
_ValidationRows = tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class EarlyStopping:
    """Runs ``boosting`` until the validation loss has not improved for ``patience`` consecutive trees.

    About ``share`` of the rows are held out for validation. The model is truncated after the first tree that reached
    the lowest weighted validation loss. This class can be used like any other learner.
    """

    boosting: Boosting = Boosting()
    share: float = 0.2
    patience: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.share < 1 or self.patience < 1:
            raise ValueError(
                "Early stopping needs a share between 0 and 1, and a patience of at least one tree."
            )

    def fit(self, training_set: TrainingSet) -> BoostedTrees:
        """Train with early stopping. If either split is empty, log a warning and train all trees on the full set."""
        train_split, validation_split = training_set.split(self.share)
        if not (train_split.size and validation_split.size):
            logger.warning(
                "%d rows are too few to set some aside, so boosting cannot stop early",
                training_set.size,
            )
            return self.boosting.fit(training_set)

        trees, losses = [], []
        validation_blocks = CachedBlocks(
            validation_split.dealt(_MIN_ROWS_PER_TASK),
            partial(_init_validation_rows, features=training_set.features),
        )
        with closing(self.boosting.grow(train_split)) as tree_iter, validation_blocks:
            for tree in tree_iter:
                trees.append(tree)
                validation_blocks.update(partial(_update_margins, tree=tree))
                losses.append(
                    validation_blocks.sum(partial(_total_loss, loss=self.boosting.loss))
                )
                best_num_trees = int(np.argmin(losses)) + 1
                if len(trees) - best_num_trees >= self.patience:
                    break
        return BoostedTrees(TreeEnsemble(trees[:best_num_trees]), self.boosting.loss)


def learning_curve(
    model: BoostedTrees,
    df: DataFrame,
    target: str | Column,
    features: Sequence[str] | Mapping[str, Column],
    weight: str | Column | None = None,
) -> DataFrame:
    """Compute the model's mean ``loss`` after each number of ``trees``, in a single pass without a shuffle.

    Rows without a target or a positive weight are ignored, and the result is empty if no valid rows remain. Missing
    feature values are routed to the left child.
    """
    feature_exprs = to_feature_expressions(features)
    model_features = model.ensemble.features
    columns = [
        col(target),
        F.lit(1) if weight is None else col(weight),
        *(feature_exprs[name] for name in model_features),
    ]
    compute_losses = partial(
        _staged_losses,
        trees=model.ensemble.trees,
        features=model_features,
        loss=model.loss,
    )
    totals = reduce_batches(select_matrix_columns(df, columns), compute_losses)
    mean_losses = (
        (totals[1:] / totals[0]).tolist() if totals is not None and totals[0] else []
    )
    return create_local_df(
        df.sparkSession, enumerate(mean_losses, start=1), "trees int, loss double"
    )


def _init_validation_rows(
    batch: pa.RecordBatch, features: Sequence[str]
) -> _ValidationRows:
    block = TrainingBlock.of(to_matrix(batch.columns))
    return (
        dict(zip(features, block.features.T)),
        block.target,
        block.weight,
        np.zeros(len(batch)),
    )


def _update_margins(rows: _ValidationRows, tree: Tree) -> _ValidationRows:
    feature_values, target, weight, margin = rows
    return feature_values, target, weight, margin + predict_tree(tree, feature_values)


def _total_loss(rows: _ValidationRows, loss: str) -> float:
    _, target, weight, margin = rows
    return float(
        weight
        @ (
            np.logaddexp(0, margin) - target * margin
            if loss == LOG_LOSS
            else (margin - target) ** 2
        )
    )


def _staged_losses(
    matrix: np.ndarray, trees: Sequence[Tree], features: Sequence[str], loss: str
) -> np.ndarray:
    """Return the total weight of the valid rows, followed by their total loss after each tree."""
    target, weight, *feature_values = matrix.T.compress(
        np.isfinite(matrix[:, :2]).all(axis=1) & (matrix[:, 1] > 0), axis=1
    )
    rows = (dict(zip(features, feature_values)), target, weight, np.zeros(len(target)))
    totals = [weight.sum()]
    for tree in trees:
        rows = _update_margins(rows, tree)
        totals.append(_total_loss(rows, loss))
    return np.array(totals)
