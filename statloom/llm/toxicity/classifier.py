"""Train a toxicity classifier from noisy votes using weak supervision.

1. If manual labels are available, learn lexicons from them and add these to the general voters (labelling functions).
2. Apply the voters to all documents and fit the label model to the vote pattern counts.
3. Use the label model's posteriors as soft labels. Add words associated with those labels as features, so that the
   classifier generalises beyond the voters, and fit a logistic regression to the posteriors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import collect_at_most, create_local_df
from statloom.llm import arrays
from statloom.llm.corpus import workspace
from statloom.llm.toxicity.label_model import PRIOR_VOTE_WEIGHT, UNLABELLED, LabelModel
from statloom.llm.toxicity.lexicon import learn_cues
from statloom.llm.toxicity.voters import GENERAL_VOTERS, Voters
from statloom.llm.words import map_texts, encode_utf8
from statloom.operators.joins import broadcast_if_small
from statloom.runtime import spread, task_count
from statloom.sources.scratch import TempFolder
from statloom.sources.store import ResultStore

# Minimum score at which a text is classified as toxic.
THRESHOLD = 0.7

# Learned cues with precision below this threshold are ambiguous and go into a separate lexicon.
_CONFIDENCE_THRESHOLD = 0.97
# Voters mostly abstain, so even a very large corpus has few distinct vote patterns. Exceeding this limit is an error.
_MAX_VOTE_PATTERNS = 500_000
# All learned cues share one lexicon. This many top-scoring cues also get individual weights.
_MAX_WEIGHTED_CUES = 200
_L2_PENALTY = 0.1
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model with one entry in ``weights`` for each of its ``features``.

    A newly fitted classifier also exposes the ``voters`` and ``label_model`` used in training, for inspection.
    """

    features: Voters
    weights: np.ndarray
    intercept: float
    voters: Voters | None = None
    label_model: LabelModel | None = None

    @classmethod
    def load(cls, store: ResultStore, name: str) -> ToxicityClassifier:
        """Load a classifier written by ``save``."""
        params = store.read_json(name)
        return cls(
            Voters(params["lexicons"], params["patterns"]),
            np.array(params["weights"]),
            params["intercept"],
        )

    def save(self, store: ResultStore, name: str) -> None:
        """Save the parameters needed for scoring as human-readable JSON."""
        features = {
            "lexicons": self.features.lexicons,
            "patterns": self.features.patterns,
        }
        store.write_json(
            name,
            {**features, "weights": self.weights.tolist(), "intercept": self.intercept},
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based only on its full content. Null is scored as empty text."""
        features = self.features
        weights = self.weights
        intercept = self.intercept
        return map_texts(
            lambda texts: pa.array(
                _sigmoid(features.votes(texts) @ weights + intercept)
            ),
            "double",
            F.make_valid_utf8(text),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = GENERAL_VOTERS,
    max_training_rows: int = 20_000,
) -> ToxicityClassifier:
    """Fit a classifier to ``docs``, with optional ``labels`` (``doc_id``, ``toxic`` 0 or 1) for a subset of them.

    The label model is fitted on all documents. Lexicons and weights are learned from a deterministic stratified sample
    of up to about ``max_training_rows`` distinct texts, half from each class, reweighted to the original class sizes.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Conflicting labels resolve to toxic.
    Documents with a null id are unlabelled, and documents with the same id get the same label. Without labels, training
    relies only on agreement between voters. Without documents, every text gets the same low score.

    Long texts are not truncated, so memory use is proportional to text length. Extra columns are ignored regardless of
    their names.
    """
    spark = docs.sparkSession
    texts = spread(
        docs.select("doc_id", encode_utf8(F.make_valid_utf8("text")).alias("text"))
    )
    texts = texts.withColumn("key", F.xxhash64("text"))
    labels = (
        create_local_df(spark, [], "doc_id bigint, toxic int")
        if labels is None
        else labels
    )
    labels = labels.select("doc_id", F.col("toxic").cast("double")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )

    with workspace(spark) as scratch:
        labels = scratch.stash(
            labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        cues = learn_cues(
            _sample_examples(texts, labels, "doc_id", max_training_rows, scratch)
        )
        precise_cues = [
            cue for cue, precision in cues.items() if precision >= _CONFIDENCE_THRESHOLD
        ]
        voters = voters.with_lexicons(
            {
                "learned": precise_cues,
                "learned but ambiguous": sorted(cues.keys() - precise_cues),
            }
        )

        votes = texts.select(
            "doc_id", "key", _compute_packed_votes(voters).alias("votes")
        )
        votes = scratch.stash(
            votes.join(broadcast_if_small(labels), "doc_id", "left").fillna(
                {"toxic": UNLABELLED}
            )
        )
        pattern_counts = collect_at_most(
            votes.groupBy("votes", "toxic").count(), _MAX_VOTE_PATTERNS, "vote patterns"
        )
        label_model = LabelModel.fit(*_vote_rows_to_arrays(pattern_counts, voters))

        posterior_udf = F.arrow_udf(
            lambda packed: pa.array(
                label_model.posterior(_unpack_votes(packed, voters))
            ),
            "double",
        )
        soft_labels = votes.groupBy("key", "votes").agg(
            F.nullif(F.max("toxic"), F.lit(UNLABELLED)).alias("known")
        )
        soft_labels = scratch.stash(
            soft_labels.select(
                "key", F.coalesce("known", posterior_udf("votes")).alias("toxic")
            )
        )
        examples = _sample_examples(
            texts, soft_labels, "key", max_training_rows, scratch
        )
        cues = list(learn_cues(examples))
        features = voters.with_lexicons(
            {
                "all cues": cues,
                **{f"cue '{cue}'": [cue] for cue in cues[:_MAX_WEIGHTED_CUES]},
            }
        )
        training_rows = examples.withColumn(
            "votes", _compute_packed_votes(features)
        ).groupBy("votes")
        training_rows = training_rows.agg(
            F.sum(F.col("toxic") * F.col("weight")), F.sum("weight")
        ).collect()
    # Voters keep their prior weight unless the training data contradicts it. The "all cues" lexicon counts as a voter.
    prior = PRIOR_VOTE_WEIGHT * np.isin(
        features.names, [*voters.names, "all cues"] if training_rows else []
    )
    *weights, intercept = _fit_logistic_regression(
        *_vote_rows_to_arrays(training_rows, features), prior
    )
    return ToxicityClassifier(
        features, np.array(weights), float(intercept), voters, label_model
    )


def _sample_examples(
    texts: DataFrame,
    labels: DataFrame,
    join_key: str,
    max_rows: int,
    scratch: TempFolder,
) -> DataFrame:
    """Return a deduplicated, stratified sample of labelled texts with their ``toxic`` label and sample ``weight``."""
    is_toxic = F.col("toxic") >= 0.5
    class_counts = dict(labels.groupBy(is_toxic).count().collect())
    weight = F.when(is_toxic, 2 * class_counts.get(True, 0) / max_rows).otherwise(
        2 * class_counts.get(False, 0) / max_rows
    )
    hash_fraction = F.pmod(F.xxhash64(join_key), F.lit(1 << 52)) / (1 << 52)
    sampled_labels = labels.withColumn("weight", F.greatest(weight, F.lit(1.0))).where(
        hash_fraction * F.col("weight") < 1
    )
    examples = texts.join(broadcast_if_small(sampled_labels), join_key).groupBy("text")
    examples = examples.agg(
        F.max("toxic").alias("toxic"), F.max("weight").alias("weight")
    )
    return scratch.stash(
        examples.repartition(min(task_count(texts.sparkSession), max_rows // 1000 + 1))
    )


def _compute_packed_votes(voters: Voters) -> Column:
    def pack_votes(texts: pa.Array) -> pa.Array:
        bits = np.packbits(voters.votes(texts), axis=1)
        return arrays.to_binary_array(np.arange(len(bits) + 1) * bits.shape[1], bits)

    return map_texts(pack_votes, "binary", "text")


def _unpack_votes(packed: pa.Array, voters: Voters) -> np.ndarray:
    bits = arrays.flatten_binary_array(packed)[1].reshape(
        len(packed), (len(voters.names) + 7) // 8
    )
    return np.unpackbits(bits, axis=1, count=len(voters.names)).astype(bool)


def _vote_rows_to_arrays(
    rows: list, voters: Voters
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert rows of packed votes and two numeric values to a vote matrix and two vectors, in deterministic order."""
    rows = sorted(rows)
    first_values, second_values = (
        np.array([row[1:] for row in rows], dtype=float).reshape(-1, 2).T
    )
    return (
        _unpack_votes(pa.array([row[0] for row in rows], pa.binary()), voters),
        first_values,
        second_values,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights, with the intercept last.

    Each row aggregates ``totals`` texts, of which ``positives`` are toxic. The penalty shrinks the weights towards
    ``prior``. One clean example with no active features is added, so that such texts score low even if the training
    data has no clean examples.
    """
    design = np.pad(
        np.pad(features.astype(float), ((0, 1), (0, 0))),
        ((0, 0), (0, 1)),
        constant_values=1,
    )
    positives, totals, weights = (
        np.append(positives, 0),
        np.append(totals, 1),
        np.zeros(design.shape[1]),
    )
    prior = np.append(prior, 0)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + _L2_PENALTY / 2 * ((weights - prior) ** 2).sum()
        )

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = (totals * probs - positives) @ design + _L2_PENALTY * (
            weights - prior
        )
        hessian = (
            design.T * (totals * probs * (1 - probs))
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient <= 1e-10 * (1 + loss(weights)):
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError("The toxicity classifier did not converge.")
