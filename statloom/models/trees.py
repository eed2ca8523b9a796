"""Training, saving and comparing class-weighted tree classifiers on raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import quote_columns, col, alias_columns
from statloom.functions.labels import recode
from statloom.models.boosting import BoostedTrees, Boosting
from statloom.models.ensemble import TreeEnsemble
from statloom.models.forest import Forest, TreeGrower
from statloom.models.linear import Design
from statloom.models.mllib import MllibModel
from statloom.models.training import Learner, Predictor, TrainingSet
from statloom.operators.batches import select_matrix_columns
from statloom.operators.cleaning import all_not_null, drop_missing, filter_binary_labels
from statloom.operators.evaluation import binary_metrics
from statloom.operators.features import GapFiller, Scaler
from statloom.operators.groups import number_rows
from statloom.operators.sampling import class_sizes, sample_balanced, train_test_split
from statloom.operators.shaping import nullify_non_finite, union_all
from statloom.runtime import run_concurrently, spread
from statloom.sources.scratch import stash
from statloom.sources.store import ResultStore

# Default cap on an experiment's training rows, since an unpruned tree grows with the row count and boosting takes
# hundreds of passes over the data. Scoring still covers all rows.
MAX_TRAINING_ROWS = 500_000

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (Forest, BoostedTrees, MllibModel)
}


def decision_tree(depth: int | None = None) -> Learner:
    """Return a learner for an unpruned decision tree with Gini impurity and exact thresholds."""
    return TreeGrower(depth=depth)


def random_forest(
    trees: int = 100, depth: int | None = None, seed: int = 42
) -> Learner:
    """Return a learner for unpruned Gini trees on bootstrap samples, with sqrt(feature count) features per split."""
    return TreeGrower(
        trees, depth, features_per_split="sqrt", bootstrap=True, seed=seed
    )


def boosted_trees(
    trees: int = 100, depth: int = 6, learning_rate: float = 0.3
) -> Learner:
    """Return a second-order boosting learner for log-loss, with regularised leaves and no feature subsampling."""
    return Boosting(trees, depth, learning_rate)


def balanced_class_weight(label: str, class_counts: Mapping[int, int]) -> Column:
    """Return a weight column that gives both classes the same total weight.

    Integer weights sum exactly, so tied splits stay tied. For regularised learners, the unit weight is the weight
    of class 0, which equals the row count of class 1.
    """
    return recode(label, {0: class_counts[1], 1: class_counts[0]})


@dataclass(frozen=True)
class Inputs:
    """Converts raw rows to classifier features by imputing missing values and standardising the design terms."""

    design: Design
    scaler: Scaler
    filler: GapFiller = field(default_factory=lambda: GapFiller({}))

    @classmethod
    def fit(cls, train_df: DataFrame, design: Design) -> Inputs:
        """Fit the scaler on the design terms."""
        terms_df = select_matrix_columns(train_df, design.columns())
        return cls(design, Scaler.fit(terms_df, terms_df.columns))

    @classmethod
    def unscaled(cls, design: Design, imputer: GapFiller) -> Inputs:
        """Create a preprocessor that keeps the original units, so split thresholds stay interpretable."""
        return cls(design, Scaler(dict.fromkeys(design.names(), (0.0, 1.0))), imputer)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Inputs:
        """Deserialise a preprocessor from the output of ``dataclasses.asdict``."""
        return cls(
            Design.from_dict(data["design"]),
            Scaler(**data["scaler"]),
            GapFiller(**data["filler"]),
        )

    @cached_property
    def features(self) -> dict[str, Column]:
        """A mapping from feature name to its expression over the raw columns."""
        scaled_columns = self.scaler.scores(
            dict(zip(self.scaler.scales, self.design.columns()))
        )
        return dict(zip(self.design.names(), scaled_columns.values()))


@dataclass(frozen=True)
class Classifier:
    """A trained model together with its feature preprocessor."""

    inputs: Inputs
    model: Predictor

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, label: str, preprocessor: Inputs, learner: Learner
    ) -> Classifier | None:
        """Train on all rows with balanced class weights, or return None if either class is absent.

        The rows must have no missing values.
        """
        if len(class_counts := class_sizes(df, label)) < 2:
            return None
        training = TrainingSet.of(
            df,
            label,
            preprocessor.features,
            balanced_class_weight(label, class_counts),
            [key],
            class_counts[1],
        )
        return cls(preprocessor, learner.fit(training))

    @classmethod
    def load(cls, store: ResultStore, name: str) -> Classifier | None:
        """Load a classifier saved by ``save_classifier``."""
        model = load_model(store, name)
        return model and cls(Inputs.from_dict(store.read_json(name)), model)

    def score(self, df: DataFrame) -> DataFrame:
        """Impute raw rows as in training, then add the ``probability`` of class 1 and the ``predicted`` label.

        Both are null where a numeric feature is still missing after imputation.
        """
        imputed_df = nullify_non_finite(self.inputs.filler.transform(df))
        probability = F.when(
            all_not_null(self.inputs.design.numeric), F.col("probability")
        )
        scored_df = self.model.predict(imputed_df, self.inputs.features, "probability")
        return scored_df.withColumns(
            {"probability": probability, "predicted": (probability > 0.5).cast("int")}
        )


def save_model(
    model: Predictor | None, store: ResultStore, name: str, **metadata: Any
) -> None:
    """Save a model and a JSON document with its type and ``metadata`` as one result. None is saved as null."""
    with store.publishing(name) as folder:
        if model:
            model.save(store.spark, f"{folder}/model")
        store.add_json(folder, model and {"kind": type(model).__name__, **metadata})


def load_model(store: ResultStore, name: str) -> Predictor | None:
    """Load a model saved by ``save_model``."""
    metadata = store.read_json(name)
    if metadata and metadata.get("kind") not in _MODEL_CLASSES:
        raise ValueError(
            f"The model '{name}' in {store.root} is of an unknown kind. Train it again."
        )
    return metadata and _MODEL_CLASSES[metadata["kind"]].load(
        store.spark, f"{store.path(name)}/model"
    )


def save_classifier(
    classifier: Classifier | None, store: ResultStore, name: str
) -> None:
    """Save the model with its feature names, categorical levels, imputation values and scaling parameters."""
    metadata = (
        {"features": classifier.inputs.design.names(), **asdict(classifier.inputs)}
        if classifier
        else {}
    )
    save_model(classifier and classifier.model, store, name, **metadata)


@dataclass(frozen=True)
class Experiment:
    """A labelled dataset, split by ``is_test``, for training and comparing classifiers.

    Scaling and class weights are computed from the training rows only.
    """

    rows: DataFrame
    key: str
    label: str
    inputs: Inputs
    training_sizes: dict[int, int]

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
        test_share: float = 0.25,
        seed: int = 42,
    ) -> Experiment:
        """Drop rows with a missing numeric feature or no 0/1 label, then make a stratified train/test split."""
        valid_df = filter_binary_labels(drop_missing(df, numeric), label)
        split_df = train_test_split(
            valid_df, test_share, [key], stratify=label, seed=seed
        )
        return cls.on_split(split_df, key, label, numeric, categorical)

    @classmethod
    def on_split(
        cls,
        split_df: DataFrame,
        key: str,
        label: str,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> Experiment:
        """Create an experiment from rows that already have an ``is_test`` column and no missing values."""
        df = stash(
            spread(
                split_df.select(
                    quote_columns([key, label, "is_test", *numeric, *categorical])
                )
            )
        )
        preprocessor = Inputs.fit(
            df.where("NOT is_test"), Design.fit(df, numeric, categorical)
        )
        return cls(
            df, key, label, preprocessor, class_sizes(df.where("NOT is_test"), label)
        )

    def filled_by(self, imputer: GapFiller) -> Experiment:
        """Record the imputer that was applied to the rows, so that classifiers also apply it to new data."""
        return replace(self, inputs=replace(self.inputs, filler=imputer))

    def training_set(
        self, max_rows: int | None = MAX_TRAINING_ROWS, seed: int = 42
    ) -> TrainingSet:
        """Return the training split with balanced class weights.

        A split larger than ``max_rows`` is randomly downsampled to that size, taking half from each class, or all
        rows of a class that has fewer.
        """
        if max_rows is not None and max_rows < 2:
            raise ValueError("Training needs at least one row of each class.")
        train_df = self.rows.where("NOT is_test")
        class_counts = self.training_sizes
        if max_rows is not None and sum(class_counts.values()) > max_rows:
            train_df = stash(
                sample_balanced(train_df, self.label, max_rows, [self.key], seed)
            )
            class_counts = class_sizes(train_df, self.label)
        weight = balanced_class_weight(self.label, class_counts)
        return TrainingSet.of(
            train_df,
            self.label,
            self.inputs.features,
            weight,
            [self.key],
            class_counts[1],
        )

    def fit(
        self,
        learners: Mapping[str, Learner],
        max_training_rows: int | None = MAX_TRAINING_ROWS,
        seed: int = 42,
    ) -> dict[str, Classifier | None]:
        """Train classifiers concurrently on the ``training_set``. All are None if either class is absent from it."""
        if len(self.training_sizes) < 2:
            return dict.fromkeys(learners)
        training = self.training_set(max_training_rows, seed)
        fit_jobs = {
            name: partial(learner.fit, training) for name, learner in learners.items()
        }
        models = run_concurrently(self.rows.sparkSession, fit_jobs)
        return {name: Classifier(self.inputs, model) for name, model in models.items()}

    def score(self, classifier: Classifier | None) -> DataFrame:
        """Return the key, label, ``is_test``, ``probability`` and ``predicted`` columns for every row.

        The result is empty if ``classifier`` is None.
        """
        null_predictions = {
            "probability": F.lit(None).cast("double"),
            "predicted": F.lit(None).cast("int"),
        }
        scored_df = (
            classifier.score(self.rows)
            if classifier
            else self.rows.limit(0).withColumns(null_predictions)
        )
        return scored_df.select(
            *quote_columns([self.key, self.label]), "is_test", *null_predictions
        )

    def held_out_predictions(
        self, classifiers: Mapping[str, Classifier | None]
    ) -> DataFrame:
        """Score the test split with each classifier and union the results, identified by a ``model`` column."""
        holdout = replace(self, rows=self.rows.where("is_test"))
        scored_dfs = [
            holdout.score(classifier).withColumn("model", F.lit(name))
            for name, classifier in classifiers.items()
        ]
        return union_all(scored_dfs)


def compare_models(predictions: DataFrame, label: str) -> DataFrame:
    """Compute ``binary_metrics`` per ``model``, ranked by descending F1."""
    metrics_df = binary_metrics(predictions, label, "probability", by=["model"])
    return number_rows(metrics_df, [F.desc("f1"), "model"])


def load_boosted_ensemble(
    store: ResultStore, name: str
) -> tuple[TreeEnsemble, dict[str, Column]]:
    """Load a saved boosted classifier's tree ensemble and its feature expressions over the raw columns."""
    classifier = Classifier.load(store, name)
    return (
        (classifier.model.ensemble, classifier.inputs.features)
        if classifier
        else (TreeEnsemble([]), {})
    )
