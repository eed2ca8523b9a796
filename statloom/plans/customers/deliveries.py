"""Jobs that run the study on incoming customer files, or score them with models trained on existing customers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.models.trees import Classifier
from statloom.operators.shaping import union_all
from statloom.plans.customers.data import (
    CAMPAIGN_CUSTOMERS,
    LABEL,
    campaign_tsv_load,
    load_customer_files,
    with_derived_columns,
)
from statloom.plans.customers.study import CAMPAIGN_STUDY
from statloom.runtime import run_concurrently
from statloom.sources.store import ResultStore
from statloom.studies.customer import EXPLAINED_MODEL

_SCORES_SCHEMA = "model string, file_name string, id bigint, complain int, income double, probability double, predicted int"


def campaign_files_to_customer_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the full customer study on each customer's latest incoming record, and return one row per customer.

    The segment and density cluster are null if a behaviour feature is missing. ``is_test`` and ``probability``
    come from the boosted model, and are null for customers that it cannot use.
    """
    store = ResultStore(spark, output)
    campaign_tsv_load(spark, source, store.root)
    customers = store.read(CAMPAIGN_CUSTOMERS.name)
    CAMPAIGN_STUDY.run(CAMPAIGN_CUSTOMERS.conformed(customers), store)

    prepared = store.read("prepared")
    scores = CAMPAIGN_STUDY.experiment(prepared).score(
        Classifier.load(store, EXPLAINED_MODEL)
    )
    derived_columns = ["dt_customer", "income", "age", "total_children", "total_spent"]
    return (
        prepared.join(customers.select("id", "file_name"), "id")
        .join(store.read("segments").select("id", "segment"), "id", "left")
        .join(scores.select("id", "is_test", "probability"), "id", "left")
        .select(
            "id",
            "file_name",
            LABEL,
            *derived_columns,
            "segment",
            "density_cluster",
            "is_test",
            "probability",
        )
    )


def score_delivered_customers(
    spark: SparkSession, source: str, store: ResultStore, models: Iterable[str]
) -> DataFrame:
    """Score all well-formed incoming records with saved models, and write the result to ``delivered_scores``.

    Reads only the input files and the models. Raises ``FileNotFoundError`` if a model was never saved. A model
    that could not be trained produces no rows.
    """
    classifiers = run_concurrently(
        spark, {name: partial(Classifier.load, store, name) for name in models}
    )
    customers = with_derived_columns(load_customer_files(spark, source, store))
    scores = [create_local_df(spark, [], _SCORES_SCHEMA)]
    for name, classifier in classifiers.items():
        if classifier:
            scores.append(
                classifier.score(customers)
                .withColumn("model", F.lit(name))
                .select(scores[0].columns)
            )
    return store.write("delivered_scores", union_all(scores))


def complaint_model_rescoring(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score incoming customers with the three complaint models, training them first if missing or stale."""
    store = ResultStore(spark, output)
    CAMPAIGN_STUDY.run(
        CAMPAIGN_CUSTOMERS.read(spark, source), store, ["prepare", "classify"]
    )
    return score_delivered_customers(spark, source, store, CAMPAIGN_STUDY.estimators())


JOBS = (campaign_files_to_customer_study, complaint_model_rescoring)
