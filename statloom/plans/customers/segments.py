"""Customer segmentation and outlier detection on the standardised behaviour columns."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models.density import NOISE, outlier_summary
from statloom.models.segments import elbow_curve
from statloom.models.shapley import shap_importance, shap_values
from statloom.models.trees import load_boosted_ensemble
from statloom.operators.profile import group_means
from statloom.operators.shaping import rename_columns
from statloom.plans.customers.data import (
    BEHAVIOUR_COLUMNS,
    CAMPAIGN_CUSTOMERS,
    LABEL,
    fit_income_imputer,
    prepare_customers,
    with_derived_columns,
)
from statloom.plans.customers.study import CAMPAIGN_STUDY
from statloom.runtime import run_concurrently, materialize
from statloom.sources.store import ResultStore
from statloom.studies.customer import EXPLAINED_MODEL

_COLUMN_RENAMES = {
    "n": "customers",
    LABEL: "complaint_rate",
    "total_rows": "total_customers",
}


def customer_kmeans(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each customer's K-Means segment (k=3) and centroid distance, and save the centroids and scaling."""
    customers = prepare_customers(spark, source)
    segmentation = CAMPAIGN_STUDY.segmentation(customers)
    ResultStore(spark, output).write_json("segment_model", asdict(segmentation))
    return segmentation.transform(customers).select("id", "segment", "distance")


def customer_elbow_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the K-Means cost for k from 1 to 9, for choosing the number of segments by the elbow method."""
    return rename_columns(
        elbow_curve(prepare_customers(spark, source), BEHAVIOUR_COLUMNS, key=["id"]),
        _COLUMN_RENAMES,
    )


def segment_complaint_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each segment's size, complaint rate and behaviour feature means in original units."""
    customers = prepare_customers(spark, source)
    segmented = CAMPAIGN_STUDY.segmentation(customers).transform(customers)
    return rename_columns(
        group_means(segmented, "segment", [LABEL, *BEHAVIOUR_COLUMNS]), _COLUMN_RENAMES
    )


def customer_dbscan(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's DBSCAN cluster, where -1 marks an outlier (noise point)."""
    return CAMPAIGN_STUDY.density_clusters(prepare_customers(spark, source))


def dbscan_outlier_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute the size and complaint rate of each DBSCAN cluster and of the outliers."""
    labels = CAMPAIGN_CUSTOMERS.read(spark, source).select("id", LABEL)
    return rename_columns(
        outlier_summary(
            customer_dbscan(spark, source).join(labels, "id"), means=[LABEL]
        ),
        _COLUMN_RENAMES,
    )


def segment_risk_drivers(
    spark: SparkSession, source: str, output: str | None = None, top: int = 5
) -> DataFrame:
    """Report complaint risk per customer group, with the ``top`` features driving it.

    Customers are grouped by ``segment`` and ``is_outlier``. Each group has its size, its observed
    ``complaint_rate``, its ``complaint_share`` of all complaints, and ``held_out_score``, the mean probability
    that a newly trained boosted model predicts for its test-set members. Features are ranked by ``importance``,
    their mean absolute SHAP value in the group; ``mean_shap`` gives the direction of the effect.

    All customers are included. Those with missing behaviour features form a group with a null segment, and a
    group with no scorable customers gets a single row with a null feature.
    """
    store = ResultStore(spark, output)
    raw_customers = CAMPAIGN_CUSTOMERS.read(spark, source)
    imputer = fit_income_imputer(raw_customers)
    customers = with_derived_columns(imputer.transform(raw_customers))
    experiment = CAMPAIGN_STUDY.experiment(customers).filled_by(imputer)
    results = run_concurrently(
        spark,
        {
            "model": lambda: CAMPAIGN_STUDY.train(experiment, store, EXPLAINED_MODEL)[
                EXPLAINED_MODEL
            ],
            "segments": lambda: CAMPAIGN_STUDY.segmentation(customers).transform(
                customers
            ),
            "clusters": lambda: CAMPAIGN_STUDY.density_clusters(customers),
        },
    )
    outlier_flags = results["clusters"].select(
        "id", (F.col("density_cluster") == NOISE).alias("is_outlier")
    )
    membership = store.write(
        "groups", results["segments"].select("id", "segment").join(outlier_flags, "id")
    )

    group_keys = ["segment", "is_outlier"]
    test_scores = (
        experiment.score(results["model"]).where("is_test").select("id", "probability")
    )
    risk = materialize(
        raw_customers.select("id", LABEL)
        .join(membership, "id", "left")
        .join(test_scores, "id", "left")
        .groupBy(group_keys)
        .agg(
            F.count("id").alias("customers"),
            F.count_if(F.col(LABEL) == 1).alias("complaints"),
            F.avg(F.when(F.col(LABEL).isin(0, 1), F.col(LABEL))).alias(
                "complaint_rate"
            ),
            F.avg("probability").alias("held_out_score"),
        )
    )
    risk = risk.withColumn(
        "complaint_share",
        F.try_divide("complaints", risk.agg(F.sum("complaints")).scalar()),
    )
    ensemble, inputs = load_boosted_ensemble(store, EXPLAINED_MODEL)
    attributions = shap_values(
        ensemble, experiment.rows.join(membership, "id"), group_keys, inputs
    )
    return store.write(
        "risk_by_group",
        risk.join(shap_importance(attributions, top, group_keys), group_keys, "left"),
    )


JOBS = (
    customer_kmeans,
    customer_elbow_curve,
    segment_complaint_profile,
    customer_dbscan,
    dbscan_outlier_summary,
    segment_risk_drivers,
)
