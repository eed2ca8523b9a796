"""Logistic regression model of refunds, with a coefficient for every product and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.ml import logistic_pipeline, pipeline_odds_ratios
from statloom.ml.persistence import save_pipeline
from statloom.models.logistic import odds_ratios
from statloom.operators.sampling import class_sizes
from statloom.plans.retail.data import typed_lines
from statloom.runtime import spread
from statloom.sources.scratch import TempFolder
from statloom.sources.store import ResultStore

MODEL_NAME = "refund_model"
LABEL = "is_refund"
NUMERIC = ("log_price",)
CATEGORICAL = ("stock_code", "country")


def read_labelled_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read lines with an invoice number, labelling those prefixed with R as refunds. Prices <= 0 count as missing."""
    lines = spread(typed_lines(spark, source).where("invoice IS NOT NULL"))
    is_refund = F.col("invoice").startswith("R").cast("int")
    return lines.select(
        is_refund.alias(LABEL), F.ln("price").alias("log_price"), *CATEGORICAL
    )


def refund_odds_ratios(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit the refund model and return the odds ratios for each product, each country and the log price.

    Regularisation shrinks the ratios of rarely sold products towards 1, as their raw refund rates would be extreme. The
    encoder and model are saved together as ``refund_model``. The result is empty unless both sales and refunds occur.
    """
    with TempFolder(spark) as temp_folder:
        lines = temp_folder.stash(read_labelled_lines(spark, source))
        has_both_classes = len(class_sizes(lines, LABEL)) == 2
        model = (
            logistic_pipeline(LABEL, NUMERIC, CATEGORICAL).fit(lines)
            if has_both_classes
            else None
        )
    save_pipeline(model, ResultStore(spark, output), MODEL_NAME)
    return pipeline_odds_ratios(model) if model else odds_ratios(spark, None)


JOBS = (refund_odds_ratios,)
