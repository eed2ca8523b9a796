"""``pyspark.ml`` pipeline stages for raw DataFrames with high-cardinality categorical columns.

They can be combined with built-in MLlib stages, tuned with ``CrossValidator``, and saved and loaded as one pipeline.
"""

from statloom.ml.encoder import TabularEncoder, TabularEncoderModel
from statloom.ml.logistic import (
    NewtonLogistic,
    NewtonLogisticModel,
    logistic_pipeline,
    pipeline_odds_ratios,
)

__all__ = [
    "NewtonLogistic",
    "NewtonLogisticModel",
    "TabularEncoder",
    "TabularEncoderModel",
    "logistic_pipeline",
    "pipeline_odds_ratios",
]
