"""End-to-end analyses as resumable pipelines. Each works on any table, given the roles of its columns."""

from statloom.studies.base import MissingStepError, Study
from statloom.studies.comparison import ComparisonStudy
from statloom.studies.logistic import LogisticStudy
from statloom.studies.overfitting import OverfittingStudy

__all__ = [
    "ComparisonStudy",
    "LogisticStudy",
    "MissingStepError",
    "OverfittingStudy",
    "Study",
]
