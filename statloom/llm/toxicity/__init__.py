"""Text toxicity scoring using weak supervision."""

from statloom.llm.toxicity.classifier import THRESHOLD, ToxicityClassifier, fit_toxicity
from statloom.llm.toxicity.voters import GENERAL_VOTERS, Voters

__all__ = [
    "GENERAL_VOTERS",
    "THRESHOLD",
    "ToxicityClassifier",
    "Voters",
    "fit_toxicity",
]
