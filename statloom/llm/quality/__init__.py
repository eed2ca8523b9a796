"""Document quality filtering with thresholds learned per language and source, implemented entirely in Spark SQL."""

from statloom.llm.quality.rules import (
    RULES,
    Policy,
    Rule,
    apply_thresholds,
    drop_low_quality,
    learn_thresholds,
    quality_verdicts,
    signal_sketches,
)
from statloom.llm.quality.signals import with_text_counts
from statloom.llm.quality.sketches import merge_sketches

__all__ = [
    "RULES",
    "Policy",
    "Rule",
    "apply_thresholds",
    "drop_low_quality",
    "learn_thresholds",
    "merge_sketches",
    "quality_verdicts",
    "signal_sketches",
    "with_text_counts",
]
