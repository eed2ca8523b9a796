"""Decision trees and random forests for classification and regression, with exact thresholds and arbitrary depth."""

from statloom.models.forest.growth import TreeGrower
from statloom.models.forest.model import Forest

__all__ = ["Forest", "TreeGrower"]
