"""Risk tiers and age bands for the risk and readmission models."""

from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Inclusive lower age bound of each demographic cell in the risk model.
AGE_CELL_LOWER_BOUNDS = (0, 35, 45, 55, 60, 65, 70, 75, 80, 85, 90, 95)
OLDEST_AGE_CELL = "95_GT"

# Bin edges and labels for the readmission model's age bands.
MODEL_AGE_EDGES = (0, 65, 70, 75, 80, 85, 200)
MODEL_AGE_BANDS = ("0_64", "65_69", "70_74", "75_79", "80_84", "85_plus")
NO_AGE_BAND = "none"

# Minimum scores for the Medium and High tiers.
TIER_THRESHOLDS = (Decimal(1), Decimal(2))


def _assign_age_band(
    age: Column, bands: dict[str, tuple[int, int]], default: str
) -> Column:
    matches = [
        when(age.between(lower, upper), label)
        for label, (lower, upper) in bands.items()
    ]
    return coalesce(*matches, lit(default))


def demographic_cell(age: Column) -> Column:
    """Return the age component of a demographic factor code. Null and negative ages map to the oldest cell."""
    cells = {
        f"{lower}_{upper - 1}": (lower, upper - 1)
        for lower, upper in pairwise(AGE_CELL_LOWER_BOUNDS)
    }
    return _assign_age_band(age, cells, OLDEST_AGE_CELL)


def model_age_band(age: Column) -> Column:
    """Return the readmission model's age band. Bins are right-inclusive, so 65 falls in ``0_64``."""
    ranges = [(lower + 1, upper) for lower, upper in pairwise(MODEL_AGE_EDGES)]
    return _assign_age_band(
        age, dict(zip(MODEL_AGE_BANDS, ranges, strict=True)), NO_AGE_BAND
    )


def risk_tier(score: Column, cuts: tuple[Decimal, Decimal] = TIER_THRESHOLDS) -> Column:
    """Classify a score as ``Low``, ``Medium`` or ``High``. A score equal to a threshold gets the higher tier."""
    medium, high = cuts
    if medium > high:
        raise ValueError("the Medium tier can't begin above the High tier")
    return (
        when(score < medium, "Low")
        .when(score < high, "Medium")
        .when(score >= high, "High")
    )
