"""Bucketing of risk scores, credit scores and ages into bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Inclusive lower and upper bounds of each band shown on the risk page.
CREDIT_BANDS = {
    "300-500": (300, 500),
    "501-600": (501, 600),
    "601-700": (601, 700),
    "701-800": (701, 800),
    "801-850": (801, 851),
}
AGE_BANDS = {
    "18-25": (18, 25),
    "26-35": (26, 35),
    "36-45": (36, 45),
    "46-55": (46, 55),
    "56-65": (56, 65),
    "65+": (66, 100),
}


def assign_band(column: str, bands: Mapping[str, tuple[int, int]]) -> Column:
    """Return the band label for an integer column, or null if the value is outside all bands."""
    value = col(column)
    return coalesce(
        *(when(value.between(*bounds), label) for label, bounds in bands.items())
    )


def risk_band(column: str) -> Column:
    """Map a risk score to its risk category, or null if the score is null."""
    score = col(column)
    return (
        when(score < 25, "LOW")
        .when(score < 50, "MEDIUM")
        .when(score < 75, "HIGH")
        .when(score >= 75, "VERY_HIGH")
    )
