"""Multiplicative claim frequency factors, by the method of marginal totals (Bailey, 1963).

Policies are first aggregated to one rating cell per combination of levels. The factors that match
expected to observed claims at every level are the Poisson maximum likelihood estimates, and L-BFGS
finds them in far fewer iterations than iterative proportional fitting. The cells stay distributed:
each iteration sends one factor per level to the executors and collects one sum per level.
"""

import json
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, from_json, lit

from policylens.functions.bands import risk_band
from policylens.functions.liveness import live
from policylens.functions.measures import zero_if_null
from policylens.runtime import checkpoint
from policylens.sources.landed import Tables

DIMENSIONS = ("product_type", "state", "risk_band")

# Convergence threshold on the relative error of each level's expected claims.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1_000

_LBFGS_HISTORY_SIZE = 30
# Maximum change in any log factor per step.
_MAX_STEP_SIZE = 2.0


class ConvergenceError(RuntimeError):
    """The factors did not converge within the iteration limit."""


def build_rating_cells(raw: Tables) -> DataFrame:
    """Aggregate `policy_count` and `claim_count` by product, state and risk band."""
    claim_counts = live(raw["claims"]).groupBy("policy_id").count()
    return (
        live(raw["policies"])
        .withColumn("risk_band", risk_band("risk_score"))
        .join(claim_counts, "policy_id", "left")
        .join(live(raw["customers"]).select("customer_id", "state"), "customer_id")
        .dropna(subset=DIMENSIONS)
        .groupBy(*DIMENSIONS)
        .agg(
            count("*").alias("policy_count"),
            zero_if_null(F.sum("count")).alias("claim_count"),
        )
    )


def compute_relativities(raw: Tables, max_passes: int = MAX_ITERATIONS) -> DataFrame:
    """Return the policy count, claim count and fitted relativity for each level.

    A policy's expected claim count is the overall claim frequency times its levels' relativities.
    """
    cells, count_cols = checkpoint(build_rating_cells(raw)), [
        "policy_count",
        "claim_count",
    ]
    spark = cells.sparkSession
    levels = (
        cells.unpivot(count_cols, list(DIMENSIONS), "dimension", "level")
        .groupBy("dimension", "level")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
        .toArrow()
    )
    indexed_levels = spark.createDataFrame(
        levels.append_column("place", [np.arange(len(levels))])
    )
    for dimension in DIMENSIONS:
        lookup = indexed_levels.filter(col("dimension") == dimension).select(
            "level", "place"
        )
        cells = cells.join(lookup.toDF(dimension, f"{dimension}_place"), dimension)
    index_cols = [f"{dimension}_place" for dimension in DIMENSIONS]
    cells = checkpoint(cells.select("policy_count", *index_cols))
    exposure, observed = (
        levels[column].to_numpy().astype(float) for column in count_cols
    )
    frequency = observed.sum() / max(exposure.sum(), 1)

    def predict_claims(factors: np.ndarray) -> np.ndarray:
        factor_array = from_json(lit(json.dumps(factors.tolist())), "array<double>")
        expected = col("policy_count") * float(frequency)
        for index_col in index_cols:
            expected *= factor_array[col(index_col)]
        exploded = cells.select(
            explode(array(*index_cols)).alias("place"), expected.alias("claims")
        )
        return np.array(sorted(exploded.groupBy("place").sum("claims").collect()))[:, 1]

    factors = np.zeros(len(levels))
    if frequency:
        factors = _fit_factors(
            observed, predict_claims, observed / exposure / frequency, max_passes
        )
    return spark.createDataFrame(levels.append_column("relativity", [factors]))


def _fit_factors(
    observed: np.ndarray,
    predict_claims: Callable[[np.ndarray], np.ndarray],
    factors: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    """Fit `factors` with L-BFGS in log space. The gradient is expected minus observed claims."""
    gradient = predict_claims(factors) - observed
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    damping = 1.0
    for _ in range(max_passes):
        if (np.abs(gradient) <= TOLERANCE * observed).all():
            return factors
        step = -_apply_inverse_hessian(gradient, history, np.maximum(observed, 1))
        step *= damping * min(1, _MAX_STEP_SIZE / np.abs(step).max())
        grad_delta = predict_claims(factors * np.exp(step)) - observed - gradient
        if grad_delta.sum() / len(DIMENSIONS) >= observed @ step:
            damping /= 3
            continue
        history.append((step, grad_delta))
        factors = factors * np.exp(step)
        gradient = gradient + grad_delta
        damping = 1.0
    raise ConvergenceError(
        f"The rating factors don't balance after {max_passes} passes."
    )


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, diagonal: np.ndarray
) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    direction = gradient / diagonal
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
