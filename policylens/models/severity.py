"""Claim severity model: predicts an accepted claim's approved amount as a ratio of its estimate."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, least, lit, log, log1p

from policylens.functions.liveness import live
from policylens.models.linear import (
    Features,
    LinearModel,
    fit_linear,
    one_hot,
    save_run,
    scale_feature,
)
from policylens.models.quality import evaluate_regression
from policylens.runtime import cached
from policylens.schema import CLAIM_TYPES, PRODUCTS
from policylens.sources.landed import Tables
from policylens.sources.store import Store


def _filter_approved_claims(claims: DataFrame, cutoff: date) -> DataFrame:
    return claims.filter((col("reported_date") < cutoff) & (col("approved_amount") > 0))


def context(raw: Tables) -> DataFrame:
    """Return live claims with a positive estimate, left-joined to the terms of live policies."""
    policies = live(raw["policies"]).select("policy_id", "product_type", "deductible")
    claim_columns = (
        "incident_date",
        "reported_date",
        "claim_type",
        "estimated_amount",
        "approved_amount",
    )
    return (
        live(raw["claims"])
        .filter(col("estimated_amount") > 0)
        .select("claim_id", "policy_id", *claim_columns)
        .join(policies, "policy_id", "left")
    )


def features() -> Features:
    estimate = col("estimated_amount").cast("double")
    return {
        "size": scale_feature(log(estimate), 8.5, 1.5),
        "deductible_share": scale_feature(col("deductible") / estimate, 0.25, 0.25),
        "report_delay": scale_feature(
            log1p(datediff("reported_date", "incident_date")), 1, 1
        ),
        **one_hot("claim_type", CLAIM_TYPES),
        **one_hot("product_type", PRODUCTS),
    }


def train(claims: DataFrame, cutoff: date, max_ratio: float = 2.0) -> LinearModel:
    """Fit on approved claims reported before `cutoff`, or predict the estimate if there are none.

    The approved-to-estimated ratio is capped at `max_ratio` so data entry errors can't skew the fit.
    """
    approved_ratio = col("approved_amount").cast("double") / col("estimated_amount")
    training_df = _filter_approved_claims(claims, cutoff)
    return fit_linear(
        training_df, least(approved_ratio, lit(max_ratio)), features(), fallback=1.0
    )


def score(model: LinearModel, claims: DataFrame, start_date: date) -> DataFrame:
    """Predict the amount of every claim reported on or after `start_date`, decided or not."""
    predicted = col("estimated_amount") * greatest(model.score(features()), lit(0.0))
    return claims.filter(col("reported_date") >= start_date).select(
        "claim_id",
        "estimated_amount",
        "approved_amount",
        predicted.alias("predicted_amount"),
    )


def train_and_score(raw: Tables, cutoff: date, store: Store) -> DataFrame:
    """Train, score claims reported on or after `cutoff`, and save the model, scores and metrics.

    The model is evaluated against a baseline that applies a constant ratio to every estimate.
    """
    with cached(context(raw)) as claims:
        model = train(claims, cutoff)
        ratio_expr = F.sum("approved_amount").cast("double") / F.sum("estimated_amount")
        (baseline_ratio,) = (
            _filter_approved_claims(claims, cutoff).agg(ratio_expr).first()
        )

        def evaluate(scores: DataFrame) -> DataFrame:
            approved_claims = scores.filter(col("approved_amount") > 0)
            baseline = col("estimated_amount") * lit(baseline_ratio).cast("double")
            return evaluate_regression(
                approved_claims, "approved_amount", "predicted_amount", baseline
            )

        return save_run(store, model, score(model, claims, cutoff), evaluate)
