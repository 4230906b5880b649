"""Predict the probability that a claim is flagged as fraud from data available on its report date."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, log, log1p

from policylens.functions.liveness import live
from policylens.models.linear import (
    Features,
    LinearModel,
    fit_logistic,
    indicator,
    one_hot,
    save_run,
    scale_feature,
)
from policylens.models.quality import classifier_quality
from policylens.runtime import cached
from policylens.schema import CLAIM_TYPES, PRODUCTS
from policylens.sources.landed import Tables
from policylens.sources.store import Store


def context(raw: Tables) -> DataFrame:
    """Return all live claims, left-joined to the attributes of live policies and customers."""
    policies = live(raw["policies"]).select(
        "policy_id", "product_type", "coverage_amount", "effective_date", "risk_score"
    )
    customers = live(raw["customers"]).select("customer_id", "credit_score")
    claim_cols = (
        "incident_date",
        "reported_date",
        "claim_type",
        "estimated_amount",
        "fraud_flag",
    )
    return (
        live(raw["claims"])
        .select("claim_id", "policy_id", "customer_id", *claim_cols)
        .join(policies, "policy_id", "left")
        .join(customers, "customer_id", "left")
    )


def features() -> Features:
    report_delay = datediff("reported_date", "incident_date")
    days_on_cover = datediff("incident_date", "effective_date")
    log_amount = log("estimated_amount")
    return {
        "report_delay": scale_feature(log1p(report_delay), 1, 1),
        "reported_after_a_week": indicator(report_delay > 7),
        "reported_after_two_weeks": indicator(report_delay > 14),
        "in_first_month_of_cover": indicator(days_on_cover.between(0, 30)),
        "before_cover": indicator(days_on_cover < 0),
        "size": scale_feature(log_amount, 8.5, 1.5),
        "share_of_coverage": scale_feature(
            log_amount - log("coverage_amount"), -3, 1.5
        ),
        "risk_score": scale_feature("risk_score", 50, 20),
        "credit_score": scale_feature("credit_score", 700, 100),
        **one_hot("claim_type", CLAIM_TYPES),
        **one_hot("product_type", PRODUCTS),
    }


def train(claims: DataFrame, cutoff: date) -> LinearModel:
    """Train on the claims from `context` reported before `cutoff` with a fraud flag of 0 or 1."""
    is_training_row = (col("reported_date") < cutoff) & col("fraud_flag").isin(0, 1)
    return fit_logistic(claims.filter(is_training_row), col("fraud_flag"), features())


def score(model: LinearModel, claims: DataFrame, start_date: date) -> DataFrame:
    """Return the fraud probability and actual flag of claims reported on or after `start_date`."""
    probability = model.probability(features()).alias("fraud_probability")
    scoring_df = claims.filter(col("reported_date") >= start_date)
    return scoring_df.select("claim_id", "fraud_flag", probability)


def train_and_score(raw: Tables, cutoff: date, store: Store) -> DataFrame:
    """Train, score the held-out claims, and save the model, scores and evaluation metrics."""
    evaluate = partial(
        classifier_quality, label="fraud_flag", probability="fraud_probability"
    )
    with cached(context(raw)) as claims:
        model = train(claims, cutoff)
        return save_run(store, model, score(model, claims, cutoff), evaluate)
