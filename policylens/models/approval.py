"""Predict an application's approval probability from data available before the decision."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, log

from policylens.functions.dates import start_of_day
from policylens.functions.liveness import live
from policylens.functions.measures import mean
from policylens.models.linear import (
    Features,
    LinearModel,
    fit_logistic,
    one_hot,
    save_run,
    scale_feature,
)
from policylens.models.quality import classifier_quality
from policylens.operators.joins import join_summary
from policylens.runtime import cached
from policylens.schema import PRODUCTS
from policylens.sources.landed import Tables
from policylens.sources.store import Store


def context(raw: Tables) -> DataFrame:
    """Return live decisions that have an outcome, enriched with policy and customer attributes."""
    risk_summary = (
        live(raw["risk_factors"])
        .groupBy("policy_id")
        .agg(
            mean("impact_score").alias("avg_impact"),
            F.max("impact_score").alias("max_impact"),
        )
    )
    applications = (
        live(raw["policies"])
        .select(
            "policy_id",
            "customer_id",
            "product_type",
            "coverage_amount",
            "premium_amount",
            col("risk_score").alias("policy_risk_score"),
        )
        .join(risk_summary, "policy_id", "left")
        .join(
            live(raw["customers"]).select("customer_id", "credit_score"),
            "customer_id",
            "left",
        )
    )
    decisions = (
        live(raw["underwriting_decisions"])
        .filter(col("decision").isNotNull())
        .withColumn("approved", (col("decision") == "APPROVED").cast("int"))
        .select("decision_id", "policy_id", "decision_date", "risk_score", "approved")
    )
    return join_summary(decisions, applications, "policy_id", "left")


def features() -> Features:
    log_coverage = log("coverage_amount")
    return {
        "risk_score": scale_feature(
            coalesce("risk_score", "policy_risk_score"), 45, 20
        ),
        "policy_risk_score": scale_feature(
            coalesce("policy_risk_score", "risk_score"), 45, 20
        ),
        "avg_impact": scale_feature("avg_impact", 0, 10),
        "max_impact": scale_feature("max_impact", 0, 10),
        "coverage": scale_feature(log_coverage, 12, 1.5),
        "premium_rate": scale_feature(log("premium_amount") - log_coverage, -3.5, 1),
        "credit_score": scale_feature("credit_score", 700, 100),
        **one_hot("product_type", PRODUCTS),
    }


def train(decisions: DataFrame, cutoff: date) -> LinearModel:
    """Train on the decisions from `context` that were made before `cutoff`."""
    train_df = decisions.filter(col("decision_date") < start_of_day(cutoff))
    return fit_logistic(train_df, col("approved"), features())


def score(model: LinearModel, decisions: DataFrame, start_date: date) -> DataFrame:
    """Return the approval probability and actual outcome of decisions on or after `start_date`."""
    probability = model.probability(features()).alias("approval_probability")
    scoring_df = decisions.filter(col("decision_date") >= start_of_day(start_date))
    return scoring_df.select("decision_id", "approved", probability)


def train_and_score(raw: Tables, cutoff: date, store: Store) -> DataFrame:
    """Train, score the held-out decisions, and save the model, scores and evaluation metrics."""
    evaluate = partial(
        classifier_quality, label="approved", probability="approval_probability"
    )
    with cached(context(raw)) as decisions:
        model = train(decisions, cutoff)
        return save_run(store, model, score(model, decisions, cutoff), evaluate)
