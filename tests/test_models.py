from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from policylens.functions.dates import start_of_day
from policylens.models import approval, fraud, queries, severity
from policylens.models.linear import load_model, load_metrics
from policylens.models.queries import CUTOFF
from policylens.sources.landed import read_landed_tables
from policylens.sources.store import Store
from tests.compare import assert_same_rows, to_dicts, run_sql

# Maps each model query to the SQL that selects the rows it must score.
SCORED_ROWS_SQL = {
    queries.fraud_score_model: """
        select claim_id, fraud_flag from claims
        where _cdc_deleted is not true and reported_date >= '2025-07-01'
    """,
    queries.underwriting_approval_model: """
        select decision_id, (decision = 'APPROVED')::int as approved from underwriting_decisions
        where _cdc_deleted is not true and decision is not null and decision_date >= '2025-07-01'
    """,
    queries.claim_severity_model: """
        select claim_id, estimated_amount, approved_amount from claims
        where _cdc_deleted is not true and estimated_amount > 0 and reported_date >= '2025-07-01'
    """,
}


def area_under_roc(rows: list[dict], label: str, probability: str) -> float:
    negatives = sorted(row[probability] for row in rows if row[label] == 0)
    return fmean(
        (
            bisect_left(negatives, row[probability])
            + bisect_right(negatives, row[probability])
        )
        / (2 * len(negatives))
        for row in rows
        if row[label] == 1
    )


def test_fraud_model_meets_holdout_auc_threshold(spark, large_dir, tmp_path):
    scores = to_dicts(queries.fraud_score_model(spark, large_dir, target=str(tmp_path)))
    auc = area_under_roc(scores, "fraud_flag", "fraud_probability")
    assert auc >= 0.68
    metrics = load_metrics(Store(spark, str(tmp_path)))
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-12)


def test_approval_model_meets_holdout_auc_threshold_and_is_calibrated(spark, large_dir):
    scores = to_dicts(queries.underwriting_approval_model(spark, large_dir))
    assert area_under_roc(scores, "approved", "approval_probability") >= 0.72
    assert (
        abs(fmean(row["approval_probability"] - row["approved"] for row in scores))
        <= 0.06
    )


def test_severity_model_outperforms_constant_ratio_baseline(spark, large_dir, tmp_path):
    scores = to_dicts(
        queries.claim_severity_model(spark, large_dir, target=str(tmp_path))
    )
    baseline_ratio_sql = """
        select sum(approved_amount) / sum(estimated_amount) as share from claims
        where _cdc_deleted is not true and estimated_amount > 0 and approved_amount > 0
            and reported_date < '2025-07-01'
    """
    ratio = run_sql(large_dir, baseline_ratio_sql)["share"][0].as_py()
    approved_claims = [
        (
            float(row["approved_amount"]),
            float(row["estimated_amount"]),
            row["predicted_amount"],
        )
        for row in scores
        if (row["approved_amount"] or 0) > 0
    ]
    mae = fmean(abs(predicted - actual) for actual, _, predicted in approved_claims)
    baseline_mae = fmean(
        abs(estimate * ratio - actual) for actual, estimate, _ in approved_claims
    )
    assert mae <= 0.8 * baseline_mae
    metrics = load_metrics(Store(spark, str(tmp_path)))
    assert metrics["mean_absolute_error"] == pytest.approx(mae)
    assert metrics["baseline_error"] == pytest.approx(baseline_mae)


@pytest.mark.parametrize("query", SCORED_ROWS_SQL)
@pytest.mark.parametrize("data_dir", ["hostile_dir", "empty_dir"], indirect=True)
def test_all_holdout_rows_are_scored_despite_missing_features(spark, data_dir, query):
    scores_df = query(spark, data_dir)
    *passthrough_cols, score_col = scores_df.columns
    assert_same_rows(
        scores_df.select(passthrough_cols), run_sql(data_dir, SCORED_ROWS_SQL[query])
    )
    max_score = 1 if score_col.endswith("probability") else 1e12
    assert all(0 <= row[score_col] <= max_score for row in to_dicts(scores_df))


@pytest.mark.parametrize("query", SCORED_ROWS_SQL)
def test_rows_are_scored_with_empty_training_set(spark, book, query):
    data_dir = book(
        claims=[{"claim_id": 1, "reported_date": CUTOFF, "estimated_amount": "0.50"}],
        underwriting_decisions=[
            {
                "decision_id": 1,
                "decision": "APPROVED",
                "decision_date": start_of_day(CUTOFF),
            }
        ],
    )
    (row,) = query(spark, data_dir).collect()
    assert row[-1] == 0.5


@pytest.mark.parametrize("model", [fraud, approval, severity])
def test_scores_have_no_target_leakage(spark, medium_dir, tmp_path, model):
    raw = read_landed_tables(spark, medium_dir)
    is_new_claim = col("reported_date") >= CUTOFF
    is_new_decision = (col("decision_date") >= start_of_day(CUTOFF)) & col(
        "decision"
    ).isNotNull()
    relabelled_tables = dict(raw) | {
        "claims": raw["claims"].withColumns(
            {
                c: when(is_new_claim, 1).otherwise(col(c))
                for c in ("fraud_flag", "approved_amount")
            }
        ),
        "underwriting_decisions": raw["underwriting_decisions"].withColumn(
            "decision", when(is_new_decision, "DECLINED").otherwise(col("decision"))
        ),
    }
    scores_df = model.train_and_score(raw, CUTOFF, Store(spark, str(tmp_path)))
    columns = [scores_df.columns[0], scores_df.columns[-1]]

    context_df = model.context(relabelled_tables)
    retrained_scores_df = model.score(
        model.train(context_df, CUTOFF), context_df, CUTOFF
    )
    reloaded_scores_df = model.score(
        load_model(Store(spark, str(tmp_path))), context_df, CUTOFF
    )
    assert_same_rows(retrained_scores_df.select(columns), scores_df.select(columns))
    assert_same_rows(reloaded_scores_df.select(columns), scores_df.select(columns))
