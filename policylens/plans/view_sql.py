"""Spark SQL definitions of the twelve views, since a catalog can only persist views as SQL.

They return the same rows and types as the functions in `curated` and `analytics`. The placeholders
are `{prefix}`, the schema name prefix, and `{as_of}`, a SQL expression for the reporting date.
"""

from policylens.schema import DELETED

RAW_SCHEMA = "raw"

_UNDERWRITING_DETAIL = "{prefix}underwriting.underwriting_detail"
_CLAIMS_DETAIL = "{prefix}claims.claims_detail"


def _raw_table(table: str) -> str:
    return f"{{prefix}}{RAW_SCHEMA}.{table}"


def _live_rows(table: str) -> str:
    return (
        f"(SELECT * FROM {_raw_table(table)} WHERE {DELETED} IS NULL OR NOT {DELETED})"
    )


def _full_name(table_alias: str) -> str:
    return f"concat({table_alias}.first_name, ' ', {table_alias}.last_name)"


def _total(amount: str) -> str:
    return f"CAST(sum({amount}) AS DECIMAL(38, 2))"


def _total_where(condition: str, amount: str) -> str:
    return _total(f"if({condition}, {amount}, 0)")


def _mean(value: str) -> str:
    return f"try_divide(double(sum({value}) * 100), count({value}) * 100D)"


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"try_divide(CAST({numerator} AS DECIMAL(22, 2)), CAST({denominator} AS DECIMAL(22, 2)))"


def _percentage(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage with two decimal places, or 0 unless `denominator` is positive."""
    return f"CAST(if({denominator} > 0, round({_safe_divide(numerator, denominator)}, 4) * 100, 0) AS DECIMAL(38, 2))"


def _rate(condition: str) -> str:
    return _percentage(f"count_if({condition})", "count(*)")


def _count_by_code(column: str, **code_by_alias: str) -> str:
    return ", ".join(
        f"count_if({column} = '{code}') AS {alias}"
        for alias, code in code_by_alias.items()
    )


def _coalesce_to_zero(columns: str) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns.split())


_IS_APPROVED = "decision = 'APPROVED'"
_REPORTED_MONTH = "trunc(reported_date, 'month') AS month"
_CLAIM_TOTALS = f"""
    {_total("estimated_amount")} AS total_estimated, {_total("approved_amount")} AS total_approved,
    {_total("total_paid")} AS total_paid
"""
_FRAUD_AND_PRIORITY_COUNTS = """
    count_if(fraud_flag = 1) AS fraud_flags,
    count_if(priority IN ('HIGH', 'URGENT')) AS high_priority_claims
"""
_PAID_RATIO = (
    f"if(approved_amount > 0, {_safe_divide('c.total_paid', 'approved_amount')}, NULL)"
)

VIEW_SQL = {
    "underwriting_detail": f"""
        SELECT p.policy_id, policy_number, product_type, coverage_amount, premium_amount,
            deductible, effective_date, expiration_date, p.status AS policy_status,
            underwriting_status, p.risk_score AS policy_risk_score, c.customer_id,
            {_full_name("c")} AS customer_name, state AS customer_state, credit_score, annual_income,
            occupation, year({{as_of}}) - year(date_of_birth) AS customer_age, date_of_birth,
            decision, risk_category, d.risk_score AS decision_risk_score, premium_adjustment_pct,
            conditions, decision_date, review_flag, {_full_name("u")} AS underwriter_name,
            specialization AS uw_specialization, experience_years AS uw_experience
        FROM {_live_rows("policies")} p
        JOIN {_live_rows("customers")} c ON c.customer_id = p.customer_id
        LEFT JOIN {_raw_table("underwriting_decisions")} d ON d.policy_id = p.policy_id
        LEFT JOIN {_raw_table("underwriters")} u ON u.underwriter_id = d.underwriter_id
    """,
    "risk_factor_summary": f"""
        SELECT policy_id, count(*) AS total_factors,
            count_if(impact_score > 0) AS negative_factors,
            count_if(impact_score <= 0) AS positive_factors,
            {_mean("impact_score")} AS avg_impact, max(impact_score) AS max_impact,
            concat_ws('; ', sort_array(collect_list(struct(
                -abs(impact_score), factor_id, concat(factor_type, ': ', factor_value) AS words
            ))).words) AS factor_details
        FROM {_live_rows("risk_factors")}
        GROUP BY policy_id
    """,
    "claims_detail": f"""
        SELECT l.claim_id, claim_number, incident_date, reported_date,
            datediff(reported_date, incident_date) AS days_to_report, claim_type, description,
            estimated_amount, approved_amount, l.status AS claim_status, priority, fraud_flag,
            policy_number, p.policy_id, product_type, coverage_amount, deductible, premium_amount,
            c.customer_id, {_full_name("c")} AS customer_name, state AS customer_state,
            city AS customer_city, {_full_name("a")} AS adjuster_name, region AS adjuster_region,
            {_coalesce_to_zero("total_paid payment_count")},
            {_percentage("coalesce(paid.total_paid, 0)", "approved_amount")} AS payout_pct
        FROM {_live_rows("claims")} l
        JOIN {_live_rows("policies")} p ON p.policy_id = l.policy_id
        JOIN {_live_rows("customers")} c ON c.customer_id = l.customer_id
        LEFT JOIN (
            SELECT claim_id, {_total("amount")} AS total_paid, count(*) AS payment_count
            FROM {_live_rows("claim_payments")}
            GROUP BY claim_id
        ) paid ON paid.claim_id = l.claim_id
        LEFT JOIN {_raw_table("adjusters")} a ON a.adjuster_id = l.adjuster_id
    """,
    "claim_payments_summary": f"""
        SELECT l.claim_id, claim_number, status AS claim_status, paid.* EXCEPT (claim_id)
        FROM {_live_rows("claims")} l
        JOIN (
            SELECT claim_id, {_total("amount")} AS total_paid, count(*) AS payment_count,
                min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date,
                datediff(max(payment_date), min(payment_date)) AS days_between_first_last,
                {_count_by_code("payment_type", partial_payments="PARTIAL", final_payments="FINAL")},
                {_count_by_code("payment_type", supplement_payments="SUPPLEMENT")},
                {_total_where("payment_method = 'CHECK'", "amount")} AS check_amount,
                {_total_where("payment_method = 'ACH'", "amount")} AS ach_amount,
                {_total_where("payment_method = 'WIRE'", "amount")} AS wire_amount
            FROM {_live_rows("claim_payments")}
            GROUP BY claim_id
        ) paid ON paid.claim_id = l.claim_id
    """,
    "customer_360": f"""
        SELECT customer_id, {_full_name("c")} AS customer_name, date_of_birth,
            year({{as_of}}) - year(date_of_birth) AS customer_age, gender, email, phone, city,
            state, zip_code, credit_score, occupation, annual_income,
            {_coalesce_to_zero("total_policies active_policies total_premium total_coverage")},
            avg_risk_score, first_policy_date, latest_policy_date,
            {_coalesce_to_zero("total_claims open_claims fraud_flags total_estimated total_approved")},
            {_percentage("coalesce(l.total_approved, 0)", "p.total_premium")} AS loss_ratio,
            datediff({{as_of}}, first_policy_date) AS customer_tenure_days
        FROM {_live_rows("customers")} c
        LEFT JOIN (
            SELECT customer_id, count(*) AS total_policies,
                {_count_by_code("status", active_policies="ACTIVE")},
                {_total("premium_amount")} AS total_premium,
                {_total("coverage_amount")} AS total_coverage,
                {_mean("risk_score")} AS avg_risk_score,
                min(effective_date) AS first_policy_date, max(effective_date) AS latest_policy_date
            FROM {_live_rows("policies")}
            GROUP BY customer_id
        ) p USING (customer_id)
        LEFT JOIN (
            SELECT customer_id, count(*) AS total_claims, {_count_by_code("status", open_claims="OPEN")},
                count_if(fraud_flag = 1) AS fraud_flags,
                {_total("estimated_amount")} AS total_estimated,
                {_total("approved_amount")} AS total_approved
            FROM {_live_rows("claims")}
            GROUP BY customer_id
        ) l USING (customer_id)
    """,
    "kpi_underwriting": f"""
        SELECT
            trunc(date_from_unix_date(int(floor(unix_seconds(decision_date) / 86400))), 'month')
                AS month,
            product_type, count(*) AS total_decisions,
            {_count_by_code("decision", approved="APPROVED", declined="DECLINED", referred="REFERRED")},
            {_count_by_code("decision", counter_offers="COUNTER_OFFER")},
            {_rate(_IS_APPROVED)} AS approval_rate,
            {_mean("decision_risk_score")} AS avg_risk_score,
            {_mean("coverage_amount")} AS avg_coverage, {_mean("premium_amount")} AS avg_premium,
            {_total("premium_amount")} AS total_premium,
            {_total("coverage_amount")} AS total_coverage,
            {_mean("credit_score")} AS avg_credit_score,
            count_if(review_flag = 1) AS review_flag_count
        FROM {_UNDERWRITING_DETAIL}
        WHERE decision_date IS NOT NULL
        GROUP BY ALL
    """,
    "kpi_claims": f"""
        SELECT {_REPORTED_MONTH}, claim_type, product_type, count(*) AS total_claims,
            {_CLAIM_TOTALS}, {_mean("days_to_report")} AS avg_days_to_report,
            {_count_by_code("claim_status", open_claims="OPEN", under_review_claims="UNDER_REVIEW")},
            {_count_by_code("claim_status", approved_claims="APPROVED", settled_claims="SETTLED")},
            {_count_by_code("claim_status", denied_claims="DENIED", closed_claims="CLOSED")},
            {_FRAUD_AND_PRIORITY_COUNTS},
            CAST(
                round(round(try_divide(sum({_PAID_RATIO}), count({_PAID_RATIO})), 14), 4) * 100
                AS DECIMAL(38, 2)
            ) AS avg_payout_pct
        FROM {_CLAIMS_DETAIL} c
        GROUP BY ALL
    """,
    "loss_ratio": f"""
        SELECT {_REPORTED_MONTH}, product_type, count(*) AS total_claims,
            {_total("approved_amount")} AS incurred_losses,
            {_total("premium_amount")} AS earned_premium,
            {_percentage("sum(approved_amount)", "sum(premium_amount)")} AS loss_ratio_pct,
            {_mean("approved_amount")} AS avg_claim_amount,
            {_percentage("sum(approved_amount)", "sum(estimated_amount)")} AS estimated_vs_approved
        FROM {_live_rows("claims")} l JOIN {_live_rows("policies")} p USING (policy_id)
        GROUP BY ALL
    """,
    "fraud_summary": f"""
        SELECT {_REPORTED_MONTH}, product_type, claim_type, count(*) AS fraud_claim_count,
            {_total("estimated_amount")} AS fraud_estimated_amount,
            {_total("approved_amount")} AS fraud_approved_amount,
            {_total("total_paid")} AS fraud_paid_amount,
            {_mean("estimated_amount")} AS avg_fraud_claim_amount,
            {_count_by_code("claim_status", fraud_open_count="OPEN", fraud_denied_count="DENIED")}
        FROM {_CLAIMS_DETAIL}
        WHERE fraud_flag = 1
        GROUP BY ALL
    """,
    "geographic_summary": f"""
        SELECT state, {_coalesce_to_zero("total_policies active_policies total_premium total_coverage")},
            avg_risk_score,
            {_coalesce_to_zero("total_claims total_estimated total_approved total_paid fraud_count")},
            {_percentage("coalesce(l.total_approved, 0)", "p.total_premium")} AS loss_ratio_pct
        FROM (
            SELECT customer_state AS state, count(*) AS total_policies,
                {_count_by_code("policy_status", active_policies="ACTIVE")},
                {_total("premium_amount")} AS total_premium,
                {_total("coverage_amount")} AS total_coverage,
                {_mean("policy_risk_score")} AS avg_risk_score
            FROM {_UNDERWRITING_DETAIL}
            GROUP BY ALL
        ) p
        FULL JOIN (
            SELECT customer_state AS state, count(*) AS total_claims, {_CLAIM_TOTALS},
                count_if(fraud_flag = 1) AS fraud_count
            FROM {_CLAIMS_DETAIL}
            GROUP BY ALL
        ) l USING (state)
    """,
    "underwriter_performance": f"""
        SELECT underwriter_name, uw_specialization, uw_experience, count(*) AS total_decisions,
            {_count_by_code("decision", approved_count="APPROVED", declined_count="DECLINED")},
            {_count_by_code("decision", referred_count="REFERRED")},
            {_rate(_IS_APPROVED)} AS approval_rate,
            {_mean("decision_risk_score")} AS avg_risk_score,
            {_mean("coverage_amount")} AS avg_coverage_amount,
            {_total_where(_IS_APPROVED, "premium_amount")} AS total_premium_written,
            {_total_where(_IS_APPROVED, "coverage_amount")} AS total_coverage_written,
            {_mean("premium_adjustment_pct")} AS avg_premium_adjustment,
            {_rate("review_flag = 1")} AS review_flag_rate,
            count_if(risk_category IN ('HIGH', 'VERY_HIGH')) AS high_risk_decisions
        FROM {_UNDERWRITING_DETAIL}
        WHERE underwriter_name IS NOT NULL
        GROUP BY ALL
    """,
    "adjuster_performance": f"""
        SELECT adjuster_name, adjuster_region, count(*) AS total_claims,
            {_count_by_code("claim_status", open_claims="OPEN", settled_claims="SETTLED")},
            {_count_by_code("claim_status", denied_claims="DENIED")},
            {_rate("claim_status IN ('SETTLED', 'CLOSED')")} AS settlement_rate,
            {_CLAIM_TOTALS}, {_mean("estimated_amount")} AS avg_claim_amount,
            {_mean("days_to_report")} AS avg_days_to_report, {_FRAUD_AND_PRIORITY_COUNTS},
            CAST({_safe_divide("sum(payout_pct)", "count(*)")} AS DECIMAL(38, 2)) AS avg_payout_pct
        FROM {_CLAIMS_DETAIL}
        WHERE adjuster_name IS NOT NULL
        GROUP BY ALL
    """,
}
