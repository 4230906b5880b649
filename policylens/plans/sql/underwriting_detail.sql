-- uses: live_policies, live_customers
select
    policy_id, policy_number, product_type, coverage_amount, premium_amount, deductible,
    effective_date, expiration_date, status as policy_status, underwriting_status,
    live_policies.risk_score as policy_risk_score,
    customer_id, holder.first_name || ' ' || holder.last_name as customer_name,
    state as customer_state, credit_score, annual_income, occupation,
    (2026 - year(date_of_birth))::int as customer_age, date_of_birth,
    decision, risk_category, underwriting_decisions.risk_score as decision_risk_score,
    premium_adjustment_pct, conditions, decision_date, review_flag,
    staff.first_name || ' ' || staff.last_name as underwriter_name,
    specialization as uw_specialization, experience_years as uw_experience
from live_customers as holder
join live_policies using (customer_id)
left join underwriting_decisions using (policy_id)
left join underwriters as staff using (underwriter_id)
