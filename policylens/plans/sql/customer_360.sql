-- uses: live_customers, live_policies, live_claims
select
    customer_id, first_name || ' ' || last_name as customer_name,
    date_of_birth, (2026 - year(date_of_birth))::int as customer_age,
    gender, email, phone, city, state, zip_code, credit_score, occupation, annual_income,
    held.*, claimed.*,
    if(total_premium > 0, round((100 * total_approved / total_premium)::decimal(38, 9), 2), 0)
        as loss_ratio,
    (date '2026-03-27' - first_policy_date)::int as customer_tenure_days
from live_customers as holder,
lateral (
    select
        count(*) as total_policies,
        count(*) filter (status = 'ACTIVE') as active_policies,
        coalesce(sum(premium_amount), 0) as total_premium,
        coalesce(sum(coverage_amount), 0) as total_coverage,
        avg(risk_score) as avg_risk_score,
        min(effective_date) as first_policy_date,
        max(effective_date) as latest_policy_date
    from live_policies
    where customer_id = holder.customer_id
) as held,
lateral (
    select
        count(*) as total_claims,
        count(*) filter (status = 'OPEN') as open_claims,
        count(*) filter (fraud_flag = 1) as fraud_flags,
        coalesce(sum(estimated_amount), 0) as total_estimated,
        coalesce(sum(approved_amount), 0) as total_approved
    from live_claims
    where customer_id = holder.customer_id
) as claimed
