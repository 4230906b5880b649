-- uses: live_claims, live_policies, live_customers, claim_paid
select
    claim_id, claim_number, incident_date, reported_date,
    (reported_date - incident_date)::int as days_to_report,
    claim_type, description, estimated_amount, approved_amount,
    live_claims.status as claim_status, priority, fraud_flag,
    policy_number, policy_id, product_type, coverage_amount, deductible, premium_amount,
    live_claims.customer_id, holder.first_name || ' ' || holder.last_name as customer_name,
    state as customer_state, city as customer_city,
    staff.first_name || ' ' || staff.last_name as adjuster_name, region as adjuster_region,
    total_paid, payment_count,
    if(approved_amount > 0, round((100 * total_paid / approved_amount)::decimal(38, 9), 2), 0)
        as payout_pct
from live_claims
join claim_paid using (claim_id)
join live_customers as holder using (customer_id)
join live_policies using (policy_id)
left join adjusters as staff using (adjuster_id)
