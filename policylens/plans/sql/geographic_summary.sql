-- uses: underwriting_detail, claims_detail
select
    customer_state as state,
    count(*) filter (side = 'policy') as total_policies,
    count(*) filter (policy_status = 'ACTIVE') as active_policies,
    coalesce(sum(premium_amount) filter (side = 'policy'), 0) as total_premium,
    coalesce(sum(coverage_amount) filter (side = 'policy'), 0) as total_coverage,
    mean(policy_risk_score) as avg_risk_score,
    count(claim_id) as total_claims,
    coalesce(sum(estimated_amount), 0) as total_estimated,
    coalesce(sum(approved_amount), 0) as total_approved,
    coalesce(sum(total_paid), 0) as total_paid,
    count(*) filter (fraud_flag = 1) as fraud_count,
    if(total_premium > 0, round((100 * total_approved / total_premium)::decimal(38, 9), 2), 0)
        as loss_ratio_pct
from (
    select 'policy' as side, * from underwriting_detail
    union all by name
    select 'claim' as side, * from claims_detail
)
group by customer_state, if(customer_state is null, side, '')
