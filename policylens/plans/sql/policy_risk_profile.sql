-- uses: live_policies, live_factors, live_decisions, live_claims, claim_paid
select
    policy_id, product_type, premium_amount, risk_score,
    coalesce(factors, 0) as total_factors, coalesce(raising, 0) as negative_factors, avg_impact,
    decision as latest_decision, risk_category as latest_risk_category,
    coalesce(claim_count, 0) as total_claims,
    coalesce(approved, 0) as total_approved,
    coalesce(paid, 0) as total_paid
from live_policies
left join (
    select policy_id, count(*) as factors, count(*) filter (impact_score > 0) as raising,
        avg(impact_score) as avg_impact
    from live_factors
    group by all
) using (policy_id)
left join (
    select distinct on (policy_id) policy_id, decision, risk_category
    from live_decisions
    order by decision_date desc nulls last, decision_id desc
) using (policy_id)
left join (
    select policy_id, count(*) as claim_count, sum(approved_amount) as approved,
        sum(total_paid) as paid
    from live_claims join claim_paid using (claim_id)
    group by all
) using (policy_id)
