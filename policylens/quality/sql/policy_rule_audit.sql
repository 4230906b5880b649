-- uses: live_policies, policy_risk_profile
with verdicts as (
    select
        policy_id, customer_id,
        live_policies.premium_amount <= 0 as no_premium,
        deductible > coverage_amount as deductible_above_coverage,
        expiration_date <= effective_date as ends_before_start,
        status = 'ACTIVE' and expiration_date < date '2026-03-27' as active_after_expiry,
        status = 'EXPIRED' and expiration_date > date '2026-03-27' as expired_early,
        status = 'ACTIVE' and latest_decision = 'DECLINED' as active_though_declined,
        latest_decision in ('PENDING', 'APPROVED', 'DECLINED', 'REFERRED')
            and latest_decision <> underwriting_status as status_differs_from_decision
    from live_policies join policy_risk_profile using (policy_id)
)
select policy_id, rule, customer_id
from (unpivot verdicts on columns(* exclude (policy_id, customer_id)) into name rule value broken)
where broken
