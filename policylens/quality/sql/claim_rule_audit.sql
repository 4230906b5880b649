-- uses: live_claims, live_policies, claim_paid
with verdicts as (
    select
        claim_id, policy_id,
        live_policies.status not in ('ACTIVE', 'EXPIRED') as policy_not_eligible,
        (incident_date < effective_date)::int + (incident_date > expiration_date)::int > 0
            as outside_term,
        reported_date < incident_date as reported_before_incident,
        estimated_amount > coverage_amount as above_coverage,
        live_claims.customer_id <> live_policies.customer_id as other_customer,
        total_paid > approved_amount as overpaid,
        case
            when product_type = 'AUTO' then claim_type not in ('COLLISION', 'THEFT', 'LIABILITY')
            when product_type = 'HOME' then claim_type not in ('FIRE', 'WATER', 'THEFT', 'PROPERTY')
            when product_type in ('LIFE', 'HEALTH') then claim_type <> 'MEDICAL'
            when product_type = 'COMMERCIAL'
                then claim_type not in ('PROPERTY', 'LIABILITY', 'FIRE')
        end as type_not_covered
    from live_claims join live_policies using (policy_id) join claim_paid using (claim_id)
)
select claim_id, rule, policy_id
from (unpivot verdicts on columns(* exclude (claim_id, policy_id)) into name rule value is_broken)
where is_broken
