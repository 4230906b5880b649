-- uses: live_decisions, live_policies
select
    decision_id, policy_id, underwriter_id, product_type, decision_date,
    coverage_amount, approval_limit,
    (coverage_amount - approval_limit)::decimal(38, 2) as excess_amount
from live_decisions join live_policies using (policy_id) join underwriters using (underwriter_id)
where decision = 'APPROVED' and coverage_amount > approval_limit
