-- uses: live_policies, live_customers
select
    row_number() over (order by live_policies.risk_score desc, policy_id, decision_id)::int
        as position,
    policy_id, policy_number, product_type,
    first_name || ' ' || last_name as customer_name, state as customer_state,
    coverage_amount, premium_amount, live_policies.risk_score as policy_risk_score,
    risk_category, decision, credit_score, annual_income
from live_policies
join live_customers using (customer_id)
left join underwriting_decisions using (policy_id)
where live_policies.risk_score > 80
qualify position <= 100
