-- uses: live_policies, live_claims, live_decisions, live_factors
select
    policy_id, policy_number, customer_id,
    (select count(*) from live_decisions where policy_id = this.policy_id) as decision_count,
    (select count(*) from live_factors where policy_id = this.policy_id) as factor_count
from live_policies as this
where status = 'CANCELLED' and policy_id <> all (select policy_id from live_claims)
