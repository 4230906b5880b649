-- uses: high_risk_policies
select *
from (select * exclude (position, policy_id) from high_risk_policies) as shown(
    "Policy #", "Product", "Customer", "State", "Coverage", "Premium", "Risk Score", "Risk Cat",
    "Decision", "Credit", "Income"
)
