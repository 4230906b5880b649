-- uses: customer_360
select
    customer_id, customer_name, credit_score, total_policies, total_premium, total_claims,
    total_approved, loss_ratio, avg_risk_score, occupation, annual_income, state, customer_age
from customer_360
where total_policies > 0
