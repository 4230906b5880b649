-- uses: customer_risk
select
    count(*) as customer_count,
    mean(credit_score) as avg_credit_score,
    100 * count(*) filter (total_claims > 0) / greatest(count(*), 1) as claim_frequency_pct,
    count(*) filter (avg_risk_score > 70) as high_risk_customers
from customer_risk
