-- uses: claims_detail
select
    date_trunc('month', reported_date)::date as month, product_type, claim_type,
    count(claim_id) as fraud_claim_count,
    sum(estimated_amount) as fraud_estimated_amount,
    sum(approved_amount) as fraud_approved_amount,
    sum(total_paid) as fraud_paid_amount,
    mean(estimated_amount) as avg_fraud_claim_amount,
    count(*) filter (claim_status = 'OPEN') as fraud_open_count,
    count(*) filter (claim_status = 'DENIED') as fraud_denied_count
from claims_detail
where fraud_flag = 1
group by all
