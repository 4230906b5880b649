-- uses: claims_detail
select
    date_trunc('month', reported_date)::date as month, claim_type, product_type,
    count(*) as total_claims,
    sum(estimated_amount) as total_estimated,
    sum(approved_amount) as total_approved,
    sum(claims_detail.total_paid) as total_paid,
    mean(reported_date - incident_date) as avg_days_to_report,
    count(*) filter (claim_status = 'OPEN') as open_claims,
    count(*) filter (claim_status = 'UNDER_REVIEW') as under_review_claims,
    count(*) filter (claim_status = 'APPROVED') as approved_claims,
    count(*) filter (claim_status = 'SETTLED') as settled_claims,
    count(*) filter (claim_status = 'DENIED') as denied_claims,
    count(*) filter (claim_status = 'CLOSED') as closed_claims,
    count(*) filter (fraud_flag = 1) as fraud_flags,
    count(*) filter (priority in ('HIGH', 'URGENT')) as high_priority_claims,
    round(
        (mean(100 * total_paid / approved_amount) filter (approved_amount > 0))::decimal(38, 9), 2
    ) as avg_payout_pct
from claims_detail
group by all
