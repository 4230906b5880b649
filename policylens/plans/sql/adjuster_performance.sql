-- uses: claims_detail
select
    adjuster_name, adjuster_region,
    count(*) as total_claims,
    count(*) filter (claim_status = 'OPEN') as open_claims,
    count(*) filter (claim_status = 'SETTLED') as settled_claims,
    count(*) filter (claim_status = 'DENIED') as denied_claims,
    round(
        (100 * count(*) filter (claim_status in ('SETTLED', 'CLOSED')) / count(*))::decimal(38, 9),
        2
    ) as settlement_rate,
    sum(estimated_amount) as total_estimated,
    sum(approved_amount) as total_approved,
    sum(total_paid) as total_paid,
    mean(estimated_amount) as avg_claim_amount,
    mean(reported_date - incident_date) as avg_days_to_report,
    count(*) filter (fraud_flag = 1) as fraud_flags,
    count(*) filter (priority in ('HIGH', 'URGENT')) as high_priority_claims,
    round(mean(payout_pct)::decimal(38, 9), 2) as avg_payout_pct
from claims_detail
group by all
having adjuster_name is not null
