-- uses: adjuster_performance
select
    row_number() over (order by total_claims desc, adjuster_name, adjuster_region)::int as position,
    * exclude (total_estimated, avg_payout_pct) replace (
        round(total_approved) as total_approved,
        round(total_paid) as total_paid,
        round(avg_claim_amount::decimal(38, 8)) as avg_claim_amount,
        round(avg_days_to_report::decimal(38, 9), 1) as avg_days_to_report
    )
from adjuster_performance
