-- uses: selectable_claims
select
    selection,
    count(claim_id) as total_claims,
    coalesce(sum(approved_amount), 0) / greatest(total_claims, 1) as avg_claim,
    100 * count(*) filter (fraud_flag = 1) / greatest(total_claims, 1) as fraud_rate,
    100 * count(*) filter (claim_status = 'SETTLED') / greatest(total_claims, 1) as settlement_rate,
    count(*) filter (priority in ('HIGH', 'URGENT')) as high_priority_claims
from (values ('all'), ('chosen')) as selections(selection)
left join selectable_claims on selection = 'all'
    or (claim_type in ('FIRE', 'THEFT', 'WATER') and product_type in ('HOME', 'COMMERCIAL'))
group by selection
