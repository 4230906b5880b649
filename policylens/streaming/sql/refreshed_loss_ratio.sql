-- query: cdc_stream_refresh
-- uses: merged_rows
select
    date_trunc('month', claim.reported_date)::date as month, cover.product_type,
    count(*) as total_claims,
    sum(claim.approved_amount) as incurred_losses,
    sum(cover.premium_amount) as earned_premium,
    if(earned_premium > 0, round((100 * incurred_losses / earned_premium)::decimal(38, 9), 2), 0)
        as loss_ratio_pct
from merged_rows as claim join merged_rows as cover using (policy_id)
where claim.table_name = 'claims' and claim._cdc_deleted is not true
    and cover.table_name = 'policies' and cover._cdc_deleted is not true
group by 1, 2
