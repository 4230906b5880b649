-- uses: landed_rows
select
    count(*) filter (table_name = 'policies' and status = 'ACTIVE') as active_policies,
    round(sum(premium_amount)) as total_premium,
    count(*) filter (table_name = 'claims' and status in ('OPEN', 'UNDER_REVIEW')) as open_claims,
    round((100 * sum(approved_amount) / nullif(sum(premium_amount), 0))::decimal(38, 9), 1)
        as loss_ratio,
    count(distinct customer_id) filter (table_name = 'policies') as total_customers,
    sum(approved_amount) as total_incurred
from landed_rows
where not _cdc_deleted
