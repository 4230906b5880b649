-- query: lasting_views
-- uses: landed_rows, live_merged_rows
with phases as (
    select 'before' as phase, * from landed_rows where _cdc_deleted is not true
    union all by name select 'after' as phase, * from live_merged_rows
)
select
    phase, date_trunc('month', reported_date)::date as month, claim_type, cover.product_type,
    count(*) as total_claims, sum(approved_amount) as total_approved,
    coalesce(sum(paid), 0) as total_paid
from phases
join (select phase, policy_id, product_type from phases where table_name = 'policies') as cover
    using (phase, policy_id)
join (select phase, customer_id from phases where table_name = 'customers')
    using (phase, customer_id)
left join (
    select phase, claim_id, sum(amount) as paid
    from phases where table_name = 'claim_payments' group by all
) using (phase, claim_id)
where table_name = 'claims'
group by all
