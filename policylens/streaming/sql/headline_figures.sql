-- query: live_dashboards
-- uses: merged_rows, live_merged_rows
with holders as (select customer_id from live_merged_rows where table_name = 'customers'),
covers as (select * from live_merged_rows where table_name = 'policies')
select
    count(*) filter (table_name = 'policies' and not _cdc_deleted and status = 'ACTIVE')
        as active_policies,
    sum(approved_amount) filter (table_name = 'claims' and not _cdc_deleted) as total_incurred,
    count(decision_date) filter (
        table_name = 'underwriting_decisions' and policy_id in (
            select policy_id from covers
            where product_type is not null and customer_id in (from holders)
        )
    ) as total_decisions,
    count(claim_type) filter (
        table_name = 'claims' and _cdc_deleted is not true and customer_id in (from holders)
        and policy_id in (select policy_id from covers where product_type is not null)
    ) as total_claims,
    (select count(*) from holders semi join covers using (customer_id)) as customer_count
from merged_rows
