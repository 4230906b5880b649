-- uses: landed_rows
select
    table_name,
    translate(
        coalesce(policy_number, claim_number, employee_id),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) as business_key,
    count(*) as row_count,
    count(*) filter (_cdc_deleted is not true) as live_rows,
    min(row_key) as min_id, max(row_key) as max_id,
    live_rows >= 2 as is_violation
from landed_rows
group by table_name, business_key
having business_key is not null and row_count >= 2
