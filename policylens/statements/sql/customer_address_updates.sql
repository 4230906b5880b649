-- uses: live_customers
with versions as (
    select customer_id, null as stmt_no, address_line1, city, state, zip_code, updated_at
    from live_customers
    union all
    select customer_id, stmt_no, address_line1, city, state, zip_code, issued_at
    from batch_statements
    where kind = 'address'
)
select
    versions.* exclude (stmt_no),
    live_customers.state as old_state,
    count(stmt_no) over (partition by customer_id) as update_count
from versions join live_customers using (customer_id)
qualify row_number() over (partition by customer_id order by stmt_no desc nulls last) = 1
