-- uses: assign_insert_keys
select
    row_key as policy_id,
    coalesce(policy_number, printf('POL-%d-%05d', year(effective_date), row_key)) as policy_number,
    customer_id, product_type, coverage_amount, premium_amount,
    coalesce(deductible, 0)::decimal(10, 2) as deductible,
    effective_date, expiration_date,
    coalesce(status, 'ACTIVE') as status,
    coalesce(underwriting_status, 'PENDING') as underwriting_status,
    risk_score, issued_at as created_at, issued_at as updated_at
from batch_statements join assign_insert_keys using (stmt_no, table_name)
where table_name = 'policies' and outcome <> 'refused'
