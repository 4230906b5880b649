-- query: cdc_stream_apply
-- uses: merged_rows
select
    policy_id, policy_number, customer_id, product_type, coverage_amount, premium_amount,
    deductible, effective_date, expiration_date, status, underwriting_status, risk_score,
    created_at, updated_at, _cdc_inserted_at, _cdc_updated_at, _cdc_deleted
from merged_rows
where table_name = 'policies'
