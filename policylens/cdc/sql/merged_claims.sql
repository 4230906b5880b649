-- query: cdc_merge_claims
-- uses: merged_rows
select
    claim_id, claim_number, policy_id, customer_id, incident_date, reported_date, claim_type,
    description, estimated_amount, approved_amount, status, priority, adjuster_id, fraud_flag,
    created_at, updated_at, _cdc_inserted_at, _cdc_updated_at, _cdc_deleted
from merged_rows
where table_name = 'claims'
