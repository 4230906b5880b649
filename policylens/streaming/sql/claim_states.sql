-- query: cdc_stream_state
-- uses: standing_changes
select
    claim_id, seq as last_seq, op as last_op, committed_at, policy_id, status,
    estimated_amount, approved_amount, fraud_flag, op = 'D' as is_deleted
from standing_changes
where table_name = 'claims'
