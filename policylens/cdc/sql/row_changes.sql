select
    case table_name
        when 'customers' then customer_id
        when 'policies' then policy_id
        when 'underwriting_decisions' then decision_id
        when 'claims' then claim_id
        when 'claim_payments' then payment_id
        when 'risk_factors' then factor_id
    end as row_key,
    *
from change_log
where op in ('I', 'U', 'D') and row_key is not null
