select
    (issued_at at time zone 'UTC')::date as issue_date, table_name, kind,
    case
        when kind = 'insert' then 'insert'
        when kind in ('claim_status', 'policy_status', 'address', 'override') then 'update'
        when kind in ('delete_factor', 'purge_policy') then 'delete'
    end as operation,
    count(*) as statement_count
from batch_statements
group by all
