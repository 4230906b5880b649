-- uses: foreign_keys, landed_rows, merged_rows
-- Every foreign key of every live row and the state of its parent, before and after the change log.
with both_times as (
    select 'before' as moment, * from landed_rows
    union all by name
    select 'after' as moment, * from merged_rows
),
links as (
    select
        moment, table_name, row_key, column_name, parent_table,
        case column_name
            when 'customer_id' then customer_id
            when 'policy_id' then policy_id
            when 'underwriter_id' then underwriter_id
            when 'adjuster_id' then adjuster_id
            when 'claim_id' then claim_id
        end as parent_id
    from both_times join foreign_keys using (table_name)
    where _cdc_deleted is not true
)
select
    links.* exclude (parent_table),
    case
        when parent_id is null then 'unset'
        when parent.row_key is null then 'missing'
        when parent._cdc_deleted then 'deleted'
        else 'live'
    end as parent_state
from links
left join both_times as parent
    on parent.moment = links.moment and parent.table_name = parent_table
        and parent.row_key = parent_id
