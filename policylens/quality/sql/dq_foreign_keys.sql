-- uses: foreign_keys, parent_states
select
    table_name, column_name,
    count(*) filter (parent_state = 'unset') as null_references,
    count(parent_id) as references_checked,
    count(*) filter (parent_state = 'missing') as missing_parent,
    count(*) filter (parent_state = 'deleted') as deleted_parent,
    count(distinct parent_id) filter (parent_state = 'missing') as distinct_missing_ids
from foreign_keys
left join (from parent_states where moment = 'before') using (table_name, column_name)
group by all
