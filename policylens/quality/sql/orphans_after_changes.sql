-- uses: parent_states
select
    table_name, row_key, column_name, parent_id,
    any_value(parent_state) filter (moment = 'after') as reason,
    count(*) = 1 as is_new
from parent_states
where parent_state in ('missing', 'deleted')
group by all
having reason is not null
