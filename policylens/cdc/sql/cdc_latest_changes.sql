-- uses: row_changes
select
    table_name, row_key,
    count(*) as deliveries, count(distinct seq) as change_count,
    min(seq) as first_seq, max(seq) as last_seq,
    arg_max(op, seq) as last_op, arg_max(committed_at, seq) as last_committed_at
from row_changes
group by all
