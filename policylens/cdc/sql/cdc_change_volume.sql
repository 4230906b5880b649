select
    (committed_at at time zone 'UTC')::date as commit_date, table_name, op,
    count(*) as deliveries,
    count(distinct seq) as change_count,
    count(*) - count(distinct seq) as replays
from change_log
group by all
