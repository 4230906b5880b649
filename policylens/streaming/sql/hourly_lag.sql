-- query: stream_replication_lag
select
    date_trunc('hour', committed_at at time zone 'UTC') at time zone 'UTC' as hour_start,
    table_name,
    count(*) as change_count,
    count(*) filter (micros > 60e6) as slow_changes,
    mean(micros) / 1e6 as avg_lag_seconds,
    max(micros) / 1e6 as max_lag_seconds
from (
    select distinct seq, table_name, committed_at,
        epoch_us(received_at) - epoch_us(committed_at) as micros
    from change_log
)
group by all
