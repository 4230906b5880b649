-- uses: table_names, landed_rows
select
    table_name,
    count(row_key) as row_count,
    max(row_key) as max_id,
    count(row_key) filter (_cdc_deleted is not true) as live_rows,
    count(*) filter (not _cdc_deleted) as strictly_live_rows,
    count(*) filter (_cdc_deleted) as tombstones,
    count(*) filter (_cdc_updated_at > timestamptz '2026-03-26 23:55:00+00') as recent_updates,
    max(_cdc_updated_at) as last_updated_at
from table_names left join landed_rows using (table_name)
group by all
