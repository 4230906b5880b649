-- query: cdc_merge_raw
-- uses: table_names, landed_rows, standing_changes
select
    table_name,
    count(landed) as rows_before,
    count(op) filter (landed is null) as rows_added,
    count(op) filter (landed) as rows_changed,
    count(*) filter (was_deleted and op <> 'D') as rows_restored,
    count(*) filter (coalesce(op = 'D', was_deleted)) as tombstones_after,
    count(row_key) as rows_after,
    max(seq) as last_seq
from table_names
left join (
    (select table_name, row_key, true as landed, _cdc_deleted as was_deleted from landed_rows)
    full join standing_changes using (table_name, row_key)
) using (table_name)
where is_changing
group by all
