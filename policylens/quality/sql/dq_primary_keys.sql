-- uses: export_records
with identified as (
    select
        table_name, record, split_part(record, ',', 1) as head,
        case when regexp_full_match(head, '-?[0-9]{1,18}|"-?[0-9]{1,18}"')
            then trim(head, '"')::bigint
        end as id,
        count(*) over (partition by table_name, id) as copies,
        count(*) over (partition by table_name, record) as exact_copies
    from export_records
)
select
    table_name,
    count(*) as data_lines,
    count(*) - count(id) as invalid_ids,
    count(distinct id) as distinct_ids,
    count(distinct id) filter (copies > 1) as repeated_ids,
    count(distinct id) filter (copies > exact_copies) as conflicting_ids,
    count(id) - count(distinct id) as surplus_lines
from identified
group by all
