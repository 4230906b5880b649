-- uses: landed_rows
with words as (
    select table_name, row_key,
        unnest(regexp_extract_all(coalesce(description, notes), '[\p{L}\p{Nd}]+')) as word
    from landed_rows
    where _cdc_deleted is not true
)
select
    table_name, row_key,
    count(distinct lower(word))::int as terms_matched, count(*)::int as hit_count
from words
where strlen(word) = length(word) and lower(word) in ('water', 'damage', 'leak')
group by all
